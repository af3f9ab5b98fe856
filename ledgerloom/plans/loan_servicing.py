"""Servicing of disbursed partner loans: interest due, arrears, statements, vintages.

A loan's instalments follow from its own row, so schedules need no join. Payments are
added up by loan before they meet the loans. The feed repeats some payments in full;
rows equal in every column count once. They are dealt out by loan first, so removing
the repeats and adding up share one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.dates import to_local_minute, utc_day
from ledgerloom.plans.partner_reports import REPORTED_STATUSES
from ledgerloom.session import read_table

AS_OF = dt.date(2024, 12, 31)
_CENTS = "decimal(18,2)"


def disbursed(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("status").isin(*REPORTED_STATUSES))


def single_payments(payments: DataFrame) -> DataFrame:
    """Payments without full repeats, dealt out by loan."""
    return payments.repartition("loan_id").distinct()


def _money(col: str) -> Column:
    return F.round(F.col(col), 2).cast(_CENTS)


def _months_between(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def interest_by_month(loans: DataFrame) -> DataFrame:
    """Scheduled interest and principal per investor, partner and month.

    The principal before instalment i has grown by i-1 months of interest and shrunk by
    the instalments paid, which themselves grew: a closed form, so every instalment is
    computed on its own.
    """
    rate = F.col("annual_rate") / 1200
    due = disbursed(loans).where("tenure >= 1").select(
        "investor_id", "customer_id", "loan_amount", "emi_amount", "emi_start", rate.alias("rate"),
        F.explode(F.sequence(F.lit(0), F.col("tenure") - 1)).alias("paid"))
    growth = F.expm1(F.col("paid") * F.log1p("rate"))
    principal = F.when(F.col("rate") == 0, F.col("loan_amount") - F.col("paid") * F.col("emi_amount")).otherwise(
        F.col("loan_amount") + growth * (F.col("loan_amount") - F.col("emi_amount") / F.col("rate")))
    month = F.trunc(F.add_months("emi_start", F.col("paid")), "month")
    schedule = due.select("investor_id", "customer_id", month.alias("month"), principal.alias("principal"), "rate", "emi_amount")
    interest = F.col("principal") * F.col("rate")
    return schedule.groupBy("investor_id", "customer_id", "month").agg(
        F.count("*").alias("instalments"), F.sum("principal").alias("opening_principal"), F.sum(interest).alias("interest"),
        F.sum(F.col("emi_amount") - interest).alias("principal_repaid"))


def account_statement(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every movement of each loan, with the net position after it; simultaneous ones share it."""
    nothing = F.lit(None).cast(_CENTS)
    out = disbursed(loans).select(
        "loan_id", F.col("disbursed_at").alias("moved_at"), F.lit("disbursement").alias("kind"), _money("loan_amount").alias("paid_out"),
        nothing.alias("paid_in"), "bank_name", F.lit("N/A").alias("transfer_ref"))
    back = single_payments(payments).select(
        "loan_id", F.col("paid_at").alias("moved_at"), F.lit("repayment").alias("kind"), nothing.alias("paid_out"),
        _money("emi_amount").alias("paid_in"), F.lit("N/A").alias("bank_name"), "transfer_ref")
    net = F.coalesce("paid_out", F.lit(0).cast(_CENTS)) - F.coalesce("paid_in", F.lit(0).cast(_CENTS))
    position = F.sum(net).over(Window.partitionBy("loan_id").orderBy("moved_at"))
    wide = lambda c: c.cast("decimal(38,2)")
    return out.unionByName(back).select(
        "loan_id", "moved_at", to_local_minute("moved_at").cast("string").alias("local_minute"), "kind", wide(F.col("paid_out")).alias("paid_out"),
        wide(F.col("paid_in")).alias("paid_in"), "bank_name", "transfer_ref", wide(position).alias("net_position"))


def arrears(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """What fell due on each loan up to ``as_of``, what was paid, and since when a payment is missing.

    Payments cover the oldest instalments first.
    """
    day = F.lit(as_of)
    paid = single_payments(payments.where(utc_day("paid_at") <= day)).groupBy("loan_id").agg(F.sum(_money("emi_amount")).alias("paid"))
    months = _months_between(F.col("emi_start"), day)
    begun = months + F.when(F.add_months("emi_start", months) <= day, 1).otherwise(0)
    held = disbursed(loans).select("loan_id", "investor_id", "customer_id", "tenure", "emi_start", _money("emi_amount").alias("emi"), begun.alias("begun"))
    due = F.when((F.col("tenure") > 0) & (F.col("emi") > 0), F.greatest(F.lit(0), F.least("begun", "tenure"))).otherwise(0).cast("int")
    known = held.withColumn("instalments_due", due).join(paid, "loan_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast(_CENTS)))
    known = known.withColumn("due", F.when(F.col("instalments_due") > 0, F.col("instalments_due") * F.col("emi")).otherwise(0))
    missing = F.greatest(F.col("due") - F.col("paid"), F.lit(0).cast(_CENTS))
    # Whole cents, as a decimal quotient would be rounded.
    covered = F.expr("greatest(0L, cast(paid * 100 as bigint) div nullif(cast(emi * 100 as bigint), 0L))").cast("int")
    late = F.when(F.col("due") > F.col("paid"), F.datediff(day, F.add_months("emi_start", covered))).otherwise(0)
    return known.select(
        "loan_id", "investor_id", "customer_id", "instalments_due", F.col("due").cast("decimal(38,2)").alias("due_amount"),
        F.col("paid").cast("decimal(38,2)").alias("paid_amount"), missing.cast("decimal(38,2)").alias("arrears_amount"), late.alias("days_past_due"))


def vintage_curves(loans: DataFrame, payments: DataFrame, last_month: dt.date = AS_OF) -> DataFrame:
    """Share of the money lent in each month that had come back after each month since, up to ``last_month``.

    A payment dated before its loan's month counts from that month on.
    """
    lent = disbursed(loans).select("loan_id", F.trunc(utc_day("disbursed_at"), "month").alias("cohort_month"), "loan_amount")
    lent = lent.where(F.col("cohort_month") <= F.lit(last_month))
    age = F.greatest(F.lit(0), _months_between(F.col("cohort_month"), utc_day("paid_at"))).alias("months_on_book")
    back = single_payments(payments).join(lent, "loan_id").groupBy("cohort_month", age).agg(F.sum("emi_amount").alias("back"))
    cohorts = lent.groupBy("cohort_month").agg(F.count("*").alias("loans"), F.sum("loan_amount").alias("disbursed"))
    months = F.sequence(F.lit(0), _months_between(F.col("cohort_month"), F.lit(last_month)))
    # One row per cohort and month from here on.
    grid = cohorts.withColumn("months_on_book", F.explode(months)).join(back, ["cohort_month", "months_on_book"], "left")
    collected = F.coalesce(F.sum("back").over(Window.partitionBy("cohort_month").orderBy("months_on_book")), F.lit(0.0))
    return grid.select("cohort_month", "months_on_book", "loans", "disbursed", collected.alias("collected")).withColumn(
        "collected_share", F.when(F.col("disbursed") != 0, F.col("collected") / F.col("disbursed")))


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "disbursements")


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repayments")


def run_interest_computation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_by_month(_loans(spark, tables_dir))


def run_loan_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_statement(_loans(spark, tables_dir), _payments(spark, tables_dir))


def run_loan_arrears_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrears(_loans(spark, tables_dir), _payments(spark, tables_dir))


def run_repayment_vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintage_curves(_loans(spark, tables_dir), _payments(spark, tables_dir))
