"""Loan-document reports: flattened term-loan report, borrower list, fee scales.

Loan documents arrive as nested rows (interest terms, protection, tranche
arrays). Nested values are read with null-safe field access and array
higher-order functions in one projection, so the reports need no explode and
no shuffle; the term-loan report is written sectioned by deal state in the
same single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import bar_fraction, value_band
from ledgerloom.functions.nested import array_totals, nested_field, presence_labels
from ledgerloom.operators.joins import first_per_group
from ledgerloom.session import read_table, run_dir
from ledgerloom.sources.workbooks import write_workbooks

TERM_LOAN = "TermLoan::Transaction"
REPORTED_STATES = ("matured", "settled", "finalized")
DISBURSED = "disbursed"
FLOATING = "floating"
CORPORATE_GUARANTEE = "Corporate Guarantee"
PROMOTER_GUARANTEE = "Promoter Guarantee"

# Borrower report: facility limit below 1.5 billion, created on or after 2021-01-01 UTC.
BORROWER_MAX_LIMIT = 1_500_000_000
BORROWER_SINCE = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

# Icon thresholds and data-bar bounds for processing fees.
FEE_BAND_THRESHOLDS = (1, 2, 3, 4, 5)
FEE_BAR_LOW, FEE_BAR_HIGH = 1.0, 4.0


def disbursed_totals(tranches: Column) -> tuple[Column, Column]:
    """Sum and count label of tranches in state ``disbursed``.

    The sum skips NULL amounts and is NULL when it is 0 or there is no such
    tranche; the label is ``Tranche<n>``, NULL when n is 0.
    """
    amount, n = array_totals(tranches, "amount", "state", DISBURSED)
    return amount, F.when(n.isNotNull(), F.concat(F.lit("Tranche"), n.cast("string")))


def guarantee_labels(protection: Column) -> Column:
    """Labels of the non-empty guarantee arrays, corporate first, joined by ``, ``."""
    return presence_labels(
        [(protection["corporate_guarantee"], CORPORATE_GUARANTEE), (protection["promoter_guarantee"], PROMOTER_GUARANTEE)]
    )


REPORT_COLUMNS = (
    "doc_id", "transaction_state", "client_name", "deal_name", "sanction_amount", "disbursed_amount", "tranche",
    "interest_rate", "rate_type", "spread", "reset_frequency", "moratorium", "tenor_months", "processing_fee",
    "disbursement_date", "interest_repayment_frequency", "principal_repayment_frequency", "repayment_type",
    "charge_type", "security_cover", "availability_period", "loan_type", "rating", "guarantees", "security_type",
)


def term_loan_report(docs: DataFrame) -> DataFrame:
    """One flat row per matured, settled or finalized term loan."""
    interest = F.col("interest")
    protection = F.col("protection")
    amount, label = disbursed_totals(F.col("tranches"))
    picked = docs.where((F.col("_type") == TERM_LOAN) & F.col("transaction_state").isin(*REPORTED_STATES))
    return picked.select(
        F.col("_id").alias("doc_id"),
        "transaction_state",
        "client_name",
        "deal_name",
        F.col("facility_limit").alias("sanction_amount"),
        amount.alias("disbursed_amount"),
        label.alias("tranche"),
        interest["effective_interest_rate"].alias("interest_rate"),
        interest["type"].alias("rate_type"),
        interest["spread"].alias("spread"),
        nested_field("interest", "spread_reset_frequency", cond=interest["type"] == F.lit(FLOATING)).alias("reset_frequency"),
        "moratorium",
        F.col("tenor_in_months").alias("tenor_months"),
        "processing_fee",
        "disbursement_date",
        "interest_repayment_frequency",
        "principal_repayment_frequency",
        "repayment_type",
        protection["security"]["charge_type"].alias("charge_type"),
        protection["security"]["security_cover"].alias("security_cover"),
        "availability_period",
        F.col("_type").alias("loan_type"),
        "rating",
        guarantee_labels(protection).alias("guarantees"),
        "security_type",
    )


def write_sections(df: DataFrame, path: str, by: str) -> None:
    """One output section (folder) per value of ``by``, written in a single pass.

    No shuffle: every task writes its own rows into the section folders, so a
    section holding most rows is still written by many tasks.
    """
    df.write.mode("overwrite").partitionBy(by).parquet(path)


def read_sections(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read sections back with the original schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def borrower_report(docs: DataFrame, max_limit: int = BORROWER_MAX_LIMIT, since: dt.datetime = BORROWER_SINCE,
                    with_customer_id: bool = False) -> DataFrame:
    """Loans below ``max_limit`` created at or after ``since``; NULLs never match.

    ``with_customer_id`` adds the borrower's customer id as a last column.
    """
    picked = docs.where((F.col("facility_limit") < F.lit(max_limit)) & (F.col("created_at") >= F.lit(since)))
    extra = [F.col("customer_id")] if with_customer_id else []
    return picked.select(
        F.col("_id").alias("doc_id"),
        "deal_name",
        F.col("client_name").alias("borrower_name"),
        "created_at",
        F.col("facility_limit").alias("loan_amount"),
        F.col("tenor").alias("expected_tenor"),
        "loan_type",
        "interest",
        *extra,
    )


def fee_value_bands(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("_id").alias("doc_id"), "processing_fee", value_band("processing_fee", FEE_BAND_THRESHOLDS).alias("band")
    )


def fee_bar_fractions(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_id").alias("doc_id"), bar_fraction("processing_fee", FEE_BAR_LOW, FEE_BAR_HIGH).alias("bar"))


def run_term_loan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = term_loan_report(read_table(spark, tables_dir, "loan_documents"))
    out = run_dir(spark, "term_loan_report")
    write_sections(report, out, "transaction_state")
    return read_sections(spark, out, report)


def run_borrower_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borrower_report(read_table(spark, tables_dir, "loan_documents"))


def first_loan_per_client(docs: DataFrame) -> DataFrame:
    """Each client's earliest disbursed document; a client without a date gets its first by id."""
    first = first_per_group(docs.select("customer_id", "_id", "deal_name", "disbursement_date", "facility_limit"), ["customer_id"],
                            [F.col("disbursement_date").asc_nulls_last(), F.col("_id").asc()])
    return first.withColumnRenamed("_id", "doc_id")


def run_first_loan_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_loan_per_client(read_table(spark, tables_dir, "loan_documents"))


def run_fee_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_value_bands(read_table(spark, tables_dir, "loan_documents"))


def run_fee_bar_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_bar_fractions(read_table(spark, tables_dir, "loan_documents"))


def run_export_report_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term-loan report as one workbook per deal state, written by executors."""
    report = term_loan_report(read_table(spark, tables_dir, "loan_documents"))
    folder = run_dir(spark, "report_workbooks")
    manifest = write_workbooks(report, folder, "transaction_state")
    out = run_dir(spark, "report_workbooks_manifest")
    manifest.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
