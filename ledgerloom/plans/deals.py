"""Deal datamart and deal analytics over the pooled-loan deal store.

The datamart is written in one pass over ``deals``: the investor slots are
chosen per row by deal type (no branch per type and no union), and the seven
party and investor names come from one entity projection that is broadcast
once and reused by every lookup.
"""

from __future__ import annotations

import re
import uuid
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.common import try_cast
from ledgerloom.functions.dates import parse_datetime
from ledgerloom.functions.lists import list_count, list_slot, list_sum
from ledgerloom.operators.joins import first_match_lookup, role_lookup
from ledgerloom.session import job_dir, read_table, run_dir

PTC = "Ptc::Transaction"
SECURITIZATION = "Securitization"
ASSIGNMENT = "Assignment::Transaction"
DIRECT_ASSIGNMENT = "DirectAssignment::Transaction"
SLOTTED_TYPES = (PTC, SECURITIZATION)
SINGLE_INVESTOR_TYPES = (ASSIGNMENT, DIRECT_ASSIGNMENT)
INVESTOR_SLOTS = 4
NOT_APPLICABLE = "N/A"
MONEY = "decimal(18,5)"

MILESTONES = (
    "maturity_ts", "transaction_initiated_ts", "pool_uploaded_ts", "pool_processed_ts",
    "transaction_released_ts", "express_interest_ts", "structure_finalised_ts", "draft_legal_docs_ts",
    "rating_intiated_ts", "rating_rationale_ts", "finalise_legal_docs_ts", "transaction_finalised_ts",
    "trustee_tasks_ts", "disburse_cp_ts", "disburse_final_ts", "transaction_settled_ts",
    "auditor_actions_ts", "legal_opinion_ts", "deal_called_off_ts",
)
MONEY_COLUMNS = (
    "principal_original", "principal_accepted", "trustee_fee", "rating_fee", "legal_fee",
    "audit_fee", "stamp_duty", "arranger_fee",
)

DATAMART_COLUMNS = (
    ["id", "slug_id", "type", "lean_transaction", "mcd_id", "mcd_count", "customer_id", "fulfillment",
     "deal_name", "created_date", "created_by", "client_name", "rating", "amount", "transaction_state",
     "asset_class", "tenor_months", "updated_at", "pool_original", "pool_accepted", "pool_rejected",
     "pool_audited", "principal_original", "principal_rejected", "principal_accepted", "cashflow_accepted",
     "exp_interests", "exp_interests_count", "exp_interests_details"]
    + [f"a{i}_investor_{f}" for i in range(1, INVESTOR_SLOTS + 1)
       for f in ("id", "name", "amount", "value", "unit", "rating")]
    + ["released_on", "settled_on", "trust_name", "trustee_id", "rating_agency_id", "rating_agency_name",
       "law_firm_id", "law_firm_name", "auditor_id", "auditor_name", "trustee_fee", "rating_fee", "legal_fee",
       "audit_fee", "stamp_duty", "arranger_fee"]
    + list(MILESTONES)
    + ["recommended_investor_info", "yield"]
)


def slot_amount(value: Column, amount: Column) -> Column:
    """Investor amount = value percent of the deal amount, rounded half-up to 5 places."""
    v = try_cast(value, "decimal(18,8)")
    a = try_cast(amount, "decimal(30,10)")
    return F.round(v * a / F.lit(100), 5).cast("decimal(38,5)")


def _slot_columns(i: int) -> list[Column]:
    """Investor slot ``i`` (1-based) by deal type."""
    t = F.col("type")
    slotted = t.isin(*SLOTTED_TYPES)
    first = i == 1

    def pick(field: str) -> Column:
        from_list = list_slot(f"investor_{field}", i - 1)
        single = F.col(f"investor_{field}") if first else F.lit(NOT_APPLICABLE)
        return F.when(slotted, from_list).otherwise(single)

    value = F.when(slotted, list_slot("investor_value", i - 1)).otherwise(
        F.col("investor_value") if first else F.lit(None).cast("string")
    )
    amount = F.when(slotted, slot_amount(list_slot("investor_value", i - 1), F.col("amount"))).otherwise(
        F.col("investor_amount").try_cast("decimal(38,5)") if first else F.lit(None).cast("decimal(38,5)")
    )
    return [
        pick("id").alias(f"a{i}_investor_id"),
        amount.try_cast(MONEY).alias(f"a{i}_investor_amount"),
        value.alias(f"a{i}_investor_value"),
        pick("unit").alias(f"a{i}_investor_unit"),
        pick("rating").alias(f"a{i}_investor_rating"),
    ]


def deal_datamart(deals: DataFrame, entities: DataFrame) -> DataFrame:
    """The 90-column datamart row per deal of the four known types."""
    t = F.col("type")
    known = deals.where(t.isin(*SLOTTED_TYPES, *SINGLE_INVESTOR_TYPES))
    cashflow = (
        F.when(t == PTC, list_sum("cashflow_accepted_interest_ptc") + list_sum("cashflow_accepted_principal_ptc"))
        .when(t == ASSIGNMENT, F.col("cashflow_accepted_dav2").cast("decimal(38,10)"))
        .when(t == DIRECT_ASSIGNMENT, F.col("cashflow_accepted_dav1").cast("decimal(38,10)"))
    )
    rejected = F.when(t.isin(PTC, ASSIGNMENT), list_sum("principal_rejected")).otherwise(
        try_cast("principal_rejected", "decimal(38,10)")
    )
    slot_cols = [c for i in range(1, INVESTOR_SLOTS + 1) for c in _slot_columns(i)]
    derived = known.select(
        "*",
        F.coalesce(F.col("lean_transaction"), F.lit("false")).alias("_lean"),
        F.coalesce(F.col("fulfillment"), F.lit(False)).alias("_fulfillment"),
        list_count("mcd_id").alias("mcd_count"),
        list_count("exp_interests").alias("exp_interests_count"),
        F.col("auditor_id").isNotNull().alias("pool_audited"),
        cashflow.try_cast(MONEY).alias("cashflow_accepted"),
        rejected.try_cast(MONEY).alias("_principal_rejected"),
        *slot_cols,
    )
    derived = (
        derived.drop("lean_transaction", "fulfillment", "principal_rejected")
        .withColumnsRenamed(
            {"_lean": "lean_transaction", "_fulfillment": "fulfillment", "_principal_rejected": "principal_rejected"}
        )
    )
    roles = {f"a{i}_investor_id": f"a{i}_investor_name" for i in range(1, INVESTOR_SLOTS + 1)}
    roles.update(
        {"rating_agency_id": "rating_agency_name", "law_firm_id": "law_firm_name", "auditor_id": "auditor_name"}
    )
    named = role_lookup(derived, entities, roles)
    single = t.isin(*SINGLE_INVESTOR_TYPES)
    for i in range(2, INVESTOR_SLOTS + 1):
        named = named.withColumn(
            f"a{i}_investor_name", F.when(single, F.lit(NOT_APPLICABLE)).otherwise(F.col(f"a{i}_investor_name"))
        )
    typed = named.withColumns(
        {
            **{c: F.col(c).try_cast(MONEY) for c in MONEY_COLUMNS},
            "released_on": parse_datetime("released_on", "yyyy-MM-dd"),
            "settled_on": parse_datetime("settled_on", "yyyy-MM-dd"),
            **{c: parse_datetime(c, "yyyy-MM-dd HH:mm:ss") for c in MILESTONES},
        }
    )
    return typed.select(*DATAMART_COLUMNS)


def investor_slots(deals: DataFrame) -> DataFrame:
    """Long form ``(investor_id, slot_amount)``: up to four slots per deal."""
    t = F.col("type")
    slots = []
    for i in range(INVESTOR_SLOTS):
        listed = F.struct(
            list_slot("investor_id", i).alias("investor_id"),
            slot_amount(list_slot("investor_value", i), F.col("amount")).alias("slot_amount"),
        )
        if i == 0:
            whole = F.struct(
                F.col("investor_id").alias("investor_id"),
                F.round(F.col("investor_amount").cast("decimal(38,10)"), 5).cast("decimal(38,5)").alias("slot_amount"),
            )
            slots.append(F.when(t.isin(*SLOTTED_TYPES), listed).when(t.isin(*SINGLE_INVESTOR_TYPES), whole))
        else:
            slots.append(F.when(t.isin(*SLOTTED_TYPES), listed))
    exploded = deals.select(F.explode(F.array(*slots)).alias("s")).select("s.*")
    return exploded.where(F.col("investor_id").isNotNull())


def investor_exposure(deals: DataFrame, entities: DataFrame) -> DataFrame:
    """Slots and total amount per investor id, with the entity name.

    Aggregation runs partially before the shuffle, so a heavily used investor
    costs one partial row per partition.
    """
    per_investor = investor_slots(deals).groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("slots"), F.sum("slot_amount").cast("decimal(38,5)").alias("total_amount")
    )
    names = entities.groupBy(F.col("entity_id").alias("investor_id")).agg(F.min("entity_name").alias("investor_name"))
    return per_investor.join(names, "investor_id", "left").select("investor_id", "investor_name", "slots", "total_amount")


def convert_amounts(deals: DataFrame, rates: DataFrame, currency: str = "USD") -> DataFrame:
    """Deal amount times the rate of the first rate-sheet row matching ``currency`` (case-blind)."""
    looked = first_match_lookup(
        deals.select("id", "amount"), rates, currency, match_col="currency", order_col="row_no",
        value_col="rate", out_col="_rate",
    )
    return looked.select("id", "amount", (F.col("amount") * F.col("_rate")).alias("converted_amount"))


def top_deals(deals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest deals by amount (NULLs last, ties by id), planned as a top-k."""
    top = deals.select("id", "amount").orderBy(F.col("amount").desc_nulls_last(), F.col("id").asc()).limit(n)
    # The window runs over the n rows left after the top-k, never over the table.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("amount").desc_nulls_last(), F.col("id").asc()))
    )
    return ranked.select("rank", "id", "amount")


def run_deal_datamart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the datamart table (written, then read back)."""
    mart = deal_datamart(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "entities"))
    out = run_dir(spark, "deal_datamart")
    mart.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_investor_exposure_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor_exposure(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "entities"))


def publish_deal_overview(spark: SparkSession, deals: DataFrame, database: str, folder: str) -> DataFrame:
    """Refresh the external table ``deal_overview`` in full, by the statements in ``publish_deal_overview.sql``.

    The new rows are written to a folder of their own before the table is pointed to it, so
    the old ones can be read until then, and also after a run that failed.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError("a database name has only letters, digits and underscores")
    text = resources.files(__package__).joinpath("publish_deal_overview.sql").read_text(encoding="utf-8")
    names = {"database": database, "folder": folder, "version": f"{folder}/deal_overview/{uuid.uuid4().hex}"}
    for statement in filter(None, map(str.strip, re.split(r";\s*(?:\n|$)", text))):
        for name, value in names.items():
            statement = statement.replace(f"{{{name}}}", value.replace("'", "\\'"))
        spark.sql(statement, deals=deals)
    return spark.table(f"{database}.deal_overview")


def run_refresh_deal_overview_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One database and folder for all runs over the same tables."""
    folder = job_dir(spark, "deal_overview", tables_dir)
    return publish_deal_overview(spark, read_table(spark, tables_dir, "deals"), f"deals_{folder.rsplit('/', 1)[1]}", folder)


def run_convert_deal_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return convert_amounts(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "fx_rates"))


def run_top_deals_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_deals(read_table(spark, tables_dir, "deals"))
