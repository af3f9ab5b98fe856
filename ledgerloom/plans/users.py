"""The schemaless user collection: typed reads, predicates, queries and updates.

``user_docs`` holds one JSON object per row in ``body``. Bodies are parsed
once into a variant; every query and update is a column expression over it,
so the collection is processed in one distributed pass per job. Updated
bodies are written back as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import documents as d
from ledgerloom.operators import documents as ops
from ledgerloom.operators.ordering import delete_slice, find_one, slice_rows, with_positions
from ledgerloom.session import read_table, run_dir

SENIOR_AGE = 60
MINOR_AGE = 18
DELETE_AGE_ABOVE = 80
BALANCE_STEP = 100
COUNT_MIN_AGE = 18
COUNT_MIN_BALANCE = 50_000
INDEBTED_DEBT = 100_000

# Documents inserted by the insert job (made-up sample people).
NEW_DOCUMENTS = (
    (-1, {"name": "Nova Test", "age": 30}),
    (-2, {"name": "Kip Test", "hobbies": ["chess"]}),
    (-3, {"address": {"street": "1 Test Road"}}),
)


def load_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, body, doc)`` with ``doc`` the parsed body."""
    users = read_table(spark, tables_dir, "user_docs")
    return users.select("doc_id", "body", d.parse_document("body").alias("doc"))


def to_bodies(coll: DataFrame) -> DataFrame:
    """The stored form: edited documents written anew, all others exactly as they were."""
    return coll.select("doc_id", "body" if "body" in coll.columns else F.to_json("doc").alias("body"))


def parse_users(coll: DataFrame) -> DataFrame:
    doc = F.col("doc")
    return coll.select(
        "doc_id",
        d.text(doc, "name").alias("name"),
        d.integer(doc, "age").alias("age"),
        d.exists(doc, "age").alias("age_present"),
        d.text(doc, "address.street").alias("street"),
        d.text(doc, "address.zip").alias("zip"),
        d.number(doc, "debt").alias("debt"),
        d.integer(doc, "balance").alias("balance"),
        d.text_items(doc, "hobbies").alias("hobbies"),
    )


def predicate_flags(coll: DataFrame) -> DataFrame:
    doc = F.col("doc")
    lte10 = d.doc_range(doc, "age", lte=10)
    return coll.select(
        "doc_id",
        d.doc_exists(doc, "age").alias("age_exists"),
        d.doc_eq(doc, "age", 26).alias("age_eq_26"),
        d.doc_ne(doc, "age", 26).alias("age_ne_26"),
        d.doc_in(doc, "age", [26, 30]).alias("age_in_26_30"),
        d.doc_nin(doc, "age", [26, 30]).alias("age_nin_26_30"),
        lte10.alias("age_lte_10"),
        d.doc_not(lte10).alias("not_age_lte_10"),
        d.doc_compare_fields(doc, "debt", ">", "balance").alias("debt_gt_balance"),
        d.doc_exists(doc, "address.zip").alias("zip_exists"),
        d.doc_or(lte10, d.doc_range(doc, "debt", gt=INDEBTED_DEBT)).alias("young_or_indebted"),
    )


def _senior(doc: Column) -> Column:
    return d.doc_range(doc, "age", gte=SENIOR_AGE)


def _minor(doc: Column) -> Column:
    return d.doc_range(doc, "age", lt=MINOR_AGE)


def _zero_balance(doc: Column) -> Column:
    return d.doc_eq(doc, "balance", 0)


def set_senior_segment(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, _senior, [ops.set_field("segment", "senior")])


def _balance_incrementable(doc: Column) -> Column:
    return ~d.exists(doc, "balance") | d.is_number(doc, "balance")


def increment_balance(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, _balance_incrementable, [ops.inc_field("balance", BALANCE_STEP)])


def rename_debt(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, lambda doc: d.exists(doc, "debt"), [ops.rename_field("debt", "liability")])


def _empty_hobbies(doc: Column) -> Column:
    items = F.try_variant_get(doc, "$.hobbies", "array<variant>")
    return d.is_array(doc, "hobbies") & (F.size(items) == 0)


def unset_empty_hobbies(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, _empty_hobbies, [ops.unset_field("hobbies")])


def push_reading(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, _minor, [ops.push_item("hobbies", "reading")])


def pull_chess(coll: DataFrame) -> DataFrame:
    return ops.update_many(coll, lambda doc: d.is_array(doc, "hobbies"), [ops.pull_item("hobbies", "chess")])


def zero_first_null_age(coll: DataFrame) -> DataFrame:
    return ops.update_one(coll, lambda doc: d.is_null_value(doc, "age"), [ops.set_field("age", 0)])


def _debt_above_balance(doc: Column) -> Column:
    both = d.is_number(doc, "debt") & d.is_number(doc, "balance")
    return both & (d.number(doc, "debt") > d.number(doc, "balance"))


def flag_over_indebted(coll: DataFrame) -> DataFrame:
    edits = [ops.set_field("flag", "review"), ops.unset_field("hobbies")]
    return ops.update_many(coll, _debt_above_balance, edits)


def replace_first_nameless(coll: DataFrame) -> DataFrame:
    return ops.replace_one(coll, lambda doc: ~d.exists(doc, "name"), {"name": "Unknown"})


def delete_first_elder(coll: DataFrame) -> DataFrame:
    return ops.delete_one(coll, lambda doc: d.doc_range(doc, "age", gt=DELETE_AGE_ABOVE))


def delete_zero_balances(coll: DataFrame) -> DataFrame:
    return ops.delete_many(coll, _zero_balance)


def update_batch(coll: DataFrame) -> DataFrame:
    """Ordered batch: pull chess, push reading for minors, tag seniors, delete zero balances.

    Each edit is its own projection over the previous one's result, so every
    condition reads the already-edited document and expressions never nest.
    """
    out = pull_chess(coll)
    out = push_reading(out)
    out = set_senior_segment(out)
    return delete_zero_balances(out)


def sort_by_age(spark: SparkSession, coll: DataFrame) -> DataFrame:
    """Every document's position by age descending (text > numbers > null/absent), ties by id."""
    doc = F.col("doc")
    rank = F.when(d.is_text(doc, "age"), F.lit(3)).when(d.is_number(doc, "age"), F.lit(2)).otherwise(F.lit(1))
    keyed = coll.select(
        "doc_id",
        rank.alias("_rank"),
        d.number(doc, "age").alias("_num"),
        d.text(doc, "age").alias("_text"),
    )
    order = [
        F.col("_rank").desc(),
        F.col("_num").desc_nulls_last(),
        F.col("_text").desc_nulls_last(),
        F.col("doc_id").asc(),
    ]
    return with_positions(spark, keyed, order).select("position", "doc_id")


def _write_snapshot(spark: SparkSession, coll: DataFrame, job: str) -> DataFrame:
    """Write the next snapshot to a new location and read it back."""
    path = run_dir(spark, job)
    to_bodies(coll).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_parse_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_users(load_collection(spark, tables_dir))


def run_user_predicate_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicate_flags(load_collection(spark, tables_dir))


def run_project_user_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    coll = load_collection(spark, tables_dir)
    return coll.select("doc_id", F.to_json(ops.project_fields("doc", include=["name", "address.zip"])).alias("body"))


def run_count_matching_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    doc = F.col("doc")
    cond = d.doc_and(d.doc_range(doc, "age", gte=COUNT_MIN_AGE), d.doc_range(doc, "balance", gt=COUNT_MIN_BALANCE))
    return load_collection(spark, tables_dir).agg(F.count_if(cond).alias("n"))


def run_find_one_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "user_docs").select("doc_id", "body")
    hit = find_one(users, _senior(d.parse_document("body")), [F.col("doc_id").asc()])
    return hit


def run_sort_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_age(spark, load_collection(spark, tables_dir))


def run_slice_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "user_docs").select("doc_id", "body")
    return slice_rows(users, 2, 5, [F.col("doc_id").asc()]).select("position", "doc_id", "body")


def run_delete_user_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "user_docs").select("doc_id", "body")
    return delete_slice(users, 2, 3, [F.col("doc_id").asc()], "doc_id")


def run_insert_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection with the new documents, written beside it; stored rows are neither touched nor copied."""
    import json

    path = run_dir(spark, "user_collection")
    new = spark.createDataFrame([(i, json.dumps(b)) for i, b in NEW_DOCUMENTS], "doc_id bigint, body string")
    new.write.parquet(path)
    return read_table(spark, tables_dir, "user_docs").select("doc_id", "body").unionByName(spark.read.parquet(path))


def run_set_user_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(set_senior_segment(load_collection(spark, tables_dir)))


def run_increment_user_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(increment_balance(load_collection(spark, tables_dir)))


def run_rename_user_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(rename_debt(load_collection(spark, tables_dir)))


def run_unset_user_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(unset_empty_hobbies(load_collection(spark, tables_dir)))


def run_push_user_hobby(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(push_reading(load_collection(spark, tables_dir)))


def run_pull_user_hobby(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(pull_chess(load_collection(spark, tables_dir)))


def run_update_first_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(zero_first_null_age(load_collection(spark, tables_dir)))


def run_update_matching_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(flag_over_indebted(load_collection(spark, tables_dir)))


def run_replace_first_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(replace_first_nameless(load_collection(spark, tables_dir)))


def run_delete_first_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(delete_first_elder(load_collection(spark, tables_dir)))


def run_delete_matching_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_bodies(delete_zero_balances(load_collection(spark, tables_dir)))


def run_document_update_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the batch in one pass and write the next snapshot to a new location."""
    return _write_snapshot(spark, update_batch(load_collection(spark, tables_dir)), "user_docs_snapshot")
