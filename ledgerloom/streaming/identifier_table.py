"""Application and loan numbers by loan, kept up to date from newly landed rows only.

Requests and their identifiers arrive as files, in any order. Each run reads the new ones
and merges them into two tables: what is known of each request, and the best identifiers of
each loan. A table is cut into ranges of keys. A run writes a new version of the ranges that
it changes and touches no others, and of each range the newest version counts. New rows
mostly concern recent loans, so a run costs about as much as its new rows. Merging takes
maxima and unions, so a batch that is repeated after a failure gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.partner_reports import IDENTIFIER_KEYS
from ledgerloom.session import cut_lineage, read_if_stored

KEYS_PER_RANGE = 1 << 22


def newest_ranges(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The current rows of a table of ranges, or those it had ``before`` a version; None if there are none yet."""
    rows = read_if_stored(spark, table)
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col("version") < before)
    # One row for each range of keys, whatever the tables hold.
    newest = rows.groupBy("key_range").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["key_range", "version"])


def merge_ranges(changed: DataFrame, table: str, version: int, key: str, merged: dict[str, Column]) -> DataFrame:
    """Merge rows into a table of ranges as a new version of these ranges; return the merged rows of the changed keys.

    ``merged`` says how the values of a key become one. ``changed`` has the columns ``key``
    and those of ``merged``, and is read several times.
    """
    spark = changed.sparkSession
    changed = changed.withColumn("key_range", F.floor(F.col(key) / KEYS_PER_RANGE))
    ranges = [row.key_range for row in changed.select("key_range").distinct().collect()]
    known = newest_ranges(spark, table, before=version)
    rows = changed if known is None else changed.unionByName(known.where(F.col("key_range").isin(ranges)).drop("version"))
    folder = f"{table}/version={version}"
    rows.groupBy("key_range", key).agg(*[how.alias(name) for name, how in merged.items()]).write.mode("overwrite").partitionBy("key_range").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).join(changed.select(key), key, "left_semi")


def refresh_identifiers(requests: DataFrame, identifiers: DataFrame, table: str, checkpoint: str) -> None:
    """Merge what has landed since the last run into the identifier table at ``table``, then stop.

    ``requests`` (id, requestable_id) and ``identifiers`` (request_id, key, value) are
    streams. A run without new files reads and writes nothing of the table. Requests whose
    ``requestable_id`` is not the plain decimal text of a number belong to no loan. Versions
    that were replaced stay in the folder.
    """
    loan, none = F.col("requestable_id").try_cast("long"), F.lit(None)
    named = requests.where(loan.cast("string") == F.col("requestable_id")).select(F.col("id").alias("request_id"), loan.alias("loan_id"), none.cast("string").alias("key"), none.cast("string").alias("value"))
    valued = identifiers.where(F.col("key").isin(*IDENTIFIER_KEYS) & (F.col("value") != "")).select("request_id", none.cast("long").alias("loan_id"), "key", "value")

    def merge(batch: DataFrame, number: int) -> None:
        new = batch.where("request_id is not null").groupBy("request_id").agg(
            F.collect_set("loan_id").alias("loans"), *[F.max(F.when(F.col("key") == key, F.col("value"))).alias(key) for key in IDENTIFIER_KEYS])
        by_request = merge_ranges(cut_lineage(new, batch.sparkSession, "new-identifiers"), f"{table}/requests", number, "request_id",
                                  {"loans": F.array_distinct(F.flatten(F.collect_list("loans"))), **{key: F.max(key) for key in IDENTIFIER_KEYS}})
        # The highest request that has a key wins, then the greatest value.
        best = by_request.select(F.explode("loans").alias("loan_id"), *[F.when(F.col(key).isNotNull(), F.struct("request_id", F.col(key).alias("value"))).alias(key) for key in IDENTIFIER_KEYS])
        best = best.groupBy("loan_id").agg(*[F.max(key).alias(key) for key in IDENTIFIER_KEYS])
        merge_ranges(cut_lineage(best, batch.sparkSession, "new-identifiers"), f"{table}/loans", number, "loan_id", {key: F.max(key) for key in IDENTIFIER_KEYS})

    query = named.union(valued).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_identifiers(spark: SparkSession, table: str) -> DataFrame:
    """(requestable_id, application_number, loan_number) of every loan in the identifier table."""
    rows = newest_ranges(spark, f"{table}/loans")
    if rows is None:
        return spark.createDataFrame([], f"requestable_id string, {', '.join(f'{key} string' for key in IDENTIFIER_KEYS)}")
    return rows.select(F.col("loan_id").cast("string").alias("requestable_id"), *[F.col(f"{key}.value").alias(key) for key in IDENTIFIER_KEYS])
