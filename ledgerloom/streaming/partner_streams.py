"""Restartable Structured Streaming versions of the partner jobs.

The feeds land as Parquet files in a folder; each stream reads new files
only, keeps its progress in a checkpoint folder and appends each micro-batch
to its sink, so a restart neither loses nor repeats a row and a run with no
new files adds nothing. Unlike the bookmarked batch runs, which select by
business time and so miss rows that arrive after their window closed, the
streams select by arrival: a late row is reported by the batch that sees it.

Runs use ``trigger(availableNow=True)``: process everything that has landed,
then stop, which suits a scheduled job and keeps the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import utc_day
from ledgerloom.plans.partner_reports import (
    DEFAULT_PARTNER,
    REPORTED_STATUSES,
    SAMPLE_KEY_HEX,
    Partner,
    disbursement_rows,
    partner_filter,
    repayment_rows,
)
from ledgerloom.session import read_if_stored, run_dir


def read_feed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of a landing folder as a stream (explicit schema)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run_available(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", fmt: str = "parquet") -> None:
    query = (
        df.writeStream.format(fmt)
        .outputMode(mode)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def disbursement_stream(spark: SparkSession, landing: str, schema: StructType, identifiers: DataFrame,
                        sink: str, checkpoint: str, partner: Partner = DEFAULT_PARTNER,
                        key_hex: str = SAMPLE_KEY_HEX, files_per_batch: int | None = None) -> None:
    """Append decrypted, enriched disbursements of one partner as they land.

    ``identifiers`` has the numbers of each loan, as ``read_identifiers`` gives them; a row
    gets those known when it lands.
    """
    feed = read_feed_stream(spark, landing, schema, files_per_batch)
    picked = feed.where(partner_filter(partner) & F.col("status").isin(*REPORTED_STATUSES))
    _run_available(disbursement_rows(picked, None, None, key_hex, identifiers), sink, checkpoint)


def repayment_stream(spark: SparkSession, landing: str, schema: StructType, identifiers: DataFrame,
                     sink: str, checkpoint: str, partner: Partner = DEFAULT_PARTNER,
                     key_hex: str = SAMPLE_KEY_HEX, files_per_batch: int | None = None) -> None:
    """Append decrypted, enriched repayments of one partner as they land, in the same way; duplicates are kept."""
    feed = read_feed_stream(spark, landing, schema, files_per_batch)
    picked = feed.where(partner_filter(partner))
    _run_available(repayment_rows(picked, None, None, key_hex, identifiers), sink, checkpoint)


def daily_totals_stream(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Loans and amount per investor and UTC day of disbursement, late rows included.

    No watermark is set, so no row is ever dropped as late; the state holds one
    row per investor and day. Each micro-batch emits only the groups it changed
    (update mode) with their running totals, and those are merged into the
    day-partitioned sink: the touched days are rewritten with dynamic partition
    overwrite, other days are not read or written. Replaying a micro-batch after
    a failure rewrites the same days with the same rows, so restarts give the
    same totals.
    """
    feed = read_feed_stream(spark, landing, schema, files_per_batch)
    totals = feed.groupBy("investor_id", utc_day("disbursed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("total_amount")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_day_totals(batch.sparkSession, batch, sink)

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_day_totals(spark: SparkSession, changed: DataFrame, sink: str) -> None:
    """Merge changed (investor, day) totals into a sink partitioned by day."""
    changed = _stage(spark, changed)  # what streams hand over is worked out anew at each use
    days = [r["day"] for r in changed.select("day").distinct().collect()]
    if not days:
        return
    columns = ["investor_id", "day", "loans", "total_amount"]
    existing = read_if_stored(spark, sink)
    if existing is None:
        merged = changed.select(*columns)
    else:
        kept = existing.where(F.col("day").isin(*days)).select(*columns).join(changed.select("investor_id", "day"), ["investor_id", "day"], "left_anti")
        merged = kept.unionByName(changed.select(*columns))
    # The kept rows are read from the partitions about to be replaced: stage them first.
    staged = _stage(spark, merged)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(sink)


def _stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = run_dir(spark, "day_totals_stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_day_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The merged daily totals with their columns in order."""
    return spark.read.parquet(sink).select("investor_id", "day", "loans", "total_amount")
