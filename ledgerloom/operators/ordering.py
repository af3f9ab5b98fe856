"""Sorting, limits, positional slices and positions over a whole table.

"First" has no meaning without an order, so every operator here takes one
that the caller guarantees is unique (a key as the last tie-breaker).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import run_dir


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned, so it scales with the data)."""
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in ``order``, planned as a top-k (no full sort)."""
    return df.orderBy(*order).limit(n)


def find_one(df: DataFrame, cond: Column, order: Sequence[Column]) -> DataFrame:
    return df.where(F.coalesce(cond, F.lit(False))).orderBy(*order).limit(1)


def slice_rows(df: DataFrame, start: int, stop: int, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Rows ``start`` (0-based, included) to ``stop`` (excluded) in ``order``, with 1-based positions.

    Only the first ``stop`` rows are kept (a top-k); the window that numbers
    them runs over at most ``stop`` rows.
    """
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    head = df.orderBy(*order).limit(stop)
    numbered = head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(position_col) > start)


def delete_slice(df: DataFrame, start: int, n: int, order: Sequence[Column], key: str) -> DataFrame:
    """Drop ``n`` rows starting at 0-based position ``start`` in ``order``."""
    doomed = slice_rows(df.select(key, *[c for c in df.columns if c != key]), start, start + n, order).select(key)
    return df.join(F.broadcast(doomed), key, "left_anti")


def with_positions(
    spark: SparkSession, df: DataFrame, order: Sequence[Column], position_col: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add the dense 1-based position of every row in a global order, without one-task windows.

    Rows are range-partitioned and sorted within partitions; each row gets a
    partition id and an index within its partition. The sorted rows are
    written once to the shared folder (so both passes see the same layout),
    per-partition counts give each partition's offset (a table of one row per
    partition), and the position is offset + index.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    path = run_dir(spark, "positions")
    tagged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    joined = stored.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    position = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return joined.withColumn(position_col, position).drop("_pid", "_mid", "_offset", "_first")


def union_branches(*dfs: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Union by name; columns missing from a branch are filled from ``defaults`` or NULL."""
    cols: list[str] = []
    for df in dfs:
        for c in df.columns:
            if c not in cols:
                cols.append(c)
    padded = []
    for df in dfs:
        missing = {c: F.lit((defaults or {}).get(c)) for c in cols if c not in df.columns}
        padded.append(df.withColumns(missing).select(*cols) if missing else df.select(*cols))
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows whose columns may differ; missing columns become NULL."""
    return df.unionByName(rows, allowMissingColumns=True)
