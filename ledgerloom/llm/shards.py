"""Uniform shuffle into shards of exact sizes by a hypergeometric communication matrix.

How many rows each input partition sends to each part of the result is drawn first, from
the distribution that a uniform permutation of all rows would give. Each partition
permutes its own rows and deals them out by its row of that matrix; the rows are
exchanged; each receiving block permutes what it got. Together this is a uniform
permutation, and no shard depends on the luck of a hash for its size.

Nobody holds the matrix. Each partition draws its own row by halving the set of
partitions down to itself, with random numbers seeded by the halves, so that all
partitions agree on the column sums. The driver sees one row count per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage, read_table, ship_package

SHARDS = 24
# Rows that one block permutes at a time; a shard has as many blocks as it needs.
BLOCK_ROWS = 1 << 17
_LARGEST_DRAW = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are good; exact at any size.

    Beyond the library's range, rows are first drawn independently; the few too many or
    too few are then put right by a much smaller draw of the same kind.
    """
    if good + bad < _LARGEST_DRAW:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    if drawn <= 16:
        hits = 0
        for k in range(drawn):
            hits += int(rng.integers(good + bad - k)) < good - hits
        return hits
    share = drawn / (good + bad)
    some, others = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
    extra = some + others - drawn
    if extra >= 0:
        return some - hypergeometric(rng, some, others, extra)
    return some + hypergeometric(rng, good - some, bad - others, -extra)


def matrix_row(counts: np.ndarray, columns: np.ndarray, row: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that partition ``row`` sends to each column, and how many rows earlier partitions send there."""
    total = np.concatenate(([0], np.cumsum(counts)))
    low, high = 0, len(counts)
    here, earlier = columns.astype(np.int64), np.zeros(len(columns), dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        wanted, rest = int(total[middle] - total[low]), int(total[high] - total[low])
        left = np.zeros(len(here), dtype=np.int64)
        for k, size in enumerate(here.tolist()):
            if wanted == 0:
                break
            left[k] = hypergeometric(rng, size, rest - size, wanted)
            wanted -= int(left[k])
            rest -= size
        if row < middle:
            here, high = left, middle
        else:
            here, earlier, low = here - left, earlier + left, middle
    return here, earlier


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Rows of each shard: as equal as possible, larger ones first."""
    return rows // shards + (np.arange(shards) < rows % shards)


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 11, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long): a uniform permutation in shards at most one row apart.

    Slots run from 0 without gaps in each shard. Input columns of these names, or
    starting with ``_sent_``, are replaced. The rows are first written to the shared
    folder, so that a lost executor never changes which partition holds which row.
    """
    spark = df.sparkSession
    ship_package(spark)
    kept = df.drop("shard", "slot", *[name for name in df.columns if name.startswith("_sent_")])
    # The high bits of this id are the partition, the low 33 bits the place in it.
    staged = cut_lineage(kept.withColumn("_sent_id", F.monotonically_increasing_id()), spark, "shuffle-rows")
    source = F.shiftright("_sent_id", 33)
    found = staged.groupBy(source.alias("part")).count().orderBy("part").collect()  # one number per partition
    parts, counts = np.array([r["part"] for r in found], dtype=np.int64), np.array([r["count"] for r in found], dtype=np.int64)
    sizes = shard_sizes(int(counts.sum()), shards)
    blocks = [(shard, start, min(block_rows, int(size) - start)) for shard, size in enumerate(sizes) for start in range(0, int(size), block_rows)]
    columns = np.array([rows for _, _, rows in blocks], dtype=np.int64)
    plan = spark.sparkContext.broadcast((parts, counts, columns, np.array([b[:2] for b in blocks], dtype=np.int64).reshape(-1, 2)))

    @F.pandas_udf("struct<block: bigint, place: bigint>")
    def send(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts, counts, columns, _ = plan.value

        @lru_cache(maxsize=2)
        def row(k: int) -> tuple:
            mine, earlier = matrix_row(counts, columns, k, seed)
            return np.random.default_rng((seed, 1, k)).permutation(int(counts[k])), np.cumsum(mine), earlier - np.cumsum(mine) + mine

        for ids in batches:
            ids = ids.to_numpy()
            at = np.searchsorted(parts, ids >> 33)
            block, place = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
            for k in np.unique(at).tolist():
                order, ends, shift = row(k)
                own = np.flatnonzero(at == k)
                dealt = order[ids[own] & (1 << 33) - 1]
                block[own] = np.searchsorted(ends, dealt, side="right")
                place[own] = dealt + shift[block[own]]
            yield pd.DataFrame({"block": block, "place": place})

    @F.pandas_udf("struct<shard: int, slot: bigint>")
    def settle(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        _, _, columns, starts = plan.value
        order = lru_cache(maxsize=2)(lambda k: np.random.default_rng((seed, 2, k)).permutation(int(columns[k])))
        for blocks, places in batches:
            blocks, places = blocks.to_numpy(), places.to_numpy()
            slot = np.zeros(len(blocks), dtype=np.int64)
            for k in np.unique(blocks).tolist():
                own = np.flatnonzero(blocks == k)
                slot[own] = order(k)[places[own]] + starts[k, 1]
            yield pd.DataFrame({"shard": starts[blocks, 0].astype(np.int32), "slot": slot})

    sent = staged.withColumn("_sent_to", send("_sent_id")).repartition("_sent_to.block")
    done = sent.withColumn("_sent_to", settle("_sent_to.block", "_sent_to.place"))
    return done.select(*kept.columns, "_sent_to.shard", "_sent_to.slot")


def run_uniform_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards whose counts differ by one at most, and describe each row."""
    dealt = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return dealt.select(
        "doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
