"""Groups of near-copies by MinHash with tensored banding, confirmed on full shingle sets.

A table key of eight minhashes is a pair of two half-keys. With ten half-keys in each of
two collections there are a hundred tables, but only eighty hash functions to evaluate
instead of eight hundred. Documents that share a key in any table, also through others,
form a candidate group. Inside a group every pair is compared on the full sets, so a link
that the tables missed is still found there.

Equal sets are one member of a group, whatever number of documents has them. A group
larger than one task should hold is cut into blocks, and each pair of blocks meets in a
task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import connected_components, mix, per_row, shingle_hashes, text_or_empty
from ledgerloom.session import cut_lineage, read_table, ship_package

SHINGLE_WORDS = 5
HALF_KEYS = 10
HALF_KEY_HASHES = 4
# Shingles that one task holds of a group, about.
BLOCK_SHINGLES = 600_000

_RANDOM = np.random.default_rng(99)
_SALTS = _RANDOM.integers(1, 2**63, 2 * HALF_KEYS * HALF_KEY_HASHES, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, len(_SALTS), dtype=np.uint64) | np.uint64(1)


def describe(text: str) -> tuple:
    """(set size, two sums that identify the set, half-keys) of one text."""
    shingles = shingle_hashes(text, SHINGLE_WORDS)
    if not len(shingles):
        return 0, 0, 0, []
    lowest = np.empty(len(_SALTS), dtype=np.uint64)
    for k in range(0, len(_SALTS), 8):  # the high bits of a product order the shingles at random
        lowest[k:k + 8] = ((shingles[None, :] ^ _SALTS[k:k + 8, None]) * _FACTORS[k:k + 8, None]).min(1)
    halves = np.zeros(2 * HALF_KEYS, dtype=np.uint64)
    for column in lowest.reshape(2 * HALF_KEYS, HALF_KEY_HASHES).T:
        halves = mix(halves * np.uint64(31) + column)
    first, second = int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles).sum(dtype=np.uint64).view(np.int64))
    return len(shingles), first, second, halves.view(np.int64).tolist()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    values = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    number = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
    common = np.bincount(number)[number] > 1
    number, owner = np.unique(number[common], return_inverse=True)[1], owner[common]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    columns = int(number[-1]) + 1 if len(number) else 0
    width = max(256, 20_000_000 // (len(left) + len(right)))
    for low in range(0, columns, width):
        a, b = np.searchsorted(number, (low, low + width))
        has = np.zeros((len(left) + len(right), min(width, columns - low)), dtype=np.float32)
        has[owner[a:b], number[a:b] - low] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def links_between(ids: np.ndarray, sets: list[np.ndarray], other_ids: np.ndarray, others: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same members as all pairs of similar sets do, without repeating a joined pair."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found, sizes = [], np.array([len(x) for x in others])
    for low in range(0, len(sets), 500):
        part = sets[low:low + 500]
        shared = shared_counts(part, others).astype(np.int64)
        union = np.array([len(x) for x in part])[:, None] + sizes[None, :] - shared
        for i, j in zip(*np.nonzero(100 * shared >= percent * union)):
            a, b = int(ids[low + i]), int(other_ids[j])
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                found.append((a, b))
    return found


def near_copy_groups(df: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents whose word shingles agree.

    Two documents are linked when the sets of their five-word shingles share at least
    ``percent`` of their union. A text with fewer words is one shingle; an empty or NULL
    text has none and is linked with nothing. ``component_id`` is the smallest id reachable
    over links, ``kept`` marks that document. Ids must be distinct integers.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = df.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    fields = [("n", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("halves", pa.list_(pa.int64()))]
    described = cut_lineage(source.mapInArrow(per_row(describe, fields), "doc_id long, n long, s1 long, s2 long, halves array<long>"), spark, "minhashes")

    # One member stands for all documents with the same set.
    members = cut_lineage(
        described.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("member"), F.min_by("halves", "doc_id").alias("halves")), spark, "minhash-members")
    sides = [F.transform(F.slice("halves", 1 + side * HALF_KEYS, HALF_KEYS), lambda x, i: F.struct(i.alias("i"), x.alias("x"))) for side in (0, 1)]
    keys = members.select("member", F.explode(sides[0]).alias("a"), sides[1].alias("bs"))
    keys = keys.select("member", F.explode(F.transform("bs", lambda b: F.xxhash64(F.col("a.i"), F.col("a.x"), b.i, b.x))).alias("key"))
    buckets = keys.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low <> high").select("key", "low")
    near = keys.join(buckets, "key").where("member <> low").select(F.col("member").alias("a"), F.col("low").alias("b")).distinct()
    candidates = connected_components(near, spark, "minhash-candidates").select(F.col("node").alias("member"), F.col("component").alias("group"))

    sized = candidates.join(members.select("member", "n"), "member")
    totals = sized.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = sized.join(totals, "group").withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    texts = cut_lineage(placed.join(source.withColumnRenamed("doc_id", "member"), "member").select("member", "group", "blocks", "block", "text"), spark, "minhash-texts")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sets = rows["member"].to_numpy(), [shingle_hashes(x, SHINGLE_WORDS) for x in rows["text"]]
        own = (rows["block"] == rows["one"]).to_numpy()
        left = [k for k in range(len(ids)) if own[k]]
        right = left if rows["one"].iloc[0] == rows["two"].iloc[0] else [k for k in range(len(ids)) if not own[k]]
        found = links_between(ids[left], [sets[k] for k in left], ids[right], [sets[k] for k in right], percent) if left and right else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Each pair of blocks of a group meets in one task; most groups are a single block.
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("member", "group", "block", "text", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    confirmed = pairs.groupBy("group", "one", "two").applyInPandas(compare, "a long, b long")
    linked = connected_components(confirmed, spark, "near-copies").select(F.col("node").alias("member"), "component")

    named = members.select("n", "s1", "s2", "member").join(linked, "member", "left")
    joined = described.select("doc_id", "n", "s1", "s2").join(
        named.select("n", "s1", "s2", F.coalesce("component", "member").alias("component")), ["n", "s1", "s2"], "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share at least 85 percent of their word shingles."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), percent=85)
