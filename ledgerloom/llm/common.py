"""Shared pieces: texts as bytes for Arrow, hashing of word sequences, grouping by links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

# Labels may be learned only from rows outside the held-out fifth.
HELD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id"):
    """Whether a row belongs to the fifth that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def per_row(func: Callable[[str], tuple], fields: list[tuple[str, pa.DataType]], text: str = "text"):
    """For ``mapInArrow``: replace the text column by what ``func`` makes of each text.

    The other columns pass through unchanged; a NULL text counts as empty.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            names = batch.schema.names
            at = names.index(text)
            made = [func(value.as_py() or "") for value in batch.column(at)]
            kept = [i for i in range(len(names)) if i != at]
            arrays = [batch.column(i) for i in kept]
            arrays += [pa.array([row[k] for row in made], kind) for k, (_, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=[names[i] for i in kept] + [n for n, _ in fields])

    return batches


# Bits of the set that rows_among() sends to all tasks: 512 KB, whatever the tables hold.
AMONG_BITS = 1 << 22


def _bit_sets(keys: DataFrame, key: str, bits: int) -> DataFrame:
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    return keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_among_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_among_bits"))


def _bit_is_set(place: Column) -> Column:
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_among_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1


def rows_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is probably among those of ``keys``, without moving any row.

    Every key has a bit in a set of fixed size, so all rows with such a key are kept, and a
    few others. Use it before a join that only few rows survive; the join still decides.
    """
    place = F.pmod(F.xxhash64(key), F.lit(AMONG_BITS))
    there = df.join(F.broadcast(_bit_sets(keys, key, AMONG_BITS)), F.bitmap_bucket_number(place) == F.col("_among_bucket"))
    return there.where(_bit_is_set(place)).drop("_among_bucket", "_among_bits")


def split_by_keys(df: DataFrame, own_key: Column, keys: DataFrame, key: str, bits: int) -> tuple[DataFrame, DataFrame]:
    """``df`` in two: rows whose ``own_key`` is probably among ``keys``, and rows whose key surely isn't.

    No row moves. ``bits / 8`` bytes at most go to each task; with more keys than bits,
    nearly all rows land in the first part, which the join that follows sorts out.
    """
    place = F.pmod(F.xxhash64(own_key), F.lit(bits))
    there = df.join(F.broadcast(_bit_sets(keys, key, bits)), F.bitmap_bucket_number(place) == F.col("_among_bucket"), "left")
    among = F.coalesce(_bit_is_set(place), F.lit(False))
    return tuple(there.where(part).drop("_among_bucket", "_among_bits") for part in (among, ~among))


def connected_components(links: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b).

    Every round gives each node the smallest label among its neighbours and
    itself, then jumps to that label's own label, so that long chains halve.
    Rounds are written to the shared folder; the loop ends when no label changed.
    Nodes without a link to another node do not appear.
    """
    proper = links.where("a <> b")
    both = cut_lineage(proper.select("a", "b").union(proper.select("b", "a")).distinct(), spark, job)
    labels = cut_lineage(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component")), spark, job)
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b")
        low = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("low"))
        stepped = labels.join(low, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("hop"))
        own = labels.select(F.col("node").alias("hop"), F.col("component").alias("beyond"))
        after = cut_lineage(
            stepped.join(own, "hop").select("node", "before", F.least("hop", "beyond").alias("component")), spark, job)
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


# --- word sequences as 64-bit hashes -------------------------------------------------

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_AS_LOWER = _BYTE[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    known = _powers.get(str(base))
    if known is None or len(known) <= n:
        grown = np.full(max(1 << 16, 2 * n + 2), base, dtype=np.uint64)
        grown[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(grown)
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text's bytes start and end; ASCII white space separates."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    return edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order; A-Z count as a-z, ASCII white space separates."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    starts, ends = word_bounds(raw)
    rolled = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_AS_LOWER[raw] * _power(_BASE, len(raw))[:len(raw)], dtype=np.uint64)))
    return mix((rolled[ends] - rolled[starts]) * _power(_INVERSE, len(raw))[starts])


def running_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums over word hashes, from which ``run_hashes`` takes the hash of any run of words."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _power(_BASE, len(hashes))[:len(hashes)], dtype=np.uint64)))


def run_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """One hash for each run of words from a start to its end; equal runs have equal hashes wherever they are."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def shingle_hashes(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mix(total))
