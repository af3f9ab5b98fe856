"""Removal of passages that an earlier document already has, found by anchors and confirmed on whole runs of words.

Every run of ``ANCHOR_WORDS`` words has a hash; a text's anchors are the runs with the
smallest hash among their neighbours. The choice depends on the words alone, so two texts
that share a block of enough words share an anchor in it, wherever their lines end. Words
are deleted from a document if they lie in a block that a document with a smaller id has
in a row, in whatever order and however often the blocks come.

An anchor is looked up with its surroundings, the words that a block around it can reach.
Where an earlier document has the same surroundings, all of them go. What is left are the
first holders of their surroundings; there each block around the anchor is looked up by
itself, so an anchor's other holders count as well as its first one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import mix, per_row, run_hashes, running_sums, split_by_keys, text_or_empty, word_bounds, word_hashes
from ledgerloom.session import cut_lineage, read_table, ship_package

# Shorter common blocks stay: set phrases are no copies.
BLOCK_WORDS = 30
# So many words in a row are rare enough to tell documents apart.
ANCHOR_WORDS = 10
# Size of the sets that tell which texts have to move: 4 MB for each task.
MOVED_BITS = 1 << 25

# Low bits that hold a place: enough for the longest text that a row can hold.
_PLACE = np.uint64((1 << 30) - 1)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_places(sums: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``ANCHOR_WORDS`` words in a row, and for each ``block_words`` in a row the place of their anchor."""
    near = run_hashes(sums, slice(0, len(sums) - ANCHOR_WORDS), slice(ANCHOR_WORDS, None))
    # The smallest hash of each stretch of neighbours, with its place in the low bits: ties go to the first.
    low = (near & ~_PLACE) | np.arange(len(near), dtype=np.uint64)
    return near, (window_minima(low, block_words - ANCHOR_WORDS + 1) & _PLACE).astype(np.int64)


def anchors(text: str, block_words: int = BLOCK_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's anchors, the numbers of their first words, and hashes of them with their surroundings.

    Each ``block_words`` words hold an anchor. The surroundings are all words of the blocks around it.
    """
    words = word_hashes(text.lower())
    if len(words) < block_words:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)
    sums = running_sums(words)
    near, places = anchor_places(sums, block_words)
    places = places[np.concatenate(([True], places[1:] != places[:-1]))]
    starts, ends = np.maximum(places - (block_words - ANCHOR_WORDS), 0), np.minimum(places + block_words, len(words))
    # Where a text begins or ends near an anchor, the surroundings are shorter, and tell it apart.
    shape = ((places - starts) * 2 * block_words + ends - places).astype(np.uint64)
    around = mix(run_hashes(sums, starts, ends) + shape)
    return near[places].view(np.int64), places.astype(np.int32), around.view(np.int64)


def blocks_around(text: str, places: np.ndarray, block_words: int = BLOCK_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all blocks whose anchor is at one of ``places``, and the numbers of their first words."""
    sums = running_sums(word_hashes(text.lower()))
    near, chosen = anchor_places(sums, block_words)
    wanted = np.zeros(len(near), dtype=bool)
    wanted[places] = True
    starts = np.flatnonzero(wanted[chosen])
    return run_hashes(sums, starts, starts + block_words).view(np.int64), starts.astype(np.int32)


def cut_blocks(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """The text without the words from each start to its end, and how many went; ends may lie beyond the text."""
    if not len(starts):
        return text, 0
    raw = text.encode()
    begins = np.append(word_bounds(np.frombuffer(raw, dtype=np.uint8))[0], len(raw))
    begins[0] = 0
    order = np.argsort(starts, kind="stable")
    starts, ends = np.maximum(starts[order], 0), np.maximum.accumulate(np.minimum(ends[order], len(begins) - 1))
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]
    kept, at = [], 0
    for start, end in zip(begins[starts].tolist(), begins[ends].tolist()):
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode(), int((ends - starts).sum())


def remove_repeated_blocks(df: DataFrame, block_words: int = BLOCK_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from ``text``, plus ``deleted_words`` and ``repeats`` (ids of earlier documents).

    Every row stays, also if nothing is left of its text. NULL texts become empty. Ids
    are distinct integers; rows without one pass through uncut. Input columns with the
    names of the two new ones are replaced; names that start with ``_repeat_`` or ``_among_`` are taken. ``block_words`` is larger than ``ANCHOR_WORDS``.
    """
    if block_words <= ANCHOR_WORDS:
        raise ValueError(f"block_words must be larger than {ANCHOR_WORDS}")
    spark = df.sparkSession
    ship_package(spark)
    kept = df.drop("deleted_words", "repeats").withColumn(text, text_or_empty(text))
    narrow = kept.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    reach = block_words - ANCHOR_WORDS
    fields = [("hash", pa.list_(pa.int64())), ("place", pa.list_(pa.int32())), ("around", pa.list_(pa.int64()))]
    hashed = cut_lineage(narrow.mapInArrow(per_row(lambda value: anchors(value, block_words), fields), "id long, hash array<long>, place array<int>, around array<long>"), spark, "anchors")
    places = hashed.select("id", F.inline(F.arrays_zip("hash", "place", "around")))
    # First holders are written before each join, so that Spark can split the places of a very common anchor among tasks.
    shared = places.groupBy("hash").agg(F.min("id").alias("partner"), F.max("id").alias("last"), (F.min("around") == F.max("around")).alias("alike"))
    firsts = cut_lineage(shared.where("last > partner").drop("last"), spark, "shared-anchors")
    around = F.when(~F.col("alike"), F.col("around")).alias("around")
    hits = cut_lineage(places.join(firsts.hint("shuffle_hash"), "hash").where("not alike or id > partner").select("hash", "id", "place", around, "partner", "alike"), spark, "anchor-hits")
    varied = hits.where("not alike").drop("partner", "alike")
    holders = cut_lineage(varied.groupBy("hash", "around").agg(F.min("id").alias("partner")), spark, "surroundings")
    placed = cut_lineage(varied.join(holders.hint("shuffle_hash"), ["hash", "around"]).select("id", "place", "partner"), spark, "placed-anchors")
    asked = placed.where("id = partner").groupBy(F.col("id").alias("_repeat_id")).agg(F.collect_list("place").alias("_repeat_asked"))

    def look_around(batches):
        for batch in batches:
            made = [blocks_around(value.as_py(), wanted.values.to_numpy(), block_words) for value, wanted in zip(batch["_repeat_text"], batch["_repeat_asked"])]
            if made:
                hashes, starts = (np.concatenate(part) for part in zip(*made))
                own = np.repeat(batch["_repeat_id"].to_numpy(), [len(part) for part, _ in made])
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(own), pa.array(starts)], names=["block", "id", "start"])

    def cut(batches):
        for batch in batches:
            names = batch.schema.names
            found = batch["_repeat_matches"]
            flat, sizes = found.flatten(), found.value_lengths().fill_null(0).to_numpy()
            partner, start, end = (flat.field(k).to_numpy() for k in range(3))
            ends = np.cumsum(sizes)
            made = [(*cut_blocks(value.as_py(), start[low:high], end[low:high]), np.unique(partner[low:high]))
                    for value, low, high in zip(batch["_repeat_text"], ends - sizes, ends)]
            columns = [batch.column(k) for k, name in enumerate(names) if name not in ("_repeat_text", "_repeat_matches")]
            columns += [pa.array([m[k] for m in made], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=[n for n in names if n not in ("_repeat_text", "_repeat_matches")] + ["_repeat_text", "_repeat_deleted", "_repeat_repeats"])

    # Only the texts that are asked for or cut move.
    others = [name for name in kept.columns if name != text]
    texts = kept.select(*[F.col(f"`{name}`") for name in others], F.col(text).alias("_repeat_text"))
    own_id = F.col(doc_id).cast("long")
    partners, _ = split_by_keys(narrow.select(F.col("id").alias("_repeat_own"), F.col("text").alias("_repeat_text")), F.col("_repeat_own"), asked, "_repeat_id", MOVED_BITS)
    wanted = partners.join(asked, F.col("_repeat_own") == F.col("_repeat_id")).select("_repeat_id", "_repeat_text", "_repeat_asked")
    blocks = cut_lineage(wanted.mapInArrow(look_around, "block long, id long, start int"), spark, "blocks")
    owners = blocks.groupBy("block").agg(F.min("id").alias("partner"), F.max("id").alias("last")).where("last > partner").drop("last")
    repeated = blocks.join(cut_lineage(owners, spark, "shared-blocks").hint("shuffle_hash"), "block")
    surrounded = hits.where("alike").select("id", "place", "partner").union(placed).select("id", "partner", (F.col("place") - reach).alias("start"), (F.col("place") + block_words).alias("end"))
    runs = surrounded.union(repeated.select("id", "partner", "start", F.col("start") + block_words)).where("id > partner")
    runs = cut_lineage(runs, spark, "repeated-runs")
    matches = runs.groupBy(F.col("id").alias("_repeat_id")).agg(F.collect_list(F.struct("partner", "start", "end")).alias("_repeat_matches"))
    matched, untouched = split_by_keys(texts, own_id, runs, "id", MOVED_BITS)
    joined = matched.join(matches, own_id == F.col("_repeat_id"), "left").drop("_repeat_id")
    schema = ", ".join([f"`{name}` {kind}" for name, kind in kept.dtypes if name != text] + ["_repeat_text string, _repeat_deleted long, _repeat_repeats array<long>"])
    whole = untouched.withColumn("_repeat_deleted", F.lit(0).cast("long")).withColumn("_repeat_repeats", F.array().cast("array<long>"))
    done = joined.mapInArrow(cut, schema).union(whole)
    return done.select(*[F.col("_repeat_text").alias(text) if name == text else F.col(f"`{name}`") for name in kept.columns],
                       F.col("_repeat_deleted").alias("deleted_words"), F.col("_repeat_repeats").alias("repeats"))


def run_repeated_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have, and where those were found."""
    cleaned = remove_repeated_blocks(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "deleted_words", "repeats", "text")
