"""Spelling variants: words one inserted, deleted or replaced letter apart, grouped under the commonest form.

A bit-sliced index holds, for each position and letter, a bitset over words: which of them
have that letter there. A query word runs through its letters once and keeps two sets,
each a few machine words wide: the indexed words that agree so far without an error, and
those that agree with one, whose positions are shifted by one after an insertion or
deletion. One ``and`` or ``or`` decides 64 words at a time.

Two words one edit apart share their first or their last letters, half of the shorter
word. Spark deals words out by these two parts, so each pair meets in one place and is
counted once; parts that very many words share are split into a grid of cells of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage, ship_package

# Shorter words have too many neighbours that are other words; words seen once are no evidence.
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form must be so many times as frequent as its variant.
TIMES_AS_FREQUENT = 10
LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "".join(map(chr, range(65, 91)))
# Letters in the words of one cell; words that are indexed together; bitset words a step of queries handles.
CELL_LETTERS = 1 << 19
INDEXED_WORDS = 4096
_STEP = 1 << 15


def word_counts(df: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of letters in all texts, A-Z in lower case, with their number of occurrences.

    Rows with a NULL or empty text count for nothing; repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"([{LETTERS}]{{{least_letters},}})"), F.lit(1))
    counted = df.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # lower() also changes accented capitals, which count as letters of their own.
    lowered = F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", _UPPER, _UPPER.lower())).otherwise(F.lower("word"))
    return counted.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bitsets over words of ``length`` or one more letters: which of them have a letter at a position."""

    def __init__(self, words: np.ndarray, length: int):
        codes = words.astype(f"<U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
        self.length, self.letters = length, np.unique(codes)
        self.slices = -(-len(words) // 64)
        wide = np.zeros((len(self.letters) + 1, 64 * self.slices), dtype=bool)
        # Position 0 stands before the first letter, the last one after the longest word; both match nothing.
        self.bits = np.zeros((length + 3, len(self.letters) + 1, self.slices), dtype=np.uint64)
        for place in range(length + 1):
            wide[:] = False
            wide[np.searchsorted(self.letters, codes[:, place]), np.arange(len(words))] = True
            self.bits[place + 1] = np.packbits(wide, axis=1, bitorder="little").view(np.uint64)
        ends = np.zeros((2, 64 * self.slices), dtype=bool)
        ends[(codes[:, length] != 0).astype(int), np.arange(len(words))] = True
        self.shorter, self.longer = np.packbits(ends, axis=1, bitorder="little").view(np.uint64)

    def near(self, queries: np.ndarray, prefix: int, by_prefix: bool) -> np.ndarray:
        """For each query, all of the same length, a bitset of the words one edit away.

        Only those that share the first ``prefix`` letters with it count, or only the
        others. Of two words of ``length + 1`` letters, none is near here.
        """
        size = max(len(word) for word in queries.tolist())
        codes = queries.astype(f"<U{size}").view(np.uint32).reshape(len(queries), size)
        rows = np.searchsorted(self.letters, codes)
        rows[rows == len(self.letters)] = 0
        rows = np.where(self.letters[rows] == codes, rows, len(self.letters))  # the last row is a letter that no word has
        replaced = np.zeros((len(queries), self.slices), dtype=np.uint64)
        exact, moved, shared = ~replaced, replaced.copy(), ~replaced
        for k in range(size):
            letter = rows[:, k]
            here = self.bits[k + 1][letter]
            if size == self.length:  # the other word may have one letter more
                replaced = (replaced & here) | (exact & ~here)
                moved = (moved | exact) & self.bits[k + 2][letter]
            else:  # or one less
                moved = (moved & self.bits[k][letter]) | exact
            exact &= here
            if k + 1 == prefix:
                shared = exact.copy()
        found = (replaced & self.shorter) | ((moved | exact) & self.longer) if size == self.length else moved & self.shorter
        return found & (shared if by_prefix else ~shared)


def near_words(words: np.ndarray, counts: np.ndarray, indexed: np.ndarray, asked: np.ndarray, length: int, by_prefix: bool) -> tuple[np.ndarray, ...]:
    """(places, near, best) of the ``asked`` words that have near words among the ``indexed`` ones.

    ``near`` counts them; ``best`` is the place of the most frequent, the first in
    code-point order of several. Words have ``length`` or one more letters; the two flags
    say what each is there for.
    """
    order = np.flatnonzero(indexed)
    order = order[np.argsort(words[order], kind="stable")]
    order = order[np.argsort(-counts[order], kind="stable")]  # so the first bit of a set is its best word
    index, lengths = PositionIndex(words[order], length), np.char.str_len(words)
    places, near, best = [], [], []
    for size in (length, length + 1):
        own = np.flatnonzero(asked & (lengths == size))
        step = max(1, _STEP // index.slices)
        for low in range(0, len(own), step):
            part = own[low:low + step]
            found = index.near(words[part], length // 2, by_prefix)
            hit = np.flatnonzero(found.any(axis=1))
            found = found[hit]
            slot = (found != 0).argmax(axis=1)
            first = found[np.arange(len(hit)), slot]
            places.append(part[hit])
            near.append(np.bitwise_count(found).sum(axis=1, dtype=np.int64))
            best.append(order[64 * slot + np.bitwise_count((first & (~first + np.uint64(1))) - np.uint64(1))])
    return np.concatenate(places), np.concatenate(near), np.concatenate(best)


def _joint_cells(kinds: np.ndarray, cells: np.ndarray, split: np.ndarray, end: bool) -> Iterator[tuple[int, int]]:
    """Ranges of rows that can share an index: whole cells of one kind, few words unless one cell has more.

    Cells of a ``split`` part have words in common, so each of them has its own index.
    Without ``end``, the last cell may go on in rows to come, and is left out.
    """
    turned = kinds[1:] != kinds[:-1]
    changed = turned | (cells[1:] != cells[:-1])
    edges = np.flatnonzero(changed) + 1
    edges = np.append(edges, len(cells)) if end else edges
    turns = np.append(np.flatnonzero(turned | (changed & (split[1:] | split[:-1]))) + 1, len(cells))
    low = 0
    while len(edges) and low < edges[-1]:
        most = min(low + INDEXED_WORDS, turns[np.searchsorted(turns, low, side="right")])
        high = max(int(edges[np.searchsorted(edges, most, side="right") - 1]), 0) if edges[0] <= most else 0
        high = high if high > low else int(edges[np.searchsorted(edges, low, side="right")])
        yield low, high
        low = high


def _search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: near words within each cell of rows that are sorted by ``kind`` and ``cell``."""
    names = ["kind", "cell", "split", "indexed", "asked", "n", "word"]
    held = None

    def made(end: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held
        kinds, done = held["kind"], 0
        for low, high in _joint_cells(kinds, held["cell"], held["split"], end):
            done = high
            if high - low < 2:
                continue
            part = {name: held[name][low:high] for name in names}
            words = np.array(part["word"].tolist())
            places, near, best = near_words(words, part["n"], part["indexed"], part["asked"], abs(int(kinds[low])), kinds[low] > 0)
            if len(places):
                yield pa.RecordBatch.from_arrays([pa.array(words[places].tolist(), pa.string()), pa.array(near), pa.array(part["n"][best]), pa.array(words[best].tolist(), pa.string())],
                                                 names=["word", "near", "best_n", "best"])
        held = {name: held[name][done:] for name in names}

    for batch in source:
        new = {name: batch.column(batch.schema.names.index(name)).to_numpy(zero_copy_only=False) for name in names}
        held = new if held is None else {name: np.concatenate((held[name], new[name])) for name in names}
        if len(held["kind"]) > 8 * INDEXED_WORDS:
            yield from made(False)
    if held is not None:
        yield from made(True)


def _dealt(words: DataFrame) -> DataFrame:
    """Every word in the cells where it can meet its near words, as one that is indexed, asked for, or both.

    ``kind`` is the length of the shorter words of a cell, negative where they share
    their last letters.
    """
    letters = F.char_length("word")
    kinds = F.array(letters, -letters, letters - 1, 1 - letters)
    spread = words.select("word", "n", F.explode(kinds).alias("kind")).where(F.abs("kind") > 0)
    half = F.floor(F.abs("kind") / 2).cast("int")
    part = F.when(F.col("kind") > 0, F.left("word", half)).otherwise(F.right("word", half))
    spread = spread.select("word", "n", "kind", F.xxhash64("kind", part).alias("part"))
    sizes = spread.groupBy("part").agg(F.ceil(F.sum(F.abs("kind")) / CELL_LETTERS).cast("int").alias("cuts")).where("cuts > 1")
    cuts = F.coalesce("cuts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), cuts).cast("int")
    others = F.filter(F.sequence(F.lit(0), cuts - 1), lambda k: k != own)
    cell = lambda row, column, indexed, asked: F.struct(row.alias("row"), column.alias("column"), F.lit(indexed).alias("indexed"), F.lit(asked).alias("asked"))
    roles = F.concat(F.array(cell(own, own, True, True)), F.transform(others, lambda k: cell(own, k, True, False)), F.transform(others, lambda k: cell(k, own, False, True)))
    placed = spread.join(sizes, "part", "left").select("word", "n", "kind", "part", (cuts > 1).alias("split"), F.inline(roles))
    return placed.select("kind", F.xxhash64("part", "row", "column").alias("cell"), "split", "indexed", "asked", "n", "word")


def _roots(forms: DataFrame, spark: SparkSession) -> DataFrame:
    """(word, root): the last word that ``forms`` (word, form) lead to; each step doubles the way that is known."""
    known = cut_lineage(forms.select("word", F.col("form").alias("root")), spark, "word-roots")
    while True:
        beyond = known.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = known.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("went"))
        longer = cut_lineage(longer, spark, "word-roots")
        known = longer.select("word", "root")
        if longer.where("went").isEmpty():
            return known


def spelling_variants(counts: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """For each word of (word, n): its commonest near word if that is ``times`` as frequent, and the end of that chain.

    Returns (word, form, root, n, n_near, form_n). ``form`` is NULL where no near word is
    frequent enough; ``root`` is then the word itself. Of equally frequent near words the
    first in code-point order counts. Words are distinct; other columns, and rows without
    a word or number, are left out. ``times`` is larger than 1, so chains end.
    """
    if times <= 1:
        raise ValueError("times must be larger than 1")
    spark = counts.sparkSession
    ship_package(spark)
    words = cut_lineage(counts.where("word <> '' and n is not null").select("word", F.col("n").cast("long").alias("n")), spark, "word-counts")
    sorted_cells = _dealt(words).repartition("cell").sortWithinPartitions("kind", "cell")
    found = sorted_cells.mapInArrow(_search, "word string, near long, best_n long, best string")
    none: Column = F.lit(None)
    rows = found.select("word", none.cast("long").alias("n"), "near", F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("form")).alias("best"))
    rows = rows.union(words.select("word", "n", F.lit(0).cast("long"), none.cast("struct<less: bigint, form: string>")))
    joined = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    ranked = cut_lineage(joined.select("word", F.when(enough, F.col("best.form")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.less")).alias("form_n")), spark, "word-forms")
    roots = _roots(ranked.where("form is not null"), spark)
    return ranked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
