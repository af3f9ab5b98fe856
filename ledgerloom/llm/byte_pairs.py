"""Byte-level BPE: encode whole texts to token ids by a rank file, and decode ids to bytes.

Merging follows a rank queue. Every merge rank has a bucket of positions in the
linked list of parts. A two-level bitmap marks the ranks whose bucket holds
something, so the next rank is a find-first-set on two integers. Entries that a
neighbouring merge made stale stay in their bucket and are skipped when they come
up. One queue serves many pieces at a time: pieces don't touch, so the positions of
a bucket merge together. The work for a piece of n bytes is O(n log n), also for
pieces of megabytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import read_table, ship_package

# How the vocabulary's texts are cut into pieces before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in the pattern.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs after which a worker forgets those it remembers; runs, characters and rows handled together.
REMEMBERED_RUNS = 400_000
RUNS_AT_ONCE = 100_000
CHARACTERS_AT_ONCE = 3_000_000
ROWS_AT_ONCE = 1_000
_LEAF_BITS = 8
_LEAF_MASK = 255


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece by a queue that merges one position at a time."""
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n))  # start of the part to the left
    pair = [None] * n  # rank of the part here joined with its right neighbour
    buckets: dict[int, list[int]] = {}  # rank -> heap of positions
    leaves: dict[int, int] = {}  # a bit for each rank with a bucket
    top = 0  # a bit for each leaf that isn't zero
    for at in range(n - 1):
        rank = pair[at] = rank_of(piece[at:at + 2])
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(at)
            else:
                buckets[rank] = [at]
                leaf = rank >> _LEAF_BITS
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
                top |= 1 << leaf
    while top:
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            bits &= bits - 1
            leaves[leaf] = bits
            if not bits:
                top &= top - 1
        if pair[at] != rank:
            continue  # a merge next to it changed this pair
        gone = end[at]
        pair[gone] = None
        stop = end[at] = end[gone]
        before[stop] = at
        left = before[at]
        for start, middle in ((at, stop), (left, at)):
            if start < 0 or middle == n:
                pair[start] = None if start >= 0 else pair[start]
                continue
            rank = pair[start] = rank_of(piece[start:end[middle]])
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], start)
            else:
                buckets[rank] = [start]
                leaf = rank >> _LEAF_BITS
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
                top |= 1 << leaf
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class MergeTable:
    """A vocabulary's ranks as sorted arrays: which two tokens join, and into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        joins = {ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(joins), dtype=np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids, -1 where they don't join."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.joined[at], -1)


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit numbers one after another: compact to keep, quick to join."""
    return np.array(ids, dtype=np.int32).tobytes()


def merge_pieces(pieces: list[bytes], table: MergeTable) -> list[bytes]:
    """Packed token ids of each piece: the lowest rank merges first, the leftmost of equal ones.

    A merge can make a pair of a lower rank than its own while later positions of the
    same piece still wait. Joint merging would then depart from the order, so such
    pieces (none in a vocabulary whose ranks follow its training) go through a queue
    of one position at a time.
    """
    sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
    n = int(sizes.sum())
    ends = np.cumsum(sizes)
    ids = np.append(table.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)], -1)  # the last is a stop
    after = np.minimum(np.arange(1, n + 2), n)
    after[ends[sizes > 0] - 1] = n
    before = np.arange(-1, n)
    before[(ends - sizes)[sizes > 0]] = n
    pair = table.rank(ids, ids[after])
    alive = np.ones(n + 1, dtype=bool)
    alive[n] = False
    chosen = np.zeros(n + 1, dtype=bool)

    order = np.argsort(pair, kind="stable")
    order = order[np.searchsorted(pair[order], 0):]
    firsts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    buckets: dict[int, list] = dict(zip(pair[order[firsts]].tolist(), ([x] for x in np.split(order, firsts[1:])))) if len(order) else {}
    leaves: dict[int, int] = {}
    top = 0
    for rank in buckets:
        leaves[rank >> _LEAF_BITS] = leaves.get(rank >> _LEAF_BITS, 0) | 1 << (rank & _LEAF_MASK)
        top |= 1 << (rank >> _LEAF_BITS)
    disordered: list[np.ndarray] = []
    while top:
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1
        leaves[leaf] = bits & (bits - 1)
        if not leaves[leaf]:
            top &= top - 1
        waiting = buckets.pop(rank)
        at = waiting[0] if len(waiting) == 1 else np.unique(np.concatenate(waiting))
        at = at[pair[at] == rank]  # the others went stale
        if not len(at):
            continue
        gone = after[at]
        chosen[at] = True
        overlaps = chosen[gone]
        chosen[at] = False
        if overlaps.any():  # as in "aaaa": of each chain of overlapping pairs, every other one merges
            follows = np.concatenate(([False], overlaps[:-1]))
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            gone = after[at]
        beyond = after[gone]
        ids[at], after[at], before[beyond] = rank, beyond, at
        pair[gone], alive[gone] = -1, False
        left = before[at]
        changed = np.concatenate((at, left[left < n]))
        ranks = table.rank(ids[changed], ids[after[changed]])
        pair[changed] = ranks
        joins = ranks >= 0
        if joins.any():
            changed, ranks = changed[joins], ranks[joins]
            if ranks.min() < rank:
                disordered.append(changed[ranks < rank])
            if len(ranks) > 1:
                order = np.argsort(ranks, kind="stable")
                changed, ranks = changed[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for k, new in enumerate(ranks[cuts[:-1]].tolist()):
                part = changed[cuts[k]:cuts[k + 1]]
                if new in buckets:
                    buckets[new].append(part)
                else:
                    buckets[new] = [part]
                    leaf = new >> _LEAF_BITS
                    leaves[leaf] = leaves.get(leaf, 0) | 1 << (new & _LEAF_MASK)
                    top |= 1 << leaf
    kept = np.concatenate(([0], np.cumsum(alive[:n])))
    flat = ids[:n][alive[:n]].astype(np.int32).tobytes()
    lows, highs = (4 * kept[ends - sizes]).tolist(), (4 * kept[ends]).tolist()
    out = [flat[low:high] for low, high in zip(lows, highs)]
    for k in np.unique(np.searchsorted(ends, np.concatenate(disordered), side="right")).tolist() if disordered else ():
        out[k] = packed(merge_piece(pieces[k], table.ranks))
    return out


class Encoder:
    """Encodes texts, remembering the ids of short runs without white space.

    A run and one blank before it are cut by the split pattern alike wherever they
    stand, so the pattern's work is done once for each run that is remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.table, self.pieces = MergeTable(ranks), regex.compile(SPLIT_PATTERN).findall
        self.runs = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+").findall
        self.whole = {token: packed([rank]) for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def learn(self, runs: set[str]) -> None:
        """Put the packed ids of ``runs`` into ``known``."""
        whole, order = self.whole, list(runs)
        for low in range(0, len(order), RUNS_AT_ONCE):
            part = order[low:low + RUNS_AT_ONCE]
            # Letters alone are one piece; only other runs need the pattern.
            cut = [[piece.encode("utf-8", "replace") for piece in ((run,) if run.lstrip(" ").isalpha() else self.pieces(run))] for run in part]
            new = list({piece for pieces in cut for piece in pieces if piece not in whole})
            ids = dict(zip(new, merge_pieces(new, self.table))) if new else {}
            self.known.update(zip(part, (b"".join([whole.get(piece) or ids[piece] for piece in pieces]) for pieces in cut)))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        out, low = [], 0
        while low < len(texts):
            cut, size = [], 0
            while low < len(texts) and size < CHARACTERS_AT_ONCE:
                cut.append(self.runs(texts[low]))
                size += len(texts[low])
                low += 1
            if len(self.known) > REMEMBERED_RUNS:
                self.known.clear()
            self.learn({run for runs in cut for run in runs} - self.known.keys())
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, runs)), dtype=np.int32) for runs in cut]
        return out


def _encode_rows(df: DataFrame, ranks: dict[bytes, int], text: str, made: str,
                 fields: Callable[[list[str], list[np.ndarray], list[bytes]], dict[str, pa.Array]]) -> DataFrame:
    """``df`` plus the columns that ``fields`` makes of texts, packed ids and decoded bytes, some rows at a time."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: fixed size, whatever the tables hold

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        token = {rank: value for value, rank in shared.value.items()}.__getitem__
        for batch in source:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                texts = [value or "" for value in part.column(part.schema.names.index(text)).to_pylist()]
                ids = encoder.encode_all(texts)
                new = fields(texts, ids, [b"".join(map(token, one.tolist())) for one in ids])
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], names=[*part.schema.names, *new])

    schema = ", ".join([f"`{name}` {kind}" for name, kind in df.dtypes] + [made])
    return df.mapInArrow(batches, schema)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids", lossless: str = "lossless") -> DataFrame:
    """Add ``out``, the token ids (array of int) of each whole text, and ``lossless``: whether they decode to it.

    NULL counts as empty. Input columns with the names of the new ones are replaced. No
    token is treated as special.
    """

    def fields(texts: list[str], ids: list[np.ndarray], decoded: list[bytes]) -> dict[str, pa.Array]:
        offsets = pa.array(np.cumsum([0] + [len(one) for one in ids]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids) if ids else [], pa.int32()))
        return {out: lists, lossless: pa.array([text.encode("utf-8", "replace") == back for text, back in zip(texts, decoded)])}

    return _encode_rows(df.drop(out, lossless), ranks, text, f"`{out}` array<int>, `{lossless}` boolean", fields)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes (binary) that each array of token ids stands for; NULL gives no bytes."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: value for value, rank in shared.value.items()}.__getitem__
        for lists in batches:
            yield pd.Series([b"".join(map(token, value.tolist())) if value is not None else b"" for value in lists], dtype=object)

    return df.withColumn(out, joined(F.col(ids)))


def token_digests(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens`` and the SHA-256 of its ids, joined by commas, and of the bytes they decode to.

    Encodes and decodes in one pass that keeps no ids, for checking large tables. NULL
    counts as empty; input columns with the names of the new ones are replaced.
    """

    def digests(texts: list[str], ids: list[np.ndarray], decoded: list[bytes]) -> dict[str, pa.Array]:
        joined = [",".join(map(str, one.tolist())).encode() for one in ids]
        return {"n_tokens": pa.array([len(one) for one in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(one).hexdigest() for one in joined], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(one).hexdigest() for one in decoded], pa.string())}

    kept = df.drop("n_tokens", "ids_sha256", "decoded_sha256")
    return _encode_rows(kept, ranks, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests).drop(text)


def run_token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), load_ranks(path))
