"""Token ids in files of length-delimited binary records, with a separate index for shuffled reads.

A record is framed as in the TFRecord format: the length of its data (8 bytes), a masked
CRC-32C of that length, the data, and a masked CRC-32C of the data. The data are the ids
of one document, little-endian, in two bytes each if the vocabulary fits and else in four.
Documents lie in ascending order of their ids, one file for each sorted range. The index is
a Parquet table that says where each record is, so readers can take records in any order.

Texts are encoded by the ``tokenizers`` library. Byte-level vocabularies cut texts at white
space and after words before any merge, so each run between cuts is encoded once and
remembered. Runs are found and numbered as Arrow arrays, not one by one in Python.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import read_table, run_dir, ship_package

END_ID = 0
# White space of the vocabulary's split pattern that takes several bytes, as numbers.
_WIDE_SPACES = [int.from_bytes(char.encode("utf-8"), "big") for char in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
# Runs that are one piece for every Unicode version; others are left to the library to cut.
_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u027f\u0400-\u047f]+$"
# Size of the runs that a worker remembers with their ids; words and characters encoded, and bytes read at once.
REMEMBERED_BYTES = 1 << 26
WORDS_AT_ONCE = 20_000
WORDS_IN_LINE = 100
CHARACTERS_AT_ONCE = 4_000_000
BYTES_AT_ONCE = 1 << 24

_POLYNOMIAL = 0x82F63B78  # CRC-32C, reflected
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK = 64


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the checksum from each place of a block, and what 2**k further blocks make of a checksum's bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    after = lambda sums: one[sums & np.uint32(255)] ^ (sums >> np.uint32(8))  # one more zero byte
    places = [one]
    for _ in range(_BLOCK - 1):
        places.append(after(places[-1]))
    lanes = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    shifts = [lanes]
    for _ in range(_BLOCK):
        shifts[0] = after(shifts[0])
    for _ in range(40):
        shifts.append(_shifted(shifts[-1], shifts[-1]))
    return np.stack(places[::-1]), np.stack(shifts)


def _shifted(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][sums & np.uint32(255)] ^ table[1][sums >> np.uint32(8) & np.uint32(255)] ^ table[2][sums >> np.uint32(16) & np.uint32(255)] ^ table[3][sums >> np.uint32(24)]


def crc32c(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32C of each of several byte strings that follow each other in ``data``."""
    places, shifts = _tables()
    sizes = np.asarray(sizes, dtype=np.int64)
    if not len(sizes):
        return np.empty(0, dtype=np.uint32)
    blocks = np.maximum(-(-sizes // _BLOCK), 1)
    ends = np.cumsum(blocks)
    # Zeros before the data change nothing in a checksum that starts with zeros.
    padded, at = np.zeros(int(ends[-1]) * _BLOCK, dtype=np.uint8), 0
    for end, size in zip((ends * _BLOCK).tolist(), sizes.tolist()):
        padded[end - size:end] = data[at:at + size]
        at += size
    sums = np.zeros(int(ends[-1]), dtype=np.uint32)
    columns = padded.reshape(-1, _BLOCK)
    for low in range(0, len(sums), 4096):
        part = np.ascontiguousarray(columns[low:low + 4096].T)
        total = sums[low:low + 4096]
        for k in range(_BLOCK):
            total ^= places[k].take(part[k])
    left = np.repeat(ends, blocks) - 1 - np.arange(len(sums))  # blocks that follow within the string
    for k in range(int(left.max()).bit_length()):
        far = np.flatnonzero(left >> k & 1)
        sums[far] = _shifted(sums[far], shifts[k])
    return np.bitwise_xor.reduceat(sums, ends - blocks) ^ _start(sizes) ^ np.uint32(0xFFFFFFFF)


def _start(sizes: np.ndarray) -> np.ndarray:
    """What the initial ones have become after so many bytes."""
    places, shifts = _tables()
    one = places[-1]
    state = np.full(len(sizes), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(int((sizes // _BLOCK).max(initial=0)).bit_length()):
        far = np.flatnonzero(sizes // _BLOCK >> k & 1)
        state[far] = _shifted(state[far], shifts[k])
    for k in range(_BLOCK - 1):
        more = sizes % _BLOCK > k
        state = np.where(more, one[state & np.uint32(255)] ^ (state >> np.uint32(8)), state)
    return state


def masked(sums: np.ndarray) -> np.ndarray:
    """Checksums turned and shifted, so that data which hold checksums are still told from their own."""
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + _MASK_DELTA


def frame(records: list[bytes]) -> list[bytes]:
    """Each record with its length and checksums around it."""
    sizes = np.array([len(record) for record in records], dtype="<u8")
    heads = masked(crc32c(sizes.view(np.uint8), np.full(len(sizes), 8))).astype("<u4")
    tails = masked(crc32c(np.frombuffer(b"".join(records), dtype=np.uint8), sizes)).astype("<u4")
    sizes, heads, tails = sizes.tobytes(), heads.tobytes(), tails.tobytes()
    return [b"".join((sizes[8 * k:8 * k + 8], heads[4 * k:4 * k + 4], record, tails[4 * k:4 * k + 4])) for k, record in enumerate(records)]


def unframe(data: bytes) -> list[bytes]:
    """The records that lie in ``data`` one after the other; damaged ones raise an error."""
    records, starts, at = [], [], 0
    while at < len(data):
        size = int.from_bytes(data[at:at + 8], "little")
        if at + size + 16 > len(data):
            raise ValueError("a record is longer than its data")
        records.append(data[at + 12:at + 12 + size])
        starts.append(at)
        at += size + 16
    for start, record, framed in zip(starts, records, frame(records)):
        if data[start:start + 12] != framed[:12] or data[start + 12 + len(record):start + 16 + len(record)] != framed[-4:]:
            raise ValueError("a record's checksum is wrong")
    return records


def run_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where runs begin in the UTF-8 bytes of several texts; ``texts`` holds where each text that isn't empty begins.

    The vocabulary's split pattern cuts at each of these places too, and cuts a run alone as it
    does within its text. Beside white space of several bytes, some cuts are left out.
    """
    first = np.zeros(len(data), dtype=bool)
    first[texts] = True
    space = (data == 32) | (data - 9 < 5)
    # Surely not white space, and of the same text as the byte before.
    near = ~(space | first | (data == 0xC2) | (data - 0xE1 < 3))
    letter = (data | 32) - 97 < 26
    # Latin and Cyrillic letters of two bytes; U+00D7 and U+00F7 are signs.
    letter[1:] |= ((data - 0xC3 < 7) | (data - 0xD0 < 2))[:-1] & ~((data[:-1] == 0xC3) & (data[1:] | 32 == 0xB7))
    begins = first.copy()
    begins[1:] |= space[1:] & ~space[:-1]
    unsure = np.flatnonzero(space[1:] & (data[:-1] >= 0x80)) + 1
    two = data[unsure - 2].astype(np.int32) << 8 | data[unsure - 1]
    wide = unsure[np.isin(two, _WIDE_SPACES) | np.isin(data[unsure - 3].astype(np.int32) << 16 | two, _WIDE_SPACES)]
    begins[wide] = first[wide]
    # The last of several white spaces stands apart from the others, and only a blank joins what follows.
    begins[1:-1] |= space[1:-1] & space[:-2] & near[2:]
    begins[1:] |= near[1:] & (space & (data != 32) & begins)[:-1]
    begins[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(begins)


def _strings(kind: pa.DataType, data, starts: np.ndarray) -> pa.Array:
    """The parts of ``data`` between each of ``starts`` and the next."""
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])


class TextEncoder:
    """Encodes texts with a byte-level vocabulary of the ``tokenizers`` library; special tokens are ordinary text."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.words = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = self.words.encode_special_tokens = True
        # Words are one piece each, so they aren't cut, and come as the letters that stand for their bytes.
        self.words.pre_tokenizer = None
        shown = [byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte != 173]
        self.letters = np.arange(256, dtype="<u4")
        self.letters[[byte for byte in range(256) if byte not in shown]] = np.arange(256, 512 - len(shown))
        # No text holds this byte, so no merge does either.
        self.between = self.words.token_to_id(chr(self.letters[0xFF]))
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.runs, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _word_ids(self, words: list[bytes]) -> pa.Array:
        """The packed ids of each word, encoded many at a time with a byte between them that joins none."""
        ids = [np.empty(0, dtype=self.kind)]
        for low in range(0, len(words), WORDS_AT_ONCE):
            part = words[low:low + WORDS_AT_ONCE]
            lines = [b"\xff".join([*part[k:k + WORDS_IN_LINE], b""]) for k in range(0, len(part), WORDS_IN_LINE)]
            lines = [self.letters[np.frombuffer(line, dtype=np.uint8)].tobytes().decode("utf-32-le") for line in lines]
            ids += [np.array(made.ids, dtype=self.kind) for made in self.words.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.flatnonzero(ids == self.between) - np.arange(len(words))
        return _strings(pa.large_binary(), ids[ids != self.between], np.append(0, ends) * self.kind.itemsize)

    def _run_ids(self, runs: pa.Array) -> pa.Array:
        """The packed ids of each run."""
        words = pc.match_substring_regex(runs, _WORD).to_numpy(zero_copy_only=False)
        if self.tokenizer.model.ignore_merges:  # words of the vocabulary are then looked up whole
            words[:] = False
        others = self.tokenizer.encode_batch_fast(runs.filter(pa.array(~words)).to_pylist(), add_special_tokens=False)
        others = pa.array([np.array(made.ids, dtype=self.kind).tobytes() for made in others], pa.large_binary())
        places = np.where(words, np.cumsum(words), words.sum() + np.cumsum(~words)) - 1
        words = runs.filter(pa.array(words)).cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        return pa.concat_arrays([self._word_ids(words), others]).take(pa.array(places))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        coded = [text.encode("utf-8") for text in texts]
        data, bounds = b"".join(coded), np.cumsum([0, *map(len, coded)])
        starts = run_starts(np.frombuffer(data, dtype=np.uint8), bounds[:-1][np.diff(bounds) > 0])
        if self.runs.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        known = len(self.runs)
        # Known runs come first, so they keep their numbers.
        numbered = pa.concat_arrays([self.runs, _strings(pa.large_string(), data, np.append(starts, len(data)))]).dictionary_encode()
        self.runs = numbered.dictionary
        self.ids = pa.concat_arrays([self.ids, self._run_ids(self.runs[known:])])
        _, ends, packed = self.ids.take(numbered.indices[known:]).buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[np.searchsorted(starts, bounds)].tolist()
        packed = memoryview(packed or b"")
        return [packed[start:end].tobytes() for start, end in zip(ends, ends[1:])]


_encoders: dict[str, TextEncoder] = {}  # a worker's, kept from task to task


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that an address names, and the path in it."""
    if re.match(r"(?!file:)[\w+.-]+://", folder):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", folder)


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts are not longer together than is encoded at once, unless one is alone."""
    ends = np.cumsum([len(value) for value in batch.column(column).to_pylist()])
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + CHARACTERS_AT_ONCE)))
        yield batch.slice(low, high - low)
        low = high


def write_token_records(df: DataFrame, vocabulary_path: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Write the ids of each whole text, ``end_id`` after them, to record files and an index under ``folder``.

    Records go by ``doc_id``, those without one first, and rows with the same id by a hash
    of their text. NULL counts as empty, and gives the end id alone. Other columns are left
    out. A task that is repeated writes a new file, and the index names only files of tasks
    that ended well. The vocabulary has to be byte-level, with the library's own split pattern.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a vocabulary: fixed size, whatever the tables hold

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _encoders:
            _encoders[vocabulary_path] = TextEncoder(shared.value)
        encoder = _encoders[vocabulary_path]
        end = np.array([end_id], dtype=encoder.kind).tobytes()
        number, out, at, before = TaskContext.get().partitionId(), None, 0, 0
        store, root = _store(folder)
        name = f"records-{number:06d}-{uuid.uuid4().hex}.tfrecord"
        for batch in source:
            for part in _portions(batch, "text"):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                packed = [ids + end for ids in encoder.encode_all(part.column("text").to_pylist())]
                framed = frame(packed)
                out.write(b"".join(framed))
                sizes, tokens = np.array([len(one) for one in framed]), np.array([len(one) // encoder.kind.itemsize for one in packed])
                offsets, starts = at + np.cumsum(sizes) - sizes, before + np.cumsum(tokens) - tokens
                at, before = at + int(sizes.sum()), before + int(tokens.sum())
                fixed = [pa.array([value] * len(part), kind) for value, kind in ((number, pa.int32()), (name, pa.string()), (encoder.kind.itemsize, pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *fixed, *map(pa.array, (offsets, sizes, starts, tokens))],
                                                 names=["doc_id", "file_no", "file", "width", "place", "size", "start_in_file", "n_tokens"])
        if out is not None:
            out.close()

    kind = df.select(doc_id).schema[0].dataType.simpleString()
    rows = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    index = rows.mapInArrow(batches, f"doc_id {kind}, file_no int, file string, width int, place long, size long, start_in_file long, n_tokens long")
    index.write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all records under ``folder``, as its index lists them.

    ``start`` counts the ids of all documents before this one. ``ids`` (binary) holds four
    bytes for each id, little-endian. Damaged records raise an error. To read in another
    order, sort or filter the index first.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file: few enough for one task to add up and for every task to hold.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file_no", F.coalesce(before, F.lit(0)).alias("before"))
    return read_indexed(index.join(F.broadcast(files), "file_no").withColumn("start", F.col("before") + F.col("start_in_file")), folder)


def read_indexed(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the records that rows of an index point to, in the order of these rows."""
    ship_package(index.sparkSession)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, file = None, None
        for batch in source:
            columns = [batch.column(k).to_pylist() for k in range(3, 7)]
            low = 0
            while low < len(batch):
                # Records that follow each other in a file are read together.
                high, (now, width, place, size) = low + 1, (column[low] for column in columns)
                while high < len(batch) and columns[0][high] == now and columns[2][high] == place + size and size < BYTES_AT_ONCE:
                    size += columns[3][high]
                    high += 1
                if now != name:
                    name, file = now, store.open_input_file(f"{root}/{now}")
                file.seek(place)
                ids = [np.frombuffer(record, dtype=f"<u{width}").astype("<u4").tobytes() for record in unframe(file.read(size))]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(low, high - low) for k in range(3)), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "ids"])
                low = high

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "start", "n_tokens", "file", "width", "place", "size").mapInArrow(batches, f"doc_id {kind}, start long, n_tokens long, ids binary")


def run_token_records(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back, and return where each begins and a checksum of its ids."""
    folder = run_dir(spark, "token-records")
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_records(read_table(spark, tables_dir, "documents"), path, folder)
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
