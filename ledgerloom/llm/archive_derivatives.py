"""Derivatives of web archives: a metadata and a plain-text record for each response.

Both new records point to their response by ``WARC-Refers-To`` and keep its address and
date. The metadata record holds the response's own headers, those of the archive and of
the server, and the digest of its body. The conversion record holds the visible text and
names the digest of the body it was made from. Identifiers follow from the response's
identifier, so a second run yields the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.main_text import page_parts
from ledgerloom.session import ship_package

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
# What stands between two records of any version; a page may hold it too.
_BETWEEN = RECORD_END + "WARC/"
_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.I | re.M)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
# Bytes of records handed on together.
_BATCH = 1 << 22
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    """SHA-1 in the notation of web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def headers_of(block: bytes) -> list[tuple[str, str]]:
    """Names and values of header lines, in order; a folded line continues the one before."""
    found: list[tuple[str, str]] = []
    for line in block.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            found.append((name.strip(), value.strip()))
    return found


def whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[bytes]:
    """Records without their version line, from the pieces of archives (file, bytes) cut wherever a record may begin.

    ``Content-Length`` tells whether the next pieces belong to a record, as in a page that
    quotes one. If no number of pieces gives that length, the record was cut off: it ends
    with its own piece, and the next piece is a record again.
    """
    waiting: deque[tuple[str, bytes]] = deque()
    missing = 0  # bytes until the first record may be whole

    def first(last: bool) -> Iterator[bytes]:
        """The records at the front whose end is known; with ``last``, all of them."""
        nonlocal missing
        while waiting:
            file, piece = waiting[0]
            head, found, block = piece.partition(b"\r\n\r\n")
            length = _LENGTH.search(head)
            wanted = int(length[1]) if length and found else 0
            joined, used = len(block), 1
            while joined < wanted and used < len(waiting) and waiting[used][0] == file:
                joined += len(_BETWEEN) + len(waiting[used][1])
                used += 1
            if joined < wanted and used == len(waiting) and not last:
                missing = wanted - joined
                return
            rest = joined - wanted
            if used > 1 and rest not in (0, len(RECORD_END)):
                used = 1
            taken = _BETWEEN.encode().join(waiting.popleft()[1] for _ in range(used))
            yield taken.partition(b"\r\n")[2]
        missing = 0

    for file, piece in pieces:
        piece = piece.removeprefix(b"WARC/")
        if waiting and waiting[-1][0] != file:
            yield from first(last=True)
        waiting.append((file, piece))
        missing -= len(_BETWEEN) + len(piece)
        if missing <= 0:
            yield from first(last=False)
    yield from first(last=True)


def _without_chunks(body: bytes) -> bytes:
    """A body sent in chunks, put together; as it is if it holds no chunk sizes."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def decoded_body(body: bytes, server: list[tuple[str, str]]) -> bytes:
    """The body as the page's author wrote it: chunks joined, gzip and deflate undone.

    Some crawlers store decoded bodies under the old headers: those stay as they are. So
    does a body in another coding. Of a body that was cut off, what can be decoded is.
    """
    named = {name.lower(): value.lower() for name, value in server}
    if "chunked" in named.get("transfer-encoding", ""):
        body = _without_chunks(body)
    coding = named.get("content-encoding", "")
    for kind, window in (("gzip", 31), ("deflate", 15), ("deflate", -15)):
        if kind in coding:
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                continue
    return body


def plain_text(body: bytes, content_type: str) -> str:
    """The visible text of a body; blocks stand on lines of their own."""
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        page = body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    if "html" not in content_type.lower() and not body.lstrip()[:1] == b"<":
        return page
    blocks = "".join("\n" if kind == "tag" and text == " " else re.sub(r"\s+", " ", text) for kind, _, _, _, text in page_parts(page))
    return "\n".join(line for line in (" ".join(block.split()) for block in blocks.split("\n")) if line)


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return (VERSION + "".join(f"{name}: {value}\r\n" for name, value in fields if value) + "\r\n").encode() + block


def derive(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one archived response; other records give none."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = headers_of(head)
    own = {name.lower(): value for name, value in fields}
    if own.get("warc-type", "").lower() != "response" or not own.get("warc-record-id"):
        return []
    length = own.get("content-length", "")
    whole = not length.isdigit() or len(block) >= int(length)
    block = block[:int(length)] if length.isdigit() else block
    http, _, body = block.partition(b"\r\n\r\n")
    status, _, lines = http.partition(b"\r\n")
    server = headers_of(lines)
    source, uri, payload = own["warc-record-id"], own.get("warc-target-uri", ""), own.get("warc-payload-digest") or digest(body)
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    facts = [("http-status", status.decode("utf-8", "replace")), ("source-payload-digest", payload), ("source-block-digest", own.get("warc-block-digest") or digest(block)),
             ("conversion-record", names["conversion"]), ("complete", "true" if whole else "false")]
    facts += [(f"source-{name}", value) for name, value in fields] + [(f"http-{name}", value) for name, value in server]
    kind = next((value for name, value in server if name.lower() == "content-type"), "")
    text = plain_text(decoded_body(body, server), kind)
    blocks = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in facts).encode()),
              "conversion": ("text/plain; charset=UTF-8", text.encode("utf-8", "replace"))}
    out = []
    for made, (content, data) in blocks.items():
        head_fields = [("WARC-Type", made), ("WARC-Record-ID", names[made]), ("WARC-Refers-To", source), ("WARC-Target-URI", uri),
                       ("WARC-Date", own.get("warc-date", "")), ("WARC-Source-Payload-Digest", payload), ("Content-Type", content)]
        out.append({"target_uri": uri, "type": made, "record_id": names[made], "refers_to": source, "source_digest": payload,
                    "block_digest": digest(data), "block": data.decode("utf-8"), "record": _record(head_fields, data)})
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (binary, without its version line): every record of the archives under ``path``, of any version.

    Plain archives are split among tasks, compressed ones are streamed. A record that
    quotes another one stays whole, unless a split of a plain archive begins in between.
    """
    pieces = spark.read.text(path, lineSep=_BETWEEN).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    ship_package(spark)

    def batches(source):
        rows = ((file.as_py(), piece.as_py()) for batch in source for file, piece in zip(batch["file"], batch["piece"]))
        records, held = [], 0
        for record in filter(None, whole_records(rows)):
            records.append(record)
            held += len(record)
            if held >= _BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
                records, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    return pieces.mapInArrow(batches, "record binary")


def build_derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Two rows for each response: its metadata and its conversion record, with their links and digests.

    NULL, empty and other records give no rows; other columns are not carried over.
    """
    ship_package(records.sparkSession)
    names = ["target_uri", "type", "record_id", "refers_to", "source_digest", "block_digest", "block"]
    schema = pa.schema([(name, pa.string()) for name in names] + [("record", pa.binary())])

    def batches(source):
        for batch in source:
            made = [row for value in batch.column(0) for row in derive(value.as_py() or b"")]
            yield pa.RecordBatch.from_pylist(made, schema=schema)

    return records.select(F.col(record).cast("binary").alias("record")).mapInArrow(batches, ", ".join(f"{name} string" for name in names) + ", record binary")


def write_records(derivatives: DataFrame, path: str) -> None:
    """Write the records as archives, each file one gzip stream: readable from start to end, not from the middle."""
    derivatives.select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
