"""Spreadsheet workbooks (values only) written and read by executors.

A workbook cannot be split, so parallelism comes from many workbooks. Writers get the
rows of a workbook one after the other and stream them into the file, through the file
system that its address names. Readers scan files with the ``binaryFile`` source and
turn each into cell rows, a bounded number at a time. Only the Office Open XML parts
needed for values are written (inline strings), with the standard library.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import itertools
import posixpath
import re
import uuid
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import ship_package

# Rows a worksheet can hold, heading included.
SHEET_MAX_ROWS = 1_048_576
# Cells that a reader hands on at once.
CELLS_AT_ONCE = 50_000

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"


# Characters that XML cannot hold are written as _xHHHH_, and so is the start of a text that looks like one.
_UNWRITABLE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_CODED = re.compile("_x([0-9A-Fa-f]{4})_")


def _coded(text: str) -> str:
    return _UNWRITABLE.sub(lambda found: f"_x{ord(found[0]):04X}_", text)


def _column_letters(index: int) -> str:
    """1-based column number to spreadsheet letters (1 -> A, 27 -> AA)."""
    letters = ""
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _cell_xml(ref: str, value) -> str:
    if value is None or value != value:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat()
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(_coded(str(value)), {chr(13): "&#13;"})}</t></is></c>'


def _relations(links: Iterable[tuple[str, str]]) -> str:
    items = "".join(f'<Relationship Id="rId{k}" Type="{_LINK_NS}/{kind}" Target="{target}"/>' for k, (kind, target) in enumerate(links, 1))
    return f'{_XML}<Relationships xmlns="{_PACKAGE_NS}/relationships">{items}</Relationships>'


def write_workbook(out: BinaryIO, sheets: Iterable[tuple[str, Iterable[Iterable]]]) -> None:
    """Write a workbook of (sheet name, rows) to a stream, row by row."""
    names: list[str] = []
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, rows in sheets:
            names.append(name)
            with book.open(f"xl/worksheets/sheet{len(names)}.xml", "w", force_zip64=True) as part:
                part.write(f'{_XML}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
                for r, row in enumerate(rows, 1):
                    cells = "".join(_cell_xml(f"{_column_letters(c)}{r}", value) for c, value in enumerate(row, 1))
                    part.write(f'<row r="{r}">{cells}</row>'.encode("utf-8", "replace"))
                part.write(b"</sheetData></worksheet>")
        listed = "".join(f'<sheet name={quoteattr(name)} sheetId="{k}" r:id="rId{k}"/>' for k, name in enumerate(names, 1))
        book.writestr("xl/workbook.xml", f'{_XML}<workbook xmlns="{_MAIN_NS}" xmlns:r="{_LINK_NS}"><sheets>{listed}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", _relations(("worksheet", f"worksheets/sheet{k}.xml") for k in range(1, len(names) + 1)))
        book.writestr("_rels/.rels", _relations([("officeDocument", "xl/workbook.xml")]))
        kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="{kind}.worksheet+xml"/>' for k in range(1, len(names) + 1))
        book.writestr("[Content_Types].xml", (
            f'{_XML}<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{parts}</Types>'))


def save_workbook(folder: str, name: str, sheets: Iterable[tuple[str, Iterable[Iterable]]]) -> str:
    """Write a workbook into a folder of any file system; it appears under its name once complete."""
    if re.match(r"(?!file:)[\w+.-]+://", folder):
        store, root = fs.FileSystem.from_uri(folder)
    else:
        store, root = fs.LocalFileSystem(), re.sub(r"^file:/*", "/", folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/_{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        write_workbook(out, sheets)
    store.move(part, f"{root}/{name}")
    return f"{folder}/{name}"


def _safe_name(section: object) -> str:
    """A file name that no other section has: other signs are percent-encoded, no value is ``%none``."""
    return "%none" if section is None else quote(str(section), safe="")


def _sheet_name(section: object, number: int) -> str:
    """At most 31 characters without those that sheet names can't have; the manifest has the full name."""
    end = f" ({number})" if number > 1 else ""
    return (re.sub(r"[\[\]:*?/\\\x00-\x1f]", "_", str(section))[:31 - len(end)] or "_") + end


def write_workbooks(df: DataFrame, folder: str, file_by: str, max_rows: int = SHEET_MAX_ROWS - 1) -> DataFrame:
    """Write one workbook per value of ``file_by`` from the executors; return a manifest.

    The manifest has ``section``, ``file_path`` and ``data_rows``. Every executor must
    reach ``folder``. Rows beyond ``max_rows`` go on in further sheets of the workbook.
    """
    ship_package(df.sparkSession)
    columns = df.columns
    at = columns.index(file_by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for piece in range(0, batch.num_rows, 1000)
                for row in zip(*[column.to_pylist() for column in batch.slice(piece, 1000).columns]))
        for section, own in itertools.groupby(rows, key=lambda row: row[at]):
            written = 0

            def counted():
                nonlocal written
                for row in own:
                    written += 1
                    yield row

            def sheets():
                left = counted()
                for number, first in enumerate(left, 1):
                    yield _sheet_name(section, number), itertools.chain([columns, first], itertools.islice(left, max_rows - 1))

            path = save_workbook(folder, f"{_safe_name(section)}.xlsx", sheets())
            yield pa.RecordBatch.from_pydict({
                "section": pa.array([None if section is None else str(section)], pa.string()), "file_path": [path], "data_rows": [written]})

    together = df.repartition(file_by).sortWithinPartitions(file_by)
    return together.mapInArrow(write, "section string, file_path string, data_rows bigint")


def _cell_range(cells: str | None) -> tuple[int, int, float, float]:
    """First column and row, last column and row of a range like ``A2:D10``; ``A2:D`` has no last row."""
    if cells is None:
        return 1, 1, float("inf"), float("inf")
    found = re.fullmatch(r"([A-Z]+)(\d*):([A-Z]+)(\d*)", cells)
    if not found:
        raise ValueError(f"{cells} is no cell range")
    return _column_number(found[1]), int(found[2] or 1), _column_number(found[3]), int(found[4]) if found[4] else float("inf")


def _sheet_cells(content: bytes, wanted: str | None, cells: str | None) -> Iterator[tuple]:
    """(sheet, row, column, value) of each cell, sheet by sheet in the workbook's order."""
    left, top, right, bottom = _cell_range(cells)
    name = lambda tag: f"{{{_MAIN_NS}}}{tag}"
    joined = lambda node: _CODED.sub(lambda found: chr(int(found[1], 16)), "".join(t.text or "" for t in node.iter(name("t"))))
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [joined(item) for item in ET.fromstring(book.read("xl/sharedStrings.xml")).findall(name("si"))]
        targets = {link.get("Id"): posixpath.normpath(posixpath.join("/xl", link.get("Target")))[1:]
                   for link in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(name("sheet")):
            target = targets[sheet.get(f"{{{_LINK_NS}}}id")]
            if wanted not in (None, sheet.get("name")) or "worksheets/" not in target:
                continue
            with book.open(target) as part:
                for _, row in ET.iterparse(part):
                    if row.tag != name("row"):
                        continue
                    for cell in row.iter(name("c")):
                        place = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r") or "")
                        if not place:
                            continue
                        c, r = _column_number(place[1]), int(place[2])
                        if left <= c <= right and top <= r <= bottom:
                            kind, value = cell.get("t"), cell.findtext(name("v"))
                            if kind == "inlineStr":
                                value = joined(cell)
                            elif kind == "s" and value is not None:
                                value = shared[int(value)]
                            yield sheet.get("name"), r, c, value
                    row.clear()


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx", sheet: str | None = None, cells: str | None = None) -> DataFrame:
    """Cells of every workbook under ``path``: ``(path, sheet, row, col, value)``.

    ``sheet`` names the only sheet to read, ``cells`` a range such as ``A2:D`` (to the last row).
    """
    ship_package(spark)
    _cell_range(cells)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                found = _sheet_cells(bytes(content), sheet, cells)
                while some := list(itertools.islice(found, CELLS_AT_ONCE)):
                    yield pd.DataFrame([(p, *cell) for cell in some], columns=["path", "sheet", "row", "col", "value"])

    return files.select("path", "content").mapInPandas(
        parse, "path string, sheet string, row int, col int, value string"
    )


def import_sheet(spark: SparkSession, path: str, sheet: str, cells: str, schema: StructType) -> DataFrame:
    """One sheet's range from many workbooks as a typed table, one row per sheet row; empty cells are NULL."""
    first = _cell_range(cells)[0]
    found = read_workbooks(spark, path, sheet=sheet, cells=cells).where("value <> ''")
    columns = [F.max(F.when(F.col("col") == first + k, F.col("value"))).try_cast(field.dataType).alias(field.name) for k, field in enumerate(schema)]
    return found.groupBy("path", "row").agg(*columns).drop("path", "row")


def sheet_extents(cells: DataFrame) -> DataFrame:
    """Used range per sheet: first and last row and column, and the cell count."""
    return cells.groupBy("path", "sheet").agg(
        F.min("row").alias("min_row"),
        F.max("row").alias("max_row"),
        F.min("col").alias("min_col"),
        F.max("col").alias("max_col"),
        F.count(F.lit(1)).alias("cells"),
    )
