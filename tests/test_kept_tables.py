"""Tables that jobs keep between runs, and files that other tools read too: nothing is lost or read twice."""

from __future__ import annotations

import csv
import glob
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import deals
from ledgerloom.sources.files import consolidate_parts, read_csv, write_csv
from ledgerloom.sources.workbooks import read_workbooks, write_workbooks

# Made-up texts with everything that separates fields, rows or quotes.
TEXTS = ["two\nlines", "a \"quoted\" word", "back\\slash\\", "\"", "\\\"", ",;|", " blanks ", "\r\nwindows\r\n", "", None, "é漢", "last,\"\n"]


def test_csv_texts_survive_and_other_tools_read_them(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    write_csv(df.repartition(3), str(tmp_path / "parts"))
    rows = {}
    for path in glob.glob(str(tmp_path / "parts" / "*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            rows |= {int(row["id"]): row["text"] for row in csv.DictReader(file)}
    assert rows == {k: text or "" for k, text in enumerate(TEXTS)}
    assert {r.id: r.text for r in read_csv(spark, str(tmp_path / "parts"), df.schema).collect()} == dict(enumerate(TEXTS))
    whole = consolidate_parts(spark, str(tmp_path / "parts"), df.schema, str(tmp_path / "whole"))
    assert {r.id: r.text for r in whole.collect()} == dict(enumerate(TEXTS))


def test_workbooks_hold_any_character(spark, tmp_path):
    texts = ["bell\x07 and \x00", "_x0007_ as text", "_x005F_", "tab\tline\nend\r", "\x1f\uffff", "_x12"]
    write_workbooks(spark.createDataFrame([("s\x01", text) for text in texts], "section string, text string"), str(tmp_path), "section").collect()
    cells = read_workbooks(spark, str(tmp_path), cells="B2:B")
    assert sorted(r.value for r in cells.collect()) == sorted(texts)


def test_a_failed_refresh_leaves_the_old_rows(spark, tmp_path):
    database = f"deals_{uuid.uuid4().hex}"
    table = lambda rows: spark.createDataFrame(rows, "asset_class string, transaction_state string, amount double")
    read = lambda: sorted(tuple(r) for r in spark.table(f"{database}.deal_overview").collect())
    first = deals.publish_deal_overview(spark, table([("a", "open", 1.0), ("a", "open", 2.0)]), database, str(tmp_path))
    assert read() == [("a", "open", 2, 3.0)]
    broken = table([("b", "open", 1.0)]).withColumn("amount", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        deals.publish_deal_overview(spark, broken, database, str(tmp_path))
    assert read() == [("a", "open", 2, 3.0)]
    deals.publish_deal_overview(spark, table([("b", "open", 1.0)]), database, str(tmp_path))
    assert read() == [("b", "open", 1, 1.0)]
    assert [tuple(r) for r in first.collect()] == [("a", "open", 2, 3.0)]  # a reader that began before goes on
