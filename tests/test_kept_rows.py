"""Nothing gets lost or changed on the way: short records, file names, earlier deliveries, stored documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerloom.functions.dates import parse_datetime
from ledgerloom.plans import users
from ledgerloom.session import run_dir
from ledgerloom.sources.files import read_delimited, read_records, resplit_records
from ledgerloom.sources.workbooks import write_workbooks

UTC = dt.timezone.utc


def test_short_last_record_keeps_its_fields(spark):
    df = spark.createDataFrame([("1|a|b|2|c",), ("",), ("3|d|e|",), (None,)], "t string")
    rows = [tuple(r) for r in resplit_records(df, "t", 3).collect()]
    assert sorted(rows, key=str) == [("1", "a", "b"), ("2", "c", None), ("3", "d", "e")]


def test_record_with_surplus_fields_is_an_error(spark, tmp_path):
    (tmp_path / "r.txt").write_text("1|a;2|b|c;")
    with pytest.raises(Exception, match="more than 2 fields"):
        read_records(spark, str(tmp_path), names=["x", "y"]).collect()


def test_files_with_another_header_order_are_an_error(spark, tmp_path):
    (tmp_path / "a.txt").write_text("id | name\n1|one\n")
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path), spark.createDataFrame([], "name string, id int").schema).collect()] == [("one", 1)]
    (tmp_path / "b.txt").write_text("name|id\ntwo|2\n")
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path), spark.createDataFrame([], "name string, id string").schema).collect()


def test_sections_never_share_a_workbook(spark):
    df = spark.createDataFrame([(s, 1) for s in ("a/b", "a:b", "\u00e9", "\u00fc", "none", None)], "section string, n int")
    written = write_workbooks(df, run_dir(spark, "workbook-names"), "section").collect()
    assert len({r["file_path"] for r in written}) == len(written) == 6


def test_untouched_documents_stay_as_written(spark):
    # Bodies made up for the test: a repeated key, a 42-digit number, odd spacing.
    bodies = [(1, '{"a":1,"a":2}'), (2, '{"n": 123456789012345678901234567890123456789012}'), (3, '{"age" : 70}')]
    coll = spark.createDataFrame(bodies, "doc_id long, body string").select("doc_id", "body", F.try_parse_json("body").alias("doc"))
    after = {r["doc_id"]: r["body"] for r in users.to_bodies(users.set_senior_segment(coll)).collect()}
    assert after[1] == bodies[0][1] and after[2] == bodies[1][1] and "segment" in after[3]


def test_milestones_are_read_as_utc(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05.6 +0100",), ("never",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        seen = [r[0] for r in df.select(F.unix_micros(parse_datetime("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen == [1704164645000000, None]
