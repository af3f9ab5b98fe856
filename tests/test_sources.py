"""Sources and sinks: round trips in fresh folders, with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.operators.tables import filter_in, splice_columns, trim_headers
from ledgerloom.operators.tokens import resolve_tokens
from ledgerloom.sources.catalog import read_documents, sql_source
from ledgerloom.sources.files import consolidate_parts, read_delimited, read_records, resplit_records, write_csv
from ledgerloom.sources.workbooks import import_sheet, read_workbooks, save_workbook, sheet_extents, write_workbooks


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_padded_pipe_extract_keeps_history_text(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    _write(folder, "a.txt", "  hist |  id  | amt \n000030|A1|1.5\n|A2|\n")
    schema = StructType([StructField("id", StringType()), StructField("hist", StringType()), StructField("amt", DoubleType())])
    rows = read_delimited(spark, folder, schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("A1", "000030", 1.5), ("A2", None, None)]


def test_terminated_records_drop_blank_tail(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    _write(folder, "a.txt", "1|x|Loan;2||Loan ;\n")
    _write(folder, "b.txt", "3|y|;\n")
    rows = read_records(spark, folder, ";", "|", ["id", "rid", "kind"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "x", "Loan"), ("2", None, "Loan "), ("3", "y", None)]


def test_resplit_fixed_field_count(spark):
    df = spark.createDataFrame([("1|a|b|2||c",), ("3|d|e",), ("",)], "t string")
    rows = resplit_records(df, "t", 3, "|", ["id", "x", "y"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "a", "b"), ("2", None, "c"), ("3", "d", "e")]


def test_consolidate_ignores_non_part_files_and_keeps_blanks(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    schema = StructType([StructField("loan_id", LongType()), StructField("no", StringType()),
                         StructField("amount", DoubleType()), StructField("at", TimestampType())])
    t = dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, f"P{i} ", float(i), t) for i in range(20)], schema)
    write_csv(df.repartition(4), f"{root}/in")
    _write(f"{root}/in", "notes.marker", "loan_id,no,amount,at\n999,bad,0,\n")
    out = consolidate_parts(spark, f"{root}/in", schema, f"{root}/out")
    files = [f for f in os.listdir(f"{root}/out") if f.endswith(".csv")]
    assert len(files) == 1 and out.count() == 20
    assert out.where("loan_id = 3").first()["no"] == "P3 "
    assert out.where("loan_id = 3").first()["at"].astimezone(dt.timezone.utc) == t


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    df = spark.createDataFrame([("s1", 1, "a&b"), ("s1", 2, None), ("s2", 3, "ü")], "section string, n int, text string")
    manifest = {r["section"]: r["data_rows"] for r in write_workbooks(df, folder, "section").collect()}
    assert manifest == {"s1": 2, "s2": 1}
    cells = read_workbooks(spark, folder)
    s2 = {(r["row"], r["col"]): r["value"] for r in cells.where(F.col("path").endswith("s2.xlsx")).collect()}
    assert s2[(1, 1)] == "section" and s2[(2, 2)] == "3" and s2[(2, 3)] == "ü"
    ext = {r["sheet"]: (r["max_row"], r["max_col"]) for r in sheet_extents(cells).collect()}
    assert ext == {"s1": (3, 3), "s2": (2, 3)}


def test_table_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "` id ` int, v string")
    assert trim_headers(df).columns == ["id", "v"]
    assert splice_columns(trim_headers(df), 1, [F.lit(0).alias("z")], 1).columns == ["id", "z"]
    assert filter_in(df.toDF("id", "v"), "v", ["a"], negate=True).count() == 2


def test_sql_source_binds_parameters(spark):
    spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string").createOrReplaceTempView("ledgerloom_t")
    out = sql_source(spark, "SELECT v FROM IDENTIFIER(:t) WHERE id = :i", t="ledgerloom_t", i=2)
    assert [r["v"] for r in out.collect()] == ["y"]


def test_documents_export(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    _write(folder, "a.json", '{"a": 1}\n{"a": null, "b": "x"}\n')
    docs = read_documents(spark, folder)
    assert docs.where("doc:a IS NOT NULL").count() == 2


def test_resolve_tokens_once_each(spark):
    # Made-up tokens and a made-up resolver standing in for an identity service.
    df = spark.createDataFrame([(1, "t1"), (2, " t1 "), (3, ""), (4, None), (5, "zz")], "id int, token string")

    def resolver(tokens: pd.Series) -> pd.Series:
        return tokens.map({"t1": "Asha"})

    got = {r["id"]: r["resolved"] for r in resolve_tokens(df, "token", resolver).collect()}
    assert got == {1: "Asha", 2: "Asha", 3: "", 4: "", 5: ""}


def test_sheets_follow_their_links_and_long_sections_go_on(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    for k, order in enumerate((("Paid", "Open"), ("Open", "Paid"))):
        save_workbook(folder, f"b{k}.xlsx", [(name, [["id", "amount", "note"], [f"{name}{k}", 1.5, ""]]) for name in order])
    schema = spark.createDataFrame([], "id string, amount double").schema
    assert sorted(tuple(r) for r in import_sheet(spark, folder, "Paid", "A2:B", schema).collect()) == [("Paid0", 1.5), ("Paid1", 1.5)]
    long = tempfile.mkdtemp(prefix="books-")
    manifest = write_workbooks(spark.range(5).select(F.lit("s/1").alias("section"), "id"), f"file://{long}", "section", max_rows=2).collect()
    assert [(r["section"], r["data_rows"]) for r in manifest] == [("s/1", 5)]
    cells = read_workbooks(spark, long, cells="B2:B")
    assert {r["sheet"] for r in cells.collect()} == {"s_1", "s_1 (2)", "s_1 (3)"}
    assert sorted(r["value"] for r in cells.collect()) == ["0", "1", "2", "3", "4"]
