"""Bookmarked batch runs, backfills and streams: nothing lost, nothing repeated."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerloom.functions.dates import local_minute_label
from ledgerloom.streaming.partner_streams import daily_totals_stream, read_day_totals

UTC = dt.timezone.utc


def _feed(spark):
    def t(*a):
        return dt.datetime(*a, tzinfo=UTC)

    rows = [
        (1, t(2024, 1, 1, 0, 0), t(2024, 1, 1, 1, 0), "INV", 10.0),   # on a bound: earlier window, loaded after it closed
        (2, t(2024, 1, 15), t(2024, 1, 16), "INV", 20.0),
        (3, t(2024, 1, 31, 23, 59), t(2024, 2, 3), "INV", 30.0),     # late: loaded after its window closed
        (4, t(2024, 2, 1, 0, 0, 1), t(2024, 2, 2), "INV", 40.0),
        (5, t(2024, 2, 29, 12), t(2024, 2, 29, 13), "OTHER", 50.0),
    ]
    return spark.createDataFrame(rows, "loan_id long, disbursed_at timestamp, loaded_at timestamp, investor_id string, loan_amount double")


def test_label_in_local_time():
    assert local_minute_label(dt.datetime(2023, 1, 25, 20, 26, 3, tzinfo=UTC)) == "2023-01-26 01:56:00"


def test_stream_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = _feed(spark)
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    feed.where("loan_id <= 2").write.mode("append").parquet(landing)
    daily_totals_stream(spark, landing, feed.schema, sink, ckpt)
    feed.where("loan_id > 2").write.mode("append").parquet(landing)
    daily_totals_stream(spark, landing, feed.schema, sink, ckpt)
    daily_totals_stream(spark, landing, feed.schema, sink, ckpt)
    got = {(r["investor_id"], r["day"]): (r["loans"], r["total_amount"]) for r in read_day_totals(spark, sink).collect()}
    assert got[("INV", dt.date(2024, 1, 1))] == (1, 10.0)
    assert got[("INV", dt.date(2024, 1, 31))] == (1, 30.0)
    assert sum(v[0] for v in got.values()) == 5


def test_local_minute_column_ignores_session_zone(spark):
    from ledgerloom.functions.dates import to_local_minute

    df = spark.createDataFrame([(dt.datetime(2023, 1, 25, 20, 26, 3, tzinfo=UTC),)], "ts timestamp")
    seen = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append(df.select(to_local_minute("ts").alias("m")).first()["m"])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == [dt.datetime(2023, 1, 26, 1, 56)] * 2
