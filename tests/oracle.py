"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json_norm(v):
    if isinstance(v, dict):
        return ("{}", tuple(sorted((k, _json_norm(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("[]", tuple(_json_norm(x) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    return round(float(v), 6)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return _json_norm(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return ("decimal", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    """Rows go by their exact values first; floats, which may differ in the last digits, come after those."""
    exact = [v for v in row if not isinstance(v, float)]
    return json.dumps(exact, default=str, sort_keys=True), [v for v in row if isinstance(v, float)]


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel_tol: float = 1e-9) -> int:
    """Order-insensitive comparison of column names and values; returns the row count."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for gc, wc, name in zip(g, w, cols):
            if isinstance(gc, float) and isinstance(wc, float):
                assert math.isclose(gc, wc, rel_tol=max(rel_tol, 1e-6), abs_tol=1e-6), (name, g, w)
            else:
                assert gc == wc, (name, g, w)
    return len(got)
