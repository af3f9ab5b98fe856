"""Column-level table operations: picking, renaming, padding, splicing and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding blanks from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def pad_columns(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """Add constant columns: ``{name: (value, type)}`` (``None`` gives a typed NULL)."""
    return df.withColumns({name: F.lit(value).cast(dtype) for name, (value, dtype) in defaults.items()})


def splice_columns(df: DataFrame, at: int, insert: Sequence[Column] = (), delete: int = 0) -> DataFrame:
    """Insert columns before 0-based position ``at`` and/or delete ``delete`` columns from there."""
    cols = [F.col(c) for c in df.columns]
    return df.select(*cols[:at], *insert, *cols[at + delete:])


def filter_in(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """Keep rows whose value is in ``values``; the negation keeps NULL values as well."""
    hit = F.col(col).isin(*values)
    return df.where(~F.coalesce(hit, F.lit(False))) if negate else df.where(hit)


def filter_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range; an omitted bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def lookup_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value`` (an index lookup)."""
    return df.where(F.col(key) == F.lit(value))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def count_rows(df: DataFrame, cond: Column | None = None) -> DataFrame:
    """One-row count, optionally of rows meeting ``cond``."""
    return df.agg((F.count_if(cond) if cond is not None else F.count(F.lit(1))).alias("n"))
