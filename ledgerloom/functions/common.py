"""Small shared helpers for column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """A column name or a Column as a Column."""
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, data_type: str) -> Column:
    """Cast that gives NULL instead of failing (ANSI mode stays on)."""
    return as_col(c).try_cast(data_type)
