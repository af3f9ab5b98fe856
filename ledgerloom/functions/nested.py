"""Nested values: null-safe field access, presence labels and totals over struct arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.common import as_col


def nested_field(c, path: str, cond: Column | None = None, default=None) -> Column:
    """``a.b.c`` of a struct column, NULL when any parent is NULL; optional guard and default."""
    value = as_col(c)
    for part in path.split("."):
        value = value[part]
    if cond is not None:
        value = F.when(cond, value)
    return F.coalesce(value, F.lit(default)) if default is not None else value


def presence_labels(items: Sequence[tuple[Column, str]], sep: str = ", ") -> Column:
    """Join the labels of the non-empty arrays, in the given order; ``''`` when none."""
    return F.concat_ws(sep, *[F.when(F.size(arr) > 0, F.lit(label)) for arr, label in items])


def array_totals(arr, field: str, where_field: str, equals: str, result_type: str = "decimal(38,5)") -> tuple[Column, Column]:
    """Sum of ``field`` and count over struct items whose ``where_field`` equals ``equals``.

    NULL amounts are skipped. Both results are NULL when the sum is 0 or no item
    matches (the count is NULL when nothing matches).
    """
    hits = F.filter(as_col(arr), lambda t: t[where_field] == F.lit(equals))
    zero = F.lit(0).cast(result_type)
    total = F.aggregate(hits, zero, lambda acc, t: (acc + F.coalesce(t[field], zero)).cast(result_type))
    n = F.size(hits)
    return F.when(total != 0, total), F.when(n > 0, n)


def record_json(cols: Sequence[str]) -> Column:
    """The named columns as one JSON object with sorted keys; NULL values kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(cols)]), {"ignoreNullFields": "false"})
