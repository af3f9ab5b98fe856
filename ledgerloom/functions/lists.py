"""Lists packed into text: comma lists, parallel lists and quoted number lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.common import try_cast


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_count(c) -> Column:
    """Items in a comma list: NULL gives 0, empty text one (empty) item."""
    return F.coalesce(F.size(F.split(_col(c), ",")), F.lit(0))


def list_slot(c, i: int) -> Column:
    """Item ``i`` (0-based) of a comma list, untrimmed; NULL past the end."""
    return F.get(F.split(_col(c), ","), i)


def list_sum(c) -> Column:
    """Sum of a quoted number list such as ``["1.5","2",""]``, as a decimal.

    Brackets and quotes are removed, blank items skipped; empty or NULL text
    sums to 0; an item that is not a number makes the whole sum NULL.
    """
    body = F.translate(_col(c), '[]"', "")
    items = F.filter(F.split(F.coalesce(body, F.lit("")), ","), lambda x: F.trim(x) != "")
    values = F.transform(items, lambda x: try_cast(F.trim(x), "decimal(38,10)"))
    bad = F.exists(values, lambda v: v.isNull())
    total = F.aggregate(values, F.lit(0).cast("decimal(38,10)"), lambda acc, v: (acc + v).cast("decimal(38,10)"))
    return F.when(bad, F.lit(None).cast("decimal(38,10)")).otherwise(total)
