"""Packed monthly histories: three characters per month, newest month first.

A DPD history such as ``000030XXX095`` holds one token per month. Three digits
give the days past due; ``XXX``, ``DDD``, unknown tokens and a short tail carry
no value. A status history such as ``S04S06`` holds one status code per month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_WIDTH = 3
# Sentinels the source gives to months without a value when read literally.
NOT_REPORTED_SENTINELS = {"DDD": -100, "XXX": -200}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def history_tokens(c) -> Column:
    """Cut a history into consecutive three-character tokens (last may be shorter).

    One regex split at every third character (``\\G`` anchors each match
    where the previous one ended); empty text gives no tokens.
    """
    h = _col(c)
    return F.when(h == "", F.array().cast("array<string>")).otherwise(F.split(h, r"(?s)(?<=\G...)"))


def dpd_values(tokens) -> Column:
    """Days past due per token; tokens that are not three digits give NULL."""
    return F.transform(_col(tokens), lambda t: F.when(t.rlike(r"^[0-9]{3}$"), t.cast("int")))


def history_max(values) -> Column:
    """Largest valued month, NULL when no month has a value."""
    return F.array_max(_col(values))


def history_prefix_max(values, months) -> Column:
    """Largest valued month among the first ``months`` tokens."""
    months = F.lit(months) if isinstance(months, int) else _col(months)
    return F.array_max(F.slice(_col(values), 1, months))


def history_count_over(values, threshold: int) -> Column:
    """Months whose days past due exceed ``threshold``."""
    return F.size(F.filter(_col(values), lambda x: x > F.lit(threshold)))


def history_prefix(c, months) -> Column:
    """The first ``months`` tokens of a history as text."""
    months = F.lit(months) if isinstance(months, int) else _col(months)
    return F.substring(_col(c), F.lit(1), months * F.lit(TOKEN_WIDTH))


def first_slot(tokens, code: str) -> Column:
    """0-based slot of the first token equal to ``code``; NULL when absent."""
    pos = F.array_position(_col(tokens), F.lit(code))
    return F.when(pos > 0, pos - 1)


def literal_tokens(tokens) -> Column:
    """Tokens as the source's text comparison saw them: sentinels spelt out."""
    t = _col(tokens)
    return F.transform(
        t,
        lambda x: F.when(x == "DDD", F.lit(str(NOT_REPORTED_SENTINELS["DDD"])))
        .when(x == "XXX", F.lit(str(NOT_REPORTED_SENTINELS["XXX"])))
        .otherwise(x),
    )
