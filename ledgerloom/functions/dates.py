"""Date and time columns: day-first parsing, month shifts, ages and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layouts accepted in bureau extracts, tried in this order.
DAY_FIRST_PATTERNS = (
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
)
TWO_DIGIT_YEAR_PATTERN = r"^\d{2}-\d{2}-\d{2}$"
# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

# Mean length of a month in days (365.2425 / 12), used to age a report.
MEAN_MONTH_DAYS = 30.436875


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c) -> Column:
    """Text such as ``31-03-2023``, ``31/03/2023`` or ``31-03-23`` to a date.

    The whole text must match one layout (two-digit day and month, no blanks)
    and name a real day; anything else, NULL and empty text give NULL.
    """
    c = _col(c)
    out = None
    for regex, fmt in DAY_FIRST_PATTERNS:
        branch = F.when(c.rlike(regex), F.try_to_date(c, fmt))
        out = branch if out is None else out.when(c.rlike(regex), F.try_to_date(c, fmt))
    yy = F.substring(c, 7, 2)
    century = F.when(yy.cast("int") < TWO_DIGIT_YEAR_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    widened = F.concat(F.substring(c, 1, 6), century, yy)
    return out.when(c.rlike(TWO_DIGIT_YEAR_PATTERN), F.try_to_date(widened, "dd-MM-yyyy"))


def parse_datetime(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse the leading part of text that may carry a fraction or zone after it.

    Only the first ``len(fmt)`` characters are read, as UTC whatever the session
    time zone; unreadable text gives NULL.
    """
    c = _col(c)
    head = F.substring(c, 1, len(fmt.replace("'", "")))
    if "H" in fmt:
        return F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit(f"{fmt}X"))
    return F.try_to_date(head, fmt)


def parse_any_date(c, formats=("dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd")) -> Column:
    """First format that reads the text wins (explicit, day first)."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def shift_months(date_col, months) -> Column:
    """Add (or with a negative count, subtract) whole months, clamped to month end."""
    months = F.lit(months) if isinstance(months, int) else _col(months)
    return F.add_months(_col(date_col), months)


def year_gap(date_col, as_of: dt.date) -> Column:
    """Calendar years from ``date_col`` to ``as_of``."""
    return F.lit(as_of.year) - F.year(_col(date_col))


def months_elapsed(date_col, as_of: dt.date) -> Column:
    """Days from ``date_col`` to ``as_of`` over the mean month, truncated toward zero."""
    days = F.datediff(F.lit(as_of), _col(date_col))
    return (days / F.lit(MEAN_MONTH_DAYS)).cast("int")


def utc_wall_clock(ts_col) -> Column:
    """An instant as UTC wall-clock time (``timestamp_ntz``), whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts_col).cast("timestamp_ntz"))


def from_utc_wall_clock(ntz_col) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) back to an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(ntz_col)).cast("timestamp")


def utc_day(ts_col) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts_col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def local_minute_label(instant: dt.datetime, offset_minutes: int = 330, fmt: str = "%Y-%m-%d %H:%M:00") -> str:
    """Label of a UTC instant in a fixed-offset local time, seconds zeroed.

    The default offset is +05:30. Used for report folder names, which are
    computed once per run from the run's bounds.
    """
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    local = instant.astimezone(dt.timezone(dt.timedelta(minutes=offset_minutes)))
    return local.replace(second=0, microsecond=0).strftime(fmt)


def to_local_minute(ts_col, offset: str = "+05:30") -> Column:
    """Wall-clock time of an instant at a fixed offset, truncated to the minute (timestamp_ntz)."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(offset), utc_wall_clock(ts_col))
    return F.date_trunc("minute", local).cast("timestamp_ntz")


def format_datetime(ts_col, fmt: str) -> Column:
    return F.date_format(_col(ts_col), fmt)
