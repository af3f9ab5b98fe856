"""Text columns: case, stripping, code search and storage URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c) -> Column:
    """Upper-case with Unicode rules."""
    return F.upper(_col(c))


def strip_chars(c, chars: str = "[]'\"") -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def contains_any(c, codes) -> Column:
    """True when any code occurs in the text; NULL text counts as false."""
    codes = [codes] if isinstance(codes, str) else list(codes)
    hit = None
    for code in codes:
        part = F.instr(_col(c), code) > 0
        hit = part if hit is None else (hit | part)
    return F.coalesce(hit, F.lit(False))


def find_code(c, codes) -> Column:
    """1-based position of the first code that occurs (earlier codes win), else 0."""
    codes = [codes] if isinstance(codes, str) else list(codes)
    out = F.lit(0)
    for code in reversed(codes):
        pos = F.coalesce(F.instr(_col(c), code), F.lit(0))
        out = F.when(pos > 0, pos).otherwise(out)
    return out


def split_uri(c) -> tuple[Column, Column]:
    """Authority and path (without the leading slash) of a storage URI."""
    uri = _col(c)
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)/?([^?#]*)"
    return tuple(F.when(uri.rlike(pattern), F.regexp_extract(uri, pattern, group)) for group in (1, 2))


def blank_to_null(c) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
