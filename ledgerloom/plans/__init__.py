"""End-to-end jobs built from the functions, operators and sources.

Some jobs ship a DuckDB statement that states the same result over the same
tables; tests compare the Spark job with it. ``duckdb_statement(name)`` loads one.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
