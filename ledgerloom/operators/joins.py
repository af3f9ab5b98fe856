"""Join building blocks.

Only one-row frames carry a broadcast hint. Everything else is left to the planner,
which knows the sizes and re-plans at run time, so no result or plan depends on a row
count read here.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left join; unlike pandas, NULL keys never match. Duplicate right keys multiply rows."""
    return left.join(right, on, "left")


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def semi_join(left: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``keys`` (no duplication)."""
    return left.join(keys, on, "left_semi")


def role_lookup(df: DataFrame, dim: DataFrame, roles: dict[str, str], key: str = "entity_id",
                value: str = "entity_name") -> DataFrame:
    """Name each party: for every ``role_column -> output_column``, look up ``value``.

    The dimension is reduced to one row per key first (the smallest value), so a
    repeated key never multiplies rows; all roles join that one projection.
    """
    names = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_role_key")).agg(F.min(value).alias("_role_value"))
    out = df
    for role_col, out_col in roles.items():
        side = names.select(F.col("_role_key").alias(f"_key_{out_col}"), F.col("_role_value").alias(f"_value_{out_col}"))
        out = out.join(side, F.col(role_col) == F.col(f"_key_{out_col}"), "left")
        out = out.withColumn(out_col, F.col(f"_value_{out_col}")).drop(f"_key_{out_col}", f"_value_{out_col}")
    return out


def pivot_attributes(
    kv: DataFrame,
    on: str,
    keys: Sequence[str],
    order_col: str,
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Long-form attributes as one row per ``on`` with a column per key.

    NULL and empty values are ignored; per entity and key the row with the
    highest ``order_col`` wins (then the greatest value). The pivot is written
    as conditional ``max_by`` aggregates, so it needs no distinct-key pass and
    aggregates partially before its single shuffle.
    """
    usable = kv.where(F.col(value_col).isNotNull() & (F.col(value_col) != "") & F.col(key_col).isin(*keys))
    aggs = []
    for k in keys:
        hit = F.col(key_col) == F.lit(k)
        aggs.append(
            F.max_by(
                F.when(hit, F.col(value_col)),
                F.when(hit, F.struct(F.col(order_col), F.col(value_col))),
            ).alias(k)
        )
    return usable.groupBy(on).agg(*aggs)


def attach_attributes(
    df: DataFrame,
    kv: DataFrame,
    on: str,
    keys: Sequence[str],
    order_col: str,
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Attach long-form attributes as columns, one per key, with one left join."""
    return df.join(pivot_attributes(kv, on, keys, order_col, key_col, value_col), on, "left")


def first_match_lookup(
    df: DataFrame,
    table: DataFrame,
    key_value: str,
    match_col: str,
    order_col: str,
    value_col: str,
    out_col: str,
    case_blind: bool = True,
) -> DataFrame:
    """Spreadsheet-style exact lookup of a fixed key: first row (by ``order_col``) wins.

    The table is reduced to that one row, whose value joins as a scalar.
    """
    fold = F.lower if case_blind else (lambda c: c)
    found = table.where(fold(F.col(match_col)) == fold(F.lit(key_value))).agg(F.min_by(value_col, order_col).alias(out_col))
    return df.withColumn(out_col, found.scalar())


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` equals the column maximum, ties kept.

    The maximum is a global aggregate (partial per partition, then one row);
    the rows are kept with a semi join on that one-row result.
    """
    top = df.agg(F.max(col).alias(col)).where(F.col(col).isNotNull())
    return df.join(F.broadcast(top), col, "left_semi")


def first_per_group(df: DataFrame, keys: Iterable[str], order: Sequence[Column]) -> DataFrame:
    """First row per group in ``order`` (NULLs last); planned as a group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
