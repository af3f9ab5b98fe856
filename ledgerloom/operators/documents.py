"""Bulk document updates: each takes a collection and returns its next snapshot.

A collection is a DataFrame of ``(id, doc)`` where ``doc`` is a ``VARIANT``
JSON object. Point writes of a document store become column expressions: the
object is viewed as ``map<string, variant>``, edited with map functions and
rebuilt with ``to_variant_object``, which keeps explicit JSON nulls. "First
match" operations find the smallest id with a global aggregate (one row) and
join back on the id, so no task ever sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import documents as d
from ledgerloom.functions.common import as_col

Edit = Callable[[Column], Column]


def as_map(doc) -> Column:
    return as_col(doc).try_cast("map<string,variant>")


def from_map(m: Column) -> Column:
    return F.to_variant_object(m)


def json_value(value) -> Column:
    """A Python value (text, number, bool, None, list, dict) as a variant."""
    import json

    return F.parse_json(F.lit(json.dumps(value)))


def _without(m: Column, *keys: str) -> Column:
    return F.map_filter(m, lambda k, v: ~k.isin(*keys))


def set_field(key: str, value) -> Edit:
    """``$set``: add or replace a top-level key."""
    v = value if isinstance(value, Column) else json_value(value)
    return lambda doc: from_map(F.map_concat(_without(as_map(doc), key), F.create_map(F.lit(key), v)))


def unset_field(key: str) -> Edit:
    """``$unset``: remove a top-level key if present."""
    return lambda doc: from_map(_without(as_map(doc), key))


def rename_field(old: str, new: str) -> Edit:
    """``$rename``: move the value (null included) to a new key; no-op without the key."""

    def edit(doc):
        m = as_map(doc)
        moved = F.map_concat(_without(m, old, new), F.create_map(F.lit(new), F.element_at(m, F.lit(old))))
        return F.when(d.exists(doc, old), from_map(moved)).otherwise(doc)

    return edit


def inc_field(key: str, by: int | float) -> Edit:
    """``$inc``: add to a number; an absent field starts at 0; a null or non-number is left as is."""

    def edit(doc):
        if isinstance(by, int):
            as_int = (F.coalesce(d.integer(doc, key), F.lit(0)) + F.lit(by)).cast("variant")
        else:
            as_int = (F.coalesce(d.integer(doc, key).cast("double"), F.lit(0.0)) + F.lit(by)).cast("variant")
        as_num = (d.number(doc, key) + F.lit(by)).cast("variant")
        new_value = F.when(~d.exists(doc, key) | d.is_integer(doc, key), as_int).otherwise(as_num)
        edited = set_field(key, new_value)(doc)
        return F.when(~d.exists(doc, key) | d.is_number(doc, key), edited).otherwise(doc)

    return edit


def push_item(key: str, item) -> Edit:
    """``$push``: append to an array, creating it when absent; null or non-array is left as is."""

    def edit(doc):
        items = F.try_variant_get(as_col(doc), f"$.{key}", "array<variant>")
        appended = F.array_append(F.coalesce(items, F.array().cast("array<variant>")), json_value(item))
        edited = set_field(key, F.to_variant_object(appended))(doc)
        return F.when(~d.exists(doc, key) | d.is_array(doc, key), edited).otherwise(doc)

    return edit


def pull_item(key: str, item: str) -> Edit:
    """``$pull``: remove every array item equal to the text ``item`` (case-sensitive)."""

    def edit(doc):
        items = F.try_variant_get(as_col(doc), f"$.{key}", "array<variant>")
        kept = F.filter(
            items,
            lambda x: ~F.coalesce(
                (F.schema_of_variant(x) == F.lit("STRING")) & (F.variant_get(x, "$", "string") == F.lit(item)),
                F.lit(False),
            ),
        )
        edited = set_field(key, F.to_variant_object(kept))(doc)
        return F.when(d.is_array(doc, key), edited).otherwise(doc)

    return edit


def apply_edits(doc: Column, edits: list[Edit]) -> Column:
    for e in edits:
        doc = e(doc)
    return doc


def _edited(df: DataFrame, hit: Column, changed: Column, doc_col: str) -> dict[str, Column]:
    """Columns after an edit: where ``hit``, the changed document and, if ``df`` has one, its ``body`` text."""
    columns = {doc_col: F.when(hit, changed).otherwise(F.col(doc_col))}
    if "body" in df.columns:
        columns["body"] = F.when(hit, F.to_json(changed)).otherwise(F.col("body"))
    return columns


def update_many(df: DataFrame, cond: Callable[[Column], Column], edits: list[Edit], doc_col: str = "doc") -> DataFrame:
    """``updateMany``: apply ``edits`` in order to every matching document."""
    doc = F.col(doc_col)
    return df.withColumns(_edited(df, F.coalesce(cond(doc), F.lit(False)), apply_edits(doc, edits), doc_col))


def _first_id(df: DataFrame, cond: Callable[[Column], Column], id_col: str, doc_col: str) -> DataFrame:
    """The smallest matching id as a one-row frame (empty when nothing matches)."""
    hits = df.where(F.coalesce(cond(F.col(doc_col)), F.lit(False)))
    return hits.agg(F.min(id_col).alias("_first_id")).where(F.col("_first_id").isNotNull())


def update_one(
    df: DataFrame, cond: Callable[[Column], Column], edits: list[Edit], id_col: str = "doc_id", doc_col: str = "doc"
) -> DataFrame:
    """``updateOne``: edit only the matching document with the smallest id."""
    first = F.broadcast(_first_id(df, cond, id_col, doc_col))
    joined = df.join(first, df[id_col] == first["_first_id"], "left")
    hit = F.col("_first_id").isNotNull()
    doc = F.col(doc_col)
    return joined.withColumns(_edited(df, hit, apply_edits(doc, edits), doc_col)).drop("_first_id")


def replace_one(
    df: DataFrame, cond: Callable[[Column], Column], body, id_col: str = "doc_id", doc_col: str = "doc"
) -> DataFrame:
    """``replaceOne``: swap the whole body of the first matching document, keeping its id."""
    new_body = body if isinstance(body, Column) else json_value(body)
    return update_one(df, cond, [lambda _doc: new_body], id_col, doc_col)


def delete_one(df: DataFrame, cond: Callable[[Column], Column], id_col: str = "doc_id", doc_col: str = "doc") -> DataFrame:
    """``deleteOne``: drop the matching document with the smallest id."""
    first = F.broadcast(_first_id(df, cond, id_col, doc_col))
    return df.join(first, df[id_col] == first["_first_id"], "left_anti")


def delete_many(df: DataFrame, cond: Callable[[Column], Column], doc_col: str = "doc") -> DataFrame:
    """``deleteMany``: drop every matching document."""
    return df.where(~F.coalesce(cond(F.col(doc_col)), F.lit(False)))


def project_include(doc, include: list[str]) -> Column:
    """Include projection: keep the listed top-level or dotted fields.

    A dotted path keeps its parent only when the parent is an object, reduced
    to the listed children (``{}`` when it holds none of them); a parent that
    is not an object is dropped. Absent fields stay absent; nulls are kept.
    """
    doc = as_col(doc)
    top = as_map(doc)
    plain = [p for p in include if "." not in p]
    nested: dict[str, list[str]] = {}
    for p in include:
        if "." in p:
            parent, child = p.split(".", 1)
            nested.setdefault(parent, []).append(child)
    parts = [F.map_filter(top, lambda k, v: k.isin(*plain))] if plain else []
    for parent, children in nested.items():
        sub = F.map_filter(as_map(d.field(doc, parent)), lambda k, v: k.isin(*children))
        entry = F.when(
            d.is_object(doc, parent), F.create_map(F.lit(parent), F.to_variant_object(sub))
        ).otherwise(F.create_map().cast("map<string,variant>"))
        parts.append(entry)
    merged = parts[0] if len(parts) == 1 else F.map_concat(*parts)
    return from_map(merged)


def project_fields(doc, include: list[str] | None = None, exclude: list[str] | None = None) -> Column:
    """Projection as a document store applies it; mixing include and exclude is rejected."""
    if include and exclude:
        raise ValueError("a projection cannot mix include and exclude")
    if include:
        return project_include(doc, include)
    if exclude:
        return from_map(F.map_filter(as_map(doc), lambda k, v: ~k.isin(*exclude)))
    return as_col(doc)
