"""Document-store predicates over schemaless JSON documents held as ``VARIANT``.

A field is *absent* when its key is missing and *null* when it holds JSON
null; only JSON numbers are numbers (the text ``"26"`` is not). Predicates
follow document-store semantics: comparisons never match null, absent or a
value of another type, while negations (``ne``, ``nin``, ``not``) match them.
Every predicate returns a non-NULL boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.common import as_col

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse_document(text) -> Column:
    """JSON text to a variant; text that is not JSON gives NULL."""
    return F.try_parse_json(as_col(text))


def _path(path: str) -> str:
    return "$" + "".join(f".{p}" for p in path.split("."))


def field(doc, path: str) -> Column:
    """The value at a dotted, case-sensitive path; SQL NULL when absent."""
    return F.try_variant_get(as_col(doc), _path(path), "variant")


def value_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def exists(doc, path: str) -> Column:
    """The key exists, even when it holds null."""
    return field(doc, path).isNotNull()


def is_null_value(doc, path: str) -> Column:
    """The key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(field(doc, path)), F.lit(False))


def is_number(doc, path: str) -> Column:
    return F.coalesce(value_type(field(doc, path)).rlike(_NUMBER_TYPES), F.lit(False))


def is_integer(doc, path: str) -> Column:
    return F.coalesce(value_type(field(doc, path)).rlike(_INTEGER_TYPES), F.lit(False))


def is_text(doc, path: str) -> Column:
    return F.coalesce(value_type(field(doc, path)) == F.lit("STRING"), F.lit(False))


def is_array(doc, path: str) -> Column:
    return F.coalesce(value_type(field(doc, path)).startswith("ARRAY"), F.lit(False))


def is_object(doc, path: str) -> Column:
    return F.coalesce(value_type(field(doc, path)).startswith("OBJECT"), F.lit(False))


def number(doc, path: str) -> Column:
    """The numeric value as a double, NULL unless the field is a JSON number."""
    return F.when(is_number(doc, path), F.try_variant_get(as_col(doc), _path(path), "double"))


def integer(doc, path: str) -> Column:
    """The value as a long, NULL unless the field is an integer JSON number."""
    return F.when(is_integer(doc, path), F.try_variant_get(as_col(doc), _path(path), "bigint"))


def text(doc, path: str) -> Column:
    """The value as text, NULL unless the field is a JSON string."""
    return F.when(is_text(doc, path), F.try_variant_get(as_col(doc), _path(path), "string"))


def text_items(doc, path: str) -> Column:
    """The text items of an array field, NULL when absent or not an array."""
    items = F.try_variant_get(as_col(doc), _path(path), "array<variant>")
    strings = F.filter(items, lambda x: value_type(x) == F.lit("STRING"))
    return F.when(is_array(doc, path), F.transform(strings, lambda x: F.variant_get(x, "$", "string")))


def _literal_match(doc, path: str, value) -> Column:
    if isinstance(value, bool):
        raise TypeError("boolean literals are not supported")
    if isinstance(value, (int, float)):
        return is_number(doc, path) & (number(doc, path) == F.lit(float(value)))
    if isinstance(value, str):
        return is_text(doc, path) & (text(doc, path) == F.lit(value))
    if value is None:
        return is_null_value(doc, path)
    raise TypeError(f"unsupported literal {value!r}")


def doc_eq(doc, path: str, value) -> Column:
    """``{path: value}`` / ``$eq``; a null literal matches null values only."""
    return F.coalesce(_literal_match(doc, path, value), F.lit(False))


def doc_ne(doc, path: str, value) -> Column:
    """``$ne``: also true for null, absent and other types."""
    return ~doc_eq(doc, path, value)


def doc_in(doc, path: str, values) -> Column:
    hit = F.lit(False)
    for v in values:
        hit = hit | doc_eq(doc, path, v)
    return hit


def doc_nin(doc, path: str, values) -> Column:
    return ~doc_in(doc, path, values)


def doc_range(doc, path: str, gt=None, gte=None, lt=None, lte=None) -> Column:
    """``$gt``/``$gte``/``$lt``/``$lte`` on numbers; null, absent and text never match."""
    x = number(doc, path)
    cond = is_number(doc, path)
    if gt is not None:
        cond = cond & (x > F.lit(float(gt)))
    if gte is not None:
        cond = cond & (x >= F.lit(float(gte)))
    if lt is not None:
        cond = cond & (x < F.lit(float(lt)))
    if lte is not None:
        cond = cond & (x <= F.lit(float(lte)))
    return F.coalesce(cond, F.lit(False))


def doc_exists(doc, path: str, flag: bool = True) -> Column:
    return exists(doc, path) if flag else ~exists(doc, path)


def doc_not(pred: Column) -> Column:
    """``$not``: true wherever the inner predicate is not true (null and absent included)."""
    return ~F.coalesce(pred, F.lit(False))


def doc_and(*preds: Column) -> Column:
    out = F.lit(True)
    for p in preds:
        out = out & F.coalesce(p, F.lit(False))
    return out


def doc_or(*preds: Column) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def _type_rank(doc, path: str) -> Column:
    """Cross-type sort order: null/absent < numbers < text < objects < arrays < booleans."""
    t = value_type(field(doc, path))
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(1))
        .when(t.rlike(_NUMBER_TYPES), F.lit(2))
        .when(t == "STRING", F.lit(3))
        .when(t.startswith("OBJECT"), F.lit(4))
        .when(t.startswith("ARRAY"), F.lit(5))
        .when(t == "BOOLEAN", F.lit(8))
        .otherwise(F.lit(9))
    )


def doc_compare_fields(doc, a: str, op: str, b: str) -> Column:
    """``$expr`` comparison of two fields with cross-type ordering (null lowest)."""
    ra, rb = _type_rank(doc, a), _type_rank(doc, b)
    na, nb = number(doc, a), number(doc, b)
    ta, tb = text(doc, a), text(doc, b)
    same_num = (ra == 2) & (rb == 2)
    same_text = (ra == 3) & (rb == 3)
    ops = {
        ">": lambda x, y: x > y,
        ">=": lambda x, y: x >= y,
        "<": lambda x, y: x < y,
        "<=": lambda x, y: x <= y,
        "==": lambda x, y: x == y,
    }
    cmp = ops[op]
    out = (
        F.when(ra != rb, cmp(ra, rb))
        .when(same_num, cmp(na, nb))
        .when(same_text, cmp(ta, tb))
        .when(ra == 1, cmp(F.lit(0), F.lit(0)))
        .otherwise(F.lit(False))
    )
    return F.coalesce(out, F.lit(False))
