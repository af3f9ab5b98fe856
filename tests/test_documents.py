"""Document-store semantics: absent versus null, type-strict comparisons and bulk edits."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import documents as d
from ledgerloom.operators import documents as ops
from ledgerloom.plans import users

# Made-up user documents covering absent, null, numeric and text values.
DOCS = [
    (1, {"age": 26}),
    (2, {"age": 5}),
    (3, {"age": None}),
    (4, {}),
    (5, {"age": "26", "hobbies": ["chess", "go", "chess"]}),
    (6, {"age": 70, "hobbies": [], "debt": 10, "balance": 5}),
    (7, {"age": 12, "debt": 1, "balance": None, "address": {"street": "s"}}),
    (8, {"age": 90, "balance": 0, "name": None, "address": "elsewhere"}),
]


@pytest.fixture(scope="module")
def coll(spark):
    rows = [(i, json.dumps(b)) for i, b in DOCS]
    return spark.createDataFrame(rows, "doc_id long, body string").select("doc_id", d.parse_document("body").alias("doc"))


def _flags(coll, expr):
    return {r["doc_id"]: r["f"] for r in coll.select("doc_id", expr.alias("f")).collect()}


def test_truth_table(coll):
    doc = F.col("doc")
    ex = _flags(coll, d.doc_exists(doc, "age"))
    eq = _flags(coll, d.doc_eq(doc, "age", 26))
    ne = _flags(coll, d.doc_ne(doc, "age", 26))
    lte = _flags(coll, d.doc_range(doc, "age", lte=10))
    nlte = _flags(coll, d.doc_not(d.doc_range(doc, "age", lte=10)))
    assert [ex[i] for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert [eq[i] for i in (1, 2, 3, 4, 5)] == [True, False, False, False, False]
    assert [ne[i] for i in (1, 2, 3, 4, 5)] == [False, True, True, True, True]
    assert [lte[i] for i in (1, 2, 3, 4)] == [False, True, False, False]
    assert [nlte[i] for i in (1, 2, 3, 4)] == [True, False, True, True]


def test_field_comparison_orders_null_lowest(coll):
    got = _flags(coll, d.doc_compare_fields(F.col("doc"), "debt", ">", "balance"))
    assert got[6] is True and got[7] is True and got[1] is False


def _bodies(df):
    return {r["doc_id"]: json.loads(r["body"]) for r in users.to_bodies(df).collect()}


def test_push_pull_rename_unset(coll):
    pushed = _bodies(users.push_reading(coll))
    assert pushed[2] == {"age": 5, "hobbies": ["reading"]}
    assert pushed[7]["hobbies"] == ["reading"]
    assert pushed[5] == {"age": "26", "hobbies": ["chess", "go", "chess"]}
    pulled = _bodies(users.pull_chess(coll))
    assert pulled[5]["hobbies"] == ["go"]
    renamed = _bodies(users.rename_debt(coll))
    assert renamed[6] == {"age": 70, "hobbies": [], "liability": 10, "balance": 5}
    assert "liability" not in renamed[1]
    unset = _bodies(users.unset_empty_hobbies(coll))
    assert "hobbies" not in unset[6] and unset[5]["hobbies"] == ["chess", "go", "chess"]


def test_increment_keeps_null_and_starts_absent_at_zero(coll):
    inc = _bodies(users.increment_balance(coll))
    assert inc[1]["balance"] == 100 and inc[6]["balance"] == 105 and inc[7]["balance"] is None and inc[8]["balance"] == 100


def test_first_match_and_deletes(coll):
    assert _bodies(users.zero_first_null_age(coll))[3] == {"age": 0}
    replaced = _bodies(users.replace_first_nameless(coll))
    assert replaced[1] == {"name": "Unknown"} and replaced[2] == {"age": 5}
    assert 8 not in _bodies(users.delete_first_elder(coll))
    assert 8 not in _bodies(users.delete_zero_balances(coll)) and 7 in _bodies(users.delete_zero_balances(coll))


def test_include_projection(coll):
    proj = {r["doc_id"]: json.loads(r["b"]) for r in coll.select(
        "doc_id", F.to_json(ops.project_fields("doc", include=["name", "address.zip"])).alias("b")).collect()}
    assert proj[7] == {"address": {}} and proj[8] == {"name": None} and proj[1] == {}


def test_mixed_projection_is_rejected():
    with pytest.raises(ValueError):
        ops.project_fields(F.col("doc"), include=["a"], exclude=["b"])


def test_batch_applies_in_order(coll):
    out = _bodies(users.update_batch(coll))
    assert 8 not in out
    assert out[2]["hobbies"] == ["reading"] and out[6]["segment"] == "senior"
    assert out[5]["hobbies"] == ["go"]


def test_parse_typed_columns(coll):
    rows = {r["doc_id"]: r for r in users.parse_users(coll).collect()}
    assert rows[5]["age"] is None and rows[5]["hobbies"] == ["chess", "go", "chess"]
    assert rows[3]["age_present"] and not rows[4]["age_present"]
