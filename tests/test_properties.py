"""Properties on generated account rows: brute-force agreement and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SCHEMA = (
    "applicant_id string, self_indicator boolean, credit_grantor string, account_type string, "
    "date_reported string, date_closed string, dpd_history string, status_history string, "
    "write_off_amount double, account_status string, current_balance string, overdue_amount string"
)

token = st.sampled_from(["000", "030", "095", "120", "XXX", "DDD", "STD", "7", "999"])
history = st.one_of(st.none(), st.lists(token, max_size=8).map("".join))
status = st.sampled_from([None, "Closed", "Active", "Written Off", "closed", "Settled"])
amount = st.sampled_from([None, "", "1,000", "2,71,944", "12.9", "abc"])
row = st.tuples(
    st.sampled_from(["A", "B", "C", "HOT", "HOT", "HOT"]),
    st.sampled_from([True, False, None]),
    history,
    status,
    amount,
)


def _max_dpd(h):
    if h is None:
        return None
    vals = [int(t) for t in (h[i:i + 3] for i in range(0, len(h), 3)) if re.fullmatch(r"[0-9]{3}", t)]
    return max(vals) if vals else None


def _amount(a):
    if a is None:
        return None
    try:
        return int(float(a.replace(",", "")))
    except ValueError:
        return None


def _brute(rows):
    out = {}
    for app, own, hist, stat, over in rows:
        o = out.setdefault(app, {"own": None, "other": None, "npa": 0})
        m = _max_dpd(hist)
        side = "own" if own is True else "other"
        if m is not None:
            o[side] = m if o[side] is None else max(o[side], m)
        if stat != "Closed" and m is not None and m >= 90 and _amount(over) is not None:
            o["npa"] += _amount(over)
    return {k: (v["own"] or 0, v["other"] or 0, v["npa"], "Yes" if v["npa"] > 0 else "No") for k, v in out.items()}


def _frame(spark, rows, parts):
    full = [(a, o, "X", "T", "01-01-2024", None, h, None, None, s, None, v) for a, o, h, s, v in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


# Made-up user documents: each field absent, null, a number or text.
json_value = st.one_of(st.none(), st.integers(-5, 200_000), st.sampled_from([26, 30, 10, 10.5, 26.0]),
                       st.sampled_from(["26", "", "abc"]))


@st.composite
def user_doc(draw):
    doc = {}
    for key in ("age", "debt", "balance"):
        if draw(st.booleans()):
            doc[key] = draw(json_value)
    if draw(st.booleans()):
        doc["address"] = draw(st.sampled_from([{"zip": "1"}, {"zip": None}, {}, "street", None]))
    return doc


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _expected(doc):
    age = doc.get("age")
    lte10 = _num(age) and age <= 10
    debt, bal = doc.get("debt", None), doc.get("balance", None)

    def rank(v):
        # Document-store type order: null/absent < numbers < text < objects.
        return 1 if v is None else 2 if _num(v) else 3 if isinstance(v, str) else 4

    if rank(debt) != rank(bal):
        gt = rank(debt) > rank(bal)
    elif rank(debt) in (2, 3):
        gt = debt > bal
    else:
        gt = False
    address = doc.get("address")
    return (
        "age" in doc,
        _num(age) and age == 26,
        not (_num(age) and age == 26),
        _num(age) and age in (26, 30),
        not (_num(age) and age in (26, 30)),
        lte10,
        not lte10,
        gt,
        isinstance(address, dict) and "zip" in address,
        lte10 or (_num(debt) and debt > 100_000),
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(user_doc(), min_size=1, max_size=30))
def test_predicates_match_document_rules(spark, docs):
    import json

    from ledgerloom.functions.documents import parse_document
    from ledgerloom.plans.users import predicate_flags

    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    coll = spark.createDataFrame(rows, "doc_id long, body string").select("doc_id", parse_document("body").alias("doc"))
    got = {r["doc_id"]: tuple(r)[1:] for r in predicate_flags(coll).collect()}
    assert got == {i: _expected(d) for i, d in enumerate(docs)}


@st.composite
def editable_doc(draw):
    doc = draw(user_doc())
    choice = draw(st.sampled_from(["absent", "null", "text", "list"]))
    if choice == "null":
        doc["hobbies"] = None
    elif choice == "text":
        doc["hobbies"] = "chess"
    elif choice == "list":
        doc["hobbies"] = draw(st.lists(st.sampled_from(["chess", "go", "Chess", "reading"]), max_size=4))
    return doc


def _batch(doc):
    doc = dict(doc)
    if isinstance(doc.get("hobbies"), list):
        doc["hobbies"] = [h for h in doc["hobbies"] if h != "chess"]
    age = doc.get("age")
    if _num(age) and age < 18:
        if "hobbies" not in doc:
            doc["hobbies"] = ["reading"]
        elif isinstance(doc["hobbies"], list):
            doc["hobbies"] = doc["hobbies"] + ["reading"]
    if _num(age) and age >= 60:
        doc["segment"] = "senior"
    if _num(doc.get("balance")) and doc["balance"] == 0:
        return None
    return doc


def _increment(doc):
    doc = dict(doc)
    if "balance" not in doc:
        doc["balance"] = 100
    elif _num(doc["balance"]):
        doc["balance"] = doc["balance"] + 100
    return doc


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(editable_doc(), min_size=1, max_size=30))
def test_batch_and_increment_match_python(spark, docs):
    import json

    from ledgerloom.functions.documents import parse_document
    from ledgerloom.plans import users

    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    coll = spark.createDataFrame(rows, "doc_id long, body string").select("doc_id", parse_document("body").alias("doc"))
    batch = {r["doc_id"]: json.loads(r["body"]) for r in users.to_bodies(users.update_batch(coll)).collect()}
    want = {i: out for i, d in enumerate(docs) if (out := _batch(d)) is not None}
    assert batch == want
    inc = {r["doc_id"]: json.loads(r["body"]) for r in users.to_bodies(users.increment_balance(coll)).collect()}
    assert inc == {i: _increment(d) for i, d in enumerate(docs)}
