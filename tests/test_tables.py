"""Deals, loan documents, formats, ordering and quantiles against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerloom.functions.lists import list_count, list_sum
from ledgerloom.operators.ordering import delete_slice, slice_rows, with_positions
from ledgerloom.plans import deals, loan_reports


def test_list_helpers(spark):
    df = spark.createDataFrame([('["1.5","2",""]', None), ("[]", ""), (None, "a,b"), ('["x"]', "a")], "s string, l string")
    rows = df.select(list_sum("s").alias("s"), list_count("l").alias("n")).collect()
    assert [r["s"] for r in rows] == [Decimal("3.5"), Decimal("0"), Decimal("0"), None]
    assert [r["n"] for r in rows] == [0, 1, 2, 1]


DEAL_COLS = ["id", "type", "amount", "investor_id", "investor_value", "investor_amount"]


def test_investor_slots_and_exposure(spark):
    deals_df = spark.createDataFrame(
        [
            ("d1", "Ptc::Transaction", 1000.0, "e1,e2", "60,40", None),
            ("d2", "Securitization", 100.0, "e1,e2,e3,e4,e5", "10,10,10,10,60", None),
            ("d3", "Assignment::Transaction", 50.0, "e9", "100", 55.123456),
            ("d4", "CoLending::Transaction", 10.0, "e1", "100", 5.0),
            ("d5", "Ptc::Transaction", None, "e1", "n/a", None),
        ],
        "id string, type string, amount double, investor_id string, investor_value string, investor_amount double",
    )
    entities = spark.createDataFrame([("e1", "One"), ("e2", "Two")], "entity_id string, entity_name string")
    got = {r["investor_id"]: (r["investor_name"], r["slots"], r["total_amount"])
           for r in deals.investor_exposure(deals_df, entities).collect()}
    assert got["e1"] == ("One", 3, Decimal("610.00000"))
    assert got["e2"] == ("Two", 2, Decimal("410.00000"))
    assert got["e9"] == (None, 1, Decimal("55.12346"))
    assert "e5" not in got


def test_top_deals_orders_nulls_last(spark):
    df = spark.createDataFrame([(f"d{i:02d}", float(i % 4) if i % 5 else None) for i in range(30)], "id string, amount double")
    got = deals.top_deals(df, 10).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    want = sorted([(-(a if a is not None else -1e9), i) for i, a in [(r["id"], r["amount"]) for r in df.collect()]])[:10]
    assert [r["id"] for r in got] == [i for _, i in want]


def test_first_case_blind_rate(spark):
    rates = spark.createDataFrame(
        [(1, "EUR", 2.0), (2, "usd", 3.0), (3, "USD", 4.0), (4, "Usd ", 5.0)], "row_no long, currency string, rate double"
    )
    df = spark.createDataFrame([("a", 10.0), ("b", None)], "id string, amount double")
    got = {r["id"]: r["converted_amount"] for r in deals.convert_amounts(df, rates).collect()}
    assert got == {"a": 30.0, "b": None}


LOAN_SCHEMA = (
    "_id string, _type string, transaction_state string, client_name string, deal_name string, customer_id string, "
    "loan_type string, security_type string, rating string, facility_limit decimal(18,5), processing_fee double, "
    "moratorium int, tenor int, tenor_in_months int, availability_period int, tranches_count int, created_at timestamp, "
    "disbursement_date date, repayment_type string, interest_repayment_frequency string, principal_repayment_frequency string, "
    "interest struct<effective_interest_rate:double,type:string,spread:double,spread_reset_frequency:string>, "
    "protection struct<security:struct<charge_type:string,security_cover:double>,corporate_guarantee:array<string>,"
    "promoter_guarantee:array<string>>, tranches array<struct<amount:decimal(18,5),state:string>>"
)


def _loan(doc_id, tranches, interest, protection, fee=2.5):
    return (doc_id, "TermLoan::Transaction", "matured", "C", "D", "X", "term", "s", "A", Decimal("100"), fee,
            0, 12, 12, 3, 1, dt.datetime(2022, 1, 1), dt.date(2022, 1, 2), "r", "m", "q", interest, protection, tranches)


def test_term_loan_flattening(spark):
    rows = [
        _loan("a", [(Decimal(10), "disbursed"), (Decimal(5), "pending"), (Decimal(7), "disbursed")],
              (9.5, "floating", 1.0, "monthly"), (("first", 1.5), ["g"], ["p"])),
        _loan("b", [], (9.5, "fixed", 1.0, "monthly"), None, fee=None),
        _loan("c", None, None, ((None, None), [], None)),
    ]
    docs = spark.createDataFrame(rows, LOAN_SCHEMA)
    got = {r["doc_id"]: r for r in loan_reports.term_loan_report(docs).collect()}
    assert (got["a"]["disbursed_amount"], got["a"]["tranche"]) == (Decimal("17.00000"), "Tranche2")
    assert got["a"]["guarantees"] == "Corporate Guarantee, Promoter Guarantee" and got["a"]["reset_frequency"] == "monthly"
    assert (got["b"]["disbursed_amount"], got["b"]["tranche"], got["b"]["reset_frequency"]) == (None, None, None)
    assert got["b"]["guarantees"] == "" and got["c"]["guarantees"] == "" and got["c"]["interest_rate"] is None
    bands = {r["doc_id"]: (r["band"],) for r in loan_reports.fee_value_bands(docs).collect()}
    assert bands == {"a": (2,), "b": (None,), "c": (2,)}


def test_positions_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, rnd.randint(0, 20)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, v int")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = {r["k"]: r["position"] for r in with_positions(spark, df, order, partitions=5).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(want)}


def test_slices(spark):
    df = spark.createDataFrame([(i,) for i in (5, 1, 9, 3, 7, 2)], "k long")
    assert [(r["position"], r["k"]) for r in slice_rows(df, 2, 5, [F.col("k")]).orderBy("position").collect()] == [
        (3, 3), (4, 5), (5, 7)]
    assert sorted(r["k"] for r in delete_slice(df, 2, 3, [F.col("k")], "k").collect()) == [1, 2, 9]
    assert slice_rows(df.limit(2), 2, 5, [F.col("k")]).count() == 0


def test_role_lookup_names_each_party_once(spark):
    from ledgerloom.operators.joins import role_lookup

    df = spark.createDataFrame([("d1", "e1", "e2"), ("d2", None, "e9"), ("d3", "e2", "e2")], "id string, a string, b string")
    dim = spark.createDataFrame([("e1", "One"), ("e2", "Two"), ("e2", "Zwei"), (None, "Nobody")], "entity_id string, entity_name string")
    named = role_lookup(df, dim, {"a": "a_name", "b": "b_name"}).collect()
    assert sorted((r["id"], r["a_name"], r["b_name"]) for r in named) == [("d1", "One", "Two"), ("d2", None, None), ("d3", "Two", "Two")]


def test_datamart_cases(spark, sf0001):
    from ledgerloom.session import read_table

    schema = read_table(spark, sf0001, "deals").schema
    base = {f.name: None for f in schema.fields}

    def deal(**kw):
        row = dict(base, **kw)
        return tuple(row[f.name] for f in schema.fields)

    rows = [
        deal(id="p", type="Ptc::Transaction", amount=1000.0, investor_id="e1,e2", investor_value="60,40",
             cashflow_accepted_interest_ptc='["1.5","2"]', cashflow_accepted_principal_ptc='[""]',
             principal_rejected='["1","2.5"]', mcd_id="a,b", exp_interests=""),
        deal(id="s", type="Securitization", amount=100.0, investor_id="e1,e2,e3,e4,e5", investor_value="1,2,3,4,90",
             rating_agency_id="e2", auditor_id="zz"),
        deal(id="a", type="Assignment::Transaction", amount=5.0, investor_id="e1", investor_value="100",
             investor_amount=5.0, cashflow_accepted_dav2=7.0, released_on="2024-01-02 10:00:00",
             maturity_ts="2024-01-02 10:11:12.5+05:30"),
        deal(id="u", type="CoLending::Transaction", amount=1.0),
    ]
    deals_df = spark.createDataFrame(rows, schema)
    entities = spark.createDataFrame([("e1", "One"), ("e2", "Two")], "entity_id string, entity_name string")
    got = {r["id"]: r for r in deals.deal_datamart(deals_df, entities).collect()}
    assert set(got) == {"p", "s", "a"} and len(deals.DATAMART_COLUMNS) == 90
    p, s, a = got["p"], got["s"], got["a"]
    assert [p[f"a{i}_investor_amount"] for i in range(1, 5)] == [Decimal("600.00000"), Decimal("400.00000"), None, None]
    assert (p["a1_investor_name"], p["a2_investor_name"]) == ("One", "Two")
    assert p["cashflow_accepted"] == Decimal("3.50000") and p["principal_rejected"] == Decimal("3.50000")
    assert (p["mcd_count"], p["exp_interests_count"], p["lean_transaction"], p["fulfillment"]) == (2, 1, "false", False)
    assert s["a4_investor_id"] == "e4" and s["a3_investor_name"] is None and s["cashflow_accepted"] is None
    assert (s["rating_agency_name"], s["auditor_name"], s["pool_audited"]) == ("Two", None, True)
    assert (a["a1_investor_id"], a["a1_investor_amount"], a["a2_investor_id"], a["a2_investor_name"]) == (
        "e1", Decimal("5.00000"), "N/A", "N/A")
    assert a["a2_investor_amount"] is None and a["cashflow_accepted"] == Decimal("7.00000")
    assert a["released_on"] == dt.date(2024, 1, 2) and a["maturity_ts"] is not None
