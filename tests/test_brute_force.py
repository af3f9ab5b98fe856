"""Jobs without a single SQL statement, checked against brute-force Python over the same tables."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from ledgerloom.plans import  users
from oracle import assert_same_rows


def _user_docs(tables_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT doc_id, body FROM read_parquet('{os.path.join(tables_dir, 'user_docs.parquet')}')").fetchall()


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _pull(doc):
    if isinstance(doc.get("hobbies"), list):
        doc["hobbies"] = [h for h in doc["hobbies"] if h != "chess"]
    return doc


def _push(doc):
    if _is_num(doc.get("age")) and doc["age"] < 18:
        if "hobbies" not in doc:
            doc["hobbies"] = ["reading"]
        elif isinstance(doc["hobbies"], list):
            doc["hobbies"] = doc["hobbies"] + ["reading"]
    return doc


def _senior(doc):
    if _is_num(doc.get("age")) and doc["age"] >= 60:
        doc["segment"] = "senior"
    return doc


def _rename(doc):
    if "debt" in doc:
        doc["liability"] = doc.pop("debt")
    return doc


def _project(doc):
    out = {}
    if "name" in doc:
        out["name"] = doc["name"]
    if isinstance(doc.get("address"), dict):
        out["address"] = {k: v for k, v in doc["address"].items() if k == "zip"}
    return out


def _batch(doc):
    doc = _senior(_push(_pull(doc)))
    if _is_num(doc.get("balance")) and doc["balance"] == 0:
        return None
    return doc


@pytest.mark.parametrize(
    "job,edit",
    [
        (users.run_pull_user_hobby, _pull),
        (users.run_push_user_hobby, _push),
        (users.run_rename_user_field, _rename),
        (users.run_project_user_fields, _project),
        (users.run_document_update_batch, _batch),
    ],
)
def test_document_edits_match_python(spark, odd_dir, job, edit):
    want = {}
    for doc_id, body in _user_docs(odd_dir):
        out = edit(json.loads(body))
        if out is not None:
            want[doc_id] = out
    got = {r["doc_id"]: json.loads(r["body"]) for r in job(spark, odd_dir).collect()}
    assert got == want


# The disbursement report without its decrypted columns, as DuckDB states it.
DISBURSEMENT_REPORT_PLAIN_SQL = """
WITH ids AS (
    SELECT r.requestable_id, i.key, i.value, i.request_id
    FROM request_identifiers i JOIN loan_requests r ON r.id = i.request_id
    WHERE i.value IS NOT NULL AND i.value <> '' AND r.requestable_id IS NOT NULL
),
pick AS (
    SELECT requestable_id,
        arg_max(value, (request_id, value)) FILTER (WHERE key = 'application_number') AS application_number,
        arg_max(value, (request_id, value)) FILTER (WHERE key = 'loan_number') AS loan_number
    FROM ids GROUP BY requestable_id
)
SELECT d.loan_id, d.partner_loan_no, p.application_number, p.loan_number, d.loan_amount, d.fee_net, d.fee_tax,
       d.net_disbursed, d.annual_rate, d.tenure, d.emi_amount, d.emi_cycle, d.emi_start, d.emi_end, d.bank_name,
       d.branch_code
FROM disbursements d LEFT JOIN pick p ON p.requestable_id = CAST(d.loan_id AS VARCHAR)
WHERE d.status IN (5, 6, 7) AND d.investor_id = 'INV-0001' AND d.customer_id = 'PTN-01'
  AND d.disbursed_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND d.disbursed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


# The repayment report without its decrypted columns, as DuckDB states it.
REPAYMENT_REPORT_PLAIN_SQL = """
WITH ids AS (
    SELECT r.requestable_id, i.key, i.value, i.request_id
    FROM request_identifiers i JOIN loan_requests r ON r.id = i.request_id
    WHERE i.value IS NOT NULL AND i.value <> '' AND r.requestable_id IS NOT NULL
),
pick AS (
    SELECT requestable_id,
        arg_max(value, (request_id, value)) FILTER (WHERE key = 'application_number') AS application_number,
        arg_max(value, (request_id, value)) FILTER (WHERE key = 'loan_number') AS loan_number
    FROM ids GROUP BY requestable_id
)
SELECT d.loan_id, d.partner_loan_no, p.application_number, p.loan_number, d.loan_date, d.loan_amount,
       d.emi_amount, d.remarks, d.transfer_ref, d.paid_at
FROM repayments d LEFT JOIN pick p ON p.requestable_id = CAST(d.loan_id AS VARCHAR)
WHERE d.investor_id = 'INV-0001' AND d.customer_id = 'PTN-01'
  AND d.paid_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND d.paid_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
