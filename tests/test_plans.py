"""Plan shape: one scan of the fact table, no Python evaluation, filters pushed to the scan."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans import deals, loan_reports
from ledgerloom.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_datamart_scans_deals_once_without_python(spark, sf0001):
    mart = deals.deal_datamart(read_table(spark, sf0001, "deals"), read_table(spark, sf0001, "entities"))
    plan = _plan(mart)
    assert plan.count("deals.parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_term_loan_report_needs_no_shuffle(spark, sf0001):
    plan = _plan(loan_reports.term_loan_report(read_table(spark, sf0001, "loan_documents")))
    assert "Exchange" not in plan and plan.count("loan_documents.parquet") == 1
    assert "EqualTo(_type,TermLoan::Transaction)" in plan


def test_column_pruning_on_wide_deals(spark, sf0001):
    plan = _plan(deals.top_deals(read_table(spark, sf0001, "deals")))
    assert "ReadSchema: struct<id:string,amount:double>" in plan
    assert "TakeOrderedAndProject" in plan
