"""Hand-worked bureau cases: the three-account example in both modes, and parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerloom.functions.dates import parse_day_first_date

AS_OF = dt.date(2023, 4, 17)
ACCOUNT_SCHEMA = (
    "applicant_id string, self_indicator boolean, credit_grantor string, account_type string, "
    "date_reported string, date_closed string, dpd_history string, status_history string, "
    "write_off_amount double, account_status string, current_balance string, overdue_amount string"
)
ACCOUNTS = [
    ("x", True, "XXXX", "Term", "31-03-2023", None, "000030095", "S04S04S06", 600.0, "Written Off", "1,000", "400"),
    ("x", False, "PVT", "Term", "31-12-2022", None, "045XXX000DDD120", "S04S22", 0.0, "Active", "2,500", "100"),
    ("y", None, "PVT", "Term", "15-01-2020", None, "XXXDDD", None, None, "Closed", None, None),
]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, ACCOUNT_SCHEMA)


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(
        [("x", 700, dt.datetime(2023, 1, 1)), ("x", 720, dt.datetime(2023, 2, 1)), ("z", 650, dt.datetime(2023, 1, 1))],
        "applicant_id string, bureau_score int, pulled_at timestamp",
    )


def _rows(df):
    return {r["applicant_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("31-03-2023", dt.date(2023, 3, 31)),
        ("31/03/2023", dt.date(2023, 3, 31)),
        ("15-01-68", dt.date(2068, 1, 15)),
        ("15-01-69", dt.date(1969, 1, 15)),
        ("31-02-2024", None),
        (" 01-01-2020", None),
        ("1-01-2020", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_first_date("t").alias("d")).first()["d"]
    assert got == expected
