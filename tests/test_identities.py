"""Party details behind identity tokens. All tokens, names and numbers here are made up for the test."""

from __future__ import annotations

from ledgerloom.plans.identities import party_details


def test_blank_unknown_and_repeated_tokens(spark):
    loans = spark.createDataFrame([(k,) for k in range(1, 6)], "loan_id long")
    identities = spark.createDataFrame(
        [(1, "t1 ", "t2"), (2, None, " "), (3, "T1", "t9"), (4, "t3", "t3")], "loan_id long, borrower_token string, co_borrower_token string")
    service = spark.createDataFrame(
        [("t1", " Asha ", "11"), ("t2", None, "22"), ("t3", "Ben", "33"), ("t3", "Ben", "34")], "token string, holder_name string, id_number string")
    got = {row[0]: tuple(row[1:]) for row in party_details(loans, identities, service).collect()}
    empty = ("", "", "", "")
    assert got == {1: ("Asha", "11", "", "22"), 2: empty, 3: empty, 4: ("Ben", "34", "Ben", "34"), 5: empty}
