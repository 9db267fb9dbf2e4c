"""Vintages, records before a decision, and the quarantine of history rows."""

import pytest

from creditlens.plans import past_decisions as P
from creditlens.plans import quarantine as Q
from creditlens.plans import vintages as V
from creditlens.session import scratch_path
from tests.helpers import assert_same_rows

CASES = [
    (V.vintage_delinquency, V.VINTAGE_DELINQUENCY_SQL),
    (P.history_at_decision, P.HISTORY_AT_DECISION_SQL),
    (Q.history_quarantine, Q.HISTORY_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_vintage_of_one_credit(spark):
    balance = spark.createDataFrame([(1, -14, "0"), (1, -13, "2"), (1, -12, "0")],
                                    "sk_id_bureau long, months_balance long, status string")
    found = V.vintage_curves(balance).orderBy("age").collect()
    assert [(r.vintage, r.age, r.credits, r.late_share) for r in found] == [(1, 0, 1, 0), (1, 1, 1, 1), (1, 2, 1, 1)]
    assert V.vintage_curves(balance.limit(0)).count() == 0


def test_only_earlier_days_count(spark):
    loans = spark.createDataFrame([(1, 7, -300), (2, 7, -200), (3, 7, -200), (4, 8, None)],
                                  "sk_id_prev long, sk_id_curr long, days_decision long")
    one = P.F.lit(1)
    found = P.totals_before(loans, [(loans, "days_decision", {"n": one})], "days_decision").collect()
    assert {r.sk_id_prev: r.n for r in found} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_every_row_gets_its_first_fault(spark, monkeypatch):
    # Made-up rows: loan 1 of client 7 has a row three times and a month told twice.
    monkeypatch.setattr(Q, "COPIES", 2)
    nan = float("nan")
    rows = [(1, 7, -1, nan)] * 6 + [(1, 7, -2, 1.0), (1, 7, -2, None), (1, 8, -3, 1.0), (9, 7, -1, 1.0), (None, 7, -1, 1.0)]
    table = spark.createDataFrame(rows, "sk_id_prev long, sk_id_curr long, months_balance long, v double")
    loans = spark.createDataFrame([(1, 7), (None, 7)], "sk_id_prev long, sk_id_curr long")
    judged = Q.judge_rows(table, loans, "sk_id_prev")
    assert {r.fault: r["count"] for r in judged.groupBy("fault").count().collect()} == {
        "repeat": 5, "none": 1, "conflict": 2, "other_client": 1, "unknown_loan": 2}
    assert judged.columns == [*table.columns, "fault"]


def test_written_rows_are_all_rows(spark, odd):
    out = scratch_path(spark, "quarantine-test")
    Q.quarantine_history(spark, odd, out)
    for table in Q.HISTORIES:
        before, after = spark.read.parquet(f"{odd}/{table}.parquet"), spark.read.parquet(f"{out}/{table}")
        assert before.exceptAll(after.select(before.columns)).isEmpty() and before.count() == after.count()
        clean = spark.read.parquet(f"{out}/{table}/fault=none")
        assert clean.count() == clean.distinct().count()
