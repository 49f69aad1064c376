"""Activity, retention and reconciliation against their DuckDB statements, and the as-of join against a loop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from churnwise.operators.asof import join_next
from churnwise.plans import activity as q
from tests.conftest import assert_matches_sql

CASES = [
    (q.active_users_by_day, q.ACTIVE_USERS_BY_DAY_SQL),
    (q.weekly_retention_cohorts, q.WEEKLY_RETENTION_COHORTS_SQL),
    (q.reconcile_log_exports, q.RECONCILE_LOG_EXPORTS_SQL),
    (q.time_to_silence_curve, q.TIME_TO_SILENCE_CURVE_SQL),
    (q.discovery_and_offer_features, q.DISCOVERY_AND_OFFER_FEATURES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[query.__name__ for query, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_exports_are_compared_in_one_shuffle(spark, sf0001):
    """Only the counts by user and by presence are shuffled after the events are dealt."""
    plan = q.reconcile_log_exports(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 3


def test_counts_after_pauses(spark):
    """Made-up days: one user returns before, on and after the end of a span."""
    days = [("a", d) for d in (1, 2, 5, 8, 15, 23)] + [("b", 8), ("c", 30)]
    start = datetime(2026, 10, 1)
    rows = spark.createDataFrame([(u, (start + timedelta(days=d)).date()) for u, d in days], "userId string, day date")
    got = {(r.day - start.date()).days: (r.one, r.week) for r in q.activity.rolling_active_users(rows, {"one": 1, "week": 7}).collect()}
    active = lambda day, length: len({u for u, d in days if day - length < d <= day})
    assert got == {d: (active(d, 1), active(d, 7)) for _, d in days}
    assert q.activity.rolling_active_users(rows.limit(0), {"week": 7}).count() == q.activity.retention_cohorts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("hours", [1, 24, 10_000])
def test_next_row_by_any_period(spark, hours):
    """Made-up requests and extracts: ties, gaps, missing keys and times, and a key with most rows."""
    r = random.Random(4)
    at = lambda: r.choice([None, *(datetime(2026, 12, 1) + timedelta(hours=r.randint(0, 90)) for _ in range(9))])
    rows = [(k, r.choice(["a", "a", "a", "b", "c", None]), at()) for k in range(300)]
    later = [(r.choice(["a", "b", "b", None]), at(), r.randint(0, 5)) for _ in range(40)]
    got = join_next(
        spark.createDataFrame(rows, "n int, user string, t timestamp"), spark.createDataFrame(later, "user string, t timestamp, v int"), ("user", "user"), ("t", "t"), hours * 3_600_000_000
    ).collect()
    want = {n: min(((t2, v) for u2, t2, v in later if u2 == u and None not in (u, t, t2) and t2 > t), default=None) for n, u, t in rows}
    assert len(got) == len(rows) and {x.n: x.next and (x.next.t, x.next.v) for x in got} == want
