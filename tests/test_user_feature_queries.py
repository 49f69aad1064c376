"""User feature queries against DuckDB, the exact snapshot, and a hand-sized case."""

from __future__ import annotations

import pytest

from churnwise.operators import features
from churnwise.plans import events as eq
from churnwise.plans import user_features as q
from tests.conftest import assert_matches_sql

CASES = [
    ("snapshot_time", q.snapshot_time, q.SNAPSHOT_TIME_SQL),
    ("split_at_snapshot", eq.snapshot_split_sizes, q.SPLIT_AT_SNAPSHOT_SQL),
    ("build_user_feature_table", q.build_user_feature_table, q.BUILD_USER_FEATURE_TABLE_SQL),
    ("quiet_users_entry", q.quiet_users_entry, q.QUIET_USERS_ENTRY_SQL),
    ("activity_features", q.activity_features, q.ACTIVITY_FEATURES_SQL),
    ("tenure_recency_features", q.tenure_recency_features, q.TENURE_RECENCY_FEATURES_SQL),
    ("listening_features", q.listening_features, q.LISTENING_FEATURES_SQL),
    ("engagement_features", q.engagement_features, q.ENGAGEMENT_FEATURES_SQL),
    ("friction_features", q.friction_features, q.FRICTION_FEATURES_SQL),
    ("plan_features", q.plan_features, q.PLAN_FEATURES_SQL),
    ("trailing_window_counts", q.trailing_window_counts, q.TRAILING_WINDOW_COUNTS_SQL),
    ("churn_labels", q.churn_labels, q.CHURN_LABELS_SQL),
    ("class_distribution", q.class_distribution, q.CLASS_DISTRIBUTION_SQL),
    ("churn_rate_by_plan", q.churn_rate_by_plan, q.CHURN_RATE_BY_PLAN_SQL),
    ("user_features_at_snapshots", q.user_features_at_snapshots, q.USER_FEATURES_AT_SNAPSHOTS_SQL),
    ("churn_share_by_snapshot_quantile", q.churn_share_by_snapshot_quantile, q.CHURN_SHARE_BY_SNAPSHOT_QUANTILE_SQL),
    ("model_feature_list", q.model_feature_list, q.MODEL_FEATURE_LIST_SQL),
    ("churn_by_signup_cohort", q.churn_by_signup_cohort, q.CHURN_BY_SIGNUP_COHORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_approx_snapshot_within_rank_bound(spark, sf001):
    from pyspark.sql import functions as F

    from churnwise.plans import stages

    row = q.approx_snapshot_time(spark, sf001).first()
    clean = stages.clean_events(spark, sf001).filter(F.col("ts").isNotNull())
    n = clean.count()
    assert row["n_events"] == n
    ms = int(row["snapshot"].timestamp() * 1000)
    below = clean.filter(F.col("ts") < ms).count()
    at = clean.filter(F.col("ts") == ms).count()
    assert at >= 1
    target = 0.8 * n
    # some rank held by that value (below+1 .. below+at) lies within 0.001 n of 0.8 n
    assert below + 1 - 0.001 * n <= target <= below + at + 0.001 * n


def test_hand_sized_features(spark):
    """Three users around a snapshot placed exactly on one user's last event."""
    from datetime import datetime, timezone

    from churnwise.operators.features import user_features

    def ms(s):
        return int(datetime.fromisoformat(s).replace(tzinfo=timezone.utc).timestamp() * 1000)

    rows = [
        ("u1", ms("2024-01-01 23:00:00"), 1, "NextSong", 200, "free", "A", "X", 100.0),
        ("u1", ms("2024-01-02 01:00:00"), 1, "NextSong", 200, "paid", "A", "X", 200.0),
        ("u1", ms("2024-01-02 02:00:00"), 2, "ThumbsUp", None, "paid", None, None, None),
        ("u2", ms("2024-01-10 00:00:00"), 3, "NextSong", 200, "free", None, "Y", 50.0),
        ("u2", ms("2024-02-02 00:00:00"), 4, "Help", 200, "free", None, None, None),
        ("u2", ms("2024-02-03 00:00:00"), 4, "Logout", 307, "free", None, None, None),
        ("u3", ms("2024-02-05 00:00:00"), None, "AddFriend", 200, "paid", None, None, None),
        ("u3", ms("2024-02-06 00:00:00"), None, "AddToPlaylist", 200, "paid", None, None, None),
        ("u3", ms("2024-02-09 00:00:00"), None, "ThumbsDown", 200, "paid", None, None, None),
        ("u2", ms("2024-02-10 00:00:00"), 5, "Home", 200, "free", None, None, None),
        ("u4", ms("2024-02-11 00:00:00"), 6, "Home", 200, "free", None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "userId STRING, ts LONG, sessionId LONG, page STRING, status INT, level STRING, song STRING, artist STRING, length DOUBLE",
    )
    snap = ms("2024-02-09 00:00:00") * 1000
    got = {r["userId"]: r.asDict() for r in user_features(df, snap).collect()}
    assert set(got) == {"u1", "u2", "u3"}
    u1, u2, u3 = got["u1"], got["u2"], got["u3"]
    assert (u1["total_events"], u2["total_events"], u3["total_events"]) == (3, 3, 3)
    assert (u1["total_sessions"], u2["total_sessions"], u3["total_sessions"]) == (2, 2, 0)
    assert (u1["active_days"], u2["active_days"], u3["active_days"]) == (2, 3, 3)
    assert (u1["tenure_days"], u2["tenure_days"], u3["tenure_days"]) == (0, 24, 4)
    assert (u1["days_since_last_activity"], u2["days_since_last_activity"], u3["days_since_last_activity"]) == (37, 6, 0)
    assert (u1["avg_events_per_session"], u3["avg_events_per_session"]) == (1.5, 0.0)
    assert (u1["total_songs"], u2["total_songs"]) == (2, 0)
    assert (u1["total_listen_time"], u2["total_listen_time"], u3["avg_song_length"]) == (300.0, 50.0, 0.0)
    assert (u1["unique_artists"], u2["unique_artists"], u2["unique_songs"]) == (1, 1, 0)
    assert u1["error_rate"] == pytest.approx(1 / 3) and u2["error_rate"] == pytest.approx(1 / 3)
    assert (u1["is_paid"], u2["is_paid"], u3["is_paid"]) == (1, 0, 1)
    assert u1["paid_ratio"] == pytest.approx(2 / 3)
    assert (u1["events_last_7d"], u2["events_last_7d"], u3["events_last_7d"]) == (0, 2, 3)
    assert (u1["events_last_30d"], u2["events_last_30d"], u3["events_last_30d"]) == (0, 3, 3)
    assert (u1["songs_last_30d"], u2["songs_last_30d"]) == (0, 1)
    assert (u1["churn"], u2["churn"], u3["churn"]) == (1, 0, 1)


def test_order_statistics_brute_force(spark):
    """Bucket refinement finds the same order statistics as a full sort, repeats and outliers included."""
    import random

    from churnwise.operators.ranks import interpolated_quantile_us, order_statistics

    rnd = random.Random(7)
    values = [rnd.randint(0, 10**6) for _ in range(3000)] + [5] * 1000 + [-(10**15), 10**15]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v LONG")
    srt = sorted(values)
    ranks = [0, 1, 999, 1500, 2400, len(values) - 1]
    got = order_statistics(df, "v", ranks, buckets=16, gather_limit=50)
    assert got == {r: srt[r] for r in ranks}
    n = len(values)
    r = 8 * (n - 1)
    i, f = divmod(r, 10)
    want = srt[i] * 1000 + ((srt[i + 1] - srt[i]) * 1000 * f) // 10
    assert interpolated_quantile_us(df, "v", 8) == (want, n)


def test_snapshot_series_equals_single_snapshots(spark, odd):
    """The one-pass series equals the single-snapshot table at each cut-off, sub-millisecond ones included."""
    from pyspark.sql import functions as F

    from churnwise.config import FEATURES
    from churnwise.operators.features import user_features, user_features_at_snapshots
    from churnwise.plans import stages

    events = stages.clean_events(spark, odd)
    snap, _ = stages.snapshot(spark, odd)
    cuts = [snap, snap - 3 * 86_400_000_000 + 123, snap + 5 * 86_400_000_000 + 999]
    series = user_features_at_snapshots(events, cuts)
    for cut in cuts:
        one = user_features(events, cut)
        part = series.filter(F.col("snapshot") == F.timestamp_micros(F.lit(cut))).select("userId", *FEATURES, "churn")
        got = {r["userId"]: r for r in part.collect()}
        want = {r["userId"]: r for r in one.collect()}
        assert set(got) == set(want)
        for user, w in want.items():
            g = got[user]
            for c in [*FEATURES, "churn"]:
                if isinstance(w[c], float):
                    # sums are added in another order, so doubles may differ in the last bits
                    assert g[c] == pytest.approx(w[c], rel=1e-12, abs=1e-9), (user, c)
                else:
                    assert g[c] == w[c], (user, c)


def test_distinct_counts_and_totals_of_events_with_gaps(spark):
    # Events made up for the test: without a session or time, at the same time, and after the snapshot.
    columns = "userId STRING, ts LONG, sessionId LONG, page STRING, status INT, level STRING, song STRING, artist STRING, length DOUBLE"
    rows = [
        ("a", 1000, 1, "NextSong", 200, "free", "x", "p", 2.0), ("a", 1000, 1, "NextSong", 200, "free", "x", "q", 3.0),
        ("a", 2000, None, "Home", 404, "paid", None, None, None), ("a", 2000, None, "Help", None, "paid", None, None, None),
        ("a", None, 7, "NextSong", 200, "free", "y", "r", 9.0), ("a", 9000, 8, "NextSong", 200, "free", "z", "s", 9.0),
        ("b", 3000, 2000, "NextSong", 200, "free", None, "p", None), ("c", 9000, 3, "Home", 200, "free", None, None, None),
    ]
    events = spark.createDataFrame(rows, columns)
    wanted = ["userId", "total_events", "total_sessions", "active_days", "total_songs", "unique_songs", "unique_artists", "total_listen_time", "error_rate", "churn"]
    expected = [("a", 4, 1, 1, 2, 1, 2, 5.0, 0.5, 0), ("b", 1, 1, 1, 0, 0, 1, 0.0, 0.0, 1)]
    assert sorted(map(tuple, features.user_features(events, 5_000_000).select(wanted).collect())) == expected
    assert sorted(map(tuple, features.user_features_at_snapshots(events, [5_000_000]).select(wanted).collect())) == expected
