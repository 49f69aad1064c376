"""Queries that build and describe the user feature table.

The history cut-off is the exact 0.8 quantile of clean event time (see
``operators.ranks``); every feature looks only at rows at or before it, and a
user is labelled churned when no row of theirs comes after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_FEATURES, FEATURES, NON_INPUT_COLUMNS
from churnwise.functions.columns import instant_from_us
from churnwise.operators import features
from churnwise.plans import stages
from churnwise.plans.events import CLEAN_EVENTS_CTE_SQL
from churnwise.session import ensure_utc
from churnwise.sources import readers


def _snapshot_sql(tenths: int) -> str:
    """DuckDB: the exact interpolated quantile of clean ts, as microseconds ``s`` and count ``n``."""
    return f"""
t AS (SELECT ts * 1000 AS x FROM clean WHERE ts IS NOT NULL),
o AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS k FROM t),
p AS (SELECT count(*) AS n, ({tenths} * (count(*) - 1)) // 10 AS i, ({tenths} * (count(*) - 1)) % 10 AS f FROM t),
snap AS (
  SELECT CASE WHEN p.f = 0 THEN a.x ELSE a.x + ((b.x - a.x) * p.f) // 10 END AS s, p.n AS n
  FROM p JOIN o a ON a.k = p.i LEFT JOIN o b ON b.k = p.i + 1
)"""


def _user_table_sql(snapshot_cte: str) -> str:
    """DuckDB: the user feature table over ``clean`` at the snapshot ``s`` of ``snap``."""
    h = "ts * 1000 <= s"
    song = f"{h} AND page = 'NextSong'"
    return f"""
{snapshot_cte},
agg AS (
  SELECT userId, s,
    count(*) FILTER (WHERE {h}) AS total_events,
    count(DISTINCT sessionId) FILTER (WHERE {h}) AS total_sessions,
    count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) FILTER (WHERE {h}) AS active_days,
    min(ts) FILTER (WHERE {h}) AS first_ms,
    max(ts) FILTER (WHERE {h}) AS last_ms,
    count(*) FILTER (WHERE {song} AND song IS NOT NULL) AS total_songs,
    coalesce(sum(length) FILTER (WHERE {song}), 0.0) AS total_listen_time,
    coalesce(avg(length) FILTER (WHERE {song}), 0.0) AS avg_song_length,
    count(DISTINCT artist) FILTER (WHERE {song}) AS unique_artists,
    count(DISTINCT song) FILTER (WHERE {song}) AS unique_songs,
    count(*) FILTER (WHERE {h} AND page = 'ThumbsUp') AS thumbs_up_count,
    count(*) FILTER (WHERE {h} AND page = 'ThumbsDown') AS thumbs_down_count,
    count(*) FILTER (WHERE {h} AND page = 'AddToPlaylist') AS add_to_playlist_count,
    count(*) FILTER (WHERE {h} AND page = 'AddFriend') AS add_friend_count,
    count(*) FILTER (WHERE {h} AND page = 'Logout') AS logout_count,
    count(*) FILTER (WHERE {h} AND page = 'Help') AS help_page_views,
    count(*) FILTER (WHERE {h} AND status IS DISTINCT FROM 200) AS errors,
    count(*) FILTER (WHERE {h} AND level = 'paid') AS paid_rows,
    count(*) FILTER (WHERE {h} AND ts * 1000 >= s - 7 * 86400000000) AS events_last_7d,
    count(*) FILTER (WHERE {h} AND ts * 1000 >= s - 30 * 86400000000) AS events_last_30d,
    count(*) FILTER (WHERE {song} AND ts * 1000 >= s - 30 * 86400000000) AS songs_last_30d,
    count(*) FILTER (WHERE ts * 1000 > s) AS later_rows
  FROM clean CROSS JOIN snap
  GROUP BY userId, s
),
users AS (
  SELECT userId, total_events, total_sessions, active_days,
    (last_ms - first_ms) // 86400000 AS tenure_days,
    (s - last_ms * 1000) // 86400000000 AS days_since_last_activity,
    CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_events / total_sessions END AS avg_events_per_session,
    total_songs, total_listen_time, avg_song_length, unique_artists, unique_songs,
    thumbs_up_count, thumbs_down_count, add_to_playlist_count, add_friend_count,
    logout_count, help_page_views,
    errors / total_events AS error_rate,
    CAST(CASE WHEN paid_rows > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_paid,
    paid_rows / total_events AS paid_ratio,
    events_last_7d, events_last_30d, songs_last_30d,
    CAST(CASE WHEN later_rows = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn,
    make_timestamp(first_ms * 1000) AS first_seen, make_timestamp(last_ms * 1000) AS last_seen,
    s
  FROM agg WHERE total_events > 0
)"""


USER_TABLE_CTE_SQL = f"{CLEAN_EVENTS_CTE_SQL}, {_user_table_sql(_snapshot_sql(8))}"
_FEATURE_LIST = ", ".join(FEATURES)

SNAPSHOT_TIME_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}, {_snapshot_sql(8)}
SELECT make_timestamp(snap.s) AS snapshot, (SELECT count(*) FROM t) AS n_events
FROM (SELECT 1 AS one) d LEFT JOIN snap ON true
"""

BUILD_USER_FEATURE_TABLE_SQL = f"WITH {USER_TABLE_CTE_SQL} SELECT userId, {_FEATURE_LIST}, churn FROM users"

QUIET_USERS_ENTRY_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, total_events, total_sessions, active_days, tenure_days, days_since_last_activity,
       avg_events_per_session, churn
FROM users
"""

ACTIVITY_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, total_events, total_sessions, active_days, first_seen, last_seen FROM users
"""

TENURE_RECENCY_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, tenure_days, days_since_last_activity, avg_events_per_session FROM users
"""

LISTENING_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, total_songs, total_listen_time, avg_song_length, unique_artists, unique_songs FROM users
"""

ENGAGEMENT_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, thumbs_up_count, thumbs_down_count, add_to_playlist_count, add_friend_count FROM users
"""

FRICTION_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, logout_count, help_page_views, error_rate FROM users
"""

PLAN_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, is_paid, paid_ratio FROM users
"""

TRAILING_WINDOW_COUNTS_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, events_last_7d, events_last_30d, songs_last_30d FROM users
"""

CHURN_LABELS_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT userId, churn FROM users
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT churn, count(*) AS n_users FROM users GROUP BY churn
"""

CHURN_RATE_BY_PLAN_SQL = f"""
WITH {USER_TABLE_CTE_SQL}
SELECT is_paid, count(*) AS n_users, count(*) FILTER (WHERE churn = 1) AS n_churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM users GROUP BY is_paid
"""

SPLIT_AT_SNAPSHOT_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}, {_snapshot_sql(8)},
sided AS (
  SELECT CASE WHEN ts IS NULL THEN 'none' WHEN ts * 1000 <= s THEN 'history' ELSE 'outcome' END AS side, userId
  FROM clean CROSS JOIN snap
),
sides AS (SELECT * FROM (VALUES ('history'), ('outcome'), ('none')) v(side))
SELECT sides.side, count(sided.side) AS n_events, count(DISTINCT sided.userId) AS n_users
FROM sides LEFT JOIN sided ON sides.side = sided.side GROUP BY sides.side
"""

# The weekly snapshots of user_features_at_snapshots: 00:00 UTC on six Sundays.
WEEKLY_SNAPSHOTS = [datetime(2026, 10, 18, tzinfo=timezone.utc) + timedelta(weeks=k) for k in range(6)]


def _weekly_user_tables_sql() -> str:
    parts = []
    for t in WEEKLY_SNAPSHOTS:
        us = int(t.timestamp()) * 1_000_000
        cte = _user_table_sql(f"snap AS (SELECT CAST({us} AS BIGINT) AS s)").replace("users AS", "u AS", 1)
        parts.append(
            f"(WITH {CLEAN_EVENTS_CTE_SQL}, {cte} SELECT make_timestamp(s) AS snapshot, userId, {_FEATURE_LIST}, churn FROM u)"
        )
    return "\nUNION ALL\n".join(parts)


USER_FEATURES_AT_SNAPSHOTS_SQL = _weekly_user_tables_sql()


def _churn_share_sql() -> str:
    parts = []
    for tenths in (7, 8, 9):
        parts.append(
            f"""(WITH {CLEAN_EVENTS_CTE_SQL}, {_snapshot_sql(tenths)},
lab AS (SELECT userId, count(*) FILTER (WHERE ts * 1000 <= s) AS h, count(*) FILTER (WHERE ts * 1000 > s) AS later
        FROM clean CROSS JOIN snap GROUP BY userId)
SELECT {tenths} / 10.0 AS q, (SELECT make_timestamp(s) FROM snap) AS snapshot,
       count(*) AS n_users, count(*) FILTER (WHERE later = 0) AS n_churned,
       count(*) FILTER (WHERE later = 0) / count(*) AS churn_share
FROM lab WHERE h > 0)"""
        )
    return "\nUNION ALL\n".join(parts)


CHURN_SHARE_BY_SNAPSHOT_QUANTILE_SQL = _churn_share_sql()

MODEL_FEATURE_LIST_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, "
    f"EXISTS (SELECT 1 FROM (DESCRIBE user_batch) WHERE column_name = '{f}') AS in_batch"
    for i, f in enumerate(FEATURES)
)


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history cut-off: exact interpolated 0.8 quantile of clean event time."""
    ensure_utc(spark)
    snap, n = stages.snapshot(spark, data_dir)
    return features.snapshot_frame(spark, snap, n)


def approx_snapshot_time(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """A fast cut-off: an input event time within ``rank_error * n`` ranks of the 0.8 quantile.

    One pass with a mergeable quantile sketch; the sketch's relative rank error
    (1 / accuracy) is ten times tighter than the stated bound.
    """
    ensure_utc(spark)
    accuracy = int(10 / rank_error)
    timed = stages.clean_events(spark, data_dir).filter(F.col("ts").isNotNull())
    agg = timed.agg(
        F.percentile_approx("ts", 0.8, accuracy).alias("ms"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return agg.select(F.timestamp_millis("ms").alias("snapshot"), "n_events")


def build_user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 (user table overwritten, users per churn value reported) and return the table."""
    stages.run_user_features(spark, data_dir)
    return stages.user_table(spark, data_dir)


def quiet_users_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users went quiet after the snapshot, with their activity before it."""
    users = stages.user_table(spark, data_dir)
    return users.select(
        "userId", "total_events", "total_sessions", "active_days", "tenure_days",
        "days_since_last_activity", "avg_events_per_session", "churn",
    )


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    snap, _ = stages.snapshot(spark, data_dir)
    table = features.user_features_with_seen(stages.clean_events(spark, data_dir), snap)
    return table.select("userId", "total_events", "total_sessions", "active_days", "first_seen", "last_seen")


def _user_columns(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return stages.user_table(spark, data_dir).select("userId", *cols)


def tenure_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(spark, data_dir, ["tenure_days", "days_since_last_activity", "avg_events_per_session"])


def listening_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(
        spark, data_dir, ["total_songs", "total_listen_time", "avg_song_length", "unique_artists", "unique_songs"]
    )


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(
        spark, data_dir, ["thumbs_up_count", "thumbs_down_count", "add_to_playlist_count", "add_friend_count"]
    )


def friction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(spark, data_dir, ["logout_count", "help_page_views", "error_rate"])


def plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(spark, data_dir, ["is_paid", "paid_ratio"])


def trailing_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_columns(spark, data_dir, ["events_last_7d", "events_last_30d", "songs_last_30d"])


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """churn per user with history: 1 when the user has no clean event after the cut-off."""
    snap, _ = stages.snapshot(spark, data_dir)
    return features.churn_labels(stages.clean_events(spark, data_dir), snap)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.user_table(spark, data_dir).groupBy("churn").agg(F.count(F.lit(1)).alias("n_users"))


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    users = stages.user_table(spark, data_dir)
    return users.groupBy("is_paid").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("churn") == 1).cast("long").alias("n_churned"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_rate"),
    )


def user_features_at_snapshots(
    spark: SparkSession, data_dir: str, snapshots: list[datetime] | None = None
) -> DataFrame:
    """Point-in-time user tables at several fixed cut-offs, each with its own label (one pass over the events)."""
    ensure_utc(spark)
    events = stages.clean_events(spark, data_dir)
    snaps = [int(t.timestamp() * 1_000_000) for t in (snapshots or WEEKLY_SNAPSHOTS)]
    return features.user_features_at_snapshots(events, snaps, DEFAULT_FEATURES)


def churn_share_by_snapshot_quantile(spark: SparkSession, data_dir: str, tenths: tuple[int, ...] = (7, 8, 9)) -> DataFrame:
    """Users and churn share when the cut-off is the 0.7, 0.8 or 0.9 event-time quantile."""
    ensure_utc(spark)
    events = stages.clean_events(spark, data_dir)
    snaps = features.snapshots_us(events, list(tenths))
    per_user = events.groupBy("userId").agg(
        *[
            F.count_if(F.col("ts") <= F.lit(snaps[t][0] // 1000)).alias(f"h{t}")
            for t in tenths
        ],
        *[
            F.count_if(F.col("ts") > F.lit(snaps[t][0] // 1000)).alias(f"l{t}")
            for t in tenths
        ],
    )
    rows = per_user.agg(
        *[F.count_if(F.col(f"h{t}") > 0).alias(f"n{t}") for t in tenths],
        *[F.count_if((F.col(f"h{t}") > 0) & (F.col(f"l{t}") == 0)).alias(f"c{t}") for t in tenths],
    )
    parts = []
    for t in tenths:
        parts.append(
            rows.select(
                F.lit(t / 10).alias("q"),
                instant_from_us(F.lit(snaps[t][0])).alias("snapshot"),
                F.col(f"n{t}").cast("long").alias("n_users"),
                F.col(f"c{t}").cast("long").alias("n_churned"),
                (F.col(f"c{t}") / F.col(f"n{t}")).alias("churn_share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs in table order: user-table columns other than the id, label and non-inputs."""
    users = stages.user_table(spark, data_dir)
    batch_cols = set(readers.read_table(spark, stages.Inputs.of(spark, data_dir).user_batch).columns)
    names = [c for c in users.columns if c not in NON_INPUT_COLUMNS]
    rows = [(i + 1, name, name in batch_cols) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "position INT, feature STRING, in_batch BOOLEAN")


CHURN_BY_SIGNUP_COHORT_SQL = f"""
WITH {USER_TABLE_CTE_SQL},
reg AS (SELECT userId, min(registration) AS r FROM clean GROUP BY userId),
j AS (
  SELECT CAST(date_trunc('week', make_timestamp(reg.r * 1000)) AS DATE) AS cohort_week, users.churn
  FROM users JOIN reg USING (userId)
)
SELECT cohort_week, count(*) AS n_users, count(*) FILTER (WHERE churn = 1) AS n_churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_share
FROM j GROUP BY cohort_week
"""


def churn_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share of users with history per signup week (Monday, UTC, of their earliest registration time).

    Shows whether newer accounts go quiet sooner; users without a registration
    time form the cohort with a null week.
    """
    from churnwise.functions.columns import monday_of

    ensure_utc(spark)
    registered = stages.clean_events(spark, data_dir).groupBy("userId").agg(F.min("registration").alias("r"))
    users = stages.user_table(spark, data_dir).select("userId", "churn")
    cohorts = users.join(registered, "userId").select(
        monday_of(F.timestamp_millis("r")).alias("cohort_week"), "churn"
    )
    return cohorts.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("churn") == 1).cast("long").alias("n_churned"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_share"),
    )
