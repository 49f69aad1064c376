"""Queries on who is active when, and on how the two log exports relate.

The SQL constants state the same results in DuckDB's dialect over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_FEATURES
from churnwise.operators import activity, cleaning
from churnwise.plans import stages
from churnwise.plans.events import CLEAN_EVENTS_CTE_SQL, FIRST_EVENT_PER_USER_SQL
from churnwise.plans.user_features import USER_TABLE_CTE_SQL
from churnwise.sources.schemas import MINI_EVENT_SCHEMA

#: Days of the daily, weekly and monthly figures.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
#: Page names of adverts and of completed upgrades, in both spellings that clients send.
ADVERT_PAGES = ("RollAdvert", "Roll Advert")
UPGRADED_PAGES = ("SubmitUpgrade", "Submit Upgrade")

ACTIVE_USERS_BY_DAY_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM clean WHERE ts IS NOT NULL)
SELECT a.day, count(DISTINCT CASE WHEN b.day = a.day THEN b.userId END) AS dau,
       count(DISTINCT CASE WHEN b.day > a.day - 7 THEN b.userId END) AS wau, count(DISTINCT b.userId) AS mau
FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY a.day
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM clean WHERE ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
n AS (SELECT cohort_week, count(*) AS n_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, any_value(n_users) AS n_users,
       count(*) AS n_active, count(*) / any_value(n_users) AS retention
FROM w JOIN c USING (userId) JOIN n USING (cohort_week) GROUP BY cohort_week, week
"""

_SHARED = ", ".join(MINI_EVENT_SCHEMA.names)

RECONCILE_LOG_EXPORTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL.replace("registration, coalesce(last_auth", "registration, source, coalesce(last_auth").replace("SELECT DISTINCT * FROM kept", "SELECT DISTINCT * EXCLUDE (source) FROM kept")},
e AS (SELECT {_SHARED}, CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) || '_only' END AS presence,
             count(DISTINCT last_auth) AS n_rows FROM kept GROUP BY {_SHARED})
SELECT presence, count(*) AS n_events, CAST(sum(n_rows) AS BIGINT) AS n_clean_rows, count(DISTINCT userId) AS n_users FROM e GROUP BY presence
"""

DISCOVERY_AND_OFFER_FEATURES_SQL = f"""
WITH {USER_TABLE_CTE_SQL},
h AS (SELECT * FROM clean WHERE ts * 1000 <= (SELECT s FROM snap))
SELECT userId,
       coalesce(count(DISTINCT artist) FILTER (WHERE page = 'NextSong')
         / nullif(count(artist) FILTER (WHERE page = 'NextSong'), 0), 0) AS artist_variety,
       count(*) FILTER (WHERE page IN ('RollAdvert', 'Roll Advert')) AS advert_count,
       count(*) FILTER (WHERE page = 'Upgrade') AS upgrade_views,
       count(*) FILTER (WHERE page IN ('SubmitUpgrade', 'Submit Upgrade')) AS upgrade_count
FROM h GROUP BY userId
"""

TIME_TO_SILENCE_CURVE_SQL = f"""
WITH {USER_TABLE_CTE_SQL},
f AS (SELECT userId, level FROM ({FIRST_EVENT_PER_USER_SQL})),
d AS (SELECT level, churn, CASE WHEN churn = 1 THEN date_diff('microsecond', first_seen, last_seen) ELSE s - epoch_us(first_seen) END // 86400000000 AS day
      FROM users JOIN f USING (userId)),
n AS (SELECT level, day, count(*) AS n_users, count(*) FILTER (WHERE churn = 1) AS n_silent FROM d GROUP BY level, day),
r AS (SELECT level, day, CAST(sum(n_users) OVER (PARTITION BY level ORDER BY day DESC) AS BIGINT) AS n_at_risk, n_silent FROM n)
SELECT *, product(1 - n_silent / n_at_risk) OVER (PARTITION BY level ORDER BY day) AS survival FROM r
"""


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users on each day, and in the 7 and 30 days that end with it."""
    days = activity.active_days(stages.clean_events(spark, data_dir))
    return activity.rolling_active_users(days, ACTIVE_WINDOWS)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week of first activity, the share of its users who are active in each later week."""
    return activity.retention_cohorts(activity.active_days(stages.clean_events(spark, data_dir)))


def reconcile_log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that one or both exports hold, how many clean rows they give, and their users.

    Events are compared by the columns that both exports have, missing values as equal. Rows that
    differ in the login state alone are one event but several clean rows.
    """
    merged = stages.merged_logs(spark, stages.Inputs.of(spark, data_dir), with_source=True)
    return cleaning.presence_of_events(cleaning.normalized_events(merged), MINI_EVENT_SCHEMA.names, "full", "mini")


def discovery_and_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How varied each user's artists are before the snapshot, and how often adverts and upgrade offers met them."""
    snap, _ = stages.snapshot(spark, data_dir)
    events = stages.clean_events(spark, data_dir)
    history = events.filter(F.col("ts") <= F.lit(None if snap is None else snap // 1000).cast("long"))
    artist = F.when(F.col("page") == DEFAULT_FEATURES.pages.song, F.col("artist"))
    count = lambda *pages: F.count_if(F.col("page").isin(*pages)).cast("long")
    return history.groupBy("userId").agg(
        F.coalesce(F.try_divide(F.count_distinct(artist), F.count(artist)), F.lit(0.0)).alias("artist_variety"),
        count(*ADVERT_PAGES).alias("advert_count"),
        count("Upgrade").alias("upgrade_views"),
        count(*UPGRADED_PAGES).alias("upgrade_count"),
    )


def time_to_silence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users still active so many days after their first event, by the plan they started on."""
    snap, _ = stages.snapshot(spark, data_dir)
    events = stages.clean_events(spark, data_dir)
    stays = activity.observed_stays(events, snap or 0)
    return activity.survival_curve(stays.join(cleaning.first_per_user(events).select("userId", "level"), "userId"), "level")
