"""Queries over the weekly serving-system extracts (``user_batch``).

The extracts carry an older system's ``churn_score`` and the observed label,
which makes them the evaluation set for thresholds, confusion metrics,
ranking quality and calibration; they also feed the current-state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import monday_of
from churnwise.operators.cleaning import first_per_key
from churnwise.operators.evaluation import apply_threshold, binary_metrics, roc_auc
from churnwise.plans import stages
from churnwise.session import ensure_utc
from churnwise.sources import readers

SCORED_ROWS_SQL = "SELECT * FROM user_batch WHERE churn_score IS NOT NULL AND churn IS NOT NULL"

THRESHOLD_PREDICTIONS_SQL = """
SELECT userId, extracted_at, churn_score, churn, CAST(churn_score > 0.3 AS INTEGER) AS churn_pred
FROM user_batch WHERE churn_score IS NOT NULL
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE churn = 1 AND churn_score > 0.3) AS tp,
    count(*) FILTER (WHERE churn <> 1 AND churn_score > 0.3) AS fp,
    count(*) FILTER (WHERE churn <> 1 AND NOT churn_score > 0.3) AS tn,
    count(*) FILTER (WHERE churn = 1 AND NOT churn_score > 0.3) AS fn
  FROM s
)
SELECT n, tp, fp, tn, fn,
  CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

ROC_AUC_BY_WEEK_SQL = f"""
WITH s AS (SELECT CAST(date_trunc('week', extracted_at AT TIME ZONE 'UTC') AS DATE) AS week, churn, churn_score
           FROM ({SCORED_ROWS_SQL})),
g AS (SELECT week, churn, churn_score FROM s UNION ALL SELECT NULL, churn, churn_score FROM s),
pairs AS (
  SELECT p.week,
    sum(CASE WHEN p.churn_score > n.churn_score THEN 1.0 WHEN p.churn_score = n.churn_score THEN 0.5 ELSE 0 END) AS ok
  FROM g p JOIN g n ON p.week IS NOT DISTINCT FROM n.week AND p.churn = 1 AND n.churn = 0
  GROUP BY p.week
),
c AS (SELECT week, count(*) FILTER (WHERE churn = 1) AS n_pos, count(*) FILTER (WHERE churn = 0) AS n_neg FROM g GROUP BY week)
SELECT c.week, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN coalesce(pairs.ok, 0) / (c.n_pos * c.n_neg) END AS roc_auc
FROM c LEFT JOIN pairs ON c.week IS NOT DISTINCT FROM pairs.week
"""

SCORE_CALIBRATION_BY_DECILE_SQL = f"""
SELECT CAST(least(floor(churn_score * 10), 9) AS INTEGER) AS decile, count(*) AS n_rows,
       avg(churn_score) AS mean_score, count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM ({SCORED_ROWS_SQL}) GROUP BY 1
"""

LATEST_USER_EXTRACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY extracted_at DESC,
    total_listen_time NULLS LAST, total_events NULLS LAST, total_sessions NULLS LAST, active_days NULLS LAST,
    tenure_days NULLS LAST, days_since_last_activity NULLS LAST, avg_events_per_session NULLS LAST,
    total_songs NULLS LAST, avg_song_length NULLS LAST, unique_artists NULLS LAST, unique_songs NULLS LAST,
    thumbs_up_count NULLS LAST, thumbs_down_count NULLS LAST, add_to_playlist_count NULLS LAST,
    logout_count NULLS LAST, help_page_views NULLS LAST, error_rate NULLS LAST, is_paid NULLS LAST,
    paid_ratio NULLS LAST, events_last_7d NULLS LAST, events_last_30d NULLS LAST, songs_last_30d NULLS LAST,
    last_auth_status NULLS LAST, churn_score NULLS LAST, churn NULLS LAST) AS rn
  FROM user_batch
) WHERE rn = 1
"""


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_user_batch(spark, stages.Inputs.of(spark, data_dir).user_batch)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).filter(F.col("churn_score").isNotNull() & F.col("churn").isNotNull())


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Stored scores turned into classes at the evaluation cut-off (strictly above)."""
    rows = _batch(spark, data_dir).filter(F.col("churn_score").isNotNull())
    return apply_threshold(rows.select("userId", "extracted_at", "churn_score", "churn"), "churn_score", threshold)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Confusion counts and class-1 rates of the stored scores against observed churn."""
    return binary_metrics(apply_threshold(_scored(spark, data_dir), "churn_score", threshold), "churn", "churn_pred")


def roc_auc_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of stored scores per extract week (Monday, UTC) and overall (week null)."""
    ensure_utc(spark)
    rows = _scored(spark, data_dir).select(
        F.explode(F.array(monday_of(F.col("extracted_at")), F.lit(None).cast("date"))).alias("week"),
        "churn",
        "churn_score",
    )
    return roc_auc(rows, "churn", "churn_score", by=["week"])


def score_calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored score against observed churn rate per score decile."""
    rows = _scored(spark, data_dir)
    decile = F.least(F.floor(F.col("churn_score") * 10), F.lit(9)).cast("int")
    return rows.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("churn_score").alias("mean_score"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_rate"),
    )


def latest_user_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent extract of each user; of equally recent ones, that with the smallest values.

    Each user's rows are reduced before the shuffle, so this costs one pass whatever the number of weeks.
    """
    batch = _batch(spark, data_dir)
    rest = [c for c in batch.columns if c not in ("userId", "extracted_at")]
    latest_first = batch.withColumn("__at", -F.unix_micros(F.col("extracted_at")))
    return first_per_key(latest_first, ["userId"], ["__at", *rest]).drop("__at")
