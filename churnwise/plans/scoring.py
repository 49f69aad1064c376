"""Batch scoring of the request log with the churn model of the latest training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.functions.columns import instant_from_ms
from churnwise.operators import features, scoring, training
from churnwise.operators.asof import join_next
from churnwise.operators.evaluation import binary_metrics, roc_auc
from churnwise.plans import model, stages
from churnwise.session import ensure_utc
from churnwise.sources import readers, writers

_KEEP = ["request_id", "received_at", "user_id"]


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_score_requests(spark, stages.Inputs.of(spark, data_dir).score_requests)


def align_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid object bodies as the 23 model features in training order (missing or unusable → 0)."""
    return scoring.align_features(_requests(spark, data_dir), list(FEATURES), keep=_KEEP)


def invalid_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose body is not JSON or not an object, written to their own table and returned."""
    target = stages.Workspace.of(spark, data_dir).path("invalid_score_requests")
    writers.write_table(scoring.invalid_requests(_requests(spark, data_dir)), target)
    return readers.read_table(spark, target)


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request scored with the trained bundle (loaded once); invalid ones set aside."""
    bundle = model.trained_bundle(spark, data_dir)
    invalid_score_requests(spark, data_dir)
    return scoring.score(bundle, align_score_requests(spark, data_dir))


def score_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_requests(spark, data_dir).select("request_id", "received_at", "churn_pred", "churn_prob")


def churn_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict shown to people ('churned' from 0.5 up) and a two-decimal percentage."""
    return scoring.with_verdict(scored_requests(spark, data_dir)).select("request_id", "churn_prob", "verdict", "pct")


def served_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, how well the scores given to signed-in users foretold what the next extract says of them.

    A request's outcome is the label in the user's first extract after it, so it counts once however many
    extracts follow. Requests of users without a later extract are counted but not judged.
    """
    ensure_utc(spark)
    scored = scored_requests(spark, data_dir).filter(F.col("user_id").isNotNull())
    extracts = readers.read_user_batch(spark, stages.Inputs.of(spark, data_dir).user_batch).filter(F.col("churn").isNotNull())
    labels = extracts.groupBy("userId", "extracted_at").agg(F.max("churn").alias("churn"))
    return daily_outcomes(join_next(scored.select("user_id", "received_at", "churn_pred", "churn_prob"), labels, ("user_id", "userId"), ("received_at", "extracted_at")))


def daily_outcomes(matched: DataFrame) -> DataFrame:
    """Per UTC date of ``received_at``: requests, those with an outcome (``next.churn``), and how good the scores were."""
    rows = matched.select(F.to_date("received_at").alias("day"), "churn_pred", "churn_prob", F.col("next.churn").alias("churn"))
    known = rows.filter(F.col("churn").isNotNull())
    sizes = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count("churn").alias("n_labelled"), F.count_if(F.col("churn") == 1).alias("n_churned")
    )
    rates = binary_metrics(known, "churn", "churn_pred", by=["day"]).select("day", "precision", "recall")
    auc = roc_auc(known, "churn", "churn_prob", by=["day"]).select("day", "roc_auc")
    joined = sizes.join(rates, "day", "left").join(auc, "day", "left")
    return joined.na.fill(0.0, ["precision", "recall"]).select("day", "n_scored", "n_labelled", "n_churned", "precision", "recall", "roc_auc")


def latest_scores(scored: DataFrame) -> DataFrame:
    """One score per signed-in user: latest received_at, then the larger request id."""
    from churnwise.operators.cleaning import first_per_key

    keyed = scored.filter(F.col("user_id").isNotNull()).select(
        "user_id", "request_id", "received_at", "churn_pred", "churn_prob",
        (-F.unix_micros("received_at")).alias("__t"), (-F.col("request_id")).alias("__r"),
    )
    return first_per_key(keyed, ["user_id"], ["__t", "__r"]).drop("__t", "__r")


def _current_users(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Every user's features and score as of the newest event, and its time in epoch milliseconds."""
    ensure_utc(spark)
    events = stages.clean_events(spark, data_dir)
    newest = events.agg(F.max("ts")).first()[0] or 0
    users = features.user_features(events, newest * 1000).drop("churn")
    return scoring.score(model.trained_bundle(spark, data_dir), users), newest


def score_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is likely to go quiet next: all users scored as of the newest event.

    The scores are written to a table of their own for that time, which a rerun replaces.
    """
    users, newest = _current_users(spark, data_dir)
    target = stages.Workspace.of(spark, data_dir).path(f"current_scores/{newest}")
    as_of = instant_from_ms(F.lit(newest)).alias("as_of")
    writers.write_table(users.select("userId", as_of, "days_since_last_activity", "churn_pred", "churn_prob"), target)
    return readers.read_table(spark, target)


def explain_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feature moves every current user's probability, compared with the training users' mean."""
    users, _ = _current_users(spark, data_dir)
    means = {f: mean for f, (mean, _) in training.scaler_stats(stages.user_table(spark, data_dir), list(FEATURES)).items()}
    return scoring.explain(model.trained_bundle(spark, data_dir), users, means)
