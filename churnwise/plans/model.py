"""Queries that train, evaluate, store and use the churn model.

Stage 3 of the flow: three-fold stratified cross-validation and a final fit
on all users, stored as a new bundle version in the model registry and made
live; the importances and the run record are written beside it. Queries
that need "the live model" load the live bundle once, training first only
when there is none.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_MODEL, FEATURES, ModelConfig
from churnwise.operators import training
from churnwise.operators.evaluation import roc_auc
from churnwise.plans import stages
from churnwise.sources import readers, storage, writers

RUN_LOG_SCHEMA = (
    "run_id STRING, logged_at TIMESTAMP, model_type STRING, n_estimators INT, max_depth INT, "
    "min_samples_leaf INT, cv_folds INT, threshold DOUBLE, accuracy DOUBLE, roc_auc DOUBLE, "
    "f1_score DOUBLE, precision DOUBLE, recall DOUBLE, model_path STRING"
)

_LOADED: dict[str, training.Bundle] = {}


def registry(spark: SparkSession, data_dir: str) -> training.ModelRegistry:
    return training.ModelRegistry(spark, stages.Workspace.of(spark, data_dir).models)


def _settings_row(cfg: ModelConfig) -> dict:
    return {
        "model_type": cfg.model_type,
        "n_estimators": cfg.n_estimators,
        "max_depth": cfg.max_depth,
        "min_samples_leaf": cfg.min_samples_leaf,
        "cv_folds": cfg.cv_folds,
        "threshold": float(cfg.threshold),
    }


def run_training(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_MODEL) -> str:
    """Cross-validate, fit on all users, store and promote the bundle, write importances and the run record.

    Returns the path of the new live version.
    """
    ws = stages.Workspace.of(spark, data_dir)
    users = stages.user_table(spark, data_dir)
    metrics, final, cached = training.cross_validate(users, list(FEATURES), cfg)
    reg = registry(spark, data_dir)
    path = reg.add(final)
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{path}/cv_metrics")
    for scores in cached[1:]:
        scores.write.mode("append").parquet(f"{path}/held_out_scores")
    folds = spark.read.parquet(f"{path}/cv_metrics")
    folds.transform(training.summarize_folds).write.mode("overwrite").parquet(f"{path}/cv_summary")
    summary = spark.read.parquet(f"{path}/cv_summary").first()
    reg.promote(path)
    storage.write_text(spark, ws.trained_model, path)
    _LOADED[path] = final
    importances = spark.createDataFrame(training.feature_importance(final), "feature STRING, importance DOUBLE")
    writers.write_table(importances.coalesce(1), ws.path("feature_importance"))
    settings = _settings_row(cfg)
    record = spark.createDataFrame(
        [
            (
                uuid.uuid4().hex,
                datetime.now(timezone.utc),
                settings["model_type"],
                settings["n_estimators"],
                settings["max_depth"],
                settings["min_samples_leaf"],
                settings["cv_folds"],
                settings["threshold"],
                summary["accuracy"],
                summary["roc_auc"],
                summary["f1_score"],
                summary["precision"],
                summary["recall"],
                path,
            )
        ],
        RUN_LOG_SCHEMA,
    )
    writers.append_table(record.coalesce(1), ws.training_runs)
    for df in cached:
        df.unpersist()
    return path


def live_bundle(spark: SparkSession, data_dir: str) -> training.Bundle:
    """The live bundle, loaded once per process; trained first when there is none."""
    reg = registry(spark, data_dir)
    path = reg.live_path()
    if path is None:
        path = run_training(spark, data_dir)
    if path not in _LOADED:
        _LOADED[path] = training.load_bundle(spark, path)
    return _LOADED[path]


def trained_bundle(spark: SparkSession, data_dir: str) -> training.Bundle:
    """The bundle of the latest training run on the folder's logs (another one may be live by now)."""
    path = storage.read_text(spark, stages.Workspace.of(spark, data_dir).trained_model)
    if path is None:
        path = run_training(spark, data_dir)
    if path not in _LOADED:
        _LOADED[path] = training.load_bundle(spark, path)
    return _LOADED[path]


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a new live model; one row of settings and mean cross-validated metrics."""
    path = run_training(spark, data_dir)
    return _run_summary(spark, path)


def _run_summary(spark: SparkSession, path: str) -> DataFrame:
    settings = _settings_row(DEFAULT_MODEL)
    metrics = spark.read.parquet(f"{path}/cv_metrics").transform(training.summarize_folds)
    return metrics.select(
        F.lit(settings["model_type"]).alias("model_type"),
        F.lit(settings["n_estimators"]).cast("int").alias("n_estimators"),
        F.lit(settings["max_depth"]).cast("int").alias("max_depth"),
        F.lit(settings["min_samples_leaf"]).cast("int").alias("min_samples_leaf"),
        F.lit(settings["cv_folds"]).cast("int").alias("cv_folds"),
        F.lit(settings["threshold"]).cast("double").alias("threshold"),
        "accuracy", "roc_auc", "f1_score", "precision", "recall",
    )


def cross_validate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold held-out metrics of the latest training run."""
    bundle = trained_bundle(spark, data_dir)
    if not storage.is_complete(spark, f"{bundle.path}/cv_metrics"):
        bundle = training.load_bundle(spark, run_training(spark, data_dir))
    return spark.read.parquet(f"{bundle.path}/cv_metrics")


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation over the folds of each metric, where it is defined."""
    metrics = ["accuracy", "roc_auc", "f1_score", "precision", "recall"]
    values = cross_validate_churn_model(spark, data_dir).unpivot(["fold"], metrics, "metric", "value")
    return values.groupBy("metric").agg(F.count("value").alias("n_folds"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importances of the forest of the latest training run, largest first."""
    bundle = trained_bundle(spark, data_dir)
    rows = training.feature_importance(bundle)
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE").orderBy(F.desc("importance"), "feature")


def log_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only run table (a run is trained first when the table is empty)."""
    ws = stages.Workspace.of(spark, data_dir)
    log = readers.read_optional(spark, ws.training_runs)
    if log is None:
        run_training(spark, data_dir)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(ws.training_runs)


def standardize_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    users = stages.user_table(spark, data_dir)
    return training.standardize(users, list(FEATURES), keep=["userId", "churn"])


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    users = stages.user_table(spark, data_dir).select("userId", "churn")
    return training.stratified_folds(users, DEFAULT_MODEL.cv_folds, DEFAULT_MODEL.seed).select("userId", "churn", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    users = stages.user_table(spark, data_dir)
    counts = users.groupBy("churn").agg(F.count(F.lit(1)).alias("n_users"))
    total = Window.partitionBy()
    return counts.select(
        "churn",
        "n_users",
        (F.sum("n_users").over(total) / (F.count(F.lit(1)).over(total) * F.col("n_users"))).alias("weight"),
    )


def rank_users_by_churn_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k users most likely to churn under the model of the latest training run (ties by userId)."""
    bundle = trained_bundle(spark, data_dir)
    users = stages.user_table(spark, data_dir)
    scored = training.predict_proba(bundle, users).select("userId", "churn_prob", "churn")
    top = scored.orderBy(F.desc("churn_prob"), F.asc("userId")).limit(k)
    order = Window.orderBy(F.desc("churn_prob"), F.asc("userId"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "userId", "churn_prob", "churn")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained bundle to a fresh location, load it in a new session, score users with both."""
    bundle = trained_bundle(spark, data_dir)
    users = stages.user_table(spark, data_dir)
    target = stages.Workspace.of(spark, data_dir).path(f"bundle_copies/{uuid.uuid4().hex}")
    training.save_bundle(spark, training.Bundle(bundle.pipeline, bundle.features, bundle.one_class, bundle.settings), target)
    other = spark.newSession()
    reloaded = training.load_bundle(other, target)
    if reloaded.features != bundle.features:
        raise ValueError("reloaded bundle changed the feature order")
    # Scores of the reloaded bundle are computed in the other session and handed over as a table.
    users_path = stages.Workspace.of(spark, data_dir).user_features
    b = training.predict_proba(reloaded, other.read.parquet(users_path))
    b.select("userId", F.col("churn_prob").alias("reloaded_prob")).write.parquet(f"{target}/reloaded_scores")
    a = training.predict_proba(bundle, users).select("userId", "churn_prob")
    return a.join(spark.read.parquet(f"{target}/reloaded_scores"), "userId")


def churn_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build the user table, train and validate from the raw logs; rank the importances."""
    stages.run_cleaning(spark, data_dir)
    stages.run_user_features(spark, data_dir)
    path = run_training(spark, data_dir)
    rows = training.feature_importance(training.load_bundle(spark, path))
    ranked = [(f, imp, i + 1) for i, (f, imp) in enumerate(rows)]
    return spark.createDataFrame(ranked, "feature STRING, importance DOUBLE, rank INT")


def auc_of(bundle: training.Bundle, rows: DataFrame) -> float | None:
    scored = training.predict_proba(bundle, rows)
    return roc_auc(scored, "churn", "churn_prob").first()["roc_auc"]
