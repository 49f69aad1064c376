"""Streaming queries: each runs its job over all available input and returns the sink.

A call starts from a fresh run folder (sinks and checkpoints) inside the
workspace, unless a run folder is given, in which case the job resumes from
that folder's checkpoints: nothing already processed is emitted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.operators import drift
from churnwise.plans import model, stages
from churnwise.session import ensure_utc
from churnwise.sources.batches import BatchTable
from churnwise.streaming import jobs


def _run_dir(spark: SparkSession, data_dir: str, name: str, run_dir: str | None) -> str:
    return run_dir or stages.Workspace.of(spark, data_dir).path(f"streams/{name}-{uuid.uuid4().hex[:10]}")


def _clean_stream_into(spark: SparkSession, data_dir: str, run: str, max_files: int | None = None) -> str:
    inputs = stages.Inputs.of(spark, data_dir)
    jobs.run_to_end(
        jobs.clean_event_stream(spark, inputs.full_log, inputs.mini_log, f"{run}/events", f"{run}/ckpt/events", max_files)
    )
    return f"{run}/events"


def stream_clean_events(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Both exports cleaned as streams; the sink holds each distinct clean event once (and the rejects)."""
    run = _run_dir(spark, data_dir, "clean_events", run_dir)
    sink = _clean_stream_into(spark, data_dir, run)
    return jobs.sink_rows(spark, sink, "clean")


def stream_user_activity_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = _run_dir(spark, data_dir, "activity_totals", run_dir)
    sink = _clean_stream_into(spark, data_dir, run)
    query, table = jobs.activity_totals_stream(spark, sink, f"{run}/totals", f"{run}/ckpt/totals")
    jobs.run_to_end(query)
    return table.read()


def stream_hourly_page_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    ensure_utc(spark)
    run = _run_dir(spark, data_dir, "hourly_pages", run_dir)
    sink = _clean_stream_into(spark, data_dir, run)
    query, table = jobs.hourly_page_counts_stream(spark, sink, f"{run}/hourly", f"{run}/ckpt/hourly")
    jobs.run_to_end(query)
    return table.read()


def stream_silent_users(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = _run_dir(spark, data_dir, "silent_users", run_dir)
    sink = _clean_stream_into(spark, data_dir, run)
    query, table = jobs.last_seen_stream(spark, sink, f"{run}/last_seen", f"{run}/ckpt/last_seen")
    jobs.run_to_end(query)
    return jobs.silent_users(table.read())


def stream_request_dedup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = _run_dir(spark, data_dir, "request_dedup", run_dir)
    query, table = jobs.request_dedup_stream(
        spark, stages.Inputs.of(spark, data_dir).score_requests, f"{run}/requests", f"{run}/ckpt/requests"
    )
    jobs.run_to_end(query)
    return table.read()


def _score_stream_into(spark: SparkSession, data_dir: str, run: str) -> str:
    bundle = model.trained_bundle(spark, data_dir)
    jobs.run_to_end(
        *jobs.score_request_stream(
            spark, bundle, stages.Inputs.of(spark, data_dir).score_requests, f"{run}/scores", f"{run}/invalid", f"{run}/ckpt"
        )
    )
    return f"{run}/scores"


def score_request_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Requests scored as a stream with the trained model; the sink holds each scored row once."""
    run = _run_dir(spark, data_dir, "score_requests", run_dir)
    sink = _score_stream_into(spark, data_dir, run)
    return spark.read.parquet(sink).select("request_id", "received_at", "churn_pred", "churn_prob")


def upsert_latest_user_scores(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Scored requests upserted, as they arrive, into one current score per signed-in user."""
    run = _run_dir(spark, data_dir, "latest_scores", run_dir)
    sink = _score_stream_into(spark, data_dir, run)
    query, table = jobs.latest_score_upserts(spark, sink, f"{run}/latest", f"{run}/ckpt/latest")
    jobs.run_to_end(query)
    return table.read().select("user_id", "request_id", "received_at", "churn_pred", "churn_prob")


def score_drift(spark: SparkSession, data_dir: str, table: BatchTable) -> DataFrame:
    """Drift of each hour's requests so far against the training users; callable while the stream runs."""
    ensure_utc(spark)
    counts = table.all_rows()
    if counts is None:
        counts = spark.createDataFrame([], "hour TIMESTAMP, feature STRING, value DOUBLE, n BIGINT")
    counts = counts.groupBy("hour", "feature", "value").agg(F.sum("n").alias("c_new"))
    report = drift.drift_of_counts(stages.user_table(spark, data_dir), counts, list(FEATURES), ["hour"])
    return report.select("hour", "feature", "n_old", "n_new", "statistic", "p_value", "drifted")


def stream_score_drift(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drift of the features in streamed scoring requests, for each hour of arrival."""
    ensure_utc(spark)
    run = _run_dir(spark, data_dir, "score_drift", run_dir)
    requests = stages.Inputs.of(spark, data_dir).score_requests
    query, table = jobs.request_values_stream(spark, requests, f"{run}/values", f"{run}/ckpt/values", max_files)
    jobs.run_to_end(query)
    return score_drift(spark, data_dir, table)
