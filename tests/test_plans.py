"""Physical-plan properties the jobs rely on at scale: pruned scans, few shuffles, no joins."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from churnwise.operators import cleaning, features, scoring, training
from churnwise.plans import stages
from churnwise.sources import readers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_table_scan_is_pruned_and_join_free(spark, sf001):
    events = stages.clean_events(spark, sf001)
    snap, _ = stages.snapshot(spark, sf001)
    plan = _plan(features.user_features(events, snap))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    read = {c.split("#")[0] for c in scans[0].split(",")}
    assert read <= {"ts", "userId", "sessionId", "page", "status", "level", "song", "artist", "length"}
    assert "Join" not in plan


def test_cleaning_is_one_scan_and_one_shuffle(spark, sf001):
    inputs = stages.Inputs.of(spark, sf001)
    full = cleaning.with_row_key(readers.read_full_log(spark, inputs.full_log))
    mini = cleaning.with_row_key(readers.read_mini_log(spark, inputs.mini_log))
    plan = _plan(cleaning.split_clean_and_rejected(cleaning.union_logs(full, mini)))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan parquet") == 2
    assert "Join" not in plan


def test_snapshot_series_reads_events_once_per_branch(spark, sf001):
    events = stages.clean_events(spark, sf001)
    snap, _ = stages.snapshot(spark, sf001)
    series = features.user_features_at_snapshots(events, [snap - 86_400_000_000 * k for k in range(6)])
    plan = _plan(series)
    # one scan for the additive aggregates and one for first appearances, whatever the number of snapshots
    assert plan.count("FileScan parquet") <= 2


def test_no_task_gathers_rows_or_values_before_they_are_dealt_out(spark, sf001):
    full = readers.read_full_log(spark, stages.Inputs.of(spark, sf001).full_log)
    by_day = _plan(cleaning.dedup(cleaning.with_day(cleaning.normalized_events(full)), "__day"))
    assert by_day.count("Exchange") == 1
    for plan in (by_day, _plan(cleaning.split_clean_and_rejected(cleaning.union_logs(cleaning.with_row_key(full))))):
        assert "Aggregate" not in plan
    events = stages.clean_events(spark, sf001)
    users = _plan(features.user_features(events, stages.snapshot(spark, sf001)[0]))
    # totals are grouped by user alone, never by user and value
    assert "Expand" not in users
    first_appearances = _plan(features.user_features_at_snapshots(events, [1_793_000_000_000_000]))
    assert not re.search(r"keys=\[userId#\d+, [^\]]*key", first_appearances)


def test_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    events = spark.range(4_000).select((F.col("id") % 7).cast("string").alias("userId"), F.col("id").alias("ts"), F.col("id").alias("sessionId"))
    largest = lambda rows: rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    clean = cleaning.dedup(events.union(events))
    assert clean.count() == 4_000 and largest(clean) < 400
    values = features.numbered_values(events, [F.struct(F.lit("sessions").alias("kind"), F.col("sessionId").cast("string").alias("key"), F.lit(True).alias("whole"))], "ts")
    assert values.filter("__copy = 1").count() == 4_000 and largest(values) < 400


def test_explaining_more_users_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    users = spark.range(1_000).select(F.col("id").cast("string").alias("userId"), F.col("id").alias("a"), F.lit(2).alias("b"), F.lit(0).alias("churn"))
    bundle = training.fit_bundle(users, ["a", "b"])
    reasons = scoring.explain(bundle, users.withColumn("churn_prob", F.lit(0.5)), {"a": 1.0, "b": 2.0})
    assert reasons.count() == 2_000
    assert reasons.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400
