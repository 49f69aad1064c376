"""Request alignment, model properties, folds, reload and streaming-equals-batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.config import FEATURES


def test_align_rules(spark):
    from churnwise.operators.scoring import align_features, invalid_requests

    # Request bodies are made up for the test, including broken ones.
    rows = [
        (1, '{"total_events": 10, "is_paid": null, "avg_listen_time": 3}'),
        (2, '{"total_events": " 7.5 ", "total_sessions": true, "active_days": [1], "tenure_days": {"a": 1},'
            ' "total_songs": "abc", "Total_Events": 9, "is_paid": 1, "is_paid": 0}'),
        (3, "null"),
        (4, '{"total_events": 1, "x'),
        (5, "[1, 2]"),
        (6, "{}"),
    ]
    df = spark.createDataFrame(rows, "request_id LONG, payload STRING")
    aligned = {r["request_id"]: r.asDict() for r in align_features(df, keep=["request_id"]).collect()}
    assert set(aligned) == {1, 2, 6}
    assert list(aligned[1])[1:] == list(FEATURES)
    assert aligned[1]["total_events"] == 10.0 and sum(aligned[1][f] for f in FEATURES) == 10.0
    assert aligned[2]["total_events"] == 7.5 and aligned[2]["is_paid"] == 0.0
    assert aligned[2]["total_sessions"] == aligned[2]["active_days"] == aligned[2]["tenure_days"] == 0.0
    assert aligned[2]["total_songs"] == 0.0 and sum(aligned[6][f] for f in FEATURES) == 0.0
    reasons = {r["request_id"]: r["reason"] for r in invalid_requests(df).collect()}
    assert reasons == {3: "not_object", 4: "malformed", 5: "not_object"}


def test_verdicts(spark):
    from churnwise.operators.scoring import with_verdict

    df = spark.createDataFrame([(0.5,), (0.49999,), (0.12345,), (1.0,)], "churn_prob DOUBLE")
    got = [(r["verdict"], r["pct"]) for r in with_verdict(df).collect()]
    assert got == [("churned", 50.0), ("not churned", 50.0), ("not churned", 12.35), ("churned", 100.0)]


def test_stratified_folds_balance(spark):
    from churnwise.operators.training import stratified_folds

    rows = [(f"u{i}", 1 if i % 7 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "userId STRING, churn INT")
    a = {r["userId"]: r["fold"] for r in stratified_folds(df, 3, 42, buckets=16).collect()}
    b = {r["userId"]: r["fold"] for r in stratified_folds(df.repartition(5), 3, 42, buckets=16).collect()}
    assert a == b and len(a) == 1000
    for label in (0, 1):
        sizes = [sum(1 for u, f in a.items() if f == k and rows[int(u[1:])][1] == label) for k in range(3)]
        assert max(sizes) - min(sizes) <= 1
    assert [a[f"u{i}"] for i in range(12)] != [i % 3 for i in range(12)]


def test_fold_summary_has_means_and_deviations(spark):
    from churnwise.operators.training import summarize_folds

    rows = [(0.5, None, 0.2, 1.0, 0.0), (0.7, 0.6, 0.2, 1.0, 1.0), (0.9, 0.8, 0.2, 1.0, 0.5)]
    folds = spark.createDataFrame(rows, "accuracy DOUBLE, roc_auc DOUBLE, f1_score DOUBLE, precision DOUBLE, recall DOUBLE")
    got = summarize_folds(folds).first()
    assert got["accuracy"] == pytest.approx(0.7) and got["accuracy_std"] == pytest.approx((0.08 / 3) ** 0.5)
    assert got["roc_auc"] == pytest.approx(0.7) and got["roc_auc_std"] == pytest.approx(0.1)
    assert got["f1_score_std"] == pytest.approx(0)


def test_planted_signal_and_importances(spark):
    import random

    from churnwise.config import ModelConfig
    from churnwise.operators.training import feature_importance, fit_bundle, predict_proba
    from churnwise.operators.evaluation import roc_auc

    rnd = random.Random(1)
    rows = []
    for i in range(400):
        y = 1 if i % 4 == 0 else 0
        rows.append((f"u{i}", float(y * 5 + rnd.random()), rnd.random(), 3.0, y))
    df = spark.createDataFrame(rows, "userId STRING, signal DOUBLE, noise DOUBLE, flat DOUBLE, churn INT")
    cfg = ModelConfig(n_estimators=20, max_features=2)
    bundle = fit_bundle(df, ["signal", "noise", "flat"], cfg)
    scored = predict_proba(bundle, df)
    probs = [r["churn_prob"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert roc_auc(scored, "churn", "churn_prob").first()["roc_auc"] > 0.95
    imp = dict(feature_importance(bundle))
    assert imp["flat"] == 0.0 and imp["signal"] > imp["noise"]
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    one_class = fit_bundle(df.filter("churn = 1"), ["signal", "noise", "flat"], cfg)
    assert one_class.one_class
    assert {r["churn_prob"] for r in predict_proba(one_class, df).collect()} == {0.0}


def test_model_queries_on_tables(spark, sf0001):
    from churnwise.plans import model, scoring

    summary = model.train_churn_model(spark, sf0001).first()
    for k in ("accuracy", "f1_score", "precision", "recall"):
        assert 0.0 <= summary[k] <= 1.0
    folds = model.cross_validate_churn_model(spark, sf0001).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2]
    users = model.stages.user_table(spark, sf0001).count()
    assert sum(r["n_test"] for r in folds) == users
    reload = model.model_save_reload(spark, sf0001)
    assert reload.count() == users and reload.filter(F.col("churn_prob") != F.col("reloaded_prob")).count() == 0
    imp = model.feature_importance(spark, sf0001).collect()
    assert sorted(r["feature"] for r in imp) == sorted(FEATURES)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    scores = scoring.score_feature_requests(spark, sf0001)
    bad = scores.filter((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1) | (F.col("churn_pred") != (F.col("churn_prob") > 0.5).cast("int")))
    assert bad.count() == 0
    runs = model.log_training_run(spark, sf0001).count()
    model.train_churn_model(spark, sf0001)
    assert model.log_training_run(spark, sf0001).count() == runs + 1


def test_streams_equal_batch_and_resume(spark, sf0001):
    from churnwise.plans import events, scoring, stages, streams

    run = stages.Workspace.of(spark, sf0001).path("streams/test-resume")
    first = streams.stream_clean_events(spark, sf0001, run_dir=run)
    clean = events.clean_event_logs(spark, sf0001)
    assert first.count() == clean.count() and first.exceptAll(clean).count() == 0
    again = streams.stream_clean_events(spark, sf0001, run_dir=run)
    assert again.count() == clean.count()
    from churnwise.streaming.jobs import sink_rows

    streamed_rejects = sink_rows(spark, f"{run}/events", "rejected")
    batch_rejects = events.rejected_events(spark, sf0001)
    assert streamed_rejects.exceptAll(batch_rejects).count() == 0 and batch_rejects.exceptAll(streamed_rejects).count() == 0
    batch = scoring.score_feature_requests(spark, sf0001)
    streamed = streams.score_request_stream(spark, sf0001)
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0
    latest = streams.upsert_latest_user_scores(spark, sf0001)
    want = scoring.latest_scores(scoring.scored_requests(spark, sf0001))
    assert latest.exceptAll(want).count() == 0 and want.exceptAll(latest).count() == 0
