"""Cut-offs, feature audit, current scores with their reasons, and the shadow test, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.config import FEATURES
from churnwise.operators import training
from churnwise.plans import model, scoring, stages, validation


def test_thresholds_on_held_out_users(spark, sf0001):
    rows = validation.choose_decision_threshold(spark, sf0001).orderBy("threshold").collect()
    held = spark.read.parquet(f"{model.trained_bundle(spark, sf0001).path}/held_out_scores").collect()
    assert {r.userId for r in held} == {r.userId for r in stages.user_table(spark, sf0001).collect()} and len(rows) == 100
    for k, r in enumerate(rows):
        called = [(u.churn_prob > k / 100, u.churn) for u in held]
        assert (r.threshold, r.tp, r.fp, r.tn, r.fn) == (k / 100, *(called.count(x) for x in ((True, 1), (True, 0), (False, 0), (False, 1))))
        assert r.f1_score == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn))
    assert [r.threshold for r in rows if r.best] == [max(rows, key=lambda r: (r.f1_score, -r.threshold)).threshold]
    right = sum(r.accuracy * r.n_test for r in model.cross_validate_churn_model(spark, sf0001).collect())
    assert rows[30].tp + rows[30].tn == pytest.approx(right)


def test_audit_finds_copies_constants_and_giveaways(spark):
    """Made-up users: b copies a, c is constant, d is the label."""
    rows = [(k % 2, k % 3, float(k % 3), 7, k % 2) for k in range(12)]
    users = spark.createDataFrame(rows, "churn int, a long, b double, c long, d int")
    got = {r.feature: r for r in validation.audit_features(users, ["a", "b", "c", "d"]).collect()}
    assert {f: r.same_as for f, r in got.items()} == {"a": None, "b": "a", "c": None, "d": None}
    assert [f for f, r in got.items() if r.constant] == ["c"]
    assert (got["c"].roc_auc, got["d"].roc_auc, got["a"].roc_auc) == (0.5, 1, got["b"].roc_auc)
    assert tuple(got["a"])[1:5] == (4, 0, 2, 1)


def test_current_users_and_their_reasons(spark, sf0001):
    scores = {r.userId: r for r in scoring.score_current_users(spark, sf0001).collect()}
    timed = stages.clean_events(spark, sf0001).filter("ts IS NOT NULL")
    newest = timed.agg(F.max("ts")).first()[0]
    last = {r.userId: r.t for r in timed.groupBy("userId").agg(F.max("ts").alias("t")).collect()}
    assert {u: r.days_since_last_activity for u, r in scores.items()} == {u: (newest - t) // 86_400_000 for u, t in last.items()}
    assert scoring.score_current_users(spark, sf0001).count() == len(scores)

    reasons = scoring.explain_churn_scores(spark, sf0001).toPandas()
    assert len(reasons) == len(FEATURES) * len(scores)
    assert (reasons.churn_prob == reasons.userId.map(lambda u: scores[u].churn_prob)).all()
    unused = {r.feature for r in model.feature_importance(spark, sf0001).collect() if r.importance == 0}
    assert (reasons[reasons.feature.isin(unused)].effect == 0).all() and (reasons.effect != 0).any()
    for _, own in reasons.groupby("userId"):
        order = sorted(own.itertuples(), key=lambda r: (-r.effect, FEATURES.index(r.feature)))
        assert [r.rank for r in order] == list(range(1, 24))

    # one user by hand: the same features but for the mean of one
    bundle, users = model.trained_bundle(spark, sf0001), stages.user_table(spark, sf0001)
    top = reasons[reasons["rank"] == 1].nlargest(1, "effect").iloc[0]
    values = reasons[reasons.userId == top.userId].set_index("feature").value.to_dict() | {top.feature: users.agg(F.avg(top.feature)).first()[0]}
    other = training.predict_proba(bundle, spark.createDataFrame([values])).first().churn_prob
    assert top.churn_prob - top.effect == pytest.approx(other)
