"""Validation in time order and the choice of settings, with small forests."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_MODEL
from churnwise.operators import training
from churnwise.plans import model, stages, validation
from churnwise.plans.user_features import WEEKLY_SNAPSHOTS

SMALL = replace(DEFAULT_MODEL, n_estimators=5, max_depth=3)
WEEK_MS = 7 * 86_400_000


def silent(events, snapshots):
    return validation.silent_users(events, [int(s.timestamp()) * 1_000_000 for s in snapshots])


def test_silent_users_have_no_event_in_the_week_after(spark, sf0001):
    events = stages.clean_events(spark, sf0001)
    times = {}
    for r in events.filter("ts IS NOT NULL").select("userId", "ts").collect():
        times.setdefault(r.userId, []).append(r.ts)
    got = {(r.t * 1000, r.userId): r.silent for r in silent(events, WEEKLY_SNAPSHOTS).select(F.unix_seconds("snapshot").alias("t"), "userId", "silent").collect()}
    want = {}
    for s in (int(x.timestamp()) * 1000 for x in WEEKLY_SNAPSHOTS):
        want |= {(s, u): int(not any(s < t <= s + WEEK_MS for t in ts)) for u, ts in times.items() if min(ts) <= s}
    assert got == want and {0, 1} == set(want.values())


def test_later_rows_change_nothing(spark, sf0001):
    events, snapshots = stages.clean_events(spark, sf0001), WEEKLY_SNAPSHOTS[2:4]
    known = F.col("ts") <= int(snapshots[-1].timestamp()) * 1000 + WEEK_MS
    rows = [validation.walk_forward(silent(part, snapshots).persist(), snapshots, SMALL).first() for part in (events, events.filter(known))]
    assert rows[0] == rows[1] and rows[0].n_test >= rows[0].n_train > 0 and 0 <= rows[0].roc_auc <= 1


def test_metrics_of_one_step(spark, sf0001):
    before, now = snapshots = WEEKLY_SNAPSHOTS[2:4]
    users = silent(stages.clean_events(spark, sf0001), snapshots).persist()
    fitted = training.fit_bundle(users.filter(F.col("snapshot") == F.lit(before)).drop("snapshot"), list(training.FEATURES), SMALL, "silent")
    scores = [(r.churn_prob, r.silent) for r in training.predict_proba(fitted, users.filter(F.col("snapshot") == F.lit(now))).collect()]
    pairs = [(a > b) + (a == b) / 2 for a, y in scores if y for b, z in scores if not z]
    called, hits, silent_n = sum(p > 0.3 for p, _ in scores), sum(p > 0.3 and y for p, y in scores), sum(y for _, y in scores)
    row = validation.walk_forward(users, snapshots, SMALL).first()
    assert (row.n_test, row.n_silent) == (len(scores), silent_n)
    assert (row.roc_auc, row.precision, row.recall) == pytest.approx((sum(pairs) / len(pairs), hits / max(called, 1), hits / silent_n))


def test_weeks_without_users(spark, sf0001):
    events = stages.clean_events(spark, sf0001).limit(0)
    row = validation.walk_forward(silent(events, WEEKLY_SNAPSHOTS[:2]), WEEKLY_SNAPSHOTS[:2], SMALL).first()
    assert tuple(row)[1:] == (0, 0, 0, None, 0.0, 0.0)


def test_best_candidate_is_stored_but_not_live(spark, sf0001):
    trained = model.train_churn_model(spark, sf0001).first()
    live, versions = model.registry(spark, sf0001).live_path(), model.registry(spark, sf0001).versions()
    boosted = replace(DEFAULT_MODEL, model_type="GradientBoosting", boosting_rounds=3)
    ranking = validation.select_churn_model(spark, sf0001, [boosted, DEFAULT_MODEL]).orderBy("rank").collect()
    aucs = {r.model_type: r.roc_auc for r in ranking}
    assert aucs["RandomForest"] == pytest.approx(trained.roc_auc) and ranking[0].roc_auc == max(aucs.values())
    assert model.registry(spark, sf0001).live_path() == live
    (new,) = set(model.registry(spark, sf0001).versions()) - set(versions)
    stored = training.load_bundle(spark, f"{model.registry(spark, sf0001).root}/v{new:06d}")
    assert stored.settings["model_type"] == ranking[0].model_type
    assert training.predict_proba(stored, stages.user_table(spark, sf0001)).filter("churn_prob BETWEEN 0 AND 1").count() == stages.user_table(spark, sf0001).count()


def test_spread_over_folds(spark, sf0001):
    folds = model.cross_validate_churn_model(spark, sf0001).collect()
    for r in model.cross_validation_summary(spark, sf0001).collect():
        values = [x[r.metric] for x in folds if x[r.metric] is not None]
        mean = sum(values) / len(values)
        assert (r.n_folds, r["mean"], r.std) == pytest.approx((len(values), mean, (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5))


def test_feature_sets_share_folds_and_settings(spark, sf0001):
    got = {r.feature_set: r for r in validation.compare_feature_sets(spark, sf0001).collect()}
    sizes = {"all": 23, "extended": 27, "without_activity": 17, "without_listening": 18, "without_engagement": 19}
    assert {k: r.n_features for k, r in got.items()} == sizes | {"without_friction": 20, "without_plan": 21, "without_windows": 20}
    assert got["all"].gain == 0 and got["all"].roc_auc == pytest.approx(model.train_churn_model(spark, sf0001).first().roc_auc)
    assert all(r.gain == pytest.approx(r.roc_auc - got["all"].roc_auc) for r in got.values())


def test_gain_of_a_feature_that_gives_the_label_away(spark):
    rows = [(f"u{k}", k % 2, k % 2, k % 7 % 2, 1) for k in range(60)]
    users = spark.createDataFrame(rows, "userId STRING, churn INT, label INT, noise INT, same INT")
    sets = {"same": ["same"], "label": ["label", "same"], "noise": ["noise", "same"]}
    cfg = replace(SMALL, max_features=1)
    got = {r.feature_set: r for r in validation.gains_of_feature_sets(users, sets, "same", cfg).collect()}
    assert tuple(got["same"])[1:] == (1, 0.5, 0.0, 0.0) and tuple(got["label"])[1:] == (2, 1.0, 0.0, 0.5)
    one_class = validation.gains_of_feature_sets(users.filter("churn = 1"), sets, "same", cfg).collect()
    nobody = validation.gains_of_feature_sets(users.limit(0), sets, "same", cfg).collect()
    assert [tuple(r)[2:] for r in one_class + nobody] == [(None, None, None)] * 6
