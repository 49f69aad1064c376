"""Queries that fit or use models, against plain computations on the user table."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from churnwise.config import FEATURES
from churnwise.plans import model, stages


def test_features_have_mean_zero_and_unit_spread(spark, sf0001):
    users = stages.user_table(spark, sf0001).toPandas().set_index("userId")
    got = model.standardize_user_features(spark, sf0001).toPandas().set_index("userId").loc[users.index]
    values = users[list(FEATURES)].to_numpy(float)
    spread = values.std(axis=0)
    want = np.where(spread > 0, (values - values.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    assert np.allclose(got[list(FEATURES)].to_numpy(float), want, atol=1e-9) and (got.churn == users.churn).all()


def test_weights_balance_the_classes(spark, sf0001):
    churn = [r.churn for r in stages.user_table(spark, sf0001).select("churn").collect()]
    got = {r.churn: (r.n_users, r.weight) for r in model.balanced_class_weights(spark, sf0001).collect()}
    assert got == {c: (churn.count(c), pytest.approx(len(churn) / (len(set(churn)) * churn.count(c)))) for c in set(churn)}


def test_end_to_end_ranks_the_importances(spark, sf0001):
    rows = model.churn_model_end_to_end(spark, sf0001).orderBy("rank").collect()
    assert {r.feature for r in rows} == set(FEATURES) and [r["rank"] for r in rows] == list(range(1, 24))
    assert sorted(((-r.importance, r.feature) for r in rows)) == [(-r.importance, r.feature) for r in rows]
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert [(r.feature, r.importance) for r in model.feature_importance(spark, sf0001).collect()] == [(r.feature, r.importance) for r in rows]
