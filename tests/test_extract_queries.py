"""Queries over the weekly extracts against DuckDB, plus metric edge cases."""

from __future__ import annotations

import pytest

from churnwise.plans import extracts as q
from tests.conftest import assert_matches_sql

CASES = [
    ("threshold_predictions", q.threshold_predictions, q.THRESHOLD_PREDICTIONS_SQL),
    ("classification_metrics", q.classification_metrics, q.CLASSIFICATION_METRICS_SQL),
    ("roc_auc_by_week", q.roc_auc_by_week, q.ROC_AUC_BY_WEEK_SQL),
    ("score_calibration_by_decile", q.score_calibration_by_decile, q.SCORE_CALIBRATION_BY_DECILE_SQL),
    ("latest_user_extract", q.latest_user_extract, q.LATEST_USER_EXTRACT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_metrics_hand_sized(spark):
    from churnwise.operators.evaluation import apply_threshold, binary_metrics, roc_auc

    df = spark.createDataFrame(
        list(zip([1, 1, 1, 0, 0, 0], [0.9, 0.5, 0.3, 0.5, 0.4, 0.1])), "churn INT, p DOUBLE"
    )
    m = binary_metrics(apply_threshold(df, "p", 0.3), "churn", "churn_pred").first()
    assert (m["tp"], m["fn"], m["fp"], m["tn"]) == (2, 1, 2, 1)
    assert m["accuracy"] == pytest.approx(0.5) and m["precision"] == pytest.approx(0.5)
    assert m["recall"] == pytest.approx(2 / 3) and m["f1"] == pytest.approx(4 / 7)
    assert roc_auc(df, "churn", "p").first()["roc_auc"] == pytest.approx(6.5 / 9)
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.4)], "churn INT, p DOUBLE")
    assert roc_auc(one_class, "churn", "p").first()["roc_auc"] is None
    empty = binary_metrics(apply_threshold(one_class.filter("false"), "p", 0.3), "churn", "churn_pred").collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["f1"] == 0.0


def test_auc_brute_force_with_ties(spark):
    import random

    from churnwise.operators.evaluation import roc_auc

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40)) / 40, rnd.randint(0, 2)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "y INT, s DOUBLE, g INT")
    got = {r["g"]: r["roc_auc"] for r in roc_auc(df, "y", "s", by=["g"], ranges=8).collect()}
    for g in range(3):
        pos = [s for y, s, gg in rows if gg == g and y == 1]
        neg = [s for y, s, gg in rows if gg == g and y == 0]
        ok = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(ok / (len(pos) * len(neg)), abs=1e-12)


def test_auc_same_with_and_without_ranges(spark):
    """The ranged running totals (used for large groups) agree with the single-window path."""
    import random

    from churnwise.operators.evaluation import roc_auc
    from churnwise.operators.ranks import running_totals

    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 300)) / 300, rnd.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "y INT, s DOUBLE, g INT")
    ranged = {r["g"]: r["roc_auc"] for r in roc_auc(df, "y", "s", by=["g"], ranges=8).collect()}
    single = {r["g"]: r["roc_auc"] for r in roc_auc(df, "y", "s", by=["g"]).collect()}
    assert ranged.keys() == single.keys()
    for g in ranged:
        assert ranged[g] == pytest.approx(single[g], abs=1e-12)
    counts = df.groupBy("g", "s").count()
    small = running_totals(counts, ["g"], "s", ["count"], rows_per_range=10)
    big = running_totals(counts, ["g"], "s", ["count"])
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
