"""Outcomes of served scores and drift of streamed requests against plain computations."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest

from churnwise.config import FEATURES
from churnwise.plans import scoring, stages


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_request_meets_the_next_extract(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    extracts = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/user_batch.parquet").filter("churn IS NOT NULL").collect():
        extracts[r.userId].append((r.extracted_at, -r.churn))
    days = defaultdict(list)
    for r in scoring.scored_requests(spark, data_dir).filter("user_id IS NOT NULL").collect():
        later = min((x for x in extracts[r.user_id] if x[0] > r.received_at), default=None)
        days[r.received_at.date()].append((r.churn_pred, r.churn_prob, later and -later[1]))
    got = {r.day: r for r in scoring.served_score_outcomes(spark, data_dir).collect()}
    assert got.keys() == days.keys() and any(r.n_churned for r in got.values())
    for day, rows in days.items():
        known = [x for x in rows if x[2] is not None]
        hits, called, churned = (sum(x) for x in ([p * y for p, _, y in known], [p for p, _, _ in known], [y for _, _, y in known]))
        pairs = [(a > b) + (a == b) / 2 for _, a, y in known if y == 1 for _, b, z in known if z == 0]
        r = got[day]
        assert (r.n_scored, r.n_labelled, r.n_churned) == (len(rows), len(known), churned)
        assert (r.precision, r.recall) == pytest.approx((hits / called if called else 0, hits / churned if churned else 0))
        assert r.roc_auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
