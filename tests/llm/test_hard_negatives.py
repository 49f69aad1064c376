"""Hard negatives against plain inner products of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"  # and a clashing column


def brute_force(rows, is_anchor):
    usable = {(i, y, tuple(math.floor(256 * x) for x in v)) for i, v, y in rows if None not in (i, y, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i, y, v in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in usable)
        for p, j, _ in [x for x in scored if x[2] == y and x[1] != i][:5]:
            near = [x for x in scored if x[2] != y and 50 * -p <= 100 * -x[0] <= 95 * -p]
            found |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near[:3])}
    return found


def made_up_rows(dimensions, seed=5):
    """Invented vectors: clusters, many ties, one vector in a third of all rows, and odd ones."""
    r = np.random.default_rng(seed)
    centres = r.normal(0, 0.4, (4, dimensions))
    vectors = [(centres[k % 4] + r.normal(0, 0.1, dimensions)).round(1).tolist() for k in range(160)] + [centres[0].tolist()] * 80
    rows = [(k, v, int(r.integers(3))) for k, v in enumerate(vectors)]
    odd = [None, [], [None] * dimensions, [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1), [0.0] * dimensions, [0.5]]
    return rows + [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, centres[1].tolist(), None), (None, centres[1].tolist(), 1), rows[3], rows[10]]


@pytest.mark.parametrize("dimensions, block", [(13, 32_768), (16, 40)])
def test_matches_all_pairs(spark, dimensions, block):
    rows = made_up_rows(dimensions)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, None)], SCHEMA)
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 2**24 - 1])
def test_lookups_give_exact_products(largest):
    r = np.random.default_rng(largest)
    a, b = (r.integers(-largest - 1, largest + 1, (n, 24)) for n in (7, 50))
    assert (inner_products(subset_sums(a), bit_planes(b)) == b @ a.T).all()
