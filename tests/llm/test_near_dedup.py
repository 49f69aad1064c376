"""Near-duplicate classes against a comparison of all pairs."""

import random
import re
import time

import numpy as np
import pytest

from pyspark.sql import functions as F

from churnwise.llm import near_dedup
from churnwise.llm.components import connected_components
from churnwise.llm.near_dedup import near_duplicates, sketch


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    lead = {i: i for i in sets}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lead[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i)) for i in sets}


def made_up_rows(seed=3):
    """Invented texts: families of edited copies, exact copies, and odd ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one  two", "one two three", "x" * 200_000]
    for _ in range(12):
        base = [word() for _ in range(r.randint(5, 120))]
        for _ in range(r.randint(1, 25)):
            copy = [word() if r.random() < r.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(copy).upper() if r.random() < 0.2 else " ".join(copy))
    r.shuffle(texts)
    return [(7 * k - 40, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("size, percent, block", [(3, 85, 1_000_000), (5, 80, 700)])
def test_matches_comparison_of_all_pairs(spark, size, percent, block):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, id long")  # a clashing column
    got = near_duplicates(docs, shingle_words=size, percent=percent, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (None, None), (5, "a b c d e f"), (5, "a b c d e f"), (9, "A b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 2, 0), (5, 2, 5), (5, 2, 5), (9, 2, 5)]


def test_sketch_fills_and_estimates_similarity():
    r = np.random.default_rng(1)
    pool = r.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b, one = pool[:2000], pool[1000:], pool[:1]
    s = sketch([a, b, one], 2000)
    assert (s < np.iinfo(np.uint64).max).all()
    assert abs((s[0] == s[1]).mean() - 1 / 3) < 0.04


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(50, 50), (None, 3), (60, 61), (61, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 40)} | {60: 60, 61: 60}


def test_common_template_causes_few_comparisons(spark, monkeypatch):
    """Invented pages that share a third of their shingles: no two are similar, but buckets connect many."""
    r = random.Random(8)
    template = [f"t{k}" for k in range(100)]
    pages = [(k, " ".join([*template, *(f"w{r.randrange(10**9)}" for _ in range(100))])) for k in range(2000)]
    compared = []
    confirmed = near_dedup._confirmed

    def counted(given, members, *args):
        few, every = F.count_if("few"), F.count("*")
        pairs = members.groupBy("bucket").agg((few * every).alias("pairs")).agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        compared.append(pairs)
        return confirmed(given, members, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    got = near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert all(x.component_id == x.doc_id for x in got) and sum(compared) < 2000 * 2000 / 20


def test_likely_rows_drop_most_others(spark):
    rows = spark.range(20_000).withColumn("__bits", F.lit("own"))
    kept = near_dedup.likely_rows(rows, rows.where("id % 100 = 0"), "id", bits=1 << 16)
    assert kept.columns == rows.columns and kept.where("id % 100 = 0").count() == 200 and kept.count() < 400


def test_finished_passes_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+", disk.getAllFiles().mkString(" ")))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept, end = shuffles(), spark.conf.get(setting), time.monotonic() + 10
    # made-up texts: copies and near copies
    found = near_duplicates(spark.createDataFrame([(k, " ".join(map(str, range(k % 3, 60)))) for k in range(12)], "doc_id long, text string"))
    while (left := shuffles() - before) and time.monotonic() < end:  # files are removed in the background
        time.sleep(0.1)
    assert not left and spark.conf.get(setting) == kept
    assert {r.component_id for r in found.collect()} == {0}
