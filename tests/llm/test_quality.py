"""Quality measures against plain Python, and verdicts on labelled documents."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from churnwise.llm import queries
from churnwise.llm.quality import judge_quality, learn_ngrams


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {k + i for at in places.values() if len(at) > 1 for k in at for i in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = queries.text_quality(spark, folder).collect()
    assert len(got) == len(texts) and got[0].__fields__[:7] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: measures(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got)


def test_junk_is_told_from_trusted_texts(spark):
    """Labels of documents that the model did not learn from."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = queries.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    marked = docs.join(labels, "doc_id", "left")
    ratios = learn_ngrams(marked, (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0))
    judged = judge_quality(docs, ratios).join(labels, "doc_id").where("doc_id % 2 = 1 and not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in judged}
    assert kept[1] > 0.99 and kept[0] < 0.15


def test_small_cases(spark):
    texts = [None, "", " \n ", "a b c " * 30, "a b a b a b", "x\ny\nx\nx \n\n", "a " * 90_000, "é# 世|"]
    docs = spark.createDataFrame([(k % 3 or None, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    no_model = judge_quality(docs, learn_ngrams(docs, F.lit(False)))
    assert sorted(tuple(r)[1:7] for r in no_model.collect()) == sorted(map(measures, texts))
    assert {r.score for r in no_model.collect()} == {0.0}
    assert judge_quality(docs.limit(0), learn_ngrams(docs.limit(0), F.lit(True))).count() == 0


def test_score_is_the_mean_log_ratio(spark):
    """One bin for each n-gram, so that the ratios follow from plain counts."""
    texts = [("good good", True), ("bad bad bad", False), (None, True)]
    docs = spark.createDataFrame(texts, "text string, trusted boolean").withColumn("doc_id", F.lit(1))
    bins = 1 << 12
    grams = lambda t: [*t.split(), *zip(t.split(), [*t.split()[1:], ""])]
    every, own = grams("good good") + grams("bad bad bad"), grams("good good")
    ratio = lambda g: math.log((own.count(g) + 1) / (len(own) + bins)) - math.log((every.count(g) + 1) / (len(every) + bins))
    got = {r.n_words: r.score for r in judge_quality(docs, learn_ngrams(docs, F.col("trusted"), bins=bins), bins=bins).collect()}
    want = {0: 0.0} | {len(t.split()): sum(map(ratio, grams(t))) / len(grams(t)) for t in ("good good", "bad bad bad")}
    assert got == pytest.approx(want)
