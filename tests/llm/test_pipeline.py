"""The corpus pipeline keeps clean documents and drops planted ones."""

import os

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from churnwise.llm import queries
from churnwise.llm.components import BATCH_ROWS


def test_stages_drop_what_they_should(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = queries.documents(spark, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    toxic = {r.doc_id: r.predicted for r in queries.toxicity_scores(spark, folder).collect()}
    result = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in result}
    assert len(kept) == len(result) and kept and all(r.exact and r.n_tokens == len(r.token_ids) for r in result)
    assert not any(toxic[i] for i in kept)
    assert len({" ".join(texts[i].split()) for i in kept}) == len(kept)
    contaminated = {r.doc_id for r in queries.benchmark_contamination(spark, folder).where("contaminated").collect()}
    assert contaminated and not kept & contaminated
    # what no stage objects to stays
    alone = {r.doc_id for r in queries.near_duplicate_classes(spark, folder).collect() if r.component_id == r.doc_id}
    assert len(kept) > 0.9 * len([i for i in alone - contaminated if not toxic[i]])


def test_stages_take_odd_rows(spark):
    """Null texts and ids, repeated rows and empty tables pass through every stage."""
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, "a b", "en", "a", 3), (4, "a b", "en", "a", 3), (4, "a b", "en", "a", 3), (5, "x " * 90_000, None, "b", None)]
    schema = queries.documents(spark, odd).schema
    for given, least in ((rows, 3), ([], 0)):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, odd)
            assert docs.columns == schema.names, name
        assert corpus_pipeline.to_tokens(spark, docs, odd).count() >= least


def test_ids_do_not_decide_what_stays(spark, tmp_path):
    """The same made-up texts with unique, missing and repeated ids, and a column that a stage makes itself."""
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    passage = spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 200").first().text
    base = " ".join(f"word{k}" for k in range(80))
    texts = [base, base, base + " more", "alone", "alone", passage, passage + " and more", "clean", None, ""]
    kept = []
    for name, ids in (("unique", range(10)), ("missing", [None] * 10), ("repeated", [7] * 10)):
        rows = [(i, t, "en", "a", 1, 0.9) for i, t in zip(ids, texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:-1]):
            docs.write.parquet(f"{tmp_path}/{name}{number}")
            docs = stage(spark, spark.read.parquet(f"{tmp_path}/{name}{number}"), odd)
        assert docs.columns[-1] == "toxicity"
        unlabelled = docs.withColumn("doc_id", F.lit(None).cast("long"))
        assert corpus_pipeline.drop_toxic(spark, unlabelled, odd).exceptAll(unlabelled).isEmpty()
        kept.append(sorted(r.text or "" for r in docs.collect()))
    assert kept[0] == kept[1] == kept[2]
    assert len(kept[0]) == 4 and {*kept[0]} > {"", "alone", "clean"} and kept[0][-1].startswith(base)


def test_classifier_gets_each_text_once(spark, monkeypatch):
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs, given = queries.documents(spark, odd), []
    score = corpus_pipeline.score_toxicity
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda rows, *rest: given.append(rows) or score(rows, *rest))
    assert corpus_pipeline.drop_toxic(spark, docs, odd).columns == docs.columns
    assert given[0].schema.simpleString().count("string") == docs.schema.simpleString().count("string")


def test_workers_get_few_documents_at_once(spark):
    odd, setting = f"{os.environ['TEST_DATA_DIR']}/odd", "spark.sql.execution.arrow.maxRecordsPerBatch"
    sizes = lambda batches: (pa.record_batch({"n": [batch.num_rows]}) for batch in batches)
    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset(setting)
        stage(spark, queries.documents(spark, odd), odd)
        assert spark.range(0, 2_000, 1, 1).mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] <= BATCH_ROWS, name
