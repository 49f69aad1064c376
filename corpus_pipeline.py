"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before it kept, with all their columns, and drops what it
rejects; the last one turns the texts into tokens. Rows are told apart by their place in the table, so
missing and repeated ids change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import queries
from churnwise.llm.bpe import decode_tokens, encode_texts
from churnwise.llm.components import small_batches
from churnwise.llm.decontamination import find_benchmark_passages
from churnwise.llm.exact_dedup import exact_duplicates
from churnwise.llm.near_dedup import near_duplicates
from churnwise.llm.toxicity import score_toxicity, train_toxicity
from churnwise.session import checkpoint_dir


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``rejected`` does not return, given their texts and row numbers (as ``doc_id``).

    The documents are read from files, which give a row the same number each time.
    """
    small_batches(docs.sparkSession)
    row = "__row_" + uuid.uuid4().hex[:8]
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    dropped = rejected(numbered.select(F.col(row).alias("doc_id"), "text"))
    return numbered.join(dropped.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the classifier doesn't call toxic; it learns from the labelled documents of four folds in five.

    Without any labels it scores every text 0.5, and all stay."""
    small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(queries.fold("doc_id", 5) != 0))
    # Numbered names leave room for the score's, whatever the columns are called.
    numbered = docs.toDF(*(f"column{k}" for k in range(len(docs.columns))))
    scored = score_toxicity(numbered, model, f"column{docs.columns.index('text')}")
    return scored.where("toxicity <= 0.5").drop("toxicity").toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each set of equal texts."""
    return _without(docs, lambda rows: exact_duplicates(rows).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class that shares four fifths of its five-word shingles."""
    return _without(docs, lambda rows: near_duplicates(rows).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = lambda rows: find_benchmark_passages(rows, benchmark).where(queries.contaminated(F.size("hits"), F.col("n_words")))
    return _without(docs, found)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    small_batches(spark)
    decoded = decode_tokens(encode_texts(docs.select("doc_id", "lang", "source", "text")))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written to a new folder beside the
    session's checkpoints, so a lost executor repeats one stage at most."""
    docs, folder = queries.documents(spark, data_dir), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
