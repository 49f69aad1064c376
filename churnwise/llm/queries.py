"""The operators applied to whole tables of a data folder: one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.alignment import align_tokenizers, count_links
from churnwise.llm.bpe import decode_tokens, encode_texts
from churnwise.llm.decontamination import find_benchmark_passages
from churnwise.llm.exact_dedup import exact_duplicates, normal_text
from churnwise.llm.language_model import score_texts
from churnwise.llm.licenses import find_licenses
from churnwise.llm.near_dedup import near_duplicates
from churnwise.llm.quality import judge_quality, learn_ngrams
from churnwise.llm.secrets import find_secrets
from churnwise.llm.sharding import balanced_shards, passage_keys
from churnwise.llm.toxicity import score_toxicity, train_toxicity

#: Share of a document's words, as one in so many, from which on benchmark passages count as contamination.
CONTAMINATED_ONE_IN = 20
SHARDS = 40
#: Documents labelled as good that the quality model learns from.
TRUSTED_ROWS = 20_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: fixed by its id, so that it is the same in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def joined_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their three-word shingles, and the one of each class to keep."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    encoded = encode_texts(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    encoded = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), joined_digest(F.col("token_ids")).alias("ids_sha256"), "token_ids")
    return decode_tokens(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated(hits: Column, words: Column) -> Column:
    return (hits > 0) & (CONTAMINATED_ONE_IN * hits >= words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), joined_digest(F.col("items")).alias("items_sha256"), contaminated(n_hit, F.col("n_words")).alias("contaminated")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each certain kind, and all spans with those found by their parts."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    certain = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = find_licenses(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licenses.*")
    place = F.transform("phrases", lambda p: p.word)
    base = F.transform("phrases", lambda p: p.label)
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(place).alias("first_word"),
        F.array_max(place).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.concat(base, F.transform("notices", lambda n: n.label))).alias("labels"),
        # a bare phrase says less than a notice that stands there word for word
        F.greatest(F.coalesce(F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document which of its exact copies stays."""
    docs = documents(spark, data_dir).withColumn("text_sha256", F.sha2(normal_text("text"), 256))
    found = exact_duplicates(docs, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, with equal texts kept together and texts that
    share passages drawn together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), passage_keys(F.col("text")).alias("passages"))
    placed = balanced_shards(docs, F.struct("text_hash", "text_crc32", "size"), SHARDS, order="doc_id", near=F.col("passages"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six folds in seven."""
    scored = score_texts(documents(spark, data_dir), fold("doc_id", 7) != 2)
    held_out = (fold("doc_id", 7) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how the tokens of two tokenizers match, and how usual its links are in the corpus."""
    aligned = align_tokenizers(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "alignment.*")
    digest = F.when(F.length("groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "link_counts.*", "groups_sha256")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it stays by rules and by n-grams of trusted documents."""
    docs, labels = documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet")
    # a bounded number of ids, so it can go to every task
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    marked = docs.join(F.broadcast(good.withColumn("trusted", F.lit(True))), "doc_id", "left")
    return judge_quality(docs, learn_ngrams(marked, F.col("trusted")))
