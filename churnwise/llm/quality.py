"""Quality of texts: simple rules, and n-grams that trusted texts use more than the whole corpus.

Words and pairs of neighbouring words fall into bins by a hash. One multinomial over the bins is
counted in trusted texts and one in all texts. A text's score is the mean log ratio of the two over
its own n-grams: below zero if the corpus as a whole, junk included, explains it better. The length
does not matter, and a text's verdict depends on nothing but the text and the two models.

Everything is a column expression. Only the counts of the bins are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 16
SPACE = r"[\x20\x09-\x0D]+"
#: Words of a window that counts as repeated when it stands in the text again.
WINDOW = 3
#: Fewest words, and highest percentage of words in repeated windows, of an acceptable text.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: How much worse than the corpus (in nats for each n-gram) trusted texts may explain a text that stays.
MARGIN = 0.1


def _text(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _following(items: Column) -> Column:
    """The array without its first item."""
    return F.slice(items, 2, F.size(items))


def ngram_bins(words: Column, bins: int = BINS) -> Column:
    """Bins of all words and of all pairs of neighbours; the last word's neighbour is the end of the text."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), bins).cast("int"))
    pairs = F.zip_with(words, _following(words), lambda a, b: F.pmod(F.xxhash64(a, F.coalesce(b, F.lit(""))), bins).cast("int"))
    return F.concat(single, pairs)


def learn_ngrams(docs: DataFrame, trusted: Column, text: str = "text", bins: int = BINS) -> Column:
    """The log ratio of each bin (an array literal): how much likelier its n-grams are in trusted texts.

    All rows count for the corpus, and those for which ``trusted`` is true for the trusted texts too.
    One is added to each count. Without trusted n-grams all ratios are 0.
    """
    words = docs.select(F.coalesce(trusted, F.lit(False)).alias("trusted"), _words(_text(text)).alias("words"))
    grams = words.select("trusted", F.explode(ngram_bins(F.col("words"), bins)).alias("bin"))
    counts = grams.groupBy("bin").agg(F.count("*").alias("n"), F.count_if("trusted").alias("good"))
    counts = docs.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left").na.fill(0, ["n", "good"])
    # one row with a value for each bin
    listed = counts.agg(F.sum("n").alias("all"), F.sum("good").alias("all_good"), F.sort_array(F.collect_list(F.struct("bin", "n", "good"))).alias("bins"))
    ratio = F.transform("bins", lambda b: F.log((b.good + 1) / (F.col("all_good") + bins)) - F.log((b.n + 1) / (F.col("all") + bins)))
    found = listed.select("all_good", F.array_join(ratio.cast("array<string>"), " ").alias("ratios")).first()
    ratios = found.ratios if found.all_good else " ".join(["0"] * bins)
    return F.split(F.lit(ratios), " ").cast("array<double>")


def _repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in windows that occur twice or more."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    docs = docs.withColumn("hashes", hashes)
    pairs = F.zip_with("hashes", _following(F.col("hashes")), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("hashes", WINDOW, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    docs = docs.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))))
    # equal windows become neighbours; texts without any are not sorted
    placed = F.sort_array(F.transform("windows", lambda w, k: F.struct(w.alias("window"), k.alias("at"))))
    docs = docs.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twins = F.zip_with("placed", _following(F.col("placed")), lambda a, b: F.when(a.window == b.window, F.array(a.at, b.at)))
    docs = docs.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))))
    # a window covers its words up to the next repeated window
    covered = F.zip_with("places", _following(F.col("places")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda n, k: n + k), F.lit(0)))


def judge_quality(docs: DataFrame, ratios: Column, doc_id: str = "doc_id", text: str = "text", margin: float = MARGIN, bins: int = BINS) -> DataFrame:
    """One row per row of ``docs``: the id, the measures below, ``base_failed``, ``score`` and ``kept``.

    Words are what stands between ASCII white space. ``n_words``; ``word_chars``, the characters in
    words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in three-word windows that occur twice or more.
    ``base_failed``: fewer than 50 words, or more than half of them repeated. ``score``: the mean of
    ``ratios`` (see ``learn_ngrams``, with the same ``bins``) over the text's n-grams, 0 without words.
    ``kept``: not failed, and a score of ``-margin`` or more. Null is an empty text. Rows are judged one
    by one, whatever their ids; other columns are not read.
    """
    found = docs.select(F.col(doc_id).alias("id"), _text(text).alias("text")).withColumn("words", _words(F.col("text")))
    found = _repeats(found).withColumn("grams", ngram_bins(F.col("words"), bins))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    found = found.withColumn("lines", lines)
    total = F.aggregate("grams", F.lit(0.0), lambda s, b: s + F.get(ratios, b))
    long = lambda x, name: x.cast("long").alias(name)
    measured = found.select(
        "id",
        long(F.size("words"), "n_words"),
        long(F.length(F.regexp_replace("text", SPACE, "")), "word_chars"),
        long(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), "n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        long(F.col("n_repeat_words"), "n_repeat_words"),
        F.coalesce(F.try_divide(total, F.size("grams")), F.lit(0.0)).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return judged.select(F.col("id").alias(doc_id), *judged.columns[1:6], "base_failed", "score", (~F.col("base_failed") & (F.col("score") >= -margin)).alias("kept"))
