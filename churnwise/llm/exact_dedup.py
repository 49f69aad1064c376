"""Exact copies of texts by progressive refinement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import likely_rows, materialized

#: Characters of a text that the second step compares.
PREFIX_CHARS = 200


def normal_text(text: Column | str) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """One row per row of ``docs``: its id, the columns in ``carry``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their normal forms (see ``normal_text``) are identical; null is an empty
    text. Of equal texts the row with the smallest id stays. Rows are first grouped by length, the
    rows that are left by a hash of the beginning, and only what shares both is hashed in full and
    grouped by its SHA-256. Texts never leave their task. Rows without an id stay
    only if no equal text has one; rows that repeat an id and a text stay together.
    Copies are counted before they are shuffled, so one very common text costs no more than others.
    """
    given = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text"), *(F.col(c).alias(f"__carry_{k}") for k, c in enumerate(carry)))
    carried = [f"__carry_{k}" for k in range(len(carry))]
    measured = {"__chars": F.length("__text"), "__begin": F.xxhash64(F.substring("__text", 1, prefix_chars))}
    normal = lambda rows: rows.withColumn("__text", normal_text("__text")).withColumns(measured)
    keys = materialized(normal(given).drop("__text"))

    lengths = keys.groupBy("__chars").count().where("count > 1").select("__chars")
    shared = keys.join(lengths, "__chars", "left_semi").groupBy("__chars", "__begin").count().where("count > 1").select("__chars", "__begin", F.lit(True).alias("__shared"))
    keys = keys.join(shared, ["__chars", "__begin"], "left")

    alone = keys.where("__shared is null").select("__id", *carried, F.col("__id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    left = keys.where("__shared").select(F.col("__id").alias("__i"), F.col("__chars").alias("__c"), F.col("__begin").alias("__b"))
    likely = normal(likely_rows(given, left.select(F.col("__i").alias("__id")), "__id")).withColumn("__hash", F.sha2("__text", 256)).drop("__text")
    full = likely.join(left, F.col("__id").eqNullSafe(F.col("__i")) & (F.col("__chars") == F.col("__c")) & (F.col("__begin") == F.col("__b")), "left_semi")
    hashed = materialized(full.select("__id", *carried, "__hash"))
    groups = hashed.groupBy("__hash").agg(F.min("__id").alias("keep_id"), F.count("*").alias("group_size"))
    found = alone.union(hashed.join(groups, "__hash").select("__id", *carried, "keep_id", "group_size"))
    return found.select(
        F.col("__id").alias(doc_id),
        *(F.col(k).alias(c) for k, c in zip(carried, carry)),
        "keep_id",
        "group_size",
        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
