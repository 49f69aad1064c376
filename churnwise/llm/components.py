"""Connected components of an edge list, and cutting lineage between the passes of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.session import checkpoint_dir


#: Documents that Spark hands a Python worker at once; an executor holds several such batches for each task.
BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Keep Spark from gathering thousands of whole texts for a worker (a setting of the session)."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, written once to the session's checkpoint folder; later reads survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs of frames made in this block remove their shuffle files when they end.

    For passes that store their results. Otherwise the files of all passes stay on the executors' disks
    until the driver happens to collect its garbage. Running such a frame again shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def schema_with(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` and one more column, whose name must be free."""
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(f"there is a column {name} already")
    return StructType(df.schema.fields + StructType.fromDDL(f"{name} {kind}").fields)


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str, bits: int = 1 << 26) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``wanted``, and a few others; for use before a join that shuffles.

    Each wanted key sets one of ``bits`` bits by its hash, 64 bits a row. This table's size is bounded,
    so it goes to every task, and rows whose bit is not set stay where they are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = wanted.select(word.alias("__word"), mask.alias("__mask")).groupBy("__word").agg(F.bit_or("__mask").alias("__bits"))
    found = rows.select(F.struct("*").alias("__row"), word.alias("__word"), mask.alias("__mask")).join(F.broadcast(words), "__word")
    return found.where(F.col("__bits").bitwiseAND(F.col("__mask")) != 0).select("__row.*")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of an edge list.

    Alternates two steps that hang each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until every component is a star around its smallest node. The number of
    passes grows with the logarithm of the longest path. A node with very many neighbours is a
    skewed join key, which Spark splits. Null ends and loops are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u is not null and v is not null and u > v")
    links, before = materialized(links.distinct()), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        links = hung.join(lowest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        # a node keeps its link to its smallest neighbour, its other neighbours are hung there too
        links = materialized(links.union(lowest.select("u", F.col("low").alias("v"))).where("u > v").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
