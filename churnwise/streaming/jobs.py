"""Structured Streaming jobs: clean events, running totals, hourly counts, request
de-duplication, quiet users and request scoring.

Every job takes its source paths, a sink and a checkpoint folder. File sinks
are exactly-once through the checkpoint; keyed results are kept in a
``BatchTable`` with a partition for each micro-batch, so a replayed batch
after a restart changes nothing. ``run_to_end`` drives a job over all
available input (``availableNow``) and returns; the same job definitions run
continuously with any other trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.columns import MS_PER_DAY, instant_from_ms
from churnwise.operators import cleaning, scoring, training
from churnwise.sources import readers, storage
from churnwise.sources.batches import BatchTable
from churnwise.sources.schemas import EVENT_SCHEMA, MINI_EVENT_SCHEMA, SCORE_REQUEST_SCHEMA


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A stream of Parquet or JSON lines over a folder, or over one file (its folder, filtered to that name)."""
    reader = spark.readStream.schema(schema).format(readers.format_of(path))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if storage.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until each query has processed all input available at its start."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _keyed_sink(
    df: DataFrame, table: BatchTable, checkpoint: str, output_mode: str = "update", available_now: bool = True
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(table.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- event log streams

# Rows of a cleaning sink: the event columns and the partition column naming their kind.
_SINK_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("__kind", T.StringType())])


def clean_event_stream(
    spark: SparkSession,
    full_log: str,
    mini_log: str,
    sink: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream both exports into one sink partitioned by ``__kind``: each distinct clean event once, and
    every rejected row (repeats kept).

    De-duplication keeps every clean event seen so far in the state store (no
    watermark), so late copies are still recognised; use a RocksDB state store
    for large state. Rejected rows go past it straight to the sink.
    """
    full = _source(spark, full_log, EVENT_SCHEMA, max_files)
    mini = _source(spark, mini_log, MINI_EVENT_SCHEMA, max_files)
    tagged = cleaning.tag_kind(cleaning.union_logs(full, mini))
    split = tagged.filter("__kind = 'clean'").dropDuplicates().unionByName(tagged.filter("__kind = 'rejected'"))
    writer = (
        split.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("__kind")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sink_rows(spark: SparkSession, sink: str, kind: str) -> DataFrame:
    """Committed rows of one kind ('clean' or 'rejected') of a cleaning sink (through its commit log)."""
    return spark.read.schema(_SINK_SCHEMA).parquet(sink).filter(
        F.col("__kind") == F.lit(kind)
    ).drop("__kind")


def _clean_source(spark: SparkSession, clean_sink: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(_SINK_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(clean_sink).filter(F.col("__kind") == F.lit("clean")).drop("__kind")


def activity_totals_stream(
    spark: SparkSession, clean_sink: str, table_path: str, checkpoint: str, song_page: str = "NextSong",
    available_now: bool = True, max_files: int | None = None,
) -> tuple[StreamingQuery, BatchTable]:
    """Running per-user totals over the clean stream, upserted into a table (a user's latest totals count)."""
    events = _clean_source(spark, clean_sink, max_files)
    is_song = F.col("page") == F.lit(song_page)
    totals = events.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_song).cast("long").alias("n_songs"),
        F.coalesce(F.sum(F.when(is_song, F.col("length"))), F.lit(0.0)).alias("listen_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    table = BatchTable(spark, table_path, ("userId",))
    return _keyed_sink(totals, table, checkpoint, available_now=available_now), table


def hourly_page_counts_stream(
    spark: SparkSession, clean_sink: str, table_path: str, checkpoint: str, lateness: str = "10 days",
    available_now: bool = True, max_files: int | None = None,
) -> tuple[StreamingQuery, BatchTable]:
    """Events per page in hourly event-time windows; rows up to ``lateness`` behind still count."""
    events = _clean_source(spark, clean_sink, max_files).filter(F.col("ts").isNotNull())
    timed = events.withColumn("event_time", instant_from_ms("ts")).withWatermark("event_time", lateness)
    counts = timed.groupBy(F.window("event_time", "1 hour").alias("w"), "page").agg(F.count(F.lit(1)).alias("n_events"))
    out = counts.select(F.col("w.start").alias("window_start"), "page", "n_events")
    table = BatchTable(spark, table_path, ("window_start", "page"))
    return _keyed_sink(out, table, checkpoint, available_now=available_now), table


def last_seen_stream(
    spark: SparkSession, clean_sink: str, table_path: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> tuple[StreamingQuery, BatchTable]:
    """Latest event time per user, kept in a keyed table."""
    events = _clean_source(spark, clean_sink, max_files).filter(F.col("ts").isNotNull())
    last = events.groupBy("userId").agg(F.max("ts").alias("last_ts"))
    table = BatchTable(spark, table_path, ("userId",))
    return _keyed_sink(last, table, checkpoint, available_now=available_now), table


def silent_users(last_seen: DataFrame, quiet_ms: int = 7 * MS_PER_DAY) -> DataFrame:
    """Users whose last event is more than ``quiet_ms`` before the latest event of anyone."""
    latest = last_seen.agg(F.max("last_ts").alias("m")).first()["m"]
    if latest is None:
        return last_seen.select("userId", "last_ts", F.lit(None).cast("long").alias("idle_days")).filter(F.lit(False))
    idle = F.lit(latest) - F.col("last_ts")
    return last_seen.filter(idle > F.lit(quiet_ms)).select(
        "userId", "last_ts", F.floor(idle / F.lit(MS_PER_DAY)).cast("long").alias("idle_days")
    )


# ---------------------------------------------------------------- scoring request streams

def _nulls_last(*columns: str) -> Column:
    """A struct of the columns that sorts missing values last."""
    return F.struct(*(part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def request_dedup_stream(
    spark: SparkSession, requests: str, table_path: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, BatchTable]:
    """One row per request id: the earliest delivery (whatever the arrival order)."""
    stream = _source(spark, requests, SCORE_REQUEST_SCHEMA, max_files)
    first = stream.groupBy("request_id").agg(F.min(_nulls_last("received_at", "user_id", "payload")).alias("r"))
    out = first.select("request_id", "r.received_at", "r.user_id", "r.payload")
    table = BatchTable(spark, table_path, ("request_id",))
    return _keyed_sink(out, table, checkpoint, available_now=available_now), table


def score_request_stream(
    spark: SparkSession,
    bundle: training.Bundle,
    requests: str,
    sink: str,
    invalid_sink: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Score requests as they arrive (stateless); invalid bodies go to their own sink.

    The bundle is loaded once when the job starts; a model promoted later is
    picked up by restarting the job from its checkpoint.
    """
    stream = _source(spark, requests, SCORE_REQUEST_SCHEMA, max_files)
    aligned = scoring.align_features(stream, keep=["request_id", "received_at", "user_id"])
    scored = scoring.score(bundle, aligned).select("request_id", "received_at", "user_id", "churn_pred", "churn_prob")
    invalid = scoring.invalid_requests(stream)
    return [
        _file_sink(scored, sink, f"{checkpoint}/scores", available_now),
        _file_sink(invalid, invalid_sink, f"{checkpoint}/invalid", available_now),
    ]


def latest_score_upserts(
    spark: SparkSession, scores_sink: str, table_path: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, BatchTable]:
    """Keep one current score per signed-in user: latest received_at, then larger request_id."""
    schema = "request_id LONG, received_at TIMESTAMP, user_id STRING, churn_pred INT, churn_prob DOUBLE"
    scores = spark.readStream.schema(schema).parquet(scores_sink).filter(F.col("user_id").isNotNull())
    keyed = scores.select(
        "user_id", "request_id", "received_at", "churn_pred", "churn_prob",
        (-F.unix_micros("received_at")).alias("__t"), (-F.col("request_id")).alias("__r"),
    )
    table = BatchTable(spark, table_path, ("user_id",), ("__t", "__r"))
    return _keyed_sink(keyed, table, checkpoint, "append", available_now), table


def request_values_stream(
    spark: SparkSession, requests: str, table_path: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, BatchTable]:
    """How often each feature has each value in the requests of an hour, as the model gets them.

    Every batch adds its own counts, so a late request counts in its own hour and nothing has to stay
    in the stream's state. The counts of all batches add up to those of all requests.
    """
    stream = _source(spark, requests, SCORE_REQUEST_SCHEMA, max_files).withColumn("hour", F.date_trunc("hour", "received_at"))
    aligned = scoring.align_features(stream, keep=["hour"])
    table = BatchTable(spark, table_path, ("hour", "feature", "value"))

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        values = batch.unpivot(["hour"], [c for c in batch.columns if c != "hour"], "feature", "value")
        table.add(values.groupBy("hour", "feature", "value").agg(F.count(F.lit(1)).alias("n")), batch_id)

    writer = aligned.writeStream.foreachBatch(add_counts).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(), table
