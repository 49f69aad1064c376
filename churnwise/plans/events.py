"""Queries over the raw and the clean event logs: cleaning, profiling, sessions.

Each query takes a Spark session and the folder holding the raw tables and
returns a DataFrame. The SQL constants beside them state the same results in
DuckDB's dialect over the raw tables (registered as views by their names);
the tests compare both.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import instant_from_ms, strip_ws
from churnwise.operators import cleaning
from churnwise.operators.features import split_sizes, with_event_time
from churnwise.plans import stages
from churnwise.session import ensure_utc
from churnwise.sources import readers, storage, writers
from churnwise.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA

_COLS = ", ".join(EVENT_COLUMNS)
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"

# Both exports stacked by column name, the numeric id as text.
MERGED_EVENTS_SQL = f"""
SELECT {_COLS}, 'full' AS source FROM listen_log
UNION ALL
SELECT {_COLS.replace('userId', 'CAST(userId AS VARCHAR) AS userId').replace('last_auth', 'CAST(NULL AS VARCHAR) AS last_auth')}, 'mini' AS source
FROM listen_log_mini
"""

# Merged rows, kept rows (id stripped, defaults filled) and distinct clean rows.
CLEAN_EVENTS_CTE_SQL = f"""
merged AS ({MERGED_EVENTS_SQL}),
kept AS (
  SELECT ts, regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') AS userId, sessionId,
         coalesce(page, 'unknown') AS page, auth, method, status, coalesce(level, 'free') AS level,
         itemInSession, song, artist, length, coalesce(gender, 'unknown') AS gender, location,
         userAgent, registration, coalesce(last_auth, 'Logged Out') AS last_auth
  FROM merged
  WHERE userId IS NOT NULL AND regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') <> ''
),
clean AS (SELECT DISTINCT * FROM kept)
"""

UNION_EVENT_LOGS_SQL = MERGED_EVENTS_SQL

REJECTED_EVENTS_SQL = f"""
WITH merged AS ({MERGED_EVENTS_SQL})
SELECT {_COLS} FROM merged
WHERE userId IS NULL OR regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') = ''
"""

CLEAN_EVENT_LOGS_SQL = f"WITH {CLEAN_EVENTS_CTE_SQL} SELECT * FROM clean"

COUNT_DUPLICATE_EVENTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT (SELECT count(*) FROM kept) AS n_rows,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM clean) AS n_duplicates,
       (SELECT count(*) FROM clean) AS n_clean
"""

FIRST_EVENT_PER_USER_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY
    {", ".join(f"{c} ASC NULLS LAST" for c in EVENT_COLUMNS if c != "userId")}) AS rn
  FROM clean
) WHERE rn = 1
"""

EVENTS_WITH_TIME_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
FROM clean
"""

DUPLICATE_EVENT_REPORT_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT userId, ts, sessionId, page, count(*) AS copies
FROM kept GROUP BY ALL HAVING count(*) > 1
""".replace(
    "GROUP BY ALL", "GROUP BY " + ", ".join(EVENT_COLUMNS)
)

USER_ID_QUALITY_SQL = f"""
WITH merged AS ({MERGED_EVENTS_SQL}),
k AS (
  SELECT source, regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') AS sid,
    CASE WHEN userId IS NULL THEN 'null'
         WHEN regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'blank'
         WHEN regexp_replace(userId, '^{_WS}+|{_WS}+$', '', 'g') <> userId THEN 'padded'
         ELSE 'clean' END AS kind
  FROM merged
)
SELECT source, kind, count(*) AS n_rows,
       CASE WHEN kind IN ('null', 'blank') THEN 0 ELSE count(DISTINCT sid) END AS n_users
FROM k GROUP BY source, kind
"""

PAGE_SPELLING_VARIANTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
p AS (SELECT page, lower(regexp_replace(page, '[_\\t\\n\\x0b\\f\\r\\x{{85}}\\p{{Z}}]', '', 'g')) AS folded,
             count(*) AS n_events FROM clean GROUP BY page),
f AS (SELECT folded, count(*) AS n_variants FROM p GROUP BY folded HAVING count(*) > 1)
SELECT p.page, p.folded, p.n_events, f.n_variants FROM p JOIN f USING (folded)
"""

DATASET_PROFILE_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT (SELECT count(*) FROM listen_log) AS full_rows,
       (SELECT count(*) FROM listen_log_mini) AS mini_rows,
       (SELECT count(*) FROM merged) AS merged_rows,
       17 AS merged_columns,
       (SELECT count(*) FROM merged) - (SELECT count(*) FROM kept) AS rejected_rows,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM clean) AS duplicate_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(DISTINCT userId) FROM clean) AS clean_users
"""

USERS_BY_LEVEL_SQL = f"""
WITH first AS ({FIRST_EVENT_PER_USER_SQL})
SELECT level, count(*) AS n_users FROM first GROUP BY level
"""

TOP_PAGES_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
t AS (SELECT page, count(*) AS n_events FROM clean GROUP BY page ORDER BY n_events DESC, page LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, page) AS INTEGER) AS rank, page, n_events,
       round(100.0 * n_events / sum(n_events) OVER (), 1) AS pct
FROM t
"""

TOP_USERS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
t AS (SELECT userId, count(*) AS n_events FROM clean GROUP BY userId ORDER BY n_events DESC, userId LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, userId) AS INTEGER) AS rank, userId, n_events FROM t
"""

SESSION_SUMMARIES_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT userId, sessionId, count(*) AS n_events,
       count(*) FILTER (WHERE page = 'NextSong') AS n_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listen_time,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       (max(ts) - min(ts)) / 1000.0 AS duration_s
FROM clean WHERE sessionId IS NOT NULL AND ts IS NOT NULL
GROUP BY userId, sessionId
"""


APPROX_DISTINCT_EXACT_COUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT page, count(*) AS n_events, count(DISTINCT userId) AS exact_users FROM clean GROUP BY ROLLUP (page)
"""

MERGE_LOG_EXPORT_SQL = CLEAN_EVENT_LOGS_SQL


def union_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports stacked by column name, ids as text, tagged with their source."""
    return stages.merged_logs(spark, stages.Inputs.of(spark, data_dir), with_source=True)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows with no usable user id, as written by the cleaning stage."""
    stages.clean_events(spark, data_dir)
    return stages.rejected_events(spark, data_dir)


def clean_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage (rejects and clean table overwritten) and return the clean table."""
    stages.run_cleaning(spark, data_dir)
    return stages.clean_events(spark, data_dir)


def count_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows, copies beyond the first, and distinct rows, from the cleaning run's counts."""
    report = stages.clean_report(spark, data_dir)
    return report.select(
        (F.col("merged_rows") - F.col("rejected_rows")).alias("n_rows"),
        F.col("duplicate_rows").alias("n_duplicates"),
        F.col("clean_rows").alias("n_clean"),
    )


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first clean row by event time (ties by the other columns, nulls last)."""
    return cleaning.first_per_user(stages.clean_events(spark, data_dir))


def events_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return with_event_time(stages.clean_events(spark, data_dir))


def snapshot_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users on each side of the history cut-off."""
    snap, _ = stages.snapshot(spark, data_dir)
    return split_sizes(stages.clean_events(spark, data_dir), snap)


def export_clean_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as header CSV (overwriting) and return the rows read back."""
    target = stages.Workspace.of(spark, data_dir).path("clean_events_csv")
    writers.write_table(stages.clean_events(spark, data_dir), target, fmt="csv")
    return readers.read_table(spark, target, EVENT_SCHEMA, fmt="csv")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once (after normalisation), with their copy count."""
    normalized = cleaning.normalized_events(stages.merged_logs(spark, stages.Inputs.of(spark, data_dir)))
    groups = cleaning.duplicate_groups(normalized).filter(F.col("copies") > 1)
    return groups.select("userId", "ts", "sessionId", "page", F.col("copies").cast("long"))


def user_id_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ids per export: null, blank, padded or clean, with rows and distinct ids."""
    merged = union_event_logs(spark, data_dir)
    stripped = strip_ws("userId")
    kind = (
        F.when(F.col("userId").isNull(), F.lit("null"))
        .when(stripped == F.lit(""), F.lit("blank"))
        .when(stripped != F.col("userId"), F.lit("padded"))
        .otherwise(F.lit("clean"))
    )
    typed = merged.select("source", kind.alias("kind"), stripped.alias("sid"))
    return typed.groupBy("source", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(F.col("kind").isin("null", "blank"), F.lit(0)).otherwise(F.count_distinct("sid")).cast("long").alias("n_users"),
    )


def page_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose names differ only by case, white space or underscores from another page."""
    pages = stages.clean_events(spark, data_dir).groupBy("page").agg(F.count(F.lit(1)).alias("n_events"))
    pages = pages.withColumn("folded", F.lower(F.regexp_replace("page", r"(?U)[\s_]", "")))
    variants = pages.groupBy("folded").agg(F.count(F.lit(1)).alias("n_variants")).filter(F.col("n_variants") > 1)
    return pages.join(variants, "folded").select("page", "folded", "n_events", "n_variants")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the cleaning run: per export, merged, rejected, duplicate, clean, users."""
    return stages.clean_report(spark, data_dir)


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per plan level, each user's level taken from their first clean event."""
    first = first_event_per_user(spark, data_dir)
    return first.groupBy("level").agg(F.count(F.lit(1)).alias("n_users"))


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most visited pages, with each page's percentage of those k."""
    counts = stages.clean_events(spark, data_dir).groupBy("page").agg(F.count(F.lit(1)).alias("n_events"))
    top = counts.orderBy(F.desc("n_events"), F.asc("page")).limit(k)
    order = Window.orderBy(F.desc("n_events"), F.asc("page"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "page",
        "n_events",
        F.round(F.lit(100.0) * F.col("n_events") / F.sum("n_events").over(Window.partitionBy()), 1).alias("pct"),
    )


def top_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with the most clean events (events, not sessions)."""
    counts = stages.clean_events(spark, data_dir).groupBy("userId").agg(F.count(F.lit(1)).alias("n_events"))
    top = counts.orderBy(F.desc("n_events"), F.asc("userId")).limit(k)
    order = Window.orderBy(F.desc("n_events"), F.asc("userId"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "userId", "n_events")


def session_summaries(spark: SparkSession, data_dir: str, song_page: str = "NextSong") -> DataFrame:
    """One row per (user, session): events, songs, listening time, start, end, duration."""
    ensure_utc(spark)
    events = stages.clean_events(spark, data_dir).filter(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    is_song = F.col("page") == F.lit(song_page)
    agg = events.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_song).cast("long").alias("n_songs"),
        F.coalesce(F.sum(F.when(is_song, F.col("length"))), F.lit(0.0)).alias("listen_time"),
        F.min("ts").alias("first_ms"),
        F.max("ts").alias("last_ms"),
    )
    return agg.select(
        "userId",
        "sessionId",
        "n_events",
        "n_songs",
        "listen_time",
        instant_from_ms("first_ms").alias("started_at"),
        instant_from_ms("last_ms").alias("ended_at"),
        ((F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)).alias("duration_s"),
    )


def approx_unique_songs_per_user(spark: SparkSession, data_dir: str, rsd: float = 0.02, song_page: str = "NextSong") -> DataFrame:
    """Per user: exact song plays and HyperLogLog estimates of distinct songs and artists."""
    songs = stages.clean_events(spark, data_dir).filter(F.col("page") == F.lit(song_page))
    return songs.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.approx_count_distinct("song", rsd).alias("approx_songs"),
        F.approx_count_distinct("artist", rsd).alias("approx_artists"),
    )


def approx_distinct_clean_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and estimated distinct users per page, plus one total row (page null)."""
    clean = stages.clean_events(spark, data_dir)
    return clean.rollup("page").agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("userId", rsd).alias("approx_users")
    )


#: Clean events in a table partitioned by day.
DAY_TABLE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("__day", T.LongType())])


def write_by_day(events: DataFrame, table: str) -> None:
    """Append events with their ``__day`` to a table partitioned by it; large days are split over tasks."""
    events.hint("rebalance", F.col("__day")).write.mode("append").partitionBy("__day").parquet(table)


def merge_export(spark: SparkSession, table: str, rejects: str, export: DataFrame, export_id: str) -> None:
    """Merge a new log export (as read from its files) into a clean table written by ``write_by_day``.

    The export is read once and split into clean and rejected rows. Clean rows
    the table lacks are appended. The export's rejects go to a new folder below
    ``rejects``, which counts only once a list there names it. So a repeated
    merge, or one resumed after a stop, adds neither clean rows nor rejects.
    """
    split = cleaning.split_clean_and_rejected(cleaning.union_logs(cleaning.with_row_key(export))).persist()
    try:
        kept = cleaning.with_day(split.filter(F.col("__kind") == "clean").drop("__kind"))
        existing = readers.read_table(spark, table, DAY_TABLE_SCHEMA)
        write_by_day(cleaning.new_clean_rows(kept, existing), table)
        merged = _merged_exports(spark, rejects)
        if export_id not in merged:
            merged[export_id] = uuid.uuid4().hex
            split.filter(F.col("__kind") == "rejected").drop("__kind").write.parquet(f"{rejects}/{merged[export_id]}")
            storage.write_text(spark, f"{rejects}/merged.json", json.dumps(merged))
    finally:
        split.unpersist()


def _merged_exports(spark: SparkSession, rejects: str) -> dict[str, str]:
    """The folder with the rejects of each merged export."""
    return json.loads(storage.read_text(spark, f"{rejects}/merged.json") or "{}")


def merged_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The rejected rows of all exports that ``merge_export`` has merged."""
    folders = [f"{rejects}/{name}" for name in _merged_exports(spark, rejects).values()]
    return spark.read.schema(EVENT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], EVENT_SCHEMA)


def merge_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean table from the full export alone, then merge the small export into it."""
    inputs = stages.Inputs.of(spark, data_dir)
    base = stages.Workspace.of(spark, data_dir).path(f"merged_clean/{uuid.uuid4().hex[:10]}")
    table = f"{base}/events"
    full = cleaning.normalized_events(cleaning.union_logs(readers.read_full_log(spark, inputs.full_log)))
    # Finding the copies deals the rows out by day already.
    cleaning.dedup(cleaning.with_day(full), "__day").write.partitionBy("__day").parquet(table)
    mini = readers.read_mini_log(spark, inputs.mini_log)
    merge_export(spark, table, f"{base}/merged_rejects", mini, storage.signature(spark, [inputs.mini_log]))
    return readers.read_table(spark, table, DAY_TABLE_SCHEMA).drop("__day")


def clean_json_exports(spark: SparkSession, full_log: str, mini_log: str, target: str) -> DataFrame:
    """Clean two exports that come as JSON-lines files into tables below ``target``; returns the clean events.

    ``events`` holds the clean events and, unchanged, the rows without a user. Lines that are no JSON
    object with the columns' types go to ``malformed`` with the name of their file, and end nothing.
    """
    logs = [readers.read_json_lines(spark, path, EVENT_SCHEMA) for path in (full_log, mini_log)]
    malformed = logs[0][1].unionByName(logs[1][1])
    malformed.write.mode("overwrite").parquet(f"{target}/malformed")
    merged = cleaning.union_logs(*(cleaning.with_row_key(rows).drop("_metadata") for rows, _ in logs))
    cleaning.split_clean_and_rejected(merged).write.mode("overwrite").partitionBy("__kind").parquet(f"{target}/events")
    clean = readers.read_optional(spark, f"{target}/events/__kind=clean", EVENT_SCHEMA)
    return spark.createDataFrame([], EVENT_SCHEMA) if clean is None else clean
