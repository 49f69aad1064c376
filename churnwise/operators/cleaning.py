"""Cleaning of the raw event logs: merge, quarantine, normalise, fill, de-duplicate.

The order matters: rows that become equal only after the id is stripped and
the defaults are filled are duplicates, while quarantined rows are kept
exactly as they arrived (neither filled nor de-duplicated).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.config import EVENT_DEFAULTS
from churnwise.functions.columns import MS_PER_DAY, is_blank_id, strip_ws
from churnwise.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA

#: Rows that one task sorts at a time, which take a few hundred MB of its memory.
ROWS_PER_TASK = 500_000


def conform_events(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Give an event export the columns of the full log, by name.

    The id becomes text (a numeric id gives its plain decimal text), columns
    the export lacks become typed nulls, and extra columns are kept after them.
    """
    columns = columns or EVENT_COLUMNS
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    present = set(df.columns)
    cols = []
    for name in columns:
        if name in present:
            cols.append(F.col(name).cast(types.get(name, df.schema[name].dataType)).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    extra = [F.col(c) for c in df.columns if c not in set(columns)]
    return df.select(*cols, *extra)


def union_logs(*dfs: DataFrame, source_names: list[str] | None = None) -> DataFrame:
    """UNION ALL of several exports by column name; optional ``source`` tag per export."""
    parts = []
    for i, df in enumerate(dfs):
        part = conform_events(df)
        if source_names is not None:
            part = part.withColumn("source", F.lit(source_names[i]))
        parts.append(part)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def rejected_events(merged: DataFrame, id_col: str = "userId") -> DataFrame:
    """Rows with no usable user id (null, or empty once stripped), unchanged."""
    return merged.filter(is_blank_id(id_col))


def kept_events(merged: DataFrame, id_col: str = "userId") -> DataFrame:
    """Rows with a usable id, the id stripped of edge white space."""
    return merged.filter(~is_blank_id(id_col)).withColumn(id_col, strip_ws(id_col))


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Fill nulls with per-column defaults; defaults for absent columns are skipped."""
    defaults = defaults or EVENT_DEFAULTS
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.na.fill(present) if present else df


def normalized_events(merged: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Kept rows, stripped and filled, before de-duplication."""
    return fill_defaults(kept_events(merged), defaults)


def number_of_tasks(spark: SparkSession, n_rows: int) -> list[int]:
    """The number that a repartition of ``n_rows`` takes before its columns, so that none outgrows a task.

    Without one, Spark joins small partitions. It is left to that if one round of tasks can take all rows.
    """
    tasks = -(-n_rows // ROWS_PER_TASK)
    return [tasks] if tasks > spark.sparkContext.defaultParallelism else []


def numbered_copies(
    df: DataFrame, ranges: list[str], keys: list[str], order_by: str | None = None, n_rows: int | None = None
) -> DataFrame:
    """Add ``__copy``, which counts from 1 the rows with equal ``keys`` (nulls equal), by ``order_by`` if given.

    The rows are dealt out in ranges of some of the keys and sorted there by ``ranges``, then ``keys``. So
    equal rows meet in one task, which holds its own range and no table of all rows it has read before.
    There are more ranges for more rows (``n_rows``, counted unless given), so that none outgrows a task.
    """
    keys = [*ranges, *(c for c in keys if c not in ranges)]
    equal = Window.partitionBy(*keys).orderBy(F.col(order_by) if order_by else F.lit(0))
    tasks = number_of_tasks(df.sparkSession, df.count() if n_rows is None else n_rows)
    return df.repartitionByRange(*tasks, *ranges).withColumn("__copy", F.row_number().over(equal))


def dedup(df: DataFrame, *first: str) -> DataFrame:
    """Distinct rows over all columns; nulls compare equal.

    The rows come out by (``first``,) user and time. A user's rows lie together, which keeps later totals
    per user small, while a heavy user spreads over several tasks.
    """
    return numbered_copies(df, [*first, "userId", "ts"], df.columns).filter("__copy = 1").drop("__copy")


def clean_events(*dfs: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Merge, quarantine, normalise, fill and de-duplicate event exports."""
    return dedup(normalized_events(union_logs(*dfs), defaults))


def duplicate_groups(normalized: DataFrame) -> DataFrame:
    """Groups of identical normalised rows, with their size (``copies``)."""
    return normalized.groupBy(*normalized.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_count(normalized: DataFrame) -> DataFrame:
    """One row: rows, copies beyond the first of each identical group, distinct rows."""
    groups = duplicate_groups(normalized)
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("n_duplicates"),
        F.count(F.lit(1)).cast("long").alias("n_clean"),
    )


def presence_of_events(normalized: DataFrame, columns: list[str], left: str, right: str) -> DataFrame:
    """Compare two exports event by event: ``presence, n_events, n_clean_rows, n_users``.

    ``normalized`` has a column ``source`` naming the export. An event is a distinct combination of
    ``columns``, nulls equal; its presence is 'both', '<left>_only' or '<right>_only'. Repeated rows
    change nothing. The rows are dealt once, by when and where an event happened, and both groupings
    use that.
    """
    dealt = normalized.repartition("userId", "ts", "sessionId", "itemInSession")
    in_export = lambda name: F.max(F.col("source") == name)
    rows = dealt.groupBy(*[c for c in normalized.columns if c != "source"]).agg(in_export(left).alias("in_left"), in_export(right).alias("in_right"))
    events = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"), F.max("in_left").alias("in_left"), F.max("in_right").alias("in_right"))
    presence = F.when(F.col("in_left") & F.col("in_right"), "both").when(F.col("in_left"), f"{left}_only").otherwise(f"{right}_only")
    per_user = events.groupBy(presence.alias("presence"), "userId").agg(F.count(F.lit(1)).alias("n"), F.sum("n_rows").alias("n_rows"))
    return per_user.groupBy("presence").agg(F.sum("n").alias("n_events"), F.sum("n_rows").alias("n_clean_rows"), F.count(F.lit(1)).alias("n_users"))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Per key, the row with the smallest values of ``order_by`` (ascending, nulls last).

    Written as a grouped ``min`` over a struct of the sort keys and the row,
    which aggregates partially before the shuffle, so a key holding a large
    share of the rows never lands in one task as a whole group.
    """
    sort_keys = []
    for i, c in enumerate(order_by):
        sort_keys.append(F.col(c).isNull().alias(f"n{i}"))
        sort_keys.append(F.col(c).alias(f"k{i}"))
    row = F.struct(*[F.col(c) for c in df.columns if c not in keys]).alias("r")
    best = df.groupBy(*keys).agg(F.min(F.struct(*sort_keys, row)).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.r.{c}").alias(c) for c in df.columns])


def first_per_user(df: DataFrame, order_by: list[str] | None = None, id_col: str = "userId") -> DataFrame:
    """Each user's first row: smallest value of the order columns (default: all others in order), nulls last."""
    order_by = order_by or [c for c in df.columns if c != id_col]
    return first_per_key(df, [id_col], order_by)


def anti_join_all_columns(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``new`` with no equal row in ``existing`` (all columns, nulls equal)."""
    cond = None
    renamed = existing.select(*[F.col(c).alias(f"__e_{c}") for c in existing.columns])
    for c in new.columns:
        eq = F.col(c).eqNullSafe(F.col(f"__e_{c}"))
        cond = eq if cond is None else cond & eq
    return new.join(renamed, cond, "left_anti")


def with_day(events: DataFrame) -> DataFrame:
    """Add ``__day``, the number of the event's UTC day since 1970 (null without a time)."""
    return events.withColumn("__day", F.floor(F.col("ts") / F.lit(MS_PER_DAY)))


def new_clean_rows(cleaned: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct clean rows of a new export that the clean table does not hold yet.

    Both have a ``__day``, by which the table is partitioned: only the export's
    days are read. Of these rows, only those with a user and time of the export
    are compared in full, so a small export does not shuffle the table.
    """
    days = [day for (day,) in cleaned.select("__day").distinct().collect()]
    in_days = F.col("__day").isin([day for day in days if day is not None])
    same_days = existing.filter(in_days | F.col("__day").isNull() if None in days else in_days)
    keys = cleaned.select(F.col("userId").alias("__user"), F.col("ts").alias("__ts")).distinct()
    at_key = (F.col("userId") == F.col("__user")) & F.col("ts").eqNullSafe(F.col("__ts"))
    return anti_join_all_columns(cleaned, same_days.join(keys, at_key, "left_semi").select(*cleaned.columns))


def with_row_key(df: DataFrame) -> DataFrame:
    """Tag each row of a file-based export, of any format, with a key: its file and row number.

    A retried task reads the same rows in the same order and so gives the same
    keys. They keep repeated rejected rows apart while everything else is
    de-duplicated in the same shuffle.
    """
    return df.withColumn("__row", F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id().alias("n")))


def tag_kind(merged: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Event columns with ``__kind``: 'rejected' rows as they came, 'clean' ones stripped and filled.

    Extra columns of ``merged`` stay.
    """
    defaults = defaults or EVENT_DEFAULTS
    rejected = is_blank_id("userId")
    cols = []
    for c in EVENT_COLUMNS:
        if c == "userId":
            cleaned = strip_ws("userId")
        elif c in defaults:
            cleaned = F.coalesce(F.col(c), F.lit(defaults[c]))
        else:
            cleaned = F.col(c)
        cols.append(F.when(rejected, F.col(c)).otherwise(cleaned).alias(c))
    extra = [c for c in merged.columns if c not in EVENT_COLUMNS]
    return merged.select(*cols, F.when(rejected, F.lit("rejected")).otherwise(F.lit("clean")).alias("__kind"), *extra)


def split_clean_and_rejected(merged: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """One pass and one shuffle: ``__kind`` 'clean' (distinct cleaned rows) or 'rejected' (raw rows, repeats kept).

    ``merged`` carries the ``__row`` key of ``with_row_key``. Rejected rows
    keep their row key, so no two of them are merged; kept rows lose it, so
    equal ones are.
    """
    tagged = tag_kind(merged, defaults)
    keyed = tagged.withColumn("__row", F.when(F.col("__kind") == "rejected", F.col("__row")))
    return dedup(keyed, "__kind").drop("__row")
