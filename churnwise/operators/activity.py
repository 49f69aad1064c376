"""How many users are active over time: rolling distinct counts and retention cohorts.

Both start from one row per user and active day or week, so a user's events are merged before the
shuffle and no group is larger than the number of days in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import US_PER_DAY, utc_date_from_ms, whole_periods


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (userId, day) of the timed events, by UTC date."""
    return events.filter(F.col("ts").isNotNull()).select("userId", utc_date_from_ms("ts").alias("day")).distinct()


def rolling_active_users(days: DataFrame, windows: dict[str, int]) -> DataFrame:
    """For each day with activity the exact number of distinct users active in the last so many days.

    ``windows`` gives the days of each output column, the day itself included. An active day makes a
    user count for a span of days. Overlapping spans of a user are merged, and each merged span adds
    one user where it starts and takes one away after its end, whatever its length.
    """
    by_user = Window.partitionBy("userId").orderBy("day")
    near = days.select("userId", "day", F.lag("day").over(by_user).alias("before"), F.lead("day").over(by_user).alias("after"))
    edges = []
    for name, length in windows.items():
        end = F.date_add("day", length)
        others = [F.lit(0).alias(other) for other in windows if other != name]
        starts = F.col("before").isNull() | (F.date_add("before", length) <= F.col("day"))
        ends = F.col("after").isNull() | (F.col("after") >= end)
        edges.append(F.when(starts, F.struct(F.col("day"), F.lit(1).alias(name), *others)))
        edges.append(F.when(ends, F.struct(end.alias("day"), F.lit(-1).alias(name), *others)))
    fields = lambda edge: F.struct(edge["day"].alias("day"), *(edge[name].alias(name) for name in windows))
    seen = F.struct(F.col("day"), *(F.lit(0).alias(name) for name in windows))
    changes = near.select(F.explode(F.array(seen, *(F.when(e.isNotNull(), fields(e)) for e in edges))).alias("edge"), "day")
    changes = changes.filter(F.col("edge").isNotNull())
    own = F.max((F.col("edge.day") == F.col("day")).cast("int"))
    daily = changes.groupBy(F.col("edge.day").alias("day")).agg(own.alias("active"), *(F.sum(f"edge.{name}").alias(name) for name in windows))
    # one row for each day of the log
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("day", "active", *(F.sum(name).over(so_far).alias(name) for name in windows))
    return totals.filter("active = 1").drop("active")


def retention_cohorts(days: DataFrame) -> DataFrame:
    """Users of each first week (from Monday) who are active in each week from then on.

    Columns ``cohort_week, weeks_since, n_users, n_active, retention``.
    """
    weeks = days.select("userId", F.date_sub(F.next_day("day", "Mon"), 7).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    since = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    active = cohorts.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # everyone is active in the first week
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", size.alias("n_users"), "n_active", (F.col("n_active") / size).alias("retention"))


def observed_stays(events: DataFrame, snap_us: int) -> DataFrame:
    """``userId, day, silent`` for users seen by the snapshot: whole days from their first event to their last one
    if none follows the snapshot (``silent`` 1), else to the snapshot, where they are still active."""
    seen = events.filter(F.col("ts").isNotNull()).groupBy("userId").agg((F.min("ts") * 1000).alias("first"), (F.max("ts") * 1000).alias("last"))
    silent = (F.col("last") <= snap_us).cast("int")
    end = F.least("last", F.lit(snap_us))
    return seen.filter(F.col("first") <= snap_us).select("userId", whole_periods(end - F.col("first"), US_PER_DAY).alias("day"), silent.alias("silent"))


def survival_curve(stays: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate for each group: ``by, day, n_at_risk, n_silent, survival``.

    A group has one row for each day on which a stay ends or was last observed.
    """
    days = stays.groupBy(by, "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("silent") == 1).alias("n_silent"))
    # no more rows than days in the log
    at_risk = F.sum("n").over(Window.partitionBy(by).orderBy(F.desc("day")))
    days = days.select(by, "day", at_risk.alias("n_at_risk"), "n_silent")
    so_far = Window.partitionBy(by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("survival", F.product(1 - F.col("n_silent") / F.col("n_at_risk")).over(so_far))
