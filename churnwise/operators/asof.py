"""As-of join: each row meets the first row of another table that is later than it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import US_PER_DAY


def join_next(rows: DataFrame, later: DataFrame, key: tuple[str, str], time: tuple[str, str], period_us: int = US_PER_DAY) -> DataFrame:
    """All rows and columns of ``rows`` with ``next``: the first row of ``later`` (a struct) with the same key
    and a strictly later time, null if there is none.

    ``key`` and ``time`` name the columns in either table. Of equally late rows, the one with the
    smallest values counts. Rows without a key or time find nothing and stay.

    A key may hold a large share of all rows, so its rows are dealt by periods of time. A row looks for
    its match among later rows of its own period, and else takes the first one of the next period that
    has any. Only one row for each key and period is needed for that.
    """
    at = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    found = F.struct(at(time[1]).alias("at"), F.struct(*later.columns).alias("row"))
    given = rows.select(F.col(key[0]).alias("key"), at(time[0]).alias("at"), F.struct(*rows.columns).alias("own"), F.lit(None).cast(later.select(found).schema[0].dataType).alias("found"))
    sought = later.select(F.col(key[1]).alias("key"), at(time[1]).alias("at"), F.lit(None).cast(given.schema["own"].dataType).alias("own"), found.alias("found"))
    sought = sought.filter(F.col("key").isNotNull() & F.col("at").isNotNull())
    both = given.unionByName(sought).withColumn("period", F.floor(F.col("at") / F.lit(period_us)))

    first = sought.groupBy("key", F.floor(F.col("at") / F.lit(period_us)).alias("period")).agg(F.min("found").alias("first"))
    asked = given.select("key", F.floor(F.col("at") / F.lit(period_us)).alias("period")).distinct()
    periods = asked.join(first, ["key", "period"], "full")
    after = Window.partitionBy("key").orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select("key", "period", F.min("first").over(after).alias("afterwards"))

    # in descending order, the rows before are those at least a microsecond later
    within = Window.partitionBy("key", "period").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("within", F.when(F.col("at").isNotNull(), F.min("found").over(within))).filter(F.col("own").isNotNull())
    matched = near.join(periods, ["key", "period"], "left")
    return matched.select("own.*", F.coalesce("within", "afterwards")["row"].alias("next"))
