"""Exact order statistics and running totals without one large task.

``percentile`` and a window ordered over a whole column both put every value
into a single task. The helpers here keep the work distributed:

* ``order_statistics`` narrows each wanted rank by repeated bucket
  histograms over the value range (each pass collects at most ``buckets``
  counts), and gathers values only once a bucket is known to be small.
* ``running_totals`` cuts the order key into ranges per group, totals each
  range, and runs the window inside each (group, range) only, adding the
  offsets of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import written_once


def order_statistics(
    df: DataFrame,
    col: str,
    ranks: list[int],
    buckets: int = 4096,
    gather_limit: int = 100_000,
    known_bounds: dict | None = None,
) -> dict[int, int]:
    """Values at the given 0-based ranks of the non-null BIGINT column ``col``.

    Repeats count at every rank they occupy. Each refinement pass is one
    aggregation whose result has at most ``buckets`` rows per open interval.
    """
    wanted = sorted(set(ranks))
    if not wanted:
        return {}
    base = df.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull())
    bounds = known_bounds or value_bounds(df, col)
    n = bounds["n"]
    if any(r < 0 or r >= n for r in wanted):
        raise ValueError(f"rank out of range for {n} values: {wanted}")
    # Each open question: rank -> (lo, hi, rows below lo, rows inside [lo, hi]).
    open_ = {r: (bounds["lo"], bounds["hi"], 0, n) for r in wanted}
    result: dict[int, int] = {}
    while open_:
        intervals = sorted({(lo, hi, below, cnt) for lo, hi, below, cnt in open_.values()})
        small = [iv for iv in intervals if iv[3] <= gather_limit or iv[0] == iv[1]]
        large = [iv for iv in intervals if iv not in small]
        if small:
            cond = F.lit(False)
            for lo, hi, _, _ in small:
                cond = cond | F.col("v").between(F.lit(lo), F.lit(hi))
            counted = base.filter(cond).groupBy("v").count().collect()
            values = sorted((r["v"], r["count"]) for r in counted)
            for lo, hi, below, _ in small:
                inside = [(v, c) for v, c in values if lo <= v <= hi]
                for r, iv in list(open_.items()):
                    if iv[:3] != (lo, hi, below):
                        continue
                    acc = below
                    for v, c in inside:
                        if acc + c > r:
                            result[r] = v
                            break
                        acc += c
                    del open_[r]
        if large:
            widths = [max(1, -(-(hi - lo + 1) // buckets)) for lo, hi, _, _ in large]
            parts = []
            for idx, ((lo, hi, _, _), width) in enumerate(zip(large, widths)):
                inside = base.filter(F.col("v").between(F.lit(lo), F.lit(hi)))
                offset = F.col("v").cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")
                parts.append(
                    inside.groupBy(F.floor(offset / F.lit(width)).cast("long").alias("b"))
                    .count()
                    .withColumn("iv", F.lit(idx))
                )
            hist = parts[0]
            for p in parts[1:]:
                hist = hist.unionByName(p)
            rows = hist.collect()
            by_iv: dict[int, list[tuple[int, int]]] = {}
            for row in rows:
                by_iv.setdefault(row["iv"], []).append((row["b"], row["count"]))
            for idx, ((lo, hi, below, _), width) in enumerate(zip(large, widths)):
                hist_iv = sorted(by_iv.get(idx, []))
                for r, iv in list(open_.items()):
                    if iv != large[idx]:
                        continue
                    acc = below
                    for b, c in hist_iv:
                        if acc + c > r:
                            new_lo = lo + b * width
                            new_hi = min(hi, new_lo + width - 1)
                            open_[r] = (new_lo, new_hi, acc, c)
                            break
                        acc += c
    return result


def value_bounds(df: DataFrame, col: str) -> dict:
    """Smallest and largest non-null value and their count, in one pass."""
    v = F.col(col).cast("long")
    row = df.filter(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return {"lo": row["lo"], "hi": row["hi"], "n": row["n"]}


def interpolated_quantile_us(df: DataFrame, ms_col: str, tenths: int) -> tuple[int | None, int]:
    """Exact ``tenths/10`` quantile of an epoch-ms column, in whole microseconds.

    With sorted values ``x`` (0-based, repeats kept), ``r = tenths * (n - 1)``
    and ``i = r div 10``: ``x[i] + ((x[i+1] - x[i]) * (r mod 10)) div 10``,
    all in integer microseconds. Returns ``(None, 0)`` for no values.
    """
    return interpolated_quantiles_us(df, ms_col, [tenths])[tenths]


def interpolated_quantiles_us(df: DataFrame, ms_col: str, tenths_list: list[int]) -> dict[int, tuple[int | None, int]]:
    bounds = value_bounds(df, ms_col)
    n = bounds["n"]
    if n == 0:
        return {t: (None, 0) for t in tenths_list}
    plan = {}
    needed = set()
    for t in tenths_list:
        r = t * (n - 1)
        i, frac = divmod(r, 10)
        plan[t] = (i, frac)
        needed.add(i)
        if frac:
            needed.add(i + 1)
    stats = order_statistics(df, ms_col, sorted(needed), known_bounds=bounds)
    out = {}
    for t, (i, frac) in plan.items():
        lo = stats[i] * 1000
        if frac:
            hi = stats[i + 1] * 1000
            out[t] = (lo + ((hi - lo) * frac) // 10, n)
        else:
            out[t] = (lo, n)
    return out


def _range_bounds(df: DataFrame, group_cols: list[str], order_col: str, ranges: int) -> DataFrame:
    """Upper ends of each group's ranges; the last is the group's largest value."""
    probs = [i / ranges for i in range(1, ranges + 1)]
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col), probs, 10 * ranges).alias("__bounds")
    )


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    ranges: int | None = None,
    rows_per_range: int = 10_000_000,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending ``order_col`` within each group.

    ``df`` must have one row per (group, order value); the result adds
    ``cum_<c>`` for each summed column. The order key is cut into quantile
    ranges per group, as many as keep a range near ``rows_per_range`` rows in
    the largest group (or ``ranges`` when given); the per-range totals give
    each range its offset, and the window runs inside (group, range) only.
    """
    if not group_cols:
        one = running_totals(df.withColumn("__all", F.lit(0)), ["__all"], order_col, sum_cols, ranges, rows_per_range)
        return one.drop("__all")
    # The input feeds the sizing, bounds, range totals and window jobs: compute it once.
    df = written_once(df)
    if ranges is None:
        largest = df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
        ranges = max(1, -(-largest // rows_per_range))
    bounds = _range_bounds(df, group_cols, order_col, ranges)
    keyed = join_groups(df, bounds, group_cols).withColumn(
        "__range",
        F.size(F.filter(F.array_distinct(F.col("__bounds")), lambda b: b < F.col(order_col))),
    ).drop("__bounds")
    totals = keyed.groupBy(*group_cols, "__range").agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__range",
        *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
    )
    within = Window.partitionBy(*group_cols, "__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = join_groups(keyed, offsets, [*group_cols, "__range"])
    return joined.select(
        *df.columns,
        *[(F.col(f"__off_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sum_cols],
    )


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where null equals null (a null group is a group too)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])
