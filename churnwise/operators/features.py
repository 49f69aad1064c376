"""Point-in-time user features and the churn label.

All 23 features and the label come from one grouped aggregation over the
clean events: history-only measures are conditional aggregates on
``ts <= snapshot``, and the label needs only whether any row lies after it.
The snapshot is a literal, so there is no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_FEATURES, FEATURES, FeatureConfig
from churnwise.functions.columns import (
    MS_PER_DAY,
    US_PER_DAY,
    instant_from_ms,
    instant_from_us,
    ratio_or_zero,
    utc_date_from_ms,
    whole_periods,
)
from churnwise.operators.cleaning import numbered_copies
from churnwise.operators.ranks import interpolated_quantile_us, interpolated_quantiles_us


def with_event_time(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``event_time`` (UTC instant of epoch ms) and ``event_date`` (its UTC date)."""
    return df.withColumn("event_time", instant_from_ms(ts_col)).withColumn("event_date", utc_date_from_ms(ts_col))


def snapshot_us(events: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES, ts_col: str = "ts") -> tuple[int | None, int]:
    """The history cut-off in microseconds and the number of timed events."""
    return interpolated_quantile_us(events.select(ts_col), ts_col, cfg.snapshot_quantile_tenths)


def snapshots_us(events: DataFrame, tenths: list[int], ts_col: str = "ts") -> dict[int, tuple[int | None, int]]:
    return interpolated_quantiles_us(events.select(ts_col), ts_col, tenths)


def snapshot_frame(spark, snap_us: int | None, n: int) -> DataFrame:
    return spark.createDataFrame([(snap_us, n)], "s LONG, n_events LONG").select(
        instant_from_us("s").alias("snapshot"), F.col("n_events")
    )


def _hist_ms_bound(snap_us: int) -> int:
    """Largest epoch-ms value at or before a microsecond snapshot."""
    return snap_us // 1000


def _page_is(page: str) -> Column:
    return F.col("page") == F.lit(page)


def _value(kind: Column | str, value: Column, whole: bool = False) -> Column:
    """A value of an event for ``numbered_values``; ``whole``: its row has the event's other columns too."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(kind.alias("kind"), value.cast("string").alias("key"), F.lit(whole).alias("whole"))


def numbered_values(events: DataFrame, values: list[Column], *columns: str, order_by: str | None = None) -> DataFrame:
    """``userId, kind, key`` and the other ``columns``: a row for each non-null value of each event.

    ``__copy`` is 1 on the first row of each distinct value of a user. A user's values lie together, while
    those of a heavy user spread over several tasks.
    """
    rows = events.select("userId", F.explode(F.array(*values)).alias("v"), *columns).filter(F.col("v.key").isNotNull())
    keys = ["userId", "kind", "key"]
    # One null struct is much smaller than a null for each column.
    rows = rows.select("userId", "v.kind", "v.key", F.when(F.col("v.whole"), F.struct(*columns)).alias("event"))
    # Counting events is much cheaper than counting their values, of which there are at most so many.
    most = events.count() * len(values)
    return numbered_copies(rows, keys, keys, order_by and f"event.{order_by}", most).select(*keys, "__copy", "event.*")


def user_aggregates(events: DataFrame, snap_us: int, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Raw per-user aggregates at a snapshot (one scan, no joins).

    Each event gives a row for each value that is counted distinctly, and one of them stands for the event
    in all other totals. As the first row of each value is known before the rows are grouped, grouping
    holds one set of totals for each user, not one for each value. Users with no history keep a row here
    with ``total_events = 0``; callers filter them out.
    """
    p = cfg.pages
    hist_ms = _hist_ms_bound(snap_us)
    ts = F.col("ts")
    hist = ts <= F.lit(hist_ms)
    song_hist = hist & _page_is(p.song)

    def when_hist(c: Column) -> Column:
        return F.when(hist, c)

    def count_hist(cond: Column) -> Column:
        return F.count_if(hist & cond).cast("long")

    windows = {}
    for days in cfg.windows_days:
        # ts >= S - days, in microseconds; a ms value t is inside when t * 1000 >= bound.
        bound_us = snap_us - days * US_PER_DAY
        windows[days] = hist & (ts >= F.lit(-(-bound_us // 1000)))
    long_window = max(cfg.windows_days)

    aggs = [
        count_hist(F.lit(True)).alias("total_events"),
        F.min(when_hist(ts)).alias("first_ms"),
        F.max(when_hist(ts)).alias("last_ms"),
        F.count_if(song_hist & F.col("named")).cast("long").alias("total_songs"),
        F.sum(F.when(song_hist, F.col("length"))).alias("total_listen_time"),
        F.avg(F.when(song_hist, F.col("length"))).alias("avg_song_length"),
        count_hist(_page_is(p.thumbs_up)).alias("thumbs_up_count"),
        count_hist(_page_is(p.thumbs_down)).alias("thumbs_down_count"),
        count_hist(_page_is(p.add_to_playlist)).alias("add_to_playlist_count"),
        count_hist(_page_is(p.add_friend)).alias("add_friend_count"),
        count_hist(_page_is(p.logout)).alias("logout_count"),
        count_hist(_page_is(p.help)).alias("help_page_views"),
        count_hist(~F.col("status").eqNullSafe(F.lit(cfg.ok_status))).alias("errors"),
        count_hist(F.col("level").eqNullSafe(F.lit(cfg.paid_level))).alias("paid_rows"),
    ]
    for days in cfg.windows_days:
        aggs.append(F.count_if(windows[days]).cast("long").alias(f"events_last_{days}d"))
    aggs.append(
        F.count_if(windows[long_window] & _page_is(p.song)).cast("long").alias(f"songs_last_{long_window}d")
    )
    aggs.append(F.count_if(ts > F.lit(hist_ms)).cast("long").alias("later_rows"))
    session = when_hist(F.col("sessionId"))
    values = [
        # An event without a session to count is told apart by its time.
        _value(F.when(session.isNull(), "event").otherwise("sessions"), F.coalesce(session, ts), whole=True),
        _value("days", when_hist(utc_date_from_ms(ts))),
        _value("artists", F.when(song_hist, F.col("artist"))),
        _value("songs", F.when(song_hist, F.col("song"))),
    ]
    names = {"sessions": "total_sessions", "days": "active_days", "artists": "unique_artists", "songs": "unique_songs"}
    for kind, name in names.items():
        aggs.append(F.count_if((F.col("kind") == kind) & (F.col("__copy") == 1)).cast("long").alias(name))
    named = events.withColumn("named", F.col("song").isNotNull())
    rows = numbered_values(named, values, "ts", "page", "status", "level", "length", "named")
    return rows.groupBy("userId").agg(*aggs)


def features_from_aggregates(agg: DataFrame, snap_us: int, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Final feature columns and label, for users with history, in table order."""
    long_window = max(cfg.windows_days)
    cols = {
        "total_events": F.col("total_events"),
        "total_sessions": F.col("total_sessions"),
        "active_days": F.col("active_days"),
        "tenure_days": whole_periods(F.col("last_ms") - F.col("first_ms"), MS_PER_DAY),
        "days_since_last_activity": whole_periods(F.lit(snap_us) - F.col("last_ms") * 1000, US_PER_DAY),
        "avg_events_per_session": ratio_or_zero(F.col("total_events"), F.col("total_sessions")),
        "total_songs": F.col("total_songs"),
        "total_listen_time": F.coalesce(F.col("total_listen_time"), F.lit(0.0)),
        "avg_song_length": F.coalesce(F.col("avg_song_length"), F.lit(0.0)),
        "unique_artists": F.col("unique_artists"),
        "unique_songs": F.col("unique_songs"),
        "thumbs_up_count": F.col("thumbs_up_count"),
        "thumbs_down_count": F.col("thumbs_down_count"),
        "add_to_playlist_count": F.col("add_to_playlist_count"),
        "add_friend_count": F.col("add_friend_count"),
        "logout_count": F.col("logout_count"),
        "help_page_views": F.col("help_page_views"),
        "error_rate": ratio_or_zero(F.col("errors"), F.col("total_events")),
        "is_paid": (F.col("paid_rows") > 0).cast("int"),
        "paid_ratio": ratio_or_zero(F.col("paid_rows"), F.col("total_events")),
        "events_last_7d": F.col(f"events_last_{cfg.windows_days[0]}d"),
        "events_last_30d": F.col(f"events_last_{cfg.windows_days[1]}d"),
        "songs_last_30d": F.col(f"songs_last_{long_window}d"),
    }
    return agg.filter(F.col("total_events") > 0).select(
        F.col("userId"),
        *[cols[f].alias(f) for f in FEATURES],
        (F.col("later_rows") == 0).cast("int").alias("churn"),
        instant_from_ms("first_ms").alias("first_seen"),
        instant_from_ms("last_ms").alias("last_seen"),
    )


def user_features(events: DataFrame, snap_us: int, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """The user feature table at a snapshot: userId, the 23 features, churn."""
    full = features_from_aggregates(user_aggregates(events, snap_us, cfg), snap_us, cfg)
    return full.select("userId", *FEATURES, "churn")


def user_features_with_seen(events: DataFrame, snap_us: int, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    return features_from_aggregates(user_aggregates(events, snap_us, cfg), snap_us, cfg)


def churn_labels(events: DataFrame, snap_us: int) -> DataFrame:
    """churn = 1 for users with history and no row after the snapshot."""
    hist_ms = _hist_ms_bound(snap_us)
    per_user = events.groupBy("userId").agg(
        F.count_if(F.col("ts") <= F.lit(hist_ms)).alias("h"),
        F.count_if(F.col("ts") > F.lit(hist_ms)).alias("later"),
    )
    return per_user.filter(F.col("h") > 0).select("userId", (F.col("later") == 0).cast("int").alias("churn"))


def split_sizes(events: DataFrame, snap_us: int | None) -> DataFrame:
    """Rows and distinct users on each side of the snapshot ('history', 'outcome', 'none')."""
    spark = events.sparkSession
    if snap_us is None:
        side = F.lit("none")
    else:
        hist_ms = _hist_ms_bound(snap_us)
        side = (
            F.when(F.col("ts").isNull(), F.lit("none"))
            .when(F.col("ts") <= F.lit(hist_ms), F.lit("history"))
            .otherwise(F.lit("outcome"))
        )
    sized = events.select(side.alias("side"), "userId").groupBy("side").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("userId").alias("n_users")
    )
    sides = spark.createDataFrame([("history",), ("outcome",), ("none",)], "side STRING")
    return sides.join(sized, "side", "left").select(
        "side",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def _segment_of(ts: Column, bounds: list[int]) -> Column:
    """Number of boundaries strictly below ts: ts <= bounds[j] exactly when the segment is <= j."""
    seg = F.lit(len(bounds))
    for j in range(len(bounds) - 1, -1, -1):
        seg = F.when(ts <= F.lit(bounds[j]), F.lit(j)).otherwise(seg)
    return seg


def user_features_at_snapshots(
    events: DataFrame, snaps_us: list[int], cfg: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """The user feature table at several cut-offs, from one pass over the events.

    Every history bound (ts <= S) and every window edge (ts >= S - days) of
    every snapshot becomes a boundary; events are aggregated once per (user,
    segment between boundaries), and each distinct value (session, day,
    artist, song) once per user at its first appearance. A snapshot then sums
    the segments inside its bounds: additive counts directly, distinct counts
    as values first seen inside the history. Only that small per-user,
    per-segment table is expanded per snapshot, so adding snapshots costs no
    extra pass over the events.
    """
    p = cfg.pages
    long_window = max(cfg.windows_days)
    hist_bound = {s: _hist_ms_bound(s) for s in snaps_us}
    # ts >= S - days (in microseconds) is ts > ceil((S - days) / 1000) - 1 in milliseconds.
    window_bound = {(s, d): -(-(s - d * US_PER_DAY) // 1000) - 1 for s in snaps_us for d in cfg.windows_days}
    bounds = sorted(set(hist_bound.values()) | set(window_bound.values()))
    index = {b: j for j, b in enumerate(bounds)}

    timed = events.filter(F.col("ts").isNotNull())
    seg = _segment_of(F.col("ts"), bounds)
    is_song = F.col("page") == F.lit(p.song)

    def count_page(name: str) -> Column:
        return F.count_if(F.col("page") == F.lit(name)).cast("long")

    additive = timed.withColumn("seg", seg).groupBy("userId", "seg").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_song & F.col("song").isNotNull()).cast("long").alias("songs_named"),
        F.count_if(is_song).cast("long").alias("song_rows"),
        F.sum(F.when(is_song, F.col("length"))).alias("len_sum"),
        F.count(F.when(is_song, F.col("length"))).alias("len_n"),
        count_page(p.thumbs_up).alias("thumbs_up_count"),
        count_page(p.thumbs_down).alias("thumbs_down_count"),
        count_page(p.add_to_playlist).alias("add_to_playlist_count"),
        count_page(p.add_friend).alias("add_friend_count"),
        count_page(p.logout).alias("logout_count"),
        count_page(p.help).alias("help_page_views"),
        F.count_if(~F.col("status").eqNullSafe(F.lit(cfg.ok_status))).cast("long").alias("errors"),
        F.count_if(F.col("level").eqNullSafe(F.lit(cfg.paid_level))).cast("long").alias("paid_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )

    # First appearance of each distinct value per user, counted per segment.
    values = [
        _value("sessions", F.col("sessionId"), whole=True),
        _value("days", utc_date_from_ms(F.col("ts")), whole=True),
        _value("artists", F.when(is_song, F.col("artist")), whole=True),
        _value("songs", F.when(is_song, F.col("song")), whole=True),
    ]
    first_seen = numbered_values(timed, values, "ts", order_by="ts").filter("__copy = 1")
    distinct = (
        first_seen.withColumn("seg", _segment_of(F.col("ts"), bounds))
        .groupBy("userId", "seg")
        .pivot("kind", ["sessions", "days", "artists", "songs"])
        .agg(F.count(F.lit(1)))
    )
    per_segment = additive.join(distinct, ["userId", "seg"], "left")

    snapshot_rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("snap_us"),
                    F.lit(index[hist_bound[s]]).alias("jh"),
                    *[F.lit(index[window_bound[(s, d)]]).alias(f"jw{d}") for d in cfg.windows_days],
                )
                for s in snaps_us
            ]
        )
    ).alias("k")
    expanded = per_segment.select("*", snapshot_rows)
    hist = F.col("seg") <= F.col("k.jh")

    def in_window(d: int) -> Column:
        return hist & (F.col("seg") > F.col(f"k.jw{d}"))

    def hist_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(hist, F.col(c))), F.lit(0)).cast("long")

    agg = expanded.groupBy(F.col("k.snap_us").alias("snap_us"), "userId").agg(
        hist_sum("n").alias("total_events"),
        hist_sum("sessions").alias("total_sessions"),
        hist_sum("days").alias("active_days"),
        F.min(F.when(hist, F.col("min_ts"))).alias("first_ms"),
        F.max(F.when(hist, F.col("max_ts"))).alias("last_ms"),
        hist_sum("songs_named").alias("total_songs"),
        F.sum(F.when(hist, F.col("len_sum"))).alias("len_sum"),
        F.sum(F.when(hist, F.col("len_n"))).alias("len_n"),
        hist_sum("artists").alias("unique_artists"),
        hist_sum("songs").alias("unique_songs"),
        *[hist_sum(c).alias(c) for c in (
            "thumbs_up_count", "thumbs_down_count", "add_to_playlist_count", "add_friend_count",
            "logout_count", "help_page_views", "errors", "paid_rows",
        )],
        *[
            F.coalesce(F.sum(F.when(in_window(d), F.col("n"))), F.lit(0)).cast("long").alias(f"events_last_{d}d")
            for d in cfg.windows_days
        ],
        F.coalesce(F.sum(F.when(in_window(long_window), F.col("song_rows"))), F.lit(0)).cast("long").alias(
            f"songs_last_{long_window}d"
        ),
        F.coalesce(F.sum(F.when(~hist, F.col("n"))), F.lit(0)).cast("long").alias("later_rows"),
    )
    snap = F.col("snap_us")
    cols = {
        "total_events": F.col("total_events"),
        "total_sessions": F.col("total_sessions"),
        "active_days": F.col("active_days"),
        "tenure_days": whole_periods(F.col("last_ms") - F.col("first_ms"), MS_PER_DAY),
        "days_since_last_activity": whole_periods(snap - F.col("last_ms") * 1000, US_PER_DAY),
        "avg_events_per_session": ratio_or_zero(F.col("total_events"), F.col("total_sessions")),
        "total_songs": F.col("total_songs"),
        "total_listen_time": F.coalesce(F.col("len_sum"), F.lit(0.0)),
        "avg_song_length": ratio_or_zero(F.col("len_sum"), F.col("len_n")),
        "unique_artists": F.col("unique_artists"),
        "unique_songs": F.col("unique_songs"),
        "thumbs_up_count": F.col("thumbs_up_count"),
        "thumbs_down_count": F.col("thumbs_down_count"),
        "add_to_playlist_count": F.col("add_to_playlist_count"),
        "add_friend_count": F.col("add_friend_count"),
        "logout_count": F.col("logout_count"),
        "help_page_views": F.col("help_page_views"),
        "error_rate": ratio_or_zero(F.col("errors"), F.col("total_events")),
        "is_paid": (F.col("paid_rows") > 0).cast("int"),
        "paid_ratio": ratio_or_zero(F.col("paid_rows"), F.col("total_events")),
        "events_last_7d": F.col(f"events_last_{cfg.windows_days[0]}d"),
        "events_last_30d": F.col(f"events_last_{cfg.windows_days[1]}d"),
        "songs_last_30d": F.col(f"songs_last_{long_window}d"),
    }
    return agg.filter(F.col("total_events") > 0).select(
        instant_from_us(snap).alias("snapshot"),
        "userId",
        *[cols[f].alias(f) for f in FEATURES],
        (F.col("later_rows") == 0).cast("int").alias("churn"),
    )
