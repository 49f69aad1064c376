"""Readers and writers round trips, the hand-sized cleaning case, and streams against batch."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from churnwise.operators import cleaning
from churnwise.sources import readers, writers
from churnwise.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def _row(user, ts, level, page):
    base = {c: None for c in EVENT_COLUMNS}
    base.update({"userId": user, "ts": ts, "level": level, "page": page, "auth": "Logged In", "method": "GET",
                 "itemInSession": 0, "gender": "F", "last_auth": "Logged In"})
    return base


def test_hand_sized_cleaning_from_json_lines(spark):
    """Two JSON-lines exports; the second carries a numeric id and padded ids (made up for the test)."""
    folder = tempfile.mkdtemp(prefix="churnwise-jsonl-")
    a = [_row("7", 1000, "free", "Home"), _row("8", 2000, "paid", None), _row("", 3000, None, "Home")]
    b = [_row(" 7\t", 1000, None, "Home"), _row(7, 1000, "free", "Home"), _row("", 3000, None, "Home"),
         _row(None, 4000, "free", "Home")]
    for name, rows in (("a", a), ("b", b)):
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/part.json", "w") as fh:
            for r in rows:
                fh.write(json.dumps(r) + "\n")
    da = readers.read_full_log(spark, f"{folder}/a", fmt="json")
    db = readers.read_full_log(spark, f"{folder}/b", fmt="json")
    merged = cleaning.union_logs(da, db)
    assert merged.count() == 7
    assert cleaning.rejected_events(merged).count() == 3
    normalized = cleaning.normalized_events(merged)
    counts = cleaning.duplicate_count(normalized).first()
    assert (counts["n_rows"], counts["n_duplicates"], counts["n_clean"]) == (4, 2, 2)
    clean = cleaning.dedup(normalized)
    got = sorted((r["userId"], r["ts"], r["level"], r["page"]) for r in clean.collect())
    assert got == [("7", 1000, "free", "Home"), ("8", 2000, "paid", "unknown")]
    rejected = cleaning.rejected_events(merged).collect()
    assert sorted((r["userId"], r["level"]) for r in rejected if r["userId"] is not None) == [("", None), ("", None)]


def test_csv_round_trip_keeps_text(spark):
    # Text values are made up for the test: tricky strings, nulls and empty text.
    rows = [("None", 1.5), ("N/A", None), ("null", float("nan")), ("", 0.1 + 0.2), (None, -0.0),
            ('a,"b"\n\tc ', 1e-300), ("007", 2.0), ("ÉLAN  ", 3.0)]
    df = spark.createDataFrame(rows, "s STRING, d DOUBLE")
    path = tempfile.mkdtemp(prefix="churnwise-csv-") + "/t"
    writers.write_table(df, path, fmt="csv")
    back = readers.read_table(spark, path, df.schema, fmt="csv").collect()
    def norm(rs):
        return sorted(((r[0] is None, r[0] or ""), "nan" if r[1] != r[1] else repr(r[1])) for r in rs)

    assert norm(back) == norm([tuple(r) for r in rows])


def test_read_optional_only_skips_missing(spark):
    import pytest

    missing = tempfile.mkdtemp(prefix="churnwise-opt-") + "/nothing.parquet"
    assert readers.read_optional(spark, missing) is None
    corrupt = tempfile.mkdtemp(prefix="churnwise-opt-") + "/bad.parquet"
    with open(corrupt, "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        readers.read_optional(spark, corrupt).collect()


def test_stream_aggregates_equal_batch(spark, sf0001):
    from churnwise.plans import stages, streams

    clean = stages.clean_events(spark, sf0001)
    totals = streams.stream_user_activity_totals(spark, sf0001)
    song = F.col("page") == "NextSong"
    want = clean.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(song).cast("long").alias("n_songs"),
        F.coalesce(F.sum(F.when(song, F.col("length"))), F.lit(0.0)).alias("listen_time"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    key = lambda r: r["userId"]
    g = sorted(totals.collect(), key=key)
    w = sorted(want.collect(), key=key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert (a["userId"], a["n_events"], a["n_songs"], a["first_ts"], a["last_ts"]) == (
            b["userId"], b["n_events"], b["n_songs"], b["first_ts"], b["last_ts"])
        assert abs(a["listen_time"] - b["listen_time"]) < 1e-6
    hourly = streams.stream_hourly_page_counts(spark, sf0001)
    want_h = clean.filter(F.col("ts").isNotNull()).groupBy(
        F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start"), "page"
    ).agg(F.count(F.lit(1)).alias("n_events"))
    assert hourly.exceptAll(want_h).count() == 0 and want_h.exceptAll(hourly).count() == 0
    silent = {r["userId"]: (r["last_ts"], r["idle_days"]) for r in streams.stream_silent_users(spark, sf0001).collect()}
    last = {r["userId"]: r["m"] for r in clean.groupBy("userId").agg(F.max("ts").alias("m")).collect() if r["m"] is not None}
    top = max(last.values())
    want_s = {u: (t, (top - t) // 86_400_000) for u, t in last.items() if top - t > 604_800_000}
    assert silent == want_s


def test_request_dedup_keeps_earliest(spark, sf0001):
    from churnwise.plans import stages, streams

    raw = readers.read_score_requests(spark, stages.Inputs.of(spark, sf0001).score_requests)
    got = {r["request_id"]: r["received_at"] for r in streams.stream_request_dedup(spark, sf0001).collect()}
    want = {r["request_id"]: r["t"] for r in raw.groupBy("request_id").agg(F.min("received_at").alias("t")).collect()}
    assert got == want


def test_single_pass_split_keeps_rejected_repeats(spark):
    """Rejected rows keep every repeat and raw values; cleaned rows are merged once equal (made-up rows)."""
    from churnwise.sources.schemas import EVENT_SCHEMA

    folder = tempfile.mkdtemp(prefix="churnwise-split-")
    rows = [_row("7", 1000, "free", "Home"), _row(" 7\t", 1000, None, "Home"), _row("", 3000, None, "Home"),
            _row("", 3000, None, "Home"), _row(None, 4000, None, None)]
    spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/log"
    )
    exported = cleaning.with_row_key(readers.read_full_log(spark, f"{folder}/log"))
    split = cleaning.split_clean_and_rejected(cleaning.union_logs(exported)).collect()
    clean = [r for r in split if r["__kind"] == "clean"]
    rejected = [r for r in split if r["__kind"] == "rejected"]
    assert [(r["userId"], r["level"], r["page"]) for r in clean] == [("7", "free", "Home")]
    assert sorted((r["userId"] is None, r["level"], r["page"]) for r in rejected) == [
        (False, None, "Home"), (False, None, "Home"), (True, None, None)
    ]


def test_streams_over_many_micro_batches(spark, sf0001):
    """Totals, hourly counts and request de-duplication equal batch results when input arrives file by file."""
    from churnwise.plans import stages
    from churnwise.streaming import jobs

    clean = stages.clean_events(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="churnwise-batches-")
    sink = f"{folder}/events"
    # Arrange the rows for the test as eight files in event-time order (about 7.6 days each), with
    # one row in twenty held back to the next file: late, but within the 10-day allowed lateness.
    lo, hi = clean.agg(F.min("ts"), F.max("ts")).first()
    span = F.least(F.floor((F.col("ts") - F.lit(lo)) * 8 / F.lit(hi - lo + 1)), F.lit(7))
    late = F.pmod(F.xxhash64("ts", "userId", "page", "itemInSession"), F.lit(20)) == 0
    bucket = F.when(F.col("ts").isNull(), F.lit(0)).otherwise(F.least(span + F.when(late, 1).otherwise(0), F.lit(7)))
    arranged = clean.withColumn("__b", bucket).withColumn("__kind", F.lit("clean")).persist()
    for b in range(8):
        part = arranged.filter(F.col("__b") == b).drop("__b").coalesce(1)
        part.write.mode("append").partitionBy("__kind").parquet(sink)

    query, table = jobs.activity_totals_stream(spark, sink, f"{folder}/totals", f"{folder}/ck/totals", max_files=1)
    query.awaitTermination()
    got = {r["userId"]: (r["n_events"], r["first_ts"], r["last_ts"]) for r in table.read().collect()}
    want = {
        r["userId"]: (r["n"], r["lo"], r["hi"])
        for r in clean.groupBy("userId").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    }
    assert got == want and len(table.batches()) > 1

    query, hourly = jobs.hourly_page_counts_stream(spark, sink, f"{folder}/hourly", f"{folder}/ck/hourly", max_files=1)
    query.awaitTermination()
    want_h = clean.filter(F.col("ts").isNotNull()).groupBy(
        F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start"), "page"
    ).agg(F.count(F.lit(1)).alias("n_events"))
    got_h = hourly.read()
    assert got_h.exceptAll(want_h).count() == 0 and want_h.exceptAll(got_h).count() == 0

    requests = readers.read_score_requests(spark, stages.Inputs.of(spark, sf0001).score_requests)
    requests.repartition(5).write.parquet(f"{folder}/requests")
    query, dedup = jobs.request_dedup_stream(spark, f"{folder}/requests", f"{folder}/dedup", f"{folder}/ck/dedup", max_files=1)
    query.awaitTermination()
    got_d = {r["request_id"]: r["received_at"] for r in dedup.read().collect()}
    want_d = {r["request_id"]: r["t"] for r in requests.groupBy("request_id").agg(F.min("received_at").alias("t")).collect()}
    assert got_d == want_d and len(dedup.batches()) > 1


def test_logs_as_json_lines_give_the_same_tables(spark, sf0001, tmp_path):
    from churnwise.plans import stages, streams

    for name in ("listen_log", "listen_log_mini"):
        writers.write_table(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{tmp_path}/{name}.json", fmt="json")
    folder = str(tmp_path)
    streamed = streams.stream_clean_events(spark, folder)
    rejects = spark.read.schema(EVENT_SCHEMA).parquet(streamed.inputFiles()[0].rsplit("/", 2)[0] + "/__kind=rejected")
    for want, got in (
        (stages.clean_events(spark, sf0001), [stages.clean_events(spark, folder), streamed]),
        (stages.rejected_events(spark, sf0001), [stages.rejected_events(spark, folder), rejects]),
    ):
        for rows in got:
            assert not want.isEmpty() and rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
