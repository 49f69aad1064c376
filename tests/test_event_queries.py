"""Cleaning and profiling queries against their DuckDB statements, on real and odd data."""

from __future__ import annotations

import pytest

from churnwise.plans import events as q
from tests.conftest import assert_matches_sql

CASES = [
    ("union_event_logs", q.union_event_logs, q.UNION_EVENT_LOGS_SQL),
    ("rejected_events", q.rejected_events, q.REJECTED_EVENTS_SQL),
    ("clean_event_logs", q.clean_event_logs, q.CLEAN_EVENT_LOGS_SQL),
    ("count_duplicate_events", q.count_duplicate_events, q.COUNT_DUPLICATE_EVENTS_SQL),
    ("first_event_per_user", q.first_event_per_user, q.FIRST_EVENT_PER_USER_SQL),
    ("events_with_time", q.events_with_time, q.EVENTS_WITH_TIME_SQL),
    ("duplicate_event_report", q.duplicate_event_report, q.DUPLICATE_EVENT_REPORT_SQL),
    ("user_id_quality", q.user_id_quality, q.USER_ID_QUALITY_SQL),
    ("page_spelling_variants", q.page_spelling_variants, q.PAGE_SPELLING_VARIANTS_SQL),
    ("dataset_profile", q.dataset_profile, q.DATASET_PROFILE_SQL),
    ("users_by_level", q.users_by_level, q.USERS_BY_LEVEL_SQL),
    ("top_pages", q.top_pages, q.TOP_PAGES_SQL),
    ("top_users", q.top_users, q.TOP_USERS_SQL),
    ("session_summaries", q.session_summaries, q.SESSION_SUMMARIES_SQL),
    ("export_clean_events_csv", q.export_clean_events_csv, q.CLEAN_EVENT_LOGS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_clean_laws(spark, odd):
    from pyspark.sql import functions as F

    clean = q.clean_event_logs(spark, odd)
    assert clean.count() == clean.distinct().count()
    for c in ("userId", "level", "gender", "last_auth", "page"):
        assert clean.filter(F.col(c).isNull() | (F.trim(F.col(c)) == "")).count() == 0
    merged = q.union_event_logs(spark, odd).count()
    kept_plus_rejected = q.count_duplicate_events(spark, odd).first()["n_rows"] + q.rejected_events(spark, odd).count()
    assert merged == kept_plus_rejected


def test_merge_log_export(spark, odd, monkeypatch):
    from churnwise.plans import stages

    merged = q.merge_log_export(spark, odd)
    assert_matches_sql(merged, q.MERGE_LOG_EXPORT_SQL, odd)
    # merging the same export again adds nothing, also after a stop before the last step
    table = merged.inputFiles()[0].rsplit("/", 2)[0]
    rejects = table.rsplit("/", 1)[0] + "/test-rejects"
    mini = q.readers.read_mini_log(spark, stages.Inputs.of(spark, odd).mini_log)
    assert q.merged_rejects(spark, rejects).count() == 0

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(q.storage, "write_text", stop)
        q.merge_export(spark, table, rejects, mini, "same-export")
    q.merge_export(spark, table, rejects, mini, "same-export")
    q.merge_export(spark, table, rejects, mini, "same-export")
    assert q.readers.read_table(spark, table).count() == merged.count()
    blank = mini.filter("userId IS NULL").count()
    assert q.merged_rejects(spark, rejects).count() == blank > 0


def test_merge_reads_only_the_days_of_the_export(spark, tmp_path):
    """Made-up events: one a day over ten days; the export repeats one of them and adds one."""
    ms = 86_400_000
    rows = spark.range(10).selectExpr(f"id * {ms} ts", "CAST(id % 3 AS STRING) userId", "'Home' page")
    stored = q.cleaning.with_day(q.cleaning.conform_events(rows))
    q.write_by_day(stored, str(tmp_path / "t"))
    export = stored.filter("ts = 4 * 86400000")
    export = export.unionByName(export.selectExpr("* EXCEPT (ts)", "ts + 1 AS ts"))
    new = q.cleaning.new_clean_rows(export, q.readers.read_table(spark, str(tmp_path / "t"), q.DAY_TABLE_SCHEMA))
    assert [r.ts for r in new.collect()] == [4 * ms + 1]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(__day" in plan and "= 4)" in plan


def test_approx_distinct_bounds(spark, sf001):
    from tests.conftest import duckdb_rows

    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(q.APPROX_DISTINCT_EXACT_COUNTS_SQL, sf001)[1]}
    got = q.approx_distinct_clean_users(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[r["page"]]
        assert r["n_events"] == n
        assert abs(r["approx_users"] - users) <= max(2, 0.05 * users) if users < 40 else abs(r["approx_users"] - users) <= 0.05 * users


def test_approx_unique_songs_bounds(spark, sf001):
    from pyspark.sql import functions as F

    from churnwise.plans import stages

    songs = stages.clean_events(spark, sf001).filter(F.col("page") == "NextSong")
    exact = {
        r["userId"]: r
        for r in songs.groupBy("userId").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("song").alias("s"), F.count_distinct("artist").alias("a")
        ).collect()
    }
    got = q.approx_unique_songs_per_user(spark, sf001).collect()
    assert len(got) == len(exact)
    within = 0
    for r in got:
        e = exact[r["userId"]]
        assert r["n_songs"] == e["n"]
        for approx, true in ((r["approx_songs"], e["s"]), (r["approx_artists"], e["a"])):
            assert abs(approx - true) <= 0.25 * true
            within += abs(approx - true) <= 0.10 * true
    assert within >= 0.95 * 2 * len(got)
