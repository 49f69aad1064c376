"""Stored models and tables survive stops, new inputs and promotions. All rows are made up for the tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from churnwise.operators import scoring, training
from churnwise.operators.ranks import running_totals
from churnwise.plans import events
from churnwise.sources import readers
from churnwise.sources.batches import BatchTable
from churnwise.streaming import jobs


def test_batches_count_once_and_unfinished_ones_not_at_all(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/t", ("k",))
    assert table.read() is None
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, v int")
    table.add(rows((1, 1), (2, 1)), 0)
    table.add(rows((1, 2)), 1)
    table.add(rows((1, 9)), 1)  # repeated after a restart
    table.add(rows((2, 3)), 2)
    (tmp_path / "t/batch=2/_SUCCESS").unlink()  # stopped while it was written
    current = lambda t: {r.k: r.v for r in t.read().collect()}
    assert current(table) == {1: 2, 2: 1} and table.all_rows().count() == 3
    table.add(rows((2, 4)), 2)
    assert current(table) == {1: 2, 2: 4}
    smaller = table.compact(f"{tmp_path}/next")
    smaller.add(rows((3, 5)), 3)
    assert smaller.batches() == [2, 3] and current(smaller) == {1: 2, 2: 4, 3: 5}


def test_order_decides_before_the_batch(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/t", ("k",), ("o",))
    for batch, order in enumerate((5, 3, None, 4)):
        table.add(spark.createDataFrame([(1, order)], "k int, o int"), batch)
    assert table.read().collect() == [(1, 3)]


def test_running_totals_over_many_groups(spark):
    rows = spark.range(30_003).select((F.col("id") % 10_001).alias("g"), F.col("id").alias("s"), F.lit(1).alias("n"))
    got = running_totals(rows, ["g"], "s", ["n"]).groupBy("g").agg(F.max("cum_n").alias("m"), F.sum("cum_n").alias("t"))
    assert got.count() == 10_001 and got.where("m != 3 or t != 6").isEmpty()


def test_fitting_tasks_grow_with_rows():
    assert training.fit_tasks(10) == 8 and training.fit_tasks(10**9) == 10_000


def test_text_after_the_object_is_malformed(spark):
    bodies = ['{"total_events":1} xyz', '{"total_events":1}{"total_events":2}', '{"total_events":1},{}', '{"total_events":1}', "null", "[1]", "", None]
    got = scoring.parsed(spark.createDataFrame([(b,) for b in bodies], "payload string")).select("__kind").collect()
    assert [r[0] for r in got] == ["malformed"] * 3 + ["object"] + ["not_object"] * 2 + ["malformed"] * 2


def test_repeated_requests_keep_the_same_row_in_any_batches(spark, tmp_path):
    """Two made-up deliveries at the same time, one without a user, in one file or in two."""
    rows = spark.sql("SELECT 1L request_id, TIMESTAMP '2026-12-01 00:00:00' received_at, user_id, '{}' payload FROM VALUES (NULL), ('u1') AS t(user_id)")
    for files in (1, 2):
        source = f"{tmp_path}/{files}"
        for part in [rows] if files == 1 else [rows.where("user_id IS NULL"), rows.where("user_id = 'u1'")]:
            part.coalesce(1).write.mode("append").parquet(source)
        query, table = jobs.request_dedup_stream(spark, source, f"{source}-table", f"{source}-checkpoint", max_files=1)
        jobs.run_to_end(query)
        assert [r.user_id for r in table.read().collect()] == ["u1"]
