"""Tables delivered as CSV and JSON lines. All rows are made up for the tests."""

from __future__ import annotations

from churnwise.plans import events
from churnwise.sources import readers


def test_each_csv_file_binds_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "t.csv"
    (folder / "week=1 a").mkdir(parents=True)
    (folder / "week=2").mkdir()
    (folder / "week=1 a/x.csv").write_text('userId,score,note\n7,0.5,"a, b"\n')
    (folder / "week=2/y.csv").write_text("note,score,userId\n,0.25,9\n")
    (folder / "week=2/z.csv").write_text("score,userId\n,10\n")
    got = {r.userId: (r.score, r.note, r.week) for r in readers.read_table(spark, str(folder)).collect()}
    assert got == {"7": ("0.5", "a, b", "1 a"), "9": ("0.25", None, "2"), "10": (None, None, "2")}


def test_malformed_lines_are_kept_apart(spark, tmp_path):
    good = ['{"ts":1,"userId":"007","song":"a\\nb \\"c\\" é","length":0.1,"itemInSession":0}', '{"ts":9007199254740993,"userId":" 8 ","page":"None"}', '{"userId":"","ts":3}']
    bad = ["not json", '{"ts":1,"userId":"7"', '{"ts":"soon","userId":"7"}', "17"]
    (tmp_path / "full.json").write_text("\n".join([*good, "", *bad]) + "\n")
    (tmp_path / "mini.json").write_text('{"ts":5,"userId":17}\n{"ts":6}\n')
    clean = events.clean_json_exports(spark, f"{tmp_path}/full.json", f"{tmp_path}/mini.json", f"{tmp_path}/out").collect()
    assert {(r.userId, r.ts, r.song, r.length, r.page) for r in clean} == {
        ("007", 1, 'a\nb "c" é', 0.1, "unknown"), ("8", 9007199254740993, None, None, "None"), ("17", 5, None, None, "unknown")
    }
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_path}/out/malformed").collect()) == sorted(bad)
    rejected = spark.read.parquet(f"{tmp_path}/out/events/__kind=rejected").collect()
    assert sorted((r.userId, r.ts, r.page) for r in rejected if r.userId is not None) == [("", 3, None)] and len(rejected) == 2
