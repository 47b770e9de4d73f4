"""Rebuilds, touched ranges, recovered files and the change feed, on rows made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.operators.freshness import comic_freshness, reported_comics
from panelflow.operators.reports import applied_edits, raise_on_difference
from panelflow.operators.search_index import search_index, write_index
from panelflow.plans import catalog
from panelflow.plans import warehouse as wh
from panelflow.sources import schemas as S
from panelflow.streaming import jobs
from panelflow.streaming.arrivals import lay_out_files, read_arrivals


def _new(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def _day(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def _file(run: int, titles: dict, landed: int | None = None, **more) -> list[tuple]:
    """One landed file of the run of a day; a title of None is a failed request."""
    landed_at = _day(landed or run)
    return [(n, "{}" if t is None else json.dumps({"num": n, "title": t, "safe_title": t, **more}),
             404 if t is None else 200, _day(run), f"202501{run:02}_000000", landed_at) for n, t in titles.items()]


def _zone(spark, rows):
    return spark.createDataFrame(rows, S.LANDING), spark.createDataFrame([], S.LEGACY_LANDING)


def _titles(df) -> dict:
    return {r["comic_num"]: r["title"] for r in df.collect()}


def test_views_made_before_a_rebuild_show_the_new_mart(spark):
    house = wh.Warehouse(_new("wh"))
    wh.incremental_refresh(spark, *_zone(spark, _file(1, {1: "One", 2: "Two"})), house)
    house.publish(spark, "board_view")
    spark.sql("CREATE OR REPLACE TEMP VIEW titles_only AS SELECT comic_num, title FROM board_view")
    wh.full_refresh(spark, *_zone(spark, _file(2, {2: "Second", 3: "Three"})), house.root)
    for name in ("board_view", "titles_only"):
        assert _titles(spark.table(name)) == {2: "Second", 3: "Three"}
    wh.incremental_refresh(spark, *_zone(spark, _file(3, {4: "Four"})), house)
    assert _titles(spark.table("board_view")) == {2: "Second", 3: "Three", 4: "Four"}


def test_a_run_rewrites_only_the_ranges_it_touches(spark):
    house = wh.Warehouse(_new("wh"))
    house.dim.width = 10
    first = _file(1, {n: f"T{n}" for n in range(1, 60)})
    wh.incremental_refresh(spark, *_zone(spark, first), house)
    mart, _, _ = wh.incremental_refresh(spark, *_zone(spark, first + _file(2, {5: "New", 23: "Edit", 61: "More"})), house)
    changed = {n for n, folder in house.dim.ranges(spark).items() if folder.startswith("v=00000002")}
    assert changed == {0, 2, 6} and sorted(house.dim.ranges(spark)) == list(range(7))
    assert _titles(mart) == {n: f"T{n}" for n in range(1, 60)} | {5: "New", 23: "Edit", 61: "More"}
    assert mart.where("cost_euro IS NULL OR total_view IS NULL OR total_rating IS NULL").count() == 0
    assert house.dim.read(spark, only=[6]).count() == 1 and house.dim.read(spark, before=2).count() == 59


FILES = [_file(1, {1: "A", 2: "B", 9: None}, transcript="first"), _file(3, {1: "A", 3: "C"}, transcript="second"),
         _file(2, {1: "Late", 4: "D"}, landed=4), _file(5, {9: None}), _file(5, {1: "Late", 2: "B2"}, landed=6),
         _file(7, {1: None, 2: "B2", 3: "C3"})]


def _replay(files) -> tuple[dict, list]:
    """Dimension (title, transcript, cost) and changes after files merged one by one."""
    dim, changes, number = {}, [], {}
    for rows in files:
        for n, body, status, *_ in rows:
            if status != 200:
                continue
            new = json.loads(body)
            old = dim.get(n)
            frozen = (new.get("transcript"), 5.0 * len(new["title"])) if old is None else old[1:]
            dim[n] = (new["title"], *frozen)
            if dim[n] != old:
                number[n] = number.get(n, 0) + 1
                changes.append((n, number[n], rows[0][4], *dim[n]))
    return dim, sorted(changes, key=str)


@pytest.mark.parametrize("merged", [2, 16])
def test_streamed_dimension_is_current_after_every_file(spark, monkeypatch, merged):
    monkeypatch.setattr(jobs, "MERGED_BATCHES", merged)
    root = _new("stream")
    schema = T.StructType([*S.LANDING.fields, T.StructField("file_seq", T.IntegerType())])
    for n in (1, 3, 4, 6):  # stops and restarts between them
        rows = [(*row, i + 1) for i, rows in enumerate(FILES[:n]) for row in rows]
        done = len([x for x in os.listdir(f"{root}/in") if "=" in x]) if os.path.exists(f"{root}/in") else 0
        lay_out_files(spark, spark.createDataFrame(rows, schema).where(F.col("file_seq") > done), f"{root}/in")
        jobs.refresh(spark, read_arrivals(spark, f"{root}/in", S.LANDING), f"{root}/wh", f"{root}/ck").awaitTermination()
        dim, changes = _replay(FILES[:n])
        got = jobs.read_refresh_result(spark, f"{root}/wh").collect()
        assert {r["comic_num"]: (r["title"], r["raw_transcript"], float(r["cost_euro"])) for r in got} == dim
        feed = jobs.read_change_feed(spark, f"{root}/wh").collect()
        assert sorted([(r["comic_num"], r["change_no"], r["batch"], r["title"], r["raw_transcript"],
                        float(r["cost_euro"])) for r in feed], key=str) == changes


def _stream(spark, files, files_per_batch=1):
    """The folder of the tables after a stream of some files."""
    root = _new("stream")
    schema = T.StructType([*S.LANDING.fields, T.StructField("file_seq", T.IntegerType())])
    rows = [(*row, i + 1) for i, rows in enumerate(files) for row in rows]
    lay_out_files(spark, spark.createDataFrame(rows, schema), f"{root}/in")
    arrivals = read_arrivals(spark, f"{root}/in", S.LANDING, files_per_batch=files_per_batch)
    jobs.refresh(spark, arrivals, f"{root}/wh", f"{root}/ck").awaitTermination()
    return f"{root}/wh"


def test_stream_writes_changed_rows_only(spark):
    first = {n: "A" for n in range(1, 201)}
    root = _stream(spark, [_file(1, first), _file(2, {7: "B"}), _file(3, {7: "B", 9: "C"}), _file(4, {300: "D"})])
    assert spark.read.parquet(f"{root}/comic_dim/*").count() == 200 + 1 + 1 + 1
    assert jobs.read_change_feed(spark, root).count() == 203


def test_stream_stores_each_change_once_before_merging(spark):
    root = _stream(spark, [_file(1, {1: "A", 2: "B"}), _file(2, {1: "C"})])
    tables = [t for t in os.listdir(root) if t != "comic_staging"]
    assert sum(spark.read.parquet(f"{root}/{t}/*").count() for t in tables) == 3


def test_several_files_in_one_micro_batch(spark):
    got = jobs.read_refresh_result(spark, _stream(spark, FILES, files_per_batch=4)).collect()
    assert {r["comic_num"]: (r["title"], r["raw_transcript"], float(r["cost_euro"])) for r in got} == _replay(FILES)[0]


def test_folders_of_the_streamed_dimension_hold_every_micro_batch_once():
    for last in range(1, 600):
        folders = jobs.StreamedDimension.folders(last)
        assert sum(jobs._merged_by(n) for n in folders) == last and len(folders) <= 3 * 15
        assert all(n - jobs._merged_by(n) == m for n, m in zip(folders, [*folders[1:], 0]))


def test_recovered_files_do_not_undo_newer_versions(spark):
    folder = _new("zone")
    files = FILES + [_file(7, {5: "E"}, landed=8, transcript="again")]
    spark.createDataFrame([r for f in files for r in f], S.LANDING).write.parquet(f"{folder}/comic_landing.parquet")
    spark.createDataFrame([], S.LEGACY_LANDING).write.parquet(f"{folder}/comic_landing_legacy.parquet")
    got = {r["comic_num"]: (r["title"], r["raw_transcript"], float(r["cost_euro"]), r["recovered"])
           for r in catalog.recover_skipped_files(spark, folder).collect()}
    # the first file of day 5 only failed; its re-run (day 6) holds newer versions of 1 and 2
    assert got == {1: ("Late", "first", 5.0, False), 2: ("B2", "first", 5.0, False), 3: ("C3", "second", 5.0, False),
                   4: ("D", None, 5.0, True), 5: ("E", "again", 5.0, True)}


def test_freshness_of_new_comics(spark):
    heads = [(1, 10, 200), (2, 9, 200), (3, 12, 200), (4, 12, 200), (5, 99, 500), (6, 14, 200)]
    polls = spark.createDataFrame([(i, _day(i), s, json.dumps({"num": n})) for i, n, s in heads], S.POLLS)
    landing, legacy = _zone(spark, _file(2, {11: "early", 10: "old"}) + _file(5, {11: "again", 13: "x"}, landed=8) + _file(4, {12: None}))
    got = {r["comic_num"]: (r["reported_at"].day, r["delay_seconds"]) for r in comic_freshness(polls, landing, legacy).collect()}
    assert got == {11: (3, -86400), 12: (3, None), 13: (6, 2 * 86400), 14: (6, None)}
    assert reported_comics(polls.limit(0)).count() == 0


def test_search_index_counts_words(spark):
    dim = spark.createDataFrame([(1, "Don't ΟΔΟΣ", None, None, "<i>don</i> a1 été", "", None, None, None),
                                 (1, "don", None, None, "don don", None, None, None, None),
                                 (2, None, None, None, None, "DON_t", None, None, None), (3, "", *[None] * 7)], S.DIMENSION)
    path = _new("index") + "/words"
    write_index(search_index(dim), path)
    got = {(r["word"], r["comic_num"]): (r["occurrences"], r["in_title"], r["comics"]) for r in spark.read.parquet(path).collect()}
    assert got == {("don", 1): (3, True, 2), ("t", 1): (1, True, 2), ("οδοσ", 1): (1, True, 1), ("i", 1): (2, False, 1),
                   ("a1", 1): (1, False, 1), ("été", 1): (1, False, 1), ("don", 2): (1, False, 2), ("t", 2): (1, False, 2)}


def test_edits_are_applied_when_all_rows_hold_them(spark):
    edits = spark.createDataFrame([(1, "title", "A", "B"), (1, "news_section", "x", None), (2, "title", "C", "D")],
                                  "comic_num int, column_name string, old_value string, new_value string")
    dim = spark.createDataFrame([(1, "B", *[None] * 7), (2, "D", *[None] * 7), (2, "C", *[None] * 7)], S.DIMENSION)
    assert {(r["comic_num"], r["column_name"]): r["applied"] for r in applied_edits(edits, dim).collect()} == {
        (1, "title"): True, (1, "news_section"): True, (2, "title"): False}


def test_differing_tables_raise(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    raise_on_difference(rows, rows.orderBy(F.desc("n")))
    with pytest.raises(RuntimeError, match="differ"):
        raise_on_difference(rows, rows.distinct())


def test_equal_tables_are_compared_without_shuffling_their_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(None, "a"), ("a", None), ("a", None)], "x string, y string")
    with pytest.raises(RuntimeError, match="differ"):
        raise_on_difference(rows, spark.createDataFrame([(None, "a"), (None, "a"), ("a", None)], rows.schema))
    monkeypatch.setattr(type(rows), "exceptAll", None)
    raise_on_difference(rows, rows.orderBy("x"))
