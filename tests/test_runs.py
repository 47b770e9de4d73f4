"""Runs from the API to the mart, interrupted writes and rebuilds, on rows made up for the tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from panelflow.functions.payload import int_from_text, is_json_object, parse_payload
from panelflow.operators import reports as rx
from panelflow.operators.landing_reports import approx_distinct_per_month
from panelflow.operators.polls import head_regressions, run_decisions
from panelflow.operators.repair import repair
from panelflow.operators.versions import version_history
from panelflow.plans import catalog
from panelflow.plans import warehouse as wh
from panelflow.sources import api
from panelflow.sources import schemas as S

LOG = "/requests.log"


class LoggedApi:
    """A made-up API with ``head`` records that notes each request in a file."""

    def __init__(self, head: int, folder: str, bad: int | None = None):
        self.head, self.folder, self.bad = head, folder, bad

    def __call__(self, url):
        with open(self.folder + LOG, "a") as log:
            log.write(url + "\n")
        if url.count("/") == 3:
            return 200, json.dumps({"num": self.head})
        num = int(url.split("/")[-2])
        body = json.dumps({"num": num, "title": f"T{num}", "safe_title": f"T{num}"})
        return 200, body + " trailing" if num == self.bad else body


def _day(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def _new(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def test_two_runs_from_the_api_to_the_mart(spark):
    folder, house = _new("api"), wh.Warehouse(_new("wh"))
    landing = folder + "/landing"
    mart, _ = wh.api_run(spark, landing, house, _day(1), LoggedApi(4, folder), "api.invalid", 2)
    assert sorted(r["comic_num"] for r in mart.collect()) == [1, 2, 3, 4]
    mart, fetched = wh.api_run(spark, landing, house, _day(3), LoggedApi(6, folder), "api.invalid", 2)
    assert sorted(r["comic_num"] for r in mart.collect()) == [1, 2, 3, 4, 5, 6] and fetched["cursor"] == 6
    with open(folder + LOG) as log:
        assert len(log.readlines()) == (1 + 4) + (1 + 2)  # the newest number, then each id once
    files = api.landed_batches(spark, landing, "20250102_000000").inputFiles()
    assert files and all("batch=20250103" in x for x in files)  # older batches are not opened
    _, fetched = wh.api_run(spark, landing, house, _day(4), LoggedApi(6, folder), "api.invalid", 2)
    assert fetched == {"cursor": 6, "head": 6, "path": None}


def test_a_bad_body_lands_nothing_and_fails_again(spark):
    folder = _new("api")
    landing = folder + "/landing"
    for _ in range(2):
        with pytest.raises(api.InvalidResponse):
            api.fetch_and_land(spark, landing, _day(1), LoggedApi(3, folder, bad=2), "api.invalid", 2)
    assert api.landed_batches(spark, landing).count() == 0
    api.fetch_and_land(spark, landing, _day(1), LoggedApi(3, folder), "api.invalid", 2)
    assert api.landed_batches(spark, landing).count() == 3


def test_an_unfinished_batch_does_not_move_the_cursor(spark):
    folder = _new("api")
    row = (9, "{}", 404, _day(1), "20250101_000000", _day(1))
    spark.createDataFrame([row], S.LANDING).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/landing/batch=20250101_000000")
    api.fetch_and_land(spark, folder + "/landing", _day(2), LoggedApi(10, folder), "api.invalid", 2)
    assert sorted(r[0] for r in api.landed_batches(spark, folder + "/landing").select("request_id").collect()) == list(
        range(1, 11))


def _zone(spark, day, titles):
    rows = [(n, json.dumps({"num": n, "title": t, "safe_title": t}), 200, _day(day), f"202501{day:02}_000000", _day(day))
            for n, t in titles.items()]
    return spark.createDataFrame(rows, S.LANDING), spark.createDataFrame([], S.LEGACY_LANDING)


def test_unfinished_fact_write_is_not_read(spark):
    house = wh.Warehouse(_new("wh"))
    wh.incremental_refresh(spark, *_zone(spark, 1, {1: "One"}), house)
    spark.createDataFrame([(1, 5.0)], S.REVIEWS).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{house.facts['comic_reviews'].path}/segment=stopped")
    house.publish(spark, "seen_earlier")
    old, legacy = _zone(spark, 1, {1: "One"})
    wh.incremental_refresh(spark, old.union(_zone(spark, 2, {1: "New", 2: "Two"})[0]), legacy, house)
    assert sorted((r["comic_num"], r["title"]) for r in spark.table("seen_earlier").collect()) == [(1, "New"), (2, "Two")]


def test_full_refresh_replaces_a_live_warehouse(spark):
    root = _new("wh")
    wh.full_refresh(spark, *_zone(spark, 1, {1: "One", 2: "Two"}), root)
    mart, _ = wh.full_refresh(spark, *_zone(spark, 2, {2: "Second", 3: "Three"}), root, fail_on_test=True)
    assert sorted((r["comic_num"], r["title"]) for r in mart.collect()) == [(2, "Second"), (3, "Three")]
    _, _, info = wh.incremental_refresh(spark, *_zone(spark, 2, {2: "Second", 3: "Three"}), wh.Warehouse(root))
    assert info["skipped"]


def test_failed_data_tests_stop_the_run(spark):
    landing, legacy = _zone(spark, 1, {1: None})
    with pytest.raises(Exception, match="safe_title"):
        wh.incremental_refresh(spark, landing, legacy, wh.Warehouse(_new("wh")), fail_on_test=True)


def test_only_one_json_object_is_a_body(spark):
    good = {'{"num": 3}': 3, '{"num": "7"}\n': 7, '{"num": -4}': -4, "{}": None, '{"num": "-4"}': None, '{"num": "5\\n"}': None}
    bad = ["{'num': 3}", '{"num": 3} x', '{"num":1}{"num":2}', '{"num":1},{"num":2}', '{"num":1}],[{"num":2}', "", " ",
           None, "[1]", "null", "5", '{"num":1', "<html>"]
    rows = spark.createDataFrame([(x,) for x in [*good, *bad]], "raw string").select(
        "raw", parse_payload(F.col("raw")).alias("p")).select(
        "raw", is_json_object(F.col("p"), F.col("raw")).alias("ok"), int_from_text(F.col("p.num"), F.col("raw"), "num").alias("n"))
    got = {r["raw"]: (r["ok"], r["n"]) for r in rows.collect()}
    assert got == {x: (True, n) for x, n in good.items()} | {x: (False, None) for x in bad}


def test_polls_remember_earlier_days(spark):
    heads = [(1, 1, 5), (2, 1, 9), (3, 2, 7), (4, 3, 9), (5, 3, 12)]
    polls = spark.createDataFrame([(i, _day(d) + dt.timedelta(hours=i), 200, json.dumps({"num": n})) for i, d, n in heads],
                                  S.POLLS)
    assert [(r["poll_id"], r["prior_max"], r["gap"]) for r in head_regressions(polls).collect()] == [(3, 9, 2)]
    assert [(r["cursor_before"], r["starts_run"], r["requests"]) for r in run_decisions(polls).orderBy("poll_id").collect()
            ] == [(0, True, 6), (5, True, 5), (9, False, 1), (9, False, 1), (9, True, 4)]


def test_titles_match_whatever_the_case(spark):
    titles = ["ΟΔΟΣ", "οδοσ", "İx", " ix", "Alone", None, "  "]
    dim = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "comic_num long, title string")
    assert sorted((r["comics"], r["min_num"], r["max_num"]) for r in rx.duplicate_titles(dim).collect()) == [
        (2, 0, 1), (2, 2, 3)]


def _dim(spark, rows):
    return spark.createDataFrame([(n, t, t, *[None] * 6) for n, t in rows], S.DIMENSION)


def test_repair_keeps_sound_rows(spark):
    tables = {
        "comic_dim": _dim(spark, [(1, "A"), (1, "A"), (2, "B"), (2, "C"), (3, None), (4, None), (None, "X")]),
        "comic_cost": spark.createDataFrame([(1, None), (1, None), (2, None), (None, None)], S.COST),
        "comic_views": spark.createDataFrame([(1, 3.0), (1, 4.0), (2, None), (2, 5.0)], S.VIEWS),
        "comic_reviews": spark.createDataFrame([(1, 11.5), (1, 2.0), (2, 1.0), (2, 10.0)], S.REVIEWS)}
    got = repair(tables, _dim(spark, [(1, "old"), (2, "staged"), (3, "found"), (9, "new")]))
    assert sorted((r[0], r[1]) for r in got.pop("comic_dim").collect()) == [(1, "A"), (2, "staged"), (3, "found")]
    assert {n: sorted((r["comic_num"], r[1]) for r in t.collect()) for n, t in got.items()} == {
        "comic_cost": [(1, None), (2, None)], "comic_views": [(2, 5.0)], "comic_reviews": [(1, 2.0)]}


def test_version_periods_meet_and_differ(spark):
    titles = [(1, "A"), (2, "A"), (3, "B"), (4, "A"), (4, "Z")]
    rows = [(7, t, *[None] * 9, _day(d), 200, _day(d)) for d, t in titles] + [(7, "C", *[None] * 9, _day(5), 404, _day(5))]
    got = version_history(spark.createDataFrame(rows, S.STAGING)).orderBy("version").collect()
    assert [(r["version"], r["title"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, "A", _day(1), _day(3), False), (2, "B", _day(3), _day(4), False), (3, "Z", _day(4), None, True)]


def test_replay_differs_from_rebuild_where_the_merge_freezes(spark):
    folder = _new("zone")
    bodies = [(1, {"num": 1, "title": "A", "safe_title": "A", "transcript": "first"}),
              (2, {"num": 1, "title": "Bee", "safe_title": "Bee", "transcript": "second"})]
    rows = [(1, json.dumps(b), 200, _day(d), f"202501{d:02}_000000", _day(d)) for d, b in bodies]
    spark.createDataFrame(rows, S.LANDING).write.parquet(f"{folder}/comic_landing.parquet")
    spark.createDataFrame([], S.LEGACY_LANDING).write.parquet(f"{folder}/comic_landing_legacy.parquet")
    assert sorted(tuple(r) for r in catalog.incremental_vs_full_diff(spark, folder).collect()) == [
        (1, "cost_euro", "5.0", "15.0"), (1, "raw_transcript", "first", "second")]


def test_estimates_are_exact_on_few_rows(spark):
    rows = [(i % 3, "{}", 404, _day(1) + dt.timedelta(days=20 * i), "b", _day(1)) for i in range(5)]
    got = approx_distinct_per_month(spark.createDataFrame(rows, S.LANDING), 0.01).orderBy("month").collect()
    assert [(r["month"].month, round(r["approx_comics"])) for r in got] == [(1, 2), (2, 1), (3, 2)]
    views = spark.createDataFrame([(i, float(i)) for i in range(1, 101)] + [(0, None)], S.VIEWS)
    got = rx.measure_quantiles(views, spark.createDataFrame([(1, 4.5)], S.REVIEWS)).orderBy("n").collect()
    assert [tuple(r) for r in got] == [("total_rating", 1, 4.5, 4.5, 4.5, 4.5), ("total_view", 100, 25.0, 50.0, 75.0, 90.0)]
