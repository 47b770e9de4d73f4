"""Incremental refresh across runs: new rows, frozen columns, reruns and a crash between steps."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelflow.operators.dimension import build_dimension
from panelflow.plans import warehouse as wh
from panelflow.sources import schemas as S
from panelflow.sources.tables import write_text
from tests.compare import assert_same_bag, spark_rows


def _landing(spark, rows):
    """Made-up landing rows for the test: (request_id, body, status, run day, landed day)."""
    data = []
    for rid, body, status, day, landed in rows:
        t = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
        data.append((rid, body, status, t, t.strftime("%Y%m%d_%H%M%S"),
                     dt.datetime(2025, 1, landed, 1, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(data, S.LANDING)


def _body(num, title, transcript="", year="2006", month="1", day="1"):
    import json
    return json.dumps({"num": num, "title": title, "safe_title": title, "img": f"i{num}", "alt": "a",
                       "transcript": transcript, "link": "", "news": "", "year": year, "month": month,
                       "day": day})


def _dim_rows(spark, warehouse):
    return {r["comic_num"]: r for r in warehouse.dim.read(spark).collect()}


def test_runs_update_freeze_and_skip(spark):
    legacy = spark.createDataFrame([], S.LEGACY_LANDING)
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    warehouse = wh.Warehouse(root)
    a = [(1, _body(1, "Red Kite", "first"), 200, 1, 1), (2, _body(2, 'Say "hi"'), 200, 1, 1),
         (3, "{}", 404, 1, 1), (4, _body(4, "Café", year="2008", month="2", day="29"), 200, 1, 1)]
    mart, report, info = wh.incremental_refresh(spark, _landing(spark, a), legacy, warehouse)
    assert sorted(_dim_rows(spark, warehouse)) == [1, 2, 4]
    assert mart.where("comic_num = 1").first()["cost_euro"] == 40
    assert all(r["passed"] for r in report)

    b = a + [(1, _body(1, "Red Kite Returns", "second", year="2007", month="7", day="7"), 200, 3, 3),
             (5, _body(5, ""), 200, 3, 3), (6, '{"title": "No Key"}', 200, 3, 3)]
    mart, report, info = wh.incremental_refresh(spark, _landing(spark, b), legacy, warehouse)
    dim = _dim_rows(spark, warehouse)
    assert sorted(dim) == [1, 2, 4, 5]
    assert dim[1]["title"] == "Red Kite Returns"
    assert dim[1]["raw_transcript"] == "first"
    assert dim[1]["release_date"] == dt.date(2006, 1, 1)
    assert dim[5]["title"] == ""
    assert mart.where("comic_num = 1").first()["cost_euro"] == 40

    before = spark_rows(wh.mart_of(spark, warehouse))
    mart, report, info = wh.incremental_refresh(spark, _landing(spark, b), legacy, warehouse)
    assert info["skipped"]
    assert_same_bag(spark_rows(wh.mart_of(spark, warehouse)), before)

    late = b + [(7, _body(7, "Late"), 200, 2, 4)]
    mart, report, info = wh.incremental_refresh(spark, _landing(spark, late), legacy, warehouse)
    assert 7 not in _dim_rows(spark, warehouse)
    assert_same_bag(spark_rows(wh.mart_of(spark, warehouse)), before)


def test_crash_after_staging_is_finished_by_next_run(spark):
    legacy = spark.createDataFrame([], S.LEGACY_LANDING)
    rows = [(1, _body(1, "One"), 200, 1, 1), (2, _body(2, "Two"), 200, 1, 1)]
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    warehouse = wh.Warehouse(root)
    wh.incremental_refresh(spark, _landing(spark, rows[:1]), legacy, warehouse)
    # simulate a stop right after the staging append of the second run
    more = rows + [(3, _body(3, "Three"), 200, 2, 2)]
    staged = wh.stage_landing_zone(_landing(spark, more).where("request_id = 3"), legacy)
    warehouse.staging.append(staged, "run-crashed")
    mart, report, info = wh.incremental_refresh(spark, _landing(spark, more), legacy, warehouse)
    assert not info["skipped"]
    assert sorted(_dim_rows(spark, warehouse)) == [1, 3]
    counts = {n: t.read(spark).count() for n, t in warehouse.facts.items()}
    assert counts == {"comic_cost": 2, "comic_views": 2, "comic_reviews": 2}


def test_full_refresh_matches_dimension_rules(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from panelflow.sources.landing import current_landing, read_landing, read_legacy
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    mart, report = wh.full_refresh(spark, landing, legacy, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    assert len(report) == 15
    dim = build_dimension(wh.stage_landing_zone(current_landing(landing), legacy))
    assert mart.count() == dim.count() == mart.select("comic_num").distinct().count()
    bad = mart.where((F.col("total_view") < 0) | (F.col("total_view") > 10000)
                     | (F.col("total_rating") < 1) | (F.col("total_rating") > 10)
                     | (F.col("total_view") != F.round("total_view"))
                     | (F.col("total_rating") != F.round("total_rating", 2)))
    assert bad.count() == 0


def test_mart_view_sees_later_fact_rows(spark):
    legacy = spark.createDataFrame([], S.LEGACY_LANDING)
    warehouse = wh.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    wh.incremental_refresh(spark, _landing(spark, [(1, _body(1, "One"), 200, 1, 1)]), legacy, warehouse)
    view = warehouse.publish(spark)
    assert view.where("comic_num = 1").count() == 1
    extra = spark.createDataFrame([(1, 3.0)], S.REVIEWS)
    warehouse.facts["comic_reviews"].append(extra, "later")
    assert spark.table("mart_comic_metrics").where("comic_num = 1").count() == 2


def test_ranking_only_new_rows_matches_full_rerank_on_a_consistent_warehouse(spark):
    from panelflow.sources.landing import read_landing, read_legacy
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    early = landing.where(F.col("ingestion_time") < F.lit("2025-07-01 00:00:00").cast("timestamp"))
    marts = []
    for mode in ("all", "new"):
        house = wh.Warehouse(tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
        wh.full_refresh(spark, early, legacy, house.root)
        wh.incremental_refresh(spark, landing, legacy, house, rerank=mode)
        marts.append(spark_rows(wh.mart_of(spark, house)))
    assert len(marts[0]) > 100
    assert_same_bag(marts[0], marts[1])
