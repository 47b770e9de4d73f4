"""Plan properties: pushdown, JVM-only expressions, partition-count independence."""

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from panelflow.operators.dimension import build_dimension
from panelflow.operators.staging import has_pending, newer_than_mark, stage_landing_zone
from panelflow.plans import catalog
from panelflow.sources.landing import current_landing, read_landing, read_legacy
from tests.compare import assert_same_bag, spark_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_time_mark_reaches_the_parquet_scan(spark):
    plan = _plan(newer_than_mark(read_landing(spark, _dir()), dt.datetime(2025, 6, 1)))
    assert "GreaterThan(ingestion_time" in plan


def test_bodies_stay_in_place_when_current_files_are_chosen(spark):
    """The file table's real size is known, so it is broadcast even under a low limit."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "20k", "spark.sql.maxMetadataStringLength": "1000"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = _plan(current_landing(newer_than_mark(read_landing(spark, _dir()), dt.datetime(2025, 6, 1))))
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    bodies = [part for part in plan.split("\n\n") if "ReadSchema" in part and "raw_json:" in part]
    assert bodies and all("GreaterThan(ingestion_time" in part for part in bodies)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(catalog.fetch_status_daily(spark, _dir()))
    assert "raw_json" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_warehouse_plans_run_no_python(spark):
    for job in (catalog.dimension_from_staging, catalog.merge_change_preview, catalog.title_change_history,
                catalog.comic_fetch_history, catalog.dimension_as_of, catalog.quality_report):
        plan = _plan(job(spark, _dir()))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_dimension_does_not_depend_on_partition_count(spark):
    landing, legacy = read_landing(spark, _dir()), read_legacy(spark, _dir())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            staged = stage_landing_zone(current_landing(landing.repartition(int(n))), legacy)
            results.append(spark_rows(build_dimension(staged)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_bag(results[0], results[1])


def test_gate_sees_pending_rows(spark):
    landing = read_landing(spark, _dir())
    assert has_pending(landing)
    assert not has_pending(newer_than_mark(landing, dt.datetime(2100, 1, 1)))


def test_per_key_choices_aggregate_partially_without_windows(spark):
    from panelflow.operators.history import run_sequence

    landing, legacy = read_landing(spark, _dir()), read_legacy(spark, _dir())
    for df in (build_dimension(stage_landing_zone(current_landing(landing), legacy)),
               run_sequence(landing, legacy)):
        plan = _plan(df)
        assert "partial_max" in plan
        windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "comic_num" in line
                   and "windowspecdefinition" in line]
        assert not windows
