"""Named jobs over a data folder holding the source tables as Parquet.

Each function takes a session and the folder (``<folder>/<table>.parquet``)
and returns a DataFrame.  Jobs that write tables put them in a new folder
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.measures import DEFAULT_SEED
from panelflow.operators import facts as fx
from panelflow.operators import history as hx
from panelflow.operators import landing_reports as lr
from panelflow.operators import polls as px
from panelflow.operators import quality as qx
from panelflow.operators import recovery as rc
from panelflow.operators import repair as rp
from panelflow.operators import reports as rx
from panelflow.operators import search_index as sx
from panelflow.operators import versions as vx
from panelflow.operators.freshness import comic_freshness as freshness_of
from panelflow.operators.dimension import build_dimension, merge_dimension, merge_preview, winners
from panelflow.operators.mart import build_mart, publish_mart_view
from panelflow.operators.staging import (DEFAULT_PROCESSED_TIME, newer_than_mark, stage_landing_zone,
                                         stage_text_rows)
from panelflow.plans import warehouse as wh
from panelflow.session import fresh_folder
from panelflow.sources import schemas as S
from panelflow.sources.api import land_batch, landed_batches, landing_rows
from panelflow.sources.landing import (LANDING_COLUMNS, current_landing, landing_files, legacy_as_landing,
                                       read_landing, read_legacy, read_unified_landing,
                                       unified_landing, write_unified_landing)
from panelflow.sources.tables import SegmentTable, VersionedTable, measured, read_table

# Default moment for the as-of reconstruction.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)

# The mart view of the warehouse that a rebuild replaces.
LIVE_VIEW = "live_comic_metrics"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ("comic_dim", "comic_cost", "comic_views", "comic_reviews")}


def _zone(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landing(spark, data_dir), read_legacy(spark, data_dir)


def _landing_zone_staged(spark: SparkSession, data_dir: str, processed_time=DEFAULT_PROCESSED_TIME) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    return stage_landing_zone(current_landing(landing), legacy, processed_time)


def _landing_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners(_landing_zone_staged(spark, data_dir)).withColumn(
        "comic_num", F.col("comic_num").cast("bigint"))


# ---------------------------------------------------------------- landing zone

def landing_zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landing forms as one table, written partitioned by batch and read back."""
    landing, legacy = _zone(spark, data_dir)
    out = fresh_folder(spark, "landing_zone")
    write_unified_landing(unified_landing(landing, legacy), out)
    return read_unified_landing(spark, out)


def stage_landing(spark: SparkSession, data_dir: str, processed_time=DEFAULT_PROCESSED_TIME) -> DataFrame:
    """Parse the landing zone into typed staging rows and append them to staging."""
    table = SegmentTable(fresh_folder(spark, "staging"), S.STAGING)
    table.append(_landing_zone_staged(spark, data_dir, processed_time), "run-1")
    return table.read(spark)


def pending_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-zone rows past the staging time mark (all rows when staging is empty)."""
    landing, legacy = _zone(spark, data_dir)
    mark = read_table(spark, data_dir, "comic_staging").agg(F.max("ingestion_time")).first()[0]
    new = newer_than_mark(current_landing(landing), mark).select(*LANDING_COLUMNS)
    old = legacy_as_landing(newer_than_mark(legacy, mark))
    return new.unionByName(old)


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.resume_cursor(*_zone(spark, data_dir))


def comic_fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.fetch_history(read_landing(spark, data_dir))


def failed_request_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.retry_list(read_landing(spark, data_dir))


def landing_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.repeat_counts(read_landing(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.file_inventory(*_zone(spark, data_dir))


def replaced_file_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.replaced_losses(read_landing(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.schema_drift(read_landing(spark, data_dir))


def fetch_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    rows = landing.select("ingestion_time", "http_status").unionByName(
        legacy.select("ingestion_time", "http_status"))
    return lr.status_daily(rows)


def approx_distinct_comics_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.approx_distinct_per_month(read_landing(spark, data_dir))


def landing_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    staging = read_table(spark, data_dir, "comic_staging")
    numbers = landing.select(F.col("request_id").alias("n")).unionByName(
        legacy.select(F.col("raw_json.num").alias("n"))).unionByName(
        staging.select(F.col("comic_num").cast("bigint").alias("n"))).where(F.col("n").isNotNull())
    return lr.known_number_gaps(numbers)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unstageable successful responses; stage the rest."""
    landing, legacy = _zone(spark, data_dir)
    zone = current_landing(landing).select(*LANDING_COLUMNS).unionByName(legacy_as_landing(legacy))
    root = fresh_folder(spark, "quarantine")
    # Judge every row once and keep the verdict: filtering the live plan on the
    # verdict would push the filter below the JSON decoding and decode again.
    lr.with_quarantine_reason(zone).write.mode("errorifexists").parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    bad_rows = judged.where(F.col("reason").isNotNull()).select(*lr.QUARANTINE_COLUMNS)
    bad = SegmentTable(f"{root}/quarantine", bad_rows.schema)
    bad.append(bad_rows, "run-1")
    good = stage_text_rows(judged.where(F.col("reason").isNull()))
    SegmentTable(f"{root}/comic_staging", S.STAGING).append(good, "run-1")
    return bad.read(spark)


# ---------------------------------------------------------------- polls

def api_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.availability_daily(read_table(spark, data_dir, "api_polls"))


def api_head_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.head_regressions(read_table(spark, data_dir, "api_polls"))


def poll_run_decisions(spark: SparkSession, data_dir: str, c0: int = 0) -> DataFrame:
    return px.run_decisions(read_table(spark, data_dir, "api_polls"), c0)


def pending_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    head = px.newest_head(read_table(spark, data_dir, "api_polls"))
    cursor = resume_cursor(spark, data_dir).first()["last_id"]
    return px.pending_ids(spark, int(cursor), head)


# ---------------------------------------------------------------- dimension and facts

def dimension_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension(read_table(spark, data_dir, "comic_staging"))


def merge_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing winners into comic_dim and write the result as a new version."""
    table = VersionedTable(fresh_folder(spark, "comic_dim"), S.DIMENSION, base=_path(data_dir, "comic_dim"))
    merged = merge_dimension(table.read(spark), _landing_winners(spark, data_dir))
    version = table.write(spark, merged)
    return table.read(spark, version)


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_preview(read_table(spark, data_dir, "comic_dim"), _landing_winners(spark, data_dir))


def _append_new_fact(spark, data_dir, name, rows_fn) -> DataFrame:
    table = SegmentTable(fresh_folder(spark, name), wh.FACTS[name], base=[_path(data_dir, name)])
    dim = read_table(spark, data_dir, "comic_dim")
    new = rows_fn(dim, table.read(spark))
    table.append(new, "run-1")
    return spark.read.schema(wh.FACTS[name]).parquet(f"{table.path}/segment=run-1")


def cost_fact_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_new_fact(spark, data_dir, "comic_cost", fx.new_cost_rows)


def view_fact_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_new_fact(spark, data_dir, "comic_views",
                            lambda d, f: fx.new_view_rows(d, f, DEFAULT_SEED))


def review_fact_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_new_fact(spark, data_dir, "comic_reviews",
                            lambda d, f: fx.new_review_rows(d, f, DEFAULT_SEED))


def cost_fact_json_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = build_dimension(_landing_zone_staged(spark, data_dir))
    return fx.json_mode_cost_rows(dim)


# ---------------------------------------------------------------- whole pipeline

def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    mart, _ = wh.full_refresh(spark, landing, legacy, fresh_folder(spark, "warehouse"), DEFAULT_PROCESSED_TIME)
    return mart.select(F.col("comic_num").cast("int").alias("comic_num"), *mart.columns[1:])


def _live_warehouse(spark: SparkSession, data_dir: str) -> wh.Warehouse:
    """The folder's warehouse tables, with a new folder for what jobs add to them."""
    existing = {n: _path(data_dir, n) for n in ("comic_staging", "comic_dim", "comic_cost",
                                                "comic_views", "comic_reviews")}
    return wh.Warehouse(fresh_folder(spark, "warehouse"), existing)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    return wh.incremental_refresh(spark, landing, legacy, _live_warehouse(spark, data_dir),
                                  DEFAULT_PROCESSED_TIME)[0]


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart_view(spark, *[[f"parquet.`{_path(data_dir, n)}`"] for n in (
        "comic_dim", "comic_cost", "comic_views", "comic_reviews")])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.quality_report(_tables(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.unique_key_violations(_tables(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.null_violations(_tables(spark, data_dir))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.orphan_fact_keys(_tables(spark, data_dir))


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.rating_range_violations(read_table(spark, data_dir, "comic_reviews"))


# ---------------------------------------------------------------- history

def _sequence_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, SegmentTable]]:
    """Staging, dimension and cost fact after one scheduled run per landed file, and the file table."""
    landing, legacy = _zone(spark, data_dir)
    root = fresh_folder(spark, "run_sequence")
    files = measured(rc.recovery_order(hx.schedule_files(landing_files(landing, legacy))), "files")
    tables = {name: SegmentTable(f"{root}/{name}", schema) for name, schema in (
        ("comic_staging", STAGED_SEQUENCE), ("comic_dim", S.DIMENSION), ("comic_cost", S.COST))}
    tables["comic_staging"].append(_rows_of_files(landing, legacy, files.where("staged")), "runs")
    # both tables come from one pass over the staged rows
    result = measured(hx.replay_dimension(tables["comic_staging"].read(spark)).withColumn(
        "comic_num", F.col("comic_num").cast("bigint")), "replayed")
    tables["comic_dim"].append(result, "runs")
    tables["comic_cost"].append(result, "runs")
    return files, tables


STAGED_SEQUENCE = T.StructType([*S.STAGING.fields, T.StructField("file_seq", T.IntegerType())])


def _rows_of_files(landing: DataFrame, legacy: DataFrame, files: DataFrame) -> DataFrame:
    """Staging rows of landed files, stamped with their file's processed_time."""
    stamps = files.select("file_seq", "processed_time")
    return hx.rows_of_files(landing, legacy, files).drop("processed_time").join(stamps, "file_seq")


def refresh_run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final dimension and cost after one scheduled run per landed file.

    Staging, dimension and cost fact are kept as tables.
    """
    _, tables = _sequence_tables(spark, data_dir)
    return tables["comic_dim"].read(spark).join(tables["comic_cost"].read(spark), "comic_num").select(
        F.col("comic_num").cast("int").alias("comic_num"), *hx.SEQUENCE_COLUMNS[1:])


def recover_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the files that the scheduled runs skipped into the tables those runs left."""
    files, tables = _sequence_tables(spark, data_dir)
    known = tables["comic_dim"].read(spark)
    tables["comic_staging"].append(_rows_of_files(*_zone(spark, data_dir), files.where(~F.col("staged"))), "recovered")
    current = winners(tables["comic_staging"].read(spark)).withColumn("comic_num", F.col("comic_num").cast("bigint"))
    merged = SegmentTable(f"{tables['comic_dim'].path}_recovered", S.DIMENSION)
    merged.append(merge_dimension(known, current), "all")
    dim, cost = merged.read(spark), tables["comic_cost"]
    cost.append(fx.new_cost_rows(dim, cost.read(spark)), "recovered")
    return (dim.join(cost.read(spark), "comic_num")
            .join(known.select("comic_num", F.lit(False).alias("recovered")), "comic_num", "left")
            .select(F.col("comic_num").cast("int").alias("comic_num"), *hx.SEQUENCE_COLUMNS[1:],
                    F.coalesce("recovered", F.lit(True)).alias("recovered")))


def dimension_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    out = hx.run_sequence(landing, legacy, as_of=as_of)
    return out.select(F.col("comic_num").cast("int").alias("comic_num"), *hx.SEQUENCE_COLUMNS[1:])


def skipped_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.skipped_rows(*_zone(spark, data_dir))


def incremental_vs_full_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    landing, legacy = _zone(spark, data_dir)
    seq = hx.run_sequence(landing, legacy)
    full_dim = build_dimension(stage_landing_zone(current_landing(landing), legacy))
    full = full_dim.join(fx.cost_rows(full_dim).withColumn("comic_num", F.col("comic_num").cast("int")),
                         "comic_num", "left")
    cols = hx.SEQUENCE_COLUMNS[1:]
    return hx.column_diff(seq, full, "comic_num", cols, "sequence_value", "full_value").select(
        F.col("comic_num").cast("int"), "column_name", "sequence_value", "full_value")


def title_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_table(spark, data_dir, "comic_staging")
    versions = hx.title_versions(staging, measured(_landing_zone_staged(spark, data_dir), "staged"))
    return hx.title_changes(versions)


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_table(spark, data_dir, "comic_staging")
    latest = hx.latest_versions(staging, measured(_landing_zone_staged(spark, data_dir), "staged"))
    return hx.frozen_drift(read_table(spark, data_dir, "comic_dim"), latest)


# ---------------------------------------------------------------- reports

def dim_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.dim_staging_reconciliation(read_table(spark, data_dir, "comic_dim"),
                                         read_table(spark, data_dir, "comic_staging"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.duplicate_titles(read_table(spark, data_dir, "comic_dim"))


def mart_null_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rx.mart_null_measures(t["comic_dim"], t["comic_cost"], t["comic_views"], t["comic_reviews"])


def cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.cost_drift(read_table(spark, data_dir, "comic_cost"), read_table(spark, data_dir, "comic_dim"))


def metrics_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rx.metrics_by_release_year(build_mart(t["comic_dim"], t["comic_cost"], t["comic_views"],
                                                 t["comic_reviews"]))


def top_viewed_comics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.top_viewed(read_table(spark, data_dir, "comic_dim"), read_table(spark, data_dir, "comic_views"))


def top_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.top_rated_per_year(read_table(spark, data_dir, "comic_dim"),
                                 read_table(spark, data_dir, "comic_reviews"))


def release_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.release_weekday_profile(read_table(spark, data_dir, "comic_dim"))


def release_cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.release_cadence_gaps(read_table(spark, data_dir, "comic_dim"))


def transcript_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.transcript_coverage_by_year(read_table(spark, data_dir, "comic_dim"))


def running_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.running_view_totals(read_table(spark, data_dir, "comic_dim"),
                                  read_table(spark, data_dir, "comic_views"))


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rx.measure_quantiles(read_table(spark, data_dir, "comic_views"),
                                read_table(spark, data_dir, "comic_reviews"))


# ---------------------------------------------------------------- streams

# Landed files per micro-batch for the streams whose result does not depend on
# how arriving files are grouped into micro-batches.
FILES_PER_MICRO_BATCH = 8


def _arrivals_of_landing(spark: SparkSession, data_dir: str, purpose: str):
    """Lay comic_landing out as arriving files and open a stream over them."""
    from panelflow.streaming.arrivals import landing_file_sequence, lay_out_files, read_arrivals

    root = fresh_folder(spark, purpose)
    lay_out_files(spark, landing_file_sequence(read_landing(spark, data_dir)), f"{root}/arrivals")
    return root, read_arrivals(spark, f"{root}/arrivals", S.LANDING, files_per_batch=FILES_PER_MICRO_BATCH)


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelflow.streaming import jobs

    root, arrivals = _arrivals_of_landing(spark, data_dir, "stream_status")
    jobs.status_counts(spark, arrivals, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return jobs.read_latest(spark, f"{root}/result", jobs.STATUS_COUNTS)


def streaming_hourly_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelflow.streaming import jobs

    root, arrivals = _arrivals_of_landing(spark, data_dir, "stream_hourly")
    jobs.hourly_fetch_counts(spark, arrivals, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return jobs.read_latest(spark, f"{root}/result", jobs.HOURLY)


def streaming_landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelflow.streaming import jobs

    root, arrivals = _arrivals_of_landing(spark, data_dir, "stream_dedup")
    jobs.landing_dedup(spark, arrivals, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return SegmentTable(f"{root}/result", S.LANDING).read(spark)


def streaming_new_comic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelflow.streaming import jobs

    root, arrivals = _arrivals_of_landing(spark, data_dir, "stream_feed")
    jobs.new_comic_feed(spark, arrivals, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return SegmentTable(f"{root}/result", jobs.FEED).read(spark)


def _stream_into_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Stream both landing forms, one landed file per micro-batch; the folder of the refreshed tables."""
    from panelflow.streaming import jobs
    from panelflow.streaming.arrivals import lay_out_files, read_arrivals

    root = fresh_folder(spark, "stream_refresh")
    lay_out_files(spark, unified_arrival_rows(*_zone(spark, data_dir)), f"{root}/arrivals")
    arrivals = read_arrivals(spark, f"{root}/arrivals", S.LANDING)
    jobs.refresh(spark, arrivals, f"{root}/warehouse", f"{root}/checkpoint").awaitTermination()
    return f"{root}/warehouse"


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and costs after a stream of all landed files, each merged on arrival."""
    from panelflow.streaming import jobs

    out = jobs.read_refresh_result(spark, _stream_into_warehouse(spark, data_dir))
    return out.withColumn("comic_num", F.col("comic_num").cast("int"))


def streaming_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that the stream of landed files made to the dimension, file by file."""
    from panelflow.streaming import jobs

    out = jobs.read_change_feed(spark, _stream_into_warehouse(spark, data_dir))
    return out.withColumn("comic_num", F.col("comic_num").cast("int"))


def unified_arrival_rows(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rows of both landing forms as JSON text, tagged with their file's landing order."""
    from panelflow.sources.landing import landing_files, rows_with_file

    files = landing_files(landing, legacy)
    new_rows, old_rows = rows_with_file(landing, legacy, files)
    return new_rows.select(*LANDING_COLUMNS, "file_seq").unionByName(
        legacy_as_landing(old_rows, keep=["file_seq"]))


def landing_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long runs took to land, per UTC day of run time, with late and replaced files."""
    return lr.delay_daily(lr.file_inventory(*_zone(spark, data_dir)))


def landing_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long runs took to land, per UTC day of run time, with late files."""
    return landing_delay_daily(spark, data_dir).drop("superseded_files")


# ---------------------------------------------------------------- runs on a live warehouse

# Run times of the jobs that fetch new records, and of the second of two runs.
FETCH_TIME = dt.datetime(2026, 1, 2, 10, 0, 0)
REFETCH_TIME = dt.datetime(2026, 1, 2, 10, 5, 0)
RESYNC_TIME = dt.datetime(2026, 1, 2, 10, 10, 0)
SECOND_RUN = DEFAULT_PROCESSED_TIME + dt.timedelta(days=1)


def incremental_refresh_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second run over the same landing zone finds nothing to do and returns the same mart."""
    landing, legacy = _zone(spark, data_dir)
    house = _live_warehouse(spark, data_dir)
    # written, as the view would show the second run's tables
    first = measured(wh.incremental_refresh(spark, landing, legacy, house, DEFAULT_PROCESSED_TIME)[0], "first-mart")
    second = wh.incremental_refresh(spark, landing, legacy, house, SECOND_RUN)[0]
    rx.raise_on_difference(first, second)
    return second


def rebuild_live_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a warehouse in use from the landing zone; its mart view then shows the new tables."""
    landing, legacy = _zone(spark, data_dir)
    house = _live_warehouse(spark, data_dir)
    house.publish(spark, LIVE_VIEW)
    wh.full_refresh(spark, landing, legacy, house.root, DEFAULT_PROCESSED_TIME)
    return spark.table(LIVE_VIEW)  # made before the rebuild


def _answers(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """What the API answers to each of some ids (column id); 404 where it has no record."""
    records = read_table(spark, data_dir, "api_records")
    return ids.join(records, ids["id"] == records["comic_num"], "left").select(
        ids["id"].alias("request_id"), F.coalesce("http_status", F.lit(404)).cast("bigint").alias("http_status"),
        "body")


def _new_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's answers to every record number above the cursor."""
    cursor = lr.resume_cursor(*_zone(spark, data_dir)).first()["last_id"]
    return _answers(spark, data_dir, read_table(spark, data_dir, "api_records").where(
        F.col("comic_num") > cursor).select(F.col("comic_num").alias("id")))


def fetch_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the answers to all new record numbers as one checked batch and return its rows."""
    root = fresh_folder(spark, "landing")
    land_batch(spark, landing_rows(_new_answers(spark, data_dir), FETCH_TIME), root, FETCH_TIME)
    return landed_batches(spark, root)


def api_to_mart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: land the answers above the cursor, refresh the warehouse, check it."""
    landing, legacy = _zone(spark, data_dir)
    return wh.run_with_responses(spark, _new_answers(spark, data_dir), landing, legacy,
                                 _live_warehouse(spark, data_dir), FETCH_TIME)[0]


def refetch_failed_comics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request again what only ever failed; what came of each id, with the refreshed title."""
    landing, legacy = _zone(spark, data_dir)
    house = _live_warehouse(spark, data_dir)
    known = house.read_tables(spark)["comic_dim"].select("comic_num").distinct()
    failed = lr.retry_list(landing).select(F.col("request_id").alias("id"))
    _, landed = wh.run_with_responses(spark, _answers(spark, data_dir, failed), landing, legacy, house, REFETCH_TIME)
    answers = stage_text_rows(landed, REFETCH_TIME, keep=["request_id"]).select(
        "request_id", F.col("http_status").cast("bigint").alias("http_status"),
        F.when(F.col("http_status") == 200, F.col("comic_num")).cast("bigint").alias("comic_num"))
    titles = house.read_tables(spark)["comic_dim"].groupBy("comic_num").agg(F.max("title").alias("title"))
    return (answers.join(known.withColumn("_known", F.lit(True)), "comic_num", "left")
            .join(titles, "comic_num", "left")
            .select("request_id", "http_status", "comic_num",
                    F.coalesce("_known", F.lit(False)).alias("was_known"), "title"))


def resync_edited_comics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every known comic again; the edits this brings, and whether the dimension took them."""
    landing, legacy = _zone(spark, data_dir)
    known = measured(hx.latest_versions(read_table(spark, data_dir, "comic_staging"),
                                        _landing_zone_staged(spark, data_dir)), "known")
    house = _live_warehouse(spark, data_dir)
    ids = known.select(F.col("comic_num").cast("bigint").alias("id"))
    _, landed = wh.run_with_responses(spark, _answers(spark, data_dir, ids), landing, legacy, house, RESYNC_TIME)
    answers = build_dimension(stage_text_rows(landed)).join(known.select("comic_num"), "comic_num", "left_semi")
    edits = measured(hx.column_diff(known.join(answers.select("comic_num"), "comic_num", "left_semi"), answers,
                                    "comic_num", S.DIMENSION_COLUMNS[1:], "old_value", "new_value"), "edits")
    return rx.applied_edits(edits, house.read_tables(spark)["comic_dim"])


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dimension and facts so that every data test passes; returns their mart."""
    tables = rp.repair(_tables(spark, data_dir), build_dimension(read_table(spark, data_dir, "comic_staging")))
    house = wh.Warehouse(fresh_folder(spark, "repaired"))
    house.dim.write(spark, tables.pop("comic_dim"))
    keys = house.dim.read(spark)
    for name, kept in tables.items():
        house.facts[name].append(kept.join(keys.select("comic_num"), "comic_num", "left_semi"), "kept")
    facts = {name: table.read(spark) for name, table in house.facts.items()}
    house.facts["comic_cost"].append(fx.new_cost_rows(keys, facts["comic_cost"]), "new")
    house.facts["comic_views"].append(fx.new_view_rows(keys, facts["comic_views"], DEFAULT_SEED), "new")
    house.facts["comic_reviews"].append(fx.new_review_rows(keys, facts["comic_reviews"], DEFAULT_SEED), "new")
    qx.raise_on_failures(qx.quality_report(house.read_tables(spark)).collect())
    return house.publish(spark)


def comic_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each comic with the period in which it was valid, kept as a table."""
    staging = read_table(spark, data_dir, "comic_staging")
    newest = staging.agg(F.max(F.unix_micros("processed_time"))).first()[0] or 0
    later = F.timestamp_micros(F.lit(newest + 1_000_000))  # landed versions count after all staged ones
    rows = staging.unionByName(_landing_zone_staged(spark, data_dir, later))
    return measured(vx.version_history(rows), "comic_versions")


def comic_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each new comic took from the API's first report to its first usable landing."""
    return freshness_of(read_table(spark, data_dir, "api_polls"), *_zone(spark, data_dir))


def comic_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which comics hold a word in title, alt text or transcript, kept as a table in word order."""
    path = fresh_folder(spark, "search_index")
    index = sx.search_index(read_table(spark, data_dir, "comic_dim"))
    sx.write_index(index, path)
    return spark.read.schema(index.schema).parquet(path)
