"""Streams give the same final result as the batch computation, also across a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.operators import history as hx
from panelflow.sources import schemas as S
from panelflow.sources.landing import read_landing, read_legacy
from panelflow.streaming import jobs
from panelflow.streaming.arrivals import landing_file_sequence, lay_out_files, read_arrivals
from panelflow.plans import catalog
from tests.compare import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _two_step(spark, rows, run, files_per_batch=1):
    """Lay out the first half of the files, run, add the rest, run again (a restart)."""
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    top = rows.agg(F.max("file_seq")).first()[0]
    half = top // 2
    lay_out_files(spark, rows.where(F.col("file_seq") <= half), f"{root}/arrivals")
    run(read_arrivals(spark, f"{root}/arrivals", S.LANDING, files_per_batch=files_per_batch),
        root).awaitTermination()
    lay_out_files(spark, rows.where(F.col("file_seq") > half), f"{root}/arrivals")
    run(read_arrivals(spark, f"{root}/arrivals", S.LANDING, files_per_batch=files_per_batch),
        root).awaitTermination()
    return root


def test_status_counts_survive_restart(spark, data_dir):
    landing = read_landing(spark, data_dir)
    root = _two_step(spark, landing_file_sequence(landing),
                     lambda a, r: jobs.status_counts(spark, a, f"{r}/out", f"{r}/ck"), files_per_batch=3)
    got = spark_rows(jobs.read_latest(spark, f"{root}/out", jobs.STATUS_COUNTS))
    want = spark_rows(landing.groupBy("batch", "http_status").agg(F.count(F.lit(1)).cast("bigint")))
    assert_same_bag(got, want)


def test_hourly_counts_keep_late_files(spark, data_dir):
    landing = read_landing(spark, data_dir)
    root = _two_step(spark, landing_file_sequence(landing),
                     lambda a, r: jobs.hourly_fetch_counts(spark, a, f"{r}/out", f"{r}/ck"), files_per_batch=5)
    got = spark_rows(jobs.read_latest(spark, f"{root}/out", jobs.HOURLY))
    w = F.window("ingestion_time", "1 hour")
    want = spark_rows(landing.groupBy(w).agg(F.count(F.lit(1)).cast("bigint"),
                                             F.count(F.when(F.col("http_status") != 200, 1)).cast("bigint"))
                      .select("window.start", "window.end", "*").drop("window"))
    assert_same_bag(got, want)


def test_dedup_passes_each_row_once(spark, data_dir):
    landing = read_landing(spark, data_dir)
    root = _two_step(spark, landing_file_sequence(landing),
                     lambda a, r: jobs.landing_dedup(spark, a, f"{r}/out", f"{r}/ck"), files_per_batch=4)
    got = spark_rows(jobs.SegmentTable(f"{root}/out", S.LANDING).read(spark))
    assert_same_bag(got, spark_rows(landing.distinct()))


def test_very_late_and_unordered_files_are_kept(spark):
    """Made-up files: one lands 13 days after its run, one is picked up after a later one."""
    def file(seq, run_day, landed_day, ids):
        run, landed = (dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc) for d in (run_day, landed_day))
        return [(i, "{}", 404, run, f"{run:%Y%m%d_%H%M%S}", landed, seq) for i in ids]

    rows = file(1, 20, 20, [1, 2]) + file(2, 21, 21, [3, 3]) + file(3, 7, 20, [4, 5]) + file(4, 18, 18, [6])
    frame = spark.createDataFrame(
        rows, T.StructType([*S.LANDING.fields, T.StructField("file_seq", T.IntegerType())]))
    root = _two_step(spark, frame, lambda a, r: jobs.hourly_fetch_counts(spark, a, f"{r}/out", f"{r}/ck"))
    assert sum(r["requests"] for r in jobs.read_latest(spark, f"{root}/out", jobs.HOURLY).collect()) == 7
    root = _two_step(spark, frame, lambda a, r: jobs.landing_dedup(spark, a, f"{r}/out", f"{r}/ck"))
    got = jobs.SegmentTable(f"{root}/out", S.LANDING).read(spark).select("request_id").collect()
    assert sorted(r[0] for r in got) == [1, 2, 3, 4, 5, 6]


def test_new_comic_feed_announces_once(spark, data_dir):
    landing = read_landing(spark, data_dir)
    root = _two_step(spark, landing_file_sequence(landing),
                     lambda a, r: jobs.new_comic_feed(spark, a, f"{r}/out", f"{r}/ck"), files_per_batch=3)
    got = spark_rows(jobs.SegmentTable(f"{root}/out", jobs.FEED).read(spark))
    # brute force over the whole table: earliest file per comic, greatest title in it
    rows = [r for r in catalog.stage_text_rows(landing.where("http_status = 200"), keep=["batch", "landed_at"])
            .where("comic_num is not null").collect()]
    first = {}
    for r in rows:
        k = (r["landed_at"], r["batch"])
        if r["comic_num"] not in first or k < first[r["comic_num"]]:
            first[r["comic_num"]] = k
    best = {}
    for r in rows:
        if (r["landed_at"], r["batch"]) == first[r["comic_num"]]:
            t = best.get(r["comic_num"], (False, None))
            if r["title"] is not None and (t[1] is None or r["title"] > t[1]):
                best[r["comic_num"]] = (True, r["title"])
            else:
                best.setdefault(r["comic_num"], t)
    want = spark_rows(spark.createDataFrame(
        [(c, first[c][1], first[c][0], best[c][1]) for c in first], jobs.FEED))
    assert_same_bag(got, want)
    assert len({r[0] for r in got}) == len(got)


def test_refresh_stream_equals_sequence_without_time_mark(spark, data_dir):
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    rows = catalog.unified_arrival_rows(landing, legacy)
    root = _two_step(spark, rows, lambda a, r: jobs.refresh(spark, a, f"{r}/wh", f"{r}/ck"))
    got = spark_rows(jobs.read_refresh_result(spark, f"{root}/wh").select(*hx.SEQUENCE_COLUMNS))
    want = spark_rows(hx.run_sequence(landing, legacy, apply_time_mark=False)
                      .select(F.col("comic_num").cast("bigint"), *hx.SEQUENCE_COLUMNS[1:]))
    assert_same_bag(got, want)
