"""The set-based history replays equal a literal run-by-run replay written in Python."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from panelflow.operators import history as hx
from panelflow.operators.staging import stage_struct_rows, stage_text_rows
from panelflow.sources.landing import read_landing, read_legacy
from tests.compare import assert_same_bag

TEXT = ["title", "safe_title", "image_url", "alt_text", "raw_transcript", "external_link", "news_section"]
UPDATABLE = ["title", "safe_title", "image_url", "alt_text"]


def _date(y, m, d):
    try:
        return dt.date(y, m, d) if None not in (y, m, d) else None
    except ValueError:
        return None


def _nl(v):
    return (0,) if v is None else (1, v)


def _files(spark, data_dir):
    """Staged rows per landed file, in landing order, as (ingestion_time, key, rows)."""
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    new = stage_text_rows(landing, keep=["batch", "landed_at"]).collect()
    old = stage_struct_rows(legacy, keep=["source_file"]).collect()
    files = {}
    for r in old:
        files.setdefault((0, r["ingestion_time"], r["source_file"]), []).append(r)
    for r in new:
        files.setdefault((1, r["landed_at"], r["batch"]), []).append(r)

    def order(k):
        return (k[0], k[1], k[2])
    out = []
    for k in sorted(files, key=order):
        rows = files[k]
        out.append((rows[0]["ingestion_time"], k, rows))
    return out


def replay(files, apply_mark=True, reasons=None):
    staging, dim, cost, mark, skipped, staged_times = [], {}, {}, None, [], set()
    for run, (ing, key, rows) in enumerate(files):
        if apply_mark and mark is not None and not ing > mark:
            skipped.append(key)
            if reasons is not None:
                reasons[key] = "replaced_time" if ing in staged_times else "late"
        else:
            staging += [(run, r) for r in rows]
            staged_times.add(ing)
            mark = ing if mark is None else max(mark, ing)
        best = {}
        for run_k, r in staging:
            if r["http_status"] != 200 or r["comic_num"] is None:
                continue
            rd = _date(r["release_year"], r["release_month"], r["release_day"])
            rank = (run_k, r["ingestion_time"]) + tuple(_nl(r[c]) for c in TEXT) + (_nl(rd),)
            if r["comic_num"] not in best or rank > best[r["comic_num"]][0]:
                best[r["comic_num"]] = (rank, dict({c: r[c] for c in TEXT}, release_date=rd))
        for k, (_, w) in best.items():
            if k in dim:
                dim[k].update({c: w[c] for c in UPDATABLE})
            else:
                dim[k] = dict(w)
        for k, row in dim.items():
            if k not in cost:
                t = row["safe_title"]
                cost[k] = None if t is None else decimal.Decimal(len(t)) * decimal.Decimal("5.0")
    return dim, cost, skipped


def _rows(dim, cost):
    out = []
    for k, row in dim.items():
        c = cost[k]
        out.append((k,) + tuple(row[c2] for c2 in TEXT) + (
            None if row["release_date"] is None else row["release_date"].isoformat(),
            None if c is None else round(float(c), 6)))
    return out


def _spark(df):
    out = []
    for r in df.collect():
        out.append((r[0],) + tuple(r[1:8]) + (None if r[8] is None else r[8].isoformat(),
                                              None if r[9] is None else round(float(r[9]), 6)))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_run_sequence_matches_literal_replay(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = _files(spark, data_dir)
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    for apply_mark in (True, False):
        dim, cost, _ = replay(files, apply_mark)
        assert_same_bag(_spark(hx.run_sequence(landing, legacy, apply_time_mark=apply_mark)), _rows(dim, cost))


def test_as_of_replays_only_files_landed_by_then(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = dt.datetime(2025, 7, 1)
    files = [f for f in _files(spark, data_dir)
             if (f[1][0] == 0 and f[0] <= t) or (f[1][0] == 1 and f[1][1] <= t)]
    dim, cost, _ = replay(files)
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    assert_same_bag(_spark(hx.run_sequence(landing, legacy, as_of=t)), _rows(dim, cost))
    assert hx.run_sequence(landing, legacy, as_of=dt.datetime(2000, 1, 1)).count() == 0


def test_skipped_files_match_literal_replay(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    files = _files(spark, data_dir)
    reasons = {}
    _, _, skipped = replay(files, reasons=reasons)
    landing, legacy = read_landing(spark, data_dir), read_legacy(spark, data_dir)
    got = hx.skipped_rows(landing, legacy)
    got_reasons = {(r["batch"], r["landed_at"]): r["reason"]
                   for r in got.where(F.col("landed_at").isNotNull()).collect()}
    assert got_reasons == {(k[2], k[1]): v for k, v in reasons.items() if k[0] == 1}
    assert set(reasons.values()) == {"late", "replaced_time"}
    want_rows = sum(len(rows) for _, key, rows in files if key in skipped)
    assert got.count() == want_rows
    new_skipped = {(k[2], k[1]) for k in skipped if k[0] == 1}
    got_files = {(r["batch"], r["landed_at"]) for r in got.where(F.col("landed_at").isNotNull())
                 .select("batch", "landed_at").distinct().collect()}
    assert got_files == new_skipped
