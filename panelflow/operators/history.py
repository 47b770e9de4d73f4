"""Replays of the landing history without running one job per file.

A scheduled run stages its file only when the file's run time is strictly
after every run time staged before; the staged maximum only grows, so a file
is staged exactly when its run time beats the running maximum of all earlier
files.  After each run the dimension is re-ranked over all staging, where the
newest run always wins, and merged: a key's frozen columns and its cost come
from the first staged file holding it, its four updatable columns from the
last.  That turns the run-by-run replay into two aggregates per key over the
staged rows, which Spark computes in one distributed pass.

The file table has one row per scheduled run (a number fixed by the polling
schedule, not by data volume), so the ordered windows over it are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.measures import cost_euro
from panelflow.functions.payload import utc_instant
from panelflow.operators.dimension import (TIE_BREAK_COLUMNS, is_valid_record, valid_records,
                                           with_release_date)
from panelflow.operators.staging import (DEFAULT_PROCESSED_TIME, stage_struct_rows,
                                         stage_text_rows)
from panelflow.sources.landing import landing_files, rows_with_file
from panelflow.sources.schemas import DIMENSION_COLUMNS, FROZEN_COLUMNS, UPDATABLE_COLUMNS

SEQUENCE_COLUMNS = DIMENSION_COLUMNS + ["cost_euro"]


def schedule_files(files: DataFrame, apply_time_mark: bool = True) -> DataFrame:
    """Flag each file ``staged`` and give skipped files a ``reason``.

    replaced_time: a file with the same run time was staged before; late:
    otherwise.  Without the time mark every file is staged.
    """
    if not apply_time_mark:
        return files.withColumn("staged", F.lit(True)).withColumn("reason", F.lit(None).cast("string"))
    before = Window.orderBy("file_seq").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("ingestion_time").over(before)
    staged = prior_max.isNull() | (F.col("ingestion_time") > prior_max)
    flagged = files.withColumn("staged", staged)
    same_time = Window.partitionBy("ingestion_time").orderBy("file_seq") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(F.col("staged").cast("int")).over(same_time)
    reason = F.when(F.col("staged"), F.lit(None)) \
        .when(F.coalesce(seen, F.lit(0)) == 1, F.lit("replaced_time")).otherwise(F.lit("late"))
    return flagged.withColumn("reason", reason)


def staged_rows(landing: DataFrame, legacy: DataFrame, files: DataFrame) -> DataFrame:
    """Staging rows of the staged files, each tagged with its ``file_seq``."""
    return rows_of_files(landing, legacy, files.where(F.col("staged")))


def rows_of_files(landing: DataFrame, legacy: DataFrame, files: DataFrame) -> DataFrame:
    """Staging rows of some landed files, each tagged with its ``file_seq``."""
    new_rows, old_rows = rows_with_file(landing, legacy, files)
    return stage_text_rows(new_rows, DEFAULT_PROCESSED_TIME, keep=["file_seq"]).unionByName(
        stage_struct_rows(old_rows, DEFAULT_PROCESSED_TIME, keep=["file_seq"]))


def replay_dimension(rows: DataFrame) -> DataFrame:
    """Final dimension and cost after replaying staged files run by run.

    ``rows`` are staging rows with ``file_seq``.  Per key, the best row of the
    last file gives the updatable columns and the best row of the first file
    gives the frozen columns and the cost (priced right after insertion).
    Both are partial aggregates, safe for keys requested very often.
    """
    dated = with_release_date(rows.where(F.col("http_status") == 200))
    payload = [F.col(c) for c in TIE_BREAK_COLUMNS]
    valid = is_valid_record()
    per_key = dated.groupBy("comic_num").agg(
        F.max(F.when(valid, F.struct(F.col("file_seq"), *payload))).alias("last"),
        F.max(F.when(valid, F.struct((-F.col("file_seq")).alias("neg_seq"), *payload))).alias("first")) \
        .where(F.col("last").isNotNull())
    cols = [F.col("comic_num")]
    for c in DIMENSION_COLUMNS[1:]:
        src = "last" if c in UPDATABLE_COLUMNS else "first"
        cols.append(F.col(f"{src}.{c}").alias(c))
    cols.append(cost_euro(F.col("first.safe_title")).alias("cost_euro"))
    return per_key.select(*cols)


def run_sequence(landing: DataFrame, legacy: DataFrame, apply_time_mark: bool = True,
                 as_of=None) -> DataFrame:
    """The dimension with costs after one scheduled run per landed file.

    ``as_of`` (a datetime, UTC) keeps only files landed by then: legacy files
    by run time, current-form files by landed_at.
    """
    files = landing_files(landing, legacy)
    if as_of is not None:
        t = utc_instant(as_of)
        files = files.where(F.when(F.col("legacy"), F.col("ingestion_time") <= t)
                            .otherwise(F.col("landed_at") <= t))
    scheduled = schedule_files(files, apply_time_mark)
    return replay_dimension(staged_rows(landing, legacy, scheduled)).select(*SEQUENCE_COLUMNS)


def skipped_rows(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rows of the files the time mark skipped, with the reason."""
    files = schedule_files(landing_files(landing, legacy)).where(~F.col("staged"))
    new_files = files.where(~F.col("legacy")).select("batch", "landed_at", "reason")
    old_files = files.where(F.col("legacy")).select("source_file", F.col("batch").alias("_b"), "reason")
    new_rows = landing.join(new_files, ["batch", "landed_at"], "inner") \
        .select("batch", "landed_at", "request_id", "http_status", "reason")
    old_rows = legacy.join(old_files, ["source_file"], "inner").select(
        F.col("_b").alias("batch"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("bigint").alias("request_id"), "http_status", "reason")
    return new_rows.unionByName(old_rows)


def column_diff(a: DataFrame, b: DataFrame, key: str, columns: list[str],
                a_name: str, b_name: str) -> DataFrame:
    """Per key and column, values that differ between ``a`` and ``b`` as text.

    A NULL and a value differ; two NULLs are equal.  A key on one side only
    gives one row with column_name equal to the key name.
    """
    left = a.select(F.col(key).alias("_k"), *[F.col(c).cast("string").alias(f"a_{c}") for c in columns],
                    F.lit(True).alias("_a"))
    right = b.select(F.col(key).alias("_kb"), *[F.col(c).cast("string").alias(f"b_{c}") for c in columns],
                     F.lit(True).alias("_b"))
    joined = left.join(right, left["_k"] == right["_kb"], "full_outer")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("av"),
                               F.col(f"b_{c}").alias("bv")) for c in columns])
    one_side = F.array(F.struct(F.lit(key).alias("column_name"),
                                F.col("_k").cast("string").alias("av"),
                                F.col("_kb").cast("string").alias("bv")))
    exploded = joined.select(F.coalesce(F.col("_k"), F.col("_kb")).alias(key),
                             F.explode(F.when(both, pairs).otherwise(one_side)).alias("d"))
    return exploded.where(~F.col("d.av").eqNullSafe(F.col("d.bv"))).select(
        F.col(key), F.col("d.column_name").alias("column_name"),
        F.col("d.av").alias(a_name), F.col("d.bv").alias(b_name))


def title_versions(staging: DataFrame, landing_staged: DataFrame) -> DataFrame:
    """Distinct (comic, run time, source, processed_time, title) versions.

    Versions are ordered per comic by ingestion_time, then staging before
    landing (by processed_time), then the text columns with title first.
    Inside one (ingestion_time, source, processed_time) block the order is by
    title first, so equal titles sit together and the other text columns can
    never change the sequence of titles: they are dropped before the shuffle.
    """
    cols = ["comic_num", "ingestion_time", "processed_time", "title"]
    old = valid_records(staging).select(*cols, F.lit(0).alias("src"))
    new = valid_records(landing_staged).select(*cols, F.lit(1).alias("src"))
    return old.unionByName(new).distinct()


def title_changes(versions: DataFrame) -> DataFrame:
    """Consecutive versions of a comic whose titles differ.

    Neighbours are found inside (comic, UTC day of the run) groups, which the
    polling schedule keeps small; the first version of a day is compared with
    the last version of the comic's previous day through a table of one row
    per comic and day.  No window ever holds a comic's whole history.
    """
    order = ["ingestion_time", "src", "processed_time", "title"]
    v = versions.withColumn("_day", F.to_date("ingestion_time"))
    in_day = Window.partitionBy("comic_num", "_day").orderBy(*order)
    within = v.withColumn("old_title", F.lag("title").over(in_day)) \
        .withColumn("_n", F.row_number().over(in_day)) \
        .where((F.col("_n") > 1) & ~F.col("old_title").eqNullSafe(F.col("title"))) \
        .select("comic_num", F.col("ingestion_time").alias("changed_at"), "old_title",
                F.col("title").alias("new_title"))
    edges = v.groupBy("comic_num", "_day").agg(F.min(F.struct(*order)).alias("first"),
                                               F.max(F.struct(*order)).alias("last"))
    by_day = Window.partitionBy("comic_num").orderBy("_day")
    across = edges.withColumn("_prev_title", F.lag("last.title").over(by_day)) \
        .withColumn("_has_prev", F.lag("_day").over(by_day).isNotNull()) \
        .where(F.col("_has_prev") & ~F.col("_prev_title").eqNullSafe(F.col("first.title"))) \
        .select("comic_num", F.col("first.ingestion_time").alias("changed_at"),
                F.col("_prev_title").alias("old_title"), F.col("first.title").alias("new_title"))
    return within.unionByName(across)


def latest_versions(staging: DataFrame, landing_staged: DataFrame) -> DataFrame:
    """Latest valid version per comic; landing versions win over staging ones."""
    old = with_release_date(valid_records(staging)).withColumn("_src", F.lit(0))
    new = with_release_date(landing_staged.where(F.col("http_status") == 200)).withColumn("_src", F.lit(1))
    rows = old.unionByName(new)
    best = F.max(F.when(is_valid_record(), F.struct("_src", "processed_time", "ingestion_time",
                                                    *TIE_BREAK_COLUMNS))).alias("b")
    return rows.groupBy("comic_num").agg(best).where(F.col("b").isNotNull()).select(
        "comic_num", *[F.col(f"b.{c}").alias(c) for c in TIE_BREAK_COLUMNS])


def frozen_drift(dim: DataFrame, latest: DataFrame) -> DataFrame:
    """Dimension rows whose frozen columns differ from the latest version."""
    lat = latest.select(F.col("comic_num").alias("_k"),
                        *[F.col(c).cast("string").alias(f"l_{c}") for c in FROZEN_COLUMNS])
    joined = dim.join(lat, dim["comic_num"] == lat["_k"], "inner")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("dv"),
                               F.col(f"l_{c}").alias("lv")) for c in FROZEN_COLUMNS])
    return joined.select(F.col("comic_num").cast("bigint").alias("comic_num"), F.explode(pairs).alias("d")) \
        .where(~F.col("d.dv").eqNullSafe(F.col("d.lv"))) \
        .select("comic_num", F.col("d.column_name").alias("column_name"),
                F.col("d.dv").alias("dim_value"), F.col("d.lv").alias("latest_value"))
