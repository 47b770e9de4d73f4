"""Staging landed files that the scheduled runs skipped, without undoing newer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.payload import utc_instant
from panelflow.operators.staging import DEFAULT_PROCESSED_TIME


def recovery_order(files: DataFrame) -> DataFrame:
    """Staged files and those worth recovering, each with the processed_time of its rows.

    Skipped files that a later file of their batch replaced stay out.  A staged file
    counts as processed in landing order.  A recovered one gets a moment right after
    the newest staged file whose run is not later than its own, so the usual ranking by
    processed_time puts every version where its run time belongs.  ``files`` has one
    row per landed file, with ``staged`` (see ``history.schedule_files``).
    """
    newest = F.max("landed_at").over(Window.partitionBy("batch", "legacy"))
    kept = files.withColumn("superseded", F.coalesce(F.col("landed_at") < newest, F.lit(False))).where(
        F.col("staged") | ~F.col("superseded"))
    by_run = Window.orderBy("ingestion_time", "file_seq")
    seconds = F.max(F.when(F.col("staged"), F.col("file_seq"))).over(by_run.rowsBetween(Window.unboundedPreceding, 0))
    micros = F.when(F.col("staged"), 0).otherwise(F.row_number().over(by_run))
    start = F.unix_micros(utc_instant(DEFAULT_PROCESSED_TIME))
    return kept.withColumn("processed_time", F.timestamp_micros(
        start + F.coalesce(seconds, F.lit(0)).cast("bigint") * 1_000_000 + micros)).drop("superseded")
