"""The comic dimension with its full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.dimension import TIE_BREAK_COLUMNS, is_valid_record, with_release_date
from panelflow.sources.schemas import DIMENSION_COLUMNS


def version_history(staging: DataFrame) -> DataFrame:
    """Periods in which a comic's columns stayed equal, numbered from 1.

    The state at a run time is its latest valid row.  States are combined before
    the shuffle, so the windows hold one row for each comic and run time, a number
    set by the schedule however often a comic was requested.
    """
    dated = with_release_date(staging.where(F.col("http_status") == 200))
    best = F.max(F.when(is_valid_record(), F.struct("processed_time", *TIE_BREAK_COLUMNS))).alias("row")
    states = dated.groupBy("comic_num", "ingestion_time").agg(best).where("row IS NOT NULL")
    values = F.struct(*[F.col(f"row.{c}").alias(c) for c in DIMENSION_COLUMNS[1:]])
    in_time = Window.partitionBy("comic_num").orderBy("ingestion_time")
    changes = (states.select("comic_num", "ingestion_time", values.alias("value"))
               .withColumn("_before", F.lag("value").over(in_time))
               .where(~F.col("value").eqNullSafe(F.col("_before"))))
    ended = F.lead("ingestion_time").over(in_time)
    return changes.select(
        "comic_num", F.row_number().over(in_time).alias("version"), "value.*",
        F.col("ingestion_time").alias("valid_from"), ended.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())
