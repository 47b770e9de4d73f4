"""Repairing warehouse tables that fail their data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.sources.schemas import DIMENSION_COLUMNS


def _single(rows: DataFrame) -> DataFrame:
    """Rows whose key is theirs alone, exact repeats counting as one row."""
    rows = rows.distinct()
    alone = rows.groupBy("comic_num").agg(F.count("*").alias("_n")).where("_n = 1").drop("_n")
    return rows.join(alone, "comic_num")


def repair(tables: dict[str, DataFrame], rebuilt: DataFrame) -> dict[str, DataFrame]:
    """The sound rows of a dimension and its facts; unsound dimension rows come from ``rebuilt``.

    A comic keeps its only row if that has a safe title.  Any other comic takes the
    row that staging gives it, or goes.  Facts keep rows with a key and a sound
    measure, unless several rows of one key are left.  The facts may still hold keys
    that the dimension has lost.
    """
    dim = tables["comic_dim"].where("comic_num IS NOT NULL")
    sound = _single(dim).where("safe_title IS NOT NULL").select(*DIMENSION_COLUMNS)
    lost = dim.select("comic_num").distinct().join(sound.select("comic_num"), "comic_num", "left_anti")
    found = rebuilt.withColumn("comic_num", F.col("comic_num").cast("bigint")).where("safe_title IS NOT NULL")
    return {
        "comic_dim": sound.unionByName(found.join(lost, "comic_num", "left_semi").select(*DIMENSION_COLUMNS)),
        "comic_cost": _single(tables["comic_cost"].where("comic_num IS NOT NULL")),
        "comic_views": _single(tables["comic_views"].where("comic_num IS NOT NULL AND total_view IS NOT NULL")),
        "comic_reviews": _single(tables["comic_reviews"].where(
            "comic_num IS NOT NULL AND total_rating BETWEEN 1.0 AND 10.0")),
    }
