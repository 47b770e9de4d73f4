"""Insert-only fact tables: one measure per dimension key, written once.

A key gets its fact row the first time it is in the dimension and that row
never changes, so later title edits do not reprice a comic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.measures import DEFAULT_SEED, cost_euro, total_rating, total_view
from panelflow.functions.payload import json_string_literal


def new_keys(source: DataFrame, target: DataFrame, key: str = "comic_num") -> DataFrame:
    """Distinct source keys with no target row; NULL target keys match nothing.

    A left-anti join: Spark never builds the outer-join-plus-IS-NULL form.
    """
    keys = source.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def representative_titles(dim: DataFrame) -> DataFrame:
    """One safe_title per dimension key: the greatest by code point, NULL lowest."""
    return dim.where(F.col("comic_num").isNotNull()).groupBy("comic_num") \
        .agg(F.max("safe_title").alias("safe_title"))


def cost_rows(dim: DataFrame) -> DataFrame:
    """Cost of every dimension key from its safe title."""
    return representative_titles(dim).select(
        F.col("comic_num").cast("bigint").alias("comic_num"),
        cost_euro(F.col("safe_title")).alias("cost_euro"))


def view_rows(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return keys.select(F.col("comic_num").cast("bigint").alias("comic_num"),
                       total_view(F.col("comic_num"), seed).alias("total_view"))


def review_rows(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return keys.select(F.col("comic_num").cast("bigint").alias("comic_num"),
                       total_rating(F.col("comic_num"), seed).alias("total_rating"))


def new_cost_rows(dim: DataFrame, cost: DataFrame) -> DataFrame:
    """Cost rows for dimension keys without one."""
    keys = new_keys(dim, cost)
    return cost_rows(dim.join(keys, "comic_num", "left_semi"))


def new_view_rows(dim: DataFrame, views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return view_rows(new_keys(dim, views), seed)


def new_review_rows(dim: DataFrame, reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return review_rows(new_keys(dim, reviews), seed)


def json_mode_cost_rows(dim: DataFrame) -> DataFrame:
    """Cost measured on the safe title serialised as a JSON string literal.

    This is the cost a warehouse gets when it casts the extracted JSON value to
    text without decoding it: two quotes plus one character per escape more.
    """
    lit = json_string_literal(F.col("safe_title"))
    return dim.select(F.col("comic_num"), lit.alias("safe_title_json"),
                      cost_euro(lit).alias("cost_euro"))
