"""The comic metrics mart: the dimension with its three measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources.schemas import DIMENSION_COLUMNS

MART_VIEW = "mart_comic_metrics"
MART_COLUMNS = DIMENSION_COLUMNS + ["cost_euro", "total_view", "total_rating"]

# The mart as SQL over views named comic_dim, comic_cost, comic_views and
# comic_reviews: three left joins from the dimension on the comic number.
MART_SQL = """
SELECT d.comic_num, d.title, d.safe_title, d.image_url, d.alt_text, d.raw_transcript,
       d.external_link, d.news_section, d.release_date,
       c.cost_euro, v.total_view, r.total_rating
FROM {dim} d
LEFT JOIN {cost} c ON d.comic_num = c.comic_num
LEFT JOIN {views} v ON d.comic_num = v.comic_num
LEFT JOIN {reviews} r ON d.comic_num = r.comic_num
"""


def build_mart(dim: DataFrame, cost: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dimension LEFT JOIN each fact on comic_num.

    A missing fact gives a NULL measure and a repeated fact key multiplies the
    row.  The facts are as large as the dimension, so the join strategy is
    left to adaptive execution rather than forced to broadcast.
    """
    out = dim
    for fact, measure in ((cost, "cost_euro"), (views, "total_view"), (reviews, "total_rating")):
        f = fact.select(F.col("comic_num").alias("_k"), F.col(measure))
        out = out.join(f, out["comic_num"] == f["_k"], "left").drop("_k")
    return out.select(*MART_COLUMNS)


def mart_sql(dim: list[str], cost: list[str], views: list[str], reviews: list[str]) -> str:
    """The mart as a query; each table is given as the relations that together hold its rows.

    A relation is a catalog table or a folder as ``parquet.`path```.
    """
    def rows(relations: list[str], columns: str) -> str:
        return "(" + " UNION ALL ".join(f"SELECT {columns} FROM {r}" for r in relations) + ")"

    return MART_SQL.format(
        dim=rows(dim, ", ".join(DIMENSION_COLUMNS)), cost=rows(cost, "comic_num, cost_euro"),
        views=rows(views, "comic_num, total_view"), reviews=rows(reviews, "comic_num, total_rating"))


def publish_mart_view(spark: SparkSession, dim: list[str], cost: list[str], views: list[str],
                      reviews: list[str], name: str = MART_VIEW) -> DataFrame:
    """Register the mart over some relations as a temporary view, read anew whenever it is queried."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {mart_sql(dim, cost, views, reviews)}")
    return spark.table(name)
