"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

LANDING = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("batch", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LEGACY_PAYLOAD = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("news", T.StringType()),
    T.StructField("safe_title", T.StringType()),
    T.StructField("transcript", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("img", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("day", T.StringType()),
])

LEGACY_LANDING = T.StructType([
    T.StructField("raw_json", LEGACY_PAYLOAD),
    T.StructField("http_status", T.LongType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

TEXT_COLUMNS = ["title", "safe_title", "image_url", "alt_text", "raw_transcript",
                "external_link", "news_section"]
UPDATABLE_COLUMNS = ["title", "safe_title", "image_url", "alt_text"]
FROZEN_COLUMNS = ["raw_transcript", "external_link", "news_section", "release_date"]
DIMENSION_COLUMNS = ["comic_num"] + TEXT_COLUMNS + ["release_date"]

STAGING = T.StructType(
    [T.StructField("comic_num", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("release_year", T.IntegerType()),
       T.StructField("release_month", T.IntegerType()),
       T.StructField("release_day", T.IntegerType()),
       T.StructField("ingestion_time", T.TimestampNTZType()),
       T.StructField("http_status", T.IntegerType()),
       T.StructField("processed_time", T.TimestampType())])


def dimension_schema(key_type: T.DataType = T.IntegerType()) -> T.StructType:
    return T.StructType(
        [T.StructField("comic_num", key_type)]
        + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
        + [T.StructField("release_date", T.DateType())])


DIMENSION = dimension_schema(T.LongType())

COST = T.StructType([T.StructField("comic_num", T.LongType()),
                     T.StructField("cost_euro", T.DecimalType(13, 1))])
VIEWS = T.StructType([T.StructField("comic_num", T.LongType()),
                      T.StructField("total_view", T.DoubleType())])
REVIEWS = T.StructType([T.StructField("comic_num", T.LongType()),
                        T.StructField("total_rating", T.DoubleType())])

POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("poll_time", T.TimestampType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])

API_RECORDS = T.StructType([
    T.StructField("comic_num", T.LongType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Parquet file name of each table inside a data folder.
TABLE_SCHEMAS = {
    "comic_landing": LANDING,
    "comic_landing_legacy": LEGACY_LANDING,
    "comic_staging": STAGING,
    "comic_dim": DIMENSION,
    "comic_cost": COST,
    "comic_views": VIEWS,
    "comic_reviews": REVIEWS,
    "api_polls": POLLS,
    "api_records": API_RECORDS,
}
