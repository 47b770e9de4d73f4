"""The latest-record endpoint: usable polls, availability and run decisions.

What came before a poll is found within its UTC day and from the days before, so
no window holds more than a day's polls or one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.functions.payload import is_json_object, parse_payload, utc_date


def poll_head(body_col: str = "body"):
    """(is_usable_body, head): body is a JSON object with an integer ``num``."""
    raw = F.col(body_col)
    parsed = parse_payload(raw, ["num"])
    obj = is_json_object(parsed, raw)
    text = parsed.getField("num")
    value_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), "$.num", "variant"))
    head = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")) \
        .when(text.rlike(r"^-[0-9]+\z") & (value_type == F.lit("BIGINT")), text.try_cast("bigint"))
    return obj & head.isNotNull(), head


def usable_polls(polls: DataFrame) -> DataFrame:
    """Polls with status 200 and a usable head: poll_id, poll_time, head."""
    ok, head = poll_head()
    return polls.where((F.col("http_status") == 200) & ok).select("poll_id", "poll_time", head.alias("head"))


def availability_daily(polls: DataFrame) -> DataFrame:
    ok, _ = poll_head()
    failed = F.col("http_status") != 200
    bad = (F.col("http_status") == 200) & ~ok
    per = polls.groupBy(utc_date(F.col("poll_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(bad, 1)).alias("bad_body"))
    return per.select("day", F.col("polls").cast("bigint"), F.col("failed").cast("bigint"),
                      F.col("bad_body").cast("bigint"),
                      ((F.col("polls") - F.col("failed") - F.col("bad_body")) / F.col("polls"))
                      .cast("double").alias("availability"))


def with_prior_head(usable: DataFrame) -> DataFrame:
    """Add ``prior_max``, the greatest head of all earlier polls (NULL for the first)."""
    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    dated = usable.withColumn("_day", utc_date(F.col("poll_time")))
    days = dated.groupBy("_day").agg(F.max("head").alias("_top")).select(
        "_day", F.max("_top").over(before(Window.orderBy("_day"))).alias("_earlier_days"))
    within = F.max("head").over(before(Window.partitionBy("_day").orderBy("poll_time", "poll_id")))
    return dated.withColumn("_same_day", within).join(days, "_day").withColumn(
        "prior_max", F.greatest("_same_day", "_earlier_days")).drop("_day", "_same_day", "_earlier_days")


def head_regressions(polls: DataFrame) -> DataFrame:
    """Usable polls whose head is below the greatest earlier head."""
    return with_prior_head(usable_polls(polls)).where(F.col("head") < F.col("prior_max")).select(
        "poll_id", "poll_time", "head", "prior_max", (F.col("prior_max") - F.col("head")).alias("gap"))


def run_decisions(polls: DataFrame, c0: int = 0) -> DataFrame:
    """Replay the schedule: does each usable poll start a run, and for which ids.

    The cursor before a poll is the greatest of ``c0`` and every earlier head,
    because a run moves the cursor to its head and nothing else moves it.
    """
    d = with_prior_head(usable_polls(polls)).withColumn(
        "cursor_before", F.greatest(F.lit(c0).cast("bigint"), "prior_max"))
    starts = F.col("head") > F.col("cursor_before")
    return d.select("poll_id", "poll_time", "head", "cursor_before", starts.alias("starts_run"),
                    F.when(starts, F.col("cursor_before") + 1).alias("first_id"),
                    F.when(starts, F.col("head")).alias("last_id"),
                    F.when(starts, F.col("head") - F.col("cursor_before") + 1)
                    .otherwise(F.lit(1)).cast("bigint").alias("requests"))


def newest_head(polls: DataFrame):
    """The head of the latest usable poll (greatest poll_time, then poll_id), or None."""
    row = usable_polls(polls).agg(F.max(F.struct("poll_time", "poll_id", "head")).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"]["head"])


def pending_ids(spark: SparkSession, cursor: int, head: int | None) -> DataFrame:
    """Ids in (cursor, head], ascending, as a distributed range; empty when none."""
    if head is None or head <= cursor:
        return spark.range(0).select(F.col("id").cast("bigint").alias("id"))
    return spark.range(cursor + 1, head + 1).select(F.col("id").cast("bigint").alias("id"))
