"""How long new comics take from the API's first report of them to a usable landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.landing_reports import successful_response
from panelflow.operators.polls import usable_polls, with_prior_head

#: Comic numbers listed in one step, so that a jump of the head makes no huge row.
NUMBERS_AT_ONCE = 10_000


def reported_comics(polls: DataFrame) -> DataFrame:
    """Numbers above the first usable poll's head, each with the first poll that reported it."""
    rises = with_prior_head(usable_polls(polls)).where(F.col("head") > F.col("prior_max"))
    steps = rises.select("poll_time", "head", F.explode(
        F.sequence(F.col("prior_max") + 1, "head", F.lit(NUMBERS_AT_ONCE).cast("bigint"))).alias("from"))
    return steps.select(
        F.explode(F.sequence("from", F.least("head", F.col("from") + NUMBERS_AT_ONCE - 1))).alias("comic_num"),
        F.col("poll_time").alias("reported_at"))


def first_usable_landings(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """When each comic first landed with a usable answer; struct-form files count by run time."""
    new = landing.where(successful_response()).select(F.col("request_id").alias("comic_num"),
                                                      F.col("landed_at").alias("at"))
    old = legacy.where((F.col("http_status") == 200) & F.col("raw_json.num").isNotNull()).select(
        F.col("raw_json.num").alias("comic_num"), F.col("ingestion_time").alias("at"))
    return new.unionByName(old).groupBy("comic_num").agg(F.min("at").alias("available_at"))


def comic_freshness(polls: DataFrame, landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """Delay of every new comic in whole seconds; NULL while it has not landed."""
    micros = F.unix_micros("available_at") - F.unix_micros("reported_at")
    return reported_comics(polls).join(first_usable_landings(landing, legacy), "comic_num", "left").select(
        "comic_num", "reported_at", "available_at", F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"))
