"""Reports over the landing zone: requests, files, repeats, gaps and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.payload import (EXPECTED_PAYLOAD_KEYS, int_from_text, is_json_object,
                                         parse_payload, payload_field, release_date,
                                         utc_date)
from panelflow.sources.landing import LANDING_COLUMNS, legacy_batch
from panelflow.sources.tables import measured


def successful_response(raw_col: str = "raw_json", status_col: str = "http_status"):
    """Status 200 with a body that is a valid JSON object."""
    raw = F.col(raw_col)
    return (F.col(status_col) == 200) & is_json_object(parse_payload(raw), raw)


def fetch_history(landing: DataFrame) -> DataFrame:
    """Per requested id: attempts, outcomes, distinct bodies, first/last seen, batches.

    The two distinct counts are partial aggregates on (id, value) first, so the
    most requested id does not end up as one huge task.  Bodies are compared
    through their SHA-256 digest, which keeps kilobyte-long bodies out of the
    shuffle; two different bodies would need a SHA-256 collision to count once.
    """
    ok = F.col("http_status") == 200
    return landing.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.count(F.when(~ok, 1)).alias("failures"),
        F.count_distinct(F.when(ok, F.unhex(F.sha2(F.col("raw_json"), 256)))).alias("versions"),
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
        F.count_distinct("batch").alias("batches"),
    ).select("request_id", *[F.col(c).cast("bigint").alias(c) for c in
                             ("attempts", "successes", "failures", "versions")],
             "first_seen", "last_seen", F.col("batches").cast("bigint"))


def retry_list(landing: DataFrame) -> DataFrame:
    """Ids whose every landed request failed, with the latest attempt's status."""
    tagged = landing.withColumn("_ok", successful_response())
    last = F.max(F.struct("ingestion_time", "landed_at", "http_status")).alias("_last")
    per_id = tagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("_ok").cast("int")).alias("_any_ok"), last)
    return per_id.where(F.col("_any_ok") == 0).select(
        "request_id", F.col("attempts").cast("bigint"),
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.ingestion_time").alias("last_attempt"))


def repeat_counts(landing: DataFrame) -> DataFrame:
    """Rows equal in all six columns that occur at least twice, with the count."""
    # Bodies are compared by their digest; only those of the repeats are read again.
    key = [c for c in LANDING_COLUMNS if c != "raw_json"] + ["_digest"]
    rows = landing.withColumn("_digest", F.sha2("raw_json", 256))
    repeats = measured(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1), "repeats")
    return rows.join(repeats, key).dropDuplicates(key).select(*LANDING_COLUMNS, F.col("copies").cast("bigint"))


def resume_cursor(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row: the greatest id ever landed, failures included; 0 when none."""
    ids = landing.select(F.col("request_id").alias("id")).unionByName(
        legacy.select(F.col("raw_json.num").alias("id")))
    return ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id"))


def status_daily(rows: DataFrame) -> DataFrame:
    """Requests per UTC day and status, with the status' share of the day.

    The share is a window over the already aggregated (day, status) rows.
    """
    per = rows.groupBy(utc_date(F.col("ingestion_time")).alias("day"), "http_status") \
        .agg(F.count(F.lit(1)).alias("requests"))
    day = Window.partitionBy("day")
    return per.select("day", "http_status", F.col("requests").cast("bigint"),
                      (F.col("requests") / F.sum("requests").over(day)).cast("double").alias("share"))


def approx_distinct_per_month(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per UTC month of run time."""
    return landing.groupBy(F.trunc(utc_date(F.col("ingestion_time")), "month").alias("month")) \
        .agg(F.approx_count_distinct("request_id", rsd).cast("double").alias("approx_comics"))


def replaced_losses(landing: DataFrame) -> DataFrame:
    """Ids of superseded files that the batch's current file no longer holds."""
    files = landing.groupBy("batch").agg(F.max("landed_at").alias("_newest"),
                                         F.count_distinct("landed_at").alias("_files"))
    multi = files.where(F.col("_files") > 1).select("batch", "_newest")
    rows = landing.join(multi, "batch", "inner")
    old = rows.where(F.col("landed_at") < F.col("_newest")).groupBy("batch", "request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("superseded_rows"),
        F.max((F.col("http_status") == 200).cast("int")).alias("_ok"))
    current_ids = rows.where(F.col("landed_at") == F.col("_newest")).select("batch", "request_id").distinct()
    return old.join(current_ids, ["batch", "request_id"], "left_anti").select(
        "batch", "request_id", "superseded_rows", (F.col("_ok") == 1).alias("had_success"))


def file_inventory(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per landed file: size, failures, id range, lateness and delay."""
    failed = F.col("http_status") != 200
    new = landing.groupBy("batch", "landed_at").agg(
        F.max("ingestion_time").alias("ingestion_time"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(failed, 1)).alias("failed"), F.min("request_id").alias("min_id"),
        F.max("request_id").alias("max_id"))
    newest = Window.partitionBy("batch")
    later_runs = Window.orderBy(F.unix_micros("ingestion_time")).rangeBetween(1, Window.unboundedFollowing)
    new = new.withColumn("superseded", F.col("landed_at") < F.max("landed_at").over(newest)) \
        .withColumn("late", F.coalesce(F.min("landed_at").over(later_runs) < F.col("landed_at"), F.lit(False))) \
        .withColumn("delay_seconds", ((F.unix_micros("landed_at") - F.unix_micros("ingestion_time"))
                                      / F.lit(1_000_000)).cast("bigint"))
    old = legacy.groupBy("source_file").agg(
        F.max("ingestion_time").alias("ingestion_time"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(failed, 1)).alias("failed"), F.min("raw_json.num").alias("min_id"),
        F.max("raw_json.num").alias("max_id")) \
        .select(legacy_batch(F.col("source_file")).alias("batch"),
                F.lit(None).cast("timestamp").alias("landed_at"), "ingestion_time", "rows", "failed",
                "min_id", "max_id", F.lit(False).alias("superseded"), F.lit(False).alias("late"),
                F.lit(None).cast("bigint").alias("delay_seconds"))
    cols = ["batch", "landed_at", "ingestion_time", F.col("rows").cast("bigint"),
            F.col("failed").cast("bigint"), F.col("min_id").cast("bigint"), F.col("max_id").cast("bigint"),
            "superseded", "late", F.col("delay_seconds").cast("bigint")]
    return new.select(*cols).unionByName(old.select(*cols))


def schema_drift(landing: DataFrame) -> DataFrame:
    """Per batch, how many successful responses carried each top-level key."""
    ok = measured(landing.where(successful_response()).select(
        "batch", F.array_distinct(F.json_object_keys("raw_json")).alias("keys")), "payload_keys")
    per_batch = ok.groupBy("batch").agg(F.count(F.lit(1)).alias("responses"))
    present = ok.select("batch", F.explode("keys").alias("key_name")) \
        .groupBy("batch", "key_name").agg(F.count(F.lit(1)).alias("present"))
    expected = F.array(*[F.lit(k) for k in EXPECTED_PAYLOAD_KEYS])
    grid = per_batch.select("batch", F.explode(expected).alias("key_name"))
    keys = grid.unionByName(present.select("batch", "key_name")).distinct()
    return keys.join(per_batch, "batch").join(present, ["batch", "key_name"], "left").select(
        "batch", "key_name", F.col("key_name").isin(*EXPECTED_PAYLOAD_KEYS).alias("expected"),
        F.col("responses").cast("bigint"), F.coalesce(F.col("present"), F.lit(0)).cast("bigint").alias("present"))


def known_number_gaps(numbers: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Maximal runs of integers in 1..top holding no known number.

    ``numbers`` has one column ``n``.  Neighbours are found with windows inside
    fixed-size number ranges (each at most ``bucket_size`` values, so no task
    outgrows memory) plus one window over the per-range minima and maxima,
    which has one row per non-empty range.
    """
    known = numbers.where(F.col("n") >= 1).distinct().withColumn("_bucket", F.floor(F.col("n") / bucket_size))
    in_bucket = Window.partitionBy("_bucket").orderBy("n")
    inner = known.withColumn("_next", F.lead("n").over(in_bucket)) \
        .where(F.col("_next") > F.col("n") + 1) \
        .select((F.col("n") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    edges = known.groupBy("_bucket").agg(F.min("n").alias("_lo"), F.max("n").alias("_hi"))
    across = Window.orderBy("_bucket")
    edges = edges.withColumn("_next_lo", F.lead("_lo").over(across)) \
        .withColumn("_first", F.row_number().over(across) == 1)
    between = edges.where(F.col("_next_lo") > F.col("_hi") + 1) \
        .select((F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    head = edges.where(F.col("_first") & (F.col("_lo") > 1)) \
        .select(F.lit(1).cast("bigint").alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(between).unionByName(head)
    return gaps.select(F.col("gap_start").cast("bigint"), F.col("gap_end").cast("bigint"),
                       (F.col("gap_end") - F.col("gap_start") + 1).cast("bigint").alias("missing"))


QUARANTINE_COLUMNS = ["batch", "request_id", "http_status", "reason", "raw_json"]


def with_quarantine_reason(zone_text: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a successful response breaks, else NULL.

    ``zone_text`` has the landing columns with JSON text bodies.  Only status
    200 rows are judged.  Rules, in order: invalid_json, missing_num,
    bad_integer, bad_date, missing_safe_title.
    """
    zone_text = zone_text.select("*", parse_payload(F.col("raw_json")).alias("_payload"))
    raw = F.col("raw_json")
    parsed = F.col("_payload")
    obj = is_json_object(parsed, raw)
    fields = {k: payload_field(parsed, raw, k) for k in ("num", "year", "month", "day", "safe_title")}
    ints = {k: int_from_text(fields[k], raw, k) for k in ("num", "year", "month", "day")}
    bad_int = F.lit(False)
    for k in ("num", "year", "month", "day"):
        bad_int = bad_int | (fields[k].isNotNull() & ints[k].isNull())
    all_ints = ints["year"].isNotNull() & ints["month"].isNotNull() & ints["day"].isNotNull()
    bad_date = all_ints & release_date(ints["year"], ints["month"], ints["day"]).isNull()
    reason = (F.when(~obj, F.lit("invalid_json"))
              .when(fields["num"].isNull(), F.lit("missing_num"))
              .when(bad_int, F.lit("bad_integer"))
              .when(bad_date, F.lit("bad_date"))
              .when(fields["safe_title"].isNull(), F.lit("missing_safe_title")))
    return zone_text.withColumn("reason", F.when(F.col("http_status") == 200, reason)).drop("_payload")


def quarantine(zone_text: DataFrame) -> DataFrame:
    """Successful responses that cannot be staged cleanly, with the broken rule."""
    return with_quarantine_reason(zone_text).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def delay_daily(inventory: DataFrame) -> DataFrame:
    """Per UTC day of run time: landed files, median and greatest delay, late files.

    Built on the file inventory (one row per landed file), so the exact
    median is over a day's files, a set bounded by the schedule.
    """
    files = inventory.where(F.col("landed_at").isNotNull())
    return files.groupBy(utc_date(F.col("ingestion_time")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.median("delay_seconds").cast("double").alias("median_delay_seconds"),
        F.max("delay_seconds").cast("bigint").alias("max_delay_seconds"),
        F.count(F.when(F.col("late"), 1)).cast("bigint").alias("late_files"),
        F.count(F.when(F.col("superseded"), 1)).cast("bigint").alias("superseded_files"))
