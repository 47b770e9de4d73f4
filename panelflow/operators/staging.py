"""Staging: one typed row per landing row, failed requests included.

The payload is decoded once with a declared all-text schema, then each field
is typed: text stays as decoded (no trimming, empty is not NULL) and integers
must be JSON integers or strings of ASCII digits within INT range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.payload import (INT_FIELDS, TEXT_FIELDS, int_from_text, is_json_object,
                                         json_string_literal, long_to_int,
                                         parse_payload, payload_field, to_utc_wall_clock,
                                         utc_instant)
from panelflow.sources.schemas import STAGING

# processed_time used when a caller gives none: a fixed instant keeps runs repeatable.
DEFAULT_PROCESSED_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)

STAGING_COLUMNS = [f.name for f in STAGING.fields]


def processed_time_column(processed_time) -> Column:
    """The run's processed_time as a TIMESTAMP literal (UTC), or now when None."""
    if processed_time is None:
        return F.current_timestamp()
    if isinstance(processed_time, Column):
        return processed_time.cast("timestamp")
    return utc_instant(processed_time)


PARSED = "_payload"


TEXT_MODES = ("decoded", "json")


def payload_columns_from_text(raw: Column, parsed: Column | None = None,
                              text_mode: str = "decoded") -> list[Column]:
    """Typed staging payload columns from a JSON text body.

    Pass ``parsed`` (a column already holding :func:`parse_payload` of the
    body) so the JSON is decoded once per row, not once per field.
    ``text_mode="json"`` keeps each text value as its JSON text (a string with
    its quotes and escapes), the form a plain cast of the extracted JSON value
    gives; ``"decoded"`` (the default) keeps the string itself.
    """
    parsed = parse_payload(raw) if parsed is None else parsed
    if text_mode not in TEXT_MODES:
        raise ValueError(f"text_mode must be one of {TEXT_MODES}")
    if text_mode == "json":
        body = F.try_parse_json(raw)
        texts = {}
        for key, col in TEXT_FIELDS:
            value = F.try_variant_get(body, f"$.{key}", "variant")
            texts[col] = F.when(is_json_object(parsed, raw) & value.isNotNull() & ~F.is_variant_null(value),
                                F.to_json(value)).alias(col)
    else:
        texts = {col: payload_field(parsed, raw, key).alias(col) for key, col in TEXT_FIELDS}
    ints = {col: int_from_text(payload_field(parsed, raw, key), raw, key).alias(col)
            for key, col in INT_FIELDS}
    return _ordered(texts, ints)


def payload_columns_from_struct(raw: Column, text_mode: str = "decoded") -> list[Column]:
    """Typed staging payload columns from a legacy struct body."""
    if text_mode == "json":
        texts = {col: json_string_literal(raw.getField(key)).alias(col) for key, col in TEXT_FIELDS}
    else:
        texts = {col: raw.getField(key).alias(col) for key, col in TEXT_FIELDS}
    ints = {"comic_num": long_to_int(raw.getField("num")).alias("comic_num")}
    for key, col in INT_FIELDS[1:]:
        ints[col] = int_from_text(raw.getField(key)).alias(col)
    return _ordered(texts, ints)


def _ordered(texts: dict, ints: dict) -> list[Column]:
    return ([ints["comic_num"]] + [texts[c] for _, c in TEXT_FIELDS]
            + [ints["release_year"], ints["release_month"], ints["release_day"]])


def audit_columns(processed_time) -> list[Column]:
    return [to_utc_wall_clock(F.col("ingestion_time")).alias("ingestion_time"),
            F.col("http_status").cast("int").alias("http_status"),
            processed_time_column(processed_time).alias("processed_time")]


def stage_text_rows(landing: DataFrame, processed_time=DEFAULT_PROCESSED_TIME,
                    keep: list[str] | None = None, text_mode: str = "decoded") -> DataFrame:
    """Stage current-form landing rows (JSON text bodies)."""
    extra = [F.col(c) for c in (keep or [])]
    decoded = landing.select("*", parse_payload(F.col("raw_json")).alias(PARSED))
    return decoded.select(*payload_columns_from_text(F.col("raw_json"), F.col(PARSED), text_mode),
                          *audit_columns(processed_time), *extra)


def stage_struct_rows(legacy: DataFrame, processed_time=DEFAULT_PROCESSED_TIME,
                      keep: list[str] | None = None, text_mode: str = "decoded") -> DataFrame:
    """Stage legacy landing rows (struct bodies)."""
    extra = [F.col(c) for c in (keep or [])]
    return legacy.select(*payload_columns_from_struct(F.col("raw_json"), text_mode),
                         *audit_columns(processed_time), *extra)


def stage_landing_zone(current: DataFrame, legacy: DataFrame,
                       processed_time=DEFAULT_PROCESSED_TIME,
                       keep: list[str] | None = None, text_mode: str = "decoded") -> DataFrame:
    """Stage current landing rows and legacy rows into one staging frame."""
    return stage_text_rows(current, processed_time, keep, text_mode).unionByName(
        stage_struct_rows(legacy, processed_time, keep, text_mode))


def newer_than_mark(landing: DataFrame, mark) -> DataFrame:
    """Landing rows whose UTC wall-clock ingestion_time is strictly after ``mark``.

    ``mark`` is a Python datetime (zone-less, UTC) or None; None keeps every
    row, so an empty staging table loads everything.  The comparison is on the
    stored column, so Parquet can skip row groups.
    """
    if mark is None:
        return landing
    # The UTC wall clock orders exactly like the instant, so compare the stored
    # instant with the mark read as a UTC instant: Parquet can then skip data.
    return landing.where(F.col("ingestion_time") > utc_instant(mark))


def has_pending(rows: DataFrame) -> bool:
    """True when at least one landing row waits for staging (one-row probe)."""
    return not rows.isEmpty()
