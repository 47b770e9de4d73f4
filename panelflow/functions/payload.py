"""Column functions that turn an API response body into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level keys of a comic record as the API serves them.
EXPECTED_PAYLOAD_KEYS = ["month", "num", "link", "year", "news", "safe_title",
                         "transcript", "alt", "img", "title", "day"]

# Payload key -> staging column, for the seven text fields.
TEXT_FIELDS = [("title", "title"), ("safe_title", "safe_title"), ("img", "image_url"),
               ("alt", "alt_text"), ("transcript", "raw_transcript"),
               ("link", "external_link"), ("news", "news_section")]

# Payload key -> staging column, for the four integer fields.
INT_FIELDS = [("num", "comic_num"), ("year", "release_year"),
              ("month", "release_month"), ("day", "release_day")]

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


# Closes the array that a body is parsed in; see parse_payload.
_END = "end of response body"


def parse_payload(raw: Column, keys: list[str] = EXPECTED_PAYLOAD_KEYS) -> Column:
    """Parse a JSON body into a struct of text fields; NULL unless it is exactly one JSON object.

    Every key is read as text: a typed field would silently turn a quoted number
    such as "2020" into NULL.  The parser ignores what follows the first value, so
    the body is parsed as the first element of an array that ends in a known second
    one; truncated, empty, repeated or trailing content cannot give that array.
    """
    schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in [*keys, _END]]))
    elements = F.from_json(F.concat(F.lit("["), raw, F.lit(f'\n,{{"{_END}": "yes"}}]')), schema,
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # the lambda's variable holds the elements, so the text is decoded once
    return F.transform(F.array(elements), lambda x: F.when(
        (F.size(x) == 2) & x[0].isNotNull() & x[0][_END].isNull() & (x[1][_END] == "yes"), x[0]))[0]


def is_json_object(parsed: Column, raw: Column) -> Column:
    """True when the body parsed as a JSON object."""
    return raw.isNotNull() & parsed.isNotNull()


def payload_field(parsed: Column, raw: Column, key: str) -> Column:
    """Text of one top-level key; NULL when missing, JSON null or invalid body.

    A string gives its decoded value unchanged (no trimming, empty stays
    empty); a number, boolean or object gives its JSON text.
    """
    return F.when(is_json_object(parsed, raw), parsed.getField(key))


def int_from_text(text: Column, raw: Column | None = None, key: str | None = None) -> Column:
    """Integer from a JSON value's text: ASCII digits within INT range.

    A JSON number may also carry a minus sign; a quoted "-5" may not, so the
    rare negative case checks the value's JSON type.  Anything else (empty
    string, decimals, words, out of range) gives NULL.
    """
    digits = text.rlike(r"^[0-9]+\z")
    out = F.when(digits, text.try_cast("int"))
    if raw is not None and key is not None:
        value_type = F.schema_of_variant(
            F.try_variant_get(F.try_parse_json(raw), f"$.{key}", "variant"))
        out = out.when(text.rlike(r"^-[0-9]+\z") & (value_type == F.lit("BIGINT")),
                       text.try_cast("int"))
    return out


def long_to_int(value: Column) -> Column:
    """A BIGINT within INT range as INT, otherwise NULL."""
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def release_date(year: Column, month: Column, day: Column) -> Column:
    """Date from its parts; NULL when a part is NULL or the date is not real.

    30 February, month 13 or day 0 give NULL instead of failing the job.
    """
    return F.when(year.between(1, 9999),
                  F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
                  ).cast("date")


def batch_label(ts: Column) -> Column:
    """The batch name of a logical run time: ``yyyyMMdd_HHmmss`` in UTC."""
    return F.date_format(to_utc_wall_clock(ts), "yyyyMMdd_HHmmss")


_EPOCH_NTZ = "1970-01-01 00:00:00"
_MICROS_PER_DAY = 86_400_000_000


def to_utc_wall_clock(ts: Column) -> Column:
    """A UTC instant as its zone-less UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _epoch_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(value: dt.datetime) -> Column:
    """A TIMESTAMP literal; a naive datetime is read as UTC."""
    return F.timestamp_micros(F.lit(_epoch_micros(value)))


def utc_wall_clock(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the UTC wall-clock time of ``value``."""
    return F.timestamp_add("MICROSECOND", F.lit(_epoch_micros(value)),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lower_simple(text: Column) -> Column:
    """Lower case by simple mapping: one letter for one, whatever its place in the word."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def json_string_literal(text: Column) -> Column:
    """A string serialised as a JSON string literal, quotes included.

    Quote, backslash and control characters are escaped; slash and non-ASCII
    characters are kept as they are.
    """
    wrapped = F.to_json(F.struct(text.alias("v")))
    # wrapped is {"v":<literal>}: drop the five leading and one trailing characters
    return F.when(text.isNotNull(), wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6)))
