"""The comic dimension: latest valid version per comic, merged type-1.

Choosing the latest version is an aggregate over a struct (greatest
processed_time, then ingestion_time, then the payload columns), not a
row_number window: the aggregate runs partially before the shuffle, so a comic
requested millions of times costs one row per input partition instead of one
task holding all its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.payload import release_date
from panelflow.sources.schemas import (DIMENSION_COLUMNS, FROZEN_COLUMNS, TEXT_COLUMNS,
                                       UPDATABLE_COLUMNS)

# Tie-break order after processed_time and ingestion_time.
TIE_BREAK_COLUMNS = TEXT_COLUMNS + ["release_date"]


def valid_records(staging: DataFrame) -> DataFrame:
    """Staged rows of successful requests with a key."""
    return staging.where((F.col("http_status") == 200) & F.col("comic_num").isNotNull())


def with_release_date(staging: DataFrame) -> DataFrame:
    return staging.withColumn(
        "release_date", release_date(F.col("release_year"), F.col("release_month"),
                                     F.col("release_day")))


def is_valid_record() -> Column:
    return (F.col("http_status") == 200) & F.col("comic_num").isNotNull()


def latest_per_key(rows: DataFrame, key: str, order_by: list[str], keep: list[str],
                   only: Column | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order_by`` (NULL lowest).

    Rows equal in every ordering column tie harmlessly when ``keep`` is a
    subset of ``order_by``.  ``only`` restricts the candidates inside the
    aggregate rather than with a filter before it: on freshly parsed rows a
    filter would be pushed below the JSON decoding and decode every body again.
    """
    fields = order_by + [c for c in keep if c not in order_by]
    row = F.struct(*[F.col(c) for c in fields])
    best = F.max(row if only is None else F.when(only, row)).alias("_best")
    out = rows.groupBy(key).agg(best)
    if only is not None:
        out = out.where(F.col("_best").isNotNull())
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def winners(staging: DataFrame) -> DataFrame:
    """The latest valid staged version of each comic with its release date."""
    dated = with_release_date(staging.where(F.col("http_status") == 200))
    return latest_per_key(dated, "comic_num",
                          ["processed_time", "ingestion_time"] + TIE_BREAK_COLUMNS,
                          DIMENSION_COLUMNS[1:], only=is_valid_record())


def build_dimension(staging: DataFrame) -> DataFrame:
    """Dimension rows from staging: comic_num, seven text columns, release_date."""
    return winners(staging).select(*DIMENSION_COLUMNS)


def merge_dimension(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` winners (one row per key) into ``target``.

    Matched rows take the four updatable columns from the source, NULLs
    included, and keep their frozen columns; every target row of a repeated
    key is updated; unmatched source keys are inserted with all nine columns;
    nothing is deleted.  One full outer join on the key.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in DIMENSION_COLUMNS], F.lit(True).alias("_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in DIMENSION_COLUMNS], F.lit(True).alias("_s"))
    joined = t.join(s, t["t_comic_num"] == s["s_comic_num"], "full_outer")
    has_t = F.col("_t").isNotNull()
    has_s = F.col("_s").isNotNull()
    out = [F.when(has_t, F.col("t_comic_num")).otherwise(F.col("s_comic_num")).alias("comic_num")]
    for c in DIMENSION_COLUMNS[1:]:
        if c in UPDATABLE_COLUMNS:
            out.append(F.when(has_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(has_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return joined.select(*out)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ; a NULL and a value differ, two NULLs do not."""
    return ~a.eqNullSafe(b)


def merge_preview(target: DataFrame, source: DataFrame) -> DataFrame:
    """Which source keys a merge would insert or update, and the changed columns.

    Insert: the key is absent from the target.  Update: at least one of the
    four updatable columns differs from at least one target row of the key.
    """
    t = target.select(F.col("comic_num").alias("t_num"),
                      *[F.col(c).alias(f"t_{c}") for c in UPDATABLE_COLUMNS])
    joined = source.join(t, source["comic_num"] == t["t_num"], "left")
    aggs = [F.max(F.col("t_num").isNotNull().cast("int")).alias("_present")]
    for c in UPDATABLE_COLUMNS:
        aggs.append(F.max((F.col("t_num").isNotNull()
                           & null_safe_differs(F.col(c), F.col(f"t_{c}"))).cast("int")).alias(f"_d_{c}"))
    per_key = joined.groupBy("comic_num").agg(*aggs)
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{c}") == 1, F.lit(c)) for c in UPDATABLE_COLUMNS]),
                       lambda x: x.isNotNull())
    action = F.when(F.col("_present") == 0, F.lit("insert")).otherwise(F.lit("update"))
    out = per_key.select(F.col("comic_num").cast("bigint").alias("comic_num"), action.alias("action"),
                         F.when(F.col("_present") == 0, F.array().cast("array<string>"))
                         .otherwise(changed).alias("changed_columns"))
    return out.where((F.col("action") == "insert") | (F.size("changed_columns") > 0))


__all__ = ["valid_records", "with_release_date", "latest_per_key", "winners", "build_dimension",
           "merge_dimension", "merge_preview", "null_safe_differs", "FROZEN_COLUMNS"]
