"""The landing zone: raw API responses, one Parquet file per scheduled run.

Two forms exist.  The current form keeps the response body as JSON text with
the requested id, the batch name and the time the file landed.  The first runs
stored the body as a struct and named the run only by its file name.  These
functions read both with declared schemas and bring them to one shape.

A logical run time can be re-run; the re-run's file replaces the earlier file
of the same batch.  Only the newest file of each batch is *current*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.payload import EXPECTED_PAYLOAD_KEYS
from panelflow.sources.schemas import LANDING
from panelflow.sources.tables import measured, read_table

LANDING_COLUMNS = ["request_id", "raw_json", "http_status", "ingestion_time", "batch", "landed_at"]


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-form landing table."""
    return read_table(spark, data_dir, "comic_landing")


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The struct-form landing table of the first runs."""
    return read_table(spark, data_dir, "comic_landing_legacy")


def legacy_batch(source_file: Column) -> Column:
    """Batch name of a legacy file: its name without ``comics_`` and ``.parquet``."""
    return F.regexp_replace(F.regexp_replace(source_file, r"^comics_", ""), r"\.parquet$", "")


def legacy_body_json(raw: Column) -> Column:
    """A legacy struct body as JSON object text; ``{}`` when every field is NULL.

    NULL fields are written as JSON null and ``num`` as a number, so the text
    parses back to exactly the struct's values.
    """
    all_null = F.lit(True)
    for key in EXPECTED_PAYLOAD_KEYS:
        all_null = all_null & raw.getField(key).isNull()
    return F.when(raw.isNull() | all_null, F.lit("{}")) \
        .otherwise(F.to_json(raw, {"ignoreNullFields": "false"}))


def legacy_as_landing(legacy: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Legacy rows in the current landing shape (request_id and landed_at NULL)."""
    return legacy.select(
        F.lit(None).cast("bigint").alias("request_id"),
        legacy_body_json(F.col("raw_json")).alias("raw_json"),
        F.col("http_status"),
        F.col("ingestion_time"),
        legacy_batch(F.col("source_file")).alias("batch"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        *[F.col(c) for c in (keep or [])],
    )


def newest_file_per_batch(landing: DataFrame) -> DataFrame:
    """One row per batch with the ``landed_at`` of its newest file.

    The result has one row per scheduled run, a number fixed by the schedule
    rather than by the data volume; the partial aggregate runs before the
    shuffle, so a huge batch costs one row per input partition.
    """
    return landing.groupBy("batch").agg(F.max("landed_at").alias("newest_landed_at"))


def with_current_flag(landing: DataFrame) -> DataFrame:
    """Add ``current``: false exactly when a later file of the same batch exists."""
    newest = measured(newest_file_per_batch(landing), "newest-files")
    return landing.join(newest, "batch", "left") \
        .withColumn("current", F.col("landed_at") >= F.col("newest_landed_at")) \
        .drop("newest_landed_at")


def current_landing(landing: DataFrame) -> DataFrame:
    """Only the rows of the newest file of each batch."""
    newest = measured(newest_file_per_batch(landing), "newest-files")
    return landing.join(newest, (landing["batch"] == newest["batch"])
                        & (landing["landed_at"] == newest["newest_landed_at"]), "left_semi")


def unified_landing(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both forms as one table of request rows with the ``current`` flag.

    Repeats stay.  Legacy rows are always current.
    """
    current = with_current_flag(landing).select(*LANDING_COLUMNS, "current")
    old = legacy_as_landing(legacy).withColumn("current", F.lit(True))
    return current.unionByName(old)


def write_unified_landing(unified: DataFrame, path: str) -> None:
    """Write the unified landing as a dataset partitioned by batch into a new folder.

    Adaptive execution deals the rows by batch and sizes the writers: small
    batches share a task, a huge one is split over several.
    """
    unified.hint("rebalance", F.col("batch")).write.mode("errorifexists").partitionBy("batch").parquet(path)


def read_unified_landing(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*LANDING.fields, T.StructField("current", T.BooleanType())])
    return spark.read.schema(schema).parquet(path).select(*LANDING_COLUMNS, "current")


def landing_files(landing: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per landed file, in the order files reached the landing zone.

    Legacy files come first, by run time; then current-form files by
    ``landed_at``, ties by batch.  Columns: file_seq (1, 2, ...), batch,
    landed_at, source_file, ingestion_time, legacy.  The table has one row per
    scheduled run, so the numbering window over it is small.
    """
    from pyspark.sql import Window

    old = legacy.groupBy("source_file").agg(F.max("ingestion_time").alias("ingestion_time")) \
        .select(legacy_batch(F.col("source_file")).alias("batch"),
                F.lit(None).cast("timestamp").alias("landed_at"),
                "source_file", "ingestion_time", F.lit(True).alias("legacy"))
    new = landing.groupBy("batch", "landed_at").agg(F.max("ingestion_time").alias("ingestion_time")) \
        .select("batch", "landed_at", F.lit(None).cast("string").alias("source_file"),
                "ingestion_time", F.lit(False).alias("legacy"))
    files = old.unionByName(new)
    order = Window.orderBy(F.col("legacy").desc(),
                           F.when(F.col("legacy"), F.col("ingestion_time")).otherwise(F.col("landed_at")),
                           "batch", "source_file")
    return files.withColumn("file_seq", F.row_number().over(order))


def rows_with_file(landing: DataFrame, legacy: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach ``file_seq`` to the rows of both forms (joins with the small file table)."""
    files = measured(files, "files")
    new_files = files.where(~F.col("legacy")).select("batch", "landed_at", "file_seq")
    old_files = files.where(F.col("legacy")).select("source_file", "file_seq")
    return (landing.join(new_files, ["batch", "landed_at"], "inner"),
            legacy.join(old_files, ["source_file"], "inner"))
