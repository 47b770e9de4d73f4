"""Landing files as a stream source.

A file stream source picks up new files in modification-time order.  To
replay a landing history through a stream, :func:`lay_out_files` writes each
landed file as its own Parquet file under ``file_seq=<n>`` and stamps its
modification time in landing order, so ``maxFilesPerTrigger=1`` hands the
stream one landed file per micro-batch, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.sources.tables import list_children, set_modification_time

# Modification time of file 0 of a replay; file n gets this plus n seconds.
REPLAY_EPOCH_MILLIS = 1_600_000_000_000


def lay_out_files(spark: SparkSession, rows: DataFrame, root: str, seq_col: str = "file_seq") -> None:
    """Write rows grouped by ``seq_col`` as one Parquet file per value.

    Appends to ``root``; folders already present keep their stamp, so a
    history can be laid out in several steps.
    """
    before = set(list_children(spark, root))
    rows.repartition(seq_col).write.mode("append").partitionBy(seq_col).parquet(root, compression="zstd")
    for name in list_children(spark, root):
        if name in before or not name.startswith(f"{seq_col}="):
            continue
        seq = int(name.split("=", 1)[1])
        set_modification_time(spark, f"{root}/{name}", REPLAY_EPOCH_MILLIS + seq * 1000)


def read_arrivals(spark: SparkSession, root: str, schema: T.StructType, seq_col: str = "file_seq",
                  files_per_batch: int = 1) -> DataFrame:
    """Stream the files under ``root`` in arrival order, ``files_per_batch`` at a time."""
    full = T.StructType(list(schema.fields) + [T.StructField(seq_col, T.IntegerType())])
    return spark.readStream.schema(full).option("maxFilesPerTrigger", files_per_batch).parquet(root)


def landing_file_sequence(landing: DataFrame) -> DataFrame:
    """comic_landing rows tagged with ``file_seq``: files by landed_at, ties by batch."""
    from pyspark.sql import Window

    files = landing.select("batch", "landed_at").distinct()
    files = files.withColumn("file_seq", F.row_number().over(Window.orderBy("landed_at", "batch")))
    return landing.join(files, ["batch", "landed_at"], "inner")
