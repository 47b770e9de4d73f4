"""Intermediate tables and row numbers that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.session import fresh_folder, ship_package

#: Rows that one task numbers or holds as a block.
ROWS_PER_SLICE = 200_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_python(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def own_names(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named input columns, under the operator's names; others cannot clash.

    Rows without an id cannot be told apart in a result and take no part.
    """
    return df.select(*[df[column].alias(name) for name, column in columns.items()]).filter("id IS NOT NULL")


def numbered(df: DataFrame, key: str, order: list[Column], name: str = "number") -> DataFrame:
    """Number the rows of each key from 0 without gaps.

    ``df`` must be a written table.  Rows of a key are dealt over slices by the
    hash of their ordering columns; a slice is numbered on its own and starts
    after the rows of the slices before it, so a key of any size is spread.
    """
    n_slices = df.count() // ROWS_PER_SLICE + 1
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(n_slices)))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(key, "_slice").agg(F.count("*").alias("_rows"))
              .select(key, "_slice",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(key, "_slice").orderBy(*order)
    return (sliced.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [key, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_slice", "_row", "_start"))
