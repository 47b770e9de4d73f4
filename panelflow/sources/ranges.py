"""A keyed table of which a write replaces only the key ranges it touches.

Rows lie in ``<path>/v=<number>/range=<n>``, where a range holds ``width`` consecutive
keys.  A merge writes the touched ranges anew, as a new version; every other range stays
where an earlier version put it.  Readers take each range from the newest finished
version that has it, so they never see half a write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.sources.tables import SUCCESS, committed_children, exists, list_glob

#: Keys in a range, unless a table says otherwise.
RANGE_KEYS = 100_000


class RangedTable:
    """``base`` is an existing Parquet path holding the table before the first write here."""

    def __init__(self, path: str, schema: T.StructType, key: str, base: str | None = None, width: int = RANGE_KEYS):
        self.path, self.schema, self.key = path.rstrip("/"), schema, key
        self.base, self.width = base, width

    def range_of(self, key: Column) -> Column:
        """The range of a key; rows without one share a range."""
        return F.coalesce(F.floor(key / self.width), F.lit(-1)).cast("long")

    def _versions(self, spark: SparkSession, before: int | None = None) -> list[str]:
        names = committed_children(spark, self.path, "v=")
        return [x for x in names if before is None or int(x[2:10]) < before]

    def next_version(self, spark: SparkSession) -> int:
        return max([int(x[2:10]) for x in self._versions(spark)], default=0) + 1

    def ranges(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder that holds each range, below the table's path."""
        versions = self._versions(spark, before)
        whole = max([i for i, x in enumerate(versions) if x.endswith("-all")], default=0)
        wanted, found = set(versions[whole:]), {}
        for folder in list_glob(spark, f"{self.path}/v=*/range=*"):
            version, part = folder.split("/")[-2:]
            if version in wanted:
                found[int(part[6:])] = max(found.get(int(part[6:]), ""), f"{version}/{part}")
        return found

    def relation(self, spark: SparkSession) -> str:
        """The table's present state for use in SQL; later writes do not change it."""
        folders = sorted(self.ranges(spark).values())
        if folders or self.base:
            return f"parquet.`{self.path}/{{{','.join(folders)}}}`" if folders else f"parquet.`{self.base}`"
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in self.schema.fields)
        return f"(SELECT {columns} WHERE false)"

    def read(self, spark: SparkSession, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some ranges; ``before`` ignores that version and later ones."""
        found = self.ranges(spark, before)
        if not found and self.base:
            rows = spark.read.schema(self.schema).parquet(self.base)
            return rows if only is None else rows.filter(self.range_of(F.col(self.key)).isin(only))
        paths = [f"{self.path}/{x}" for n, x in found.items() if only is None or n in only]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, name: str) -> None:
        number = self.range_of(F.col(self.key)).alias("range")
        # only leftovers of an unfinished write of this version are overwritten, as a whole
        (rows.select(*[f.name for f in self.schema.fields], number).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("range").parquet(f"{self.path}/{name}"))

    def write(self, spark: SparkSession, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(rows, f"v={self.next_version(spark):08d}-all")

    def merge(self, spark: SparkSession, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame],
              version: int | None = None) -> list[int]:
        """Rewrite the ranges that hold keys of ``changes`` as ``merged(present rows, changes)``.

        ``merged`` may add and change rows but not move them to other ranges.  Returns
        the rewritten ranges.  A version that already finished is left as it is.
        """
        version = version or self.next_version(spark)
        name = f"v={version:08d}"
        touched = [r[0] for r in changes.select(self.range_of(F.col(self.key))).distinct().collect()]
        if touched and not exists(spark, f"{self.path}/{name}/{SUCCESS}"):
            if self.base and not self.ranges(spark, version):
                name += "-all"  # the first write takes over the rows that lie elsewhere
                self._write(merged(self.read(spark), changes), name)
            else:
                self._write(merged(self.read(spark, touched, version), changes), name)
        return touched
