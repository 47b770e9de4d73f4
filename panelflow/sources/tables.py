"""Reading the source tables and keeping warehouse tables on shared storage.

Warehouse tables live in plain Parquet folders.  Two layouts cover the write
patterns of the pipeline:

* append-only tables (staging, facts) are folders of segments; each append
  writes one segment folder and a replayed append overwrites its own segment,
  so a retried write never duplicates rows;
* replaced tables (the dimension) are folders of numbered versions; a new
  version is written next to the old one and readers take the newest version
  whose write finished, so nobody sees a half-written table.

Views read the tables through Spark's catalog, which learns of a segment or
version only when its write has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelflow.session import fresh_folder
from panelflow.sources.schemas import TABLE_SCHEMAS

SUCCESS = "_SUCCESS"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders ``<prefix>*`` of ``path`` whose write finished.

    One glob for ``<path>/<prefix>*/_SUCCESS`` instead of a check per folder.
    """
    fs, jpath = _fs(spark, f"{path}/{prefix}*/{SUCCESS}")
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)


def list_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern."""
    fs, jpath = _fs(spark, pattern)
    return [str(st.getPath()) for st in fs.globStatus(jpath) or []]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this run wrote to a place where nothing finished lies yet."""
    fs, jpath = _fs(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(to) or not fs.rename(jpath, to):
        raise FileExistsError(f"{source} cannot become {target}: it exists or cannot be written")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwrites)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set the modification time of every file below ``path``."""
    fs, jpath = _fs(spark, path)
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        fs.setTimes(files.next().getPath(), millis, -1)


def ddl(schema: T.StructType) -> str:
    """The columns of a schema as in CREATE TABLE."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def measured(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that is expected to be small and read it back.

    Joins then know its real size, and Spark broadcasts it if that is below its
    limit instead of shuffling the large side.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SegmentTable:
    """An append-only table stored as one folder per append.

    ``base`` lists existing Parquet paths that form the table's first rows, so
    a warehouse can start from tables written elsewhere without copying them.
    """

    def __init__(self, path: str, schema: T.StructType, base: list[str] | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = list(base or [])
        self.name: str | None = None

    def segments(self, spark: SparkSession) -> list[str]:
        return self.base + [f"{self.path}/{name}" for name in committed_children(spark, self.path, "segment=")]

    def register(self, spark: SparkSession, name: str) -> list[str]:
        """Keep the catalog table ``name`` in step with the finished segments.

        Returns the relations that together hold the table's rows.
        """
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(self.schema)}, segment STRING) USING parquet "
                  f"PARTITIONED BY (segment) LOCATION '{self.path}'")
        self.name = name
        for segment in committed_children(spark, self.path, "segment="):
            self._show(spark, segment.split("=", 1)[1])
        return [f"parquet.`{path}`" for path in self.base] + [name]

    def _show(self, spark: SparkSession, segment: str) -> None:
        if self.name:
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (segment='{segment}') "
                      f"LOCATION '{self.path}/segment={segment}'")

    def append(self, df: DataFrame, segment: str) -> bool:
        """Write ``df`` as segment ``segment``; returns False when it was already there.

        A finished segment is never rewritten: callers name segments so that
        their content is fixed by the name (a micro-batch id, the mark a run
        starts from), so a replay can skip it.  Only the leftovers of an
        unfinished write of the same segment are replaced.
        """
        target = f"{self.path}/segment={segment}"
        if exists(df.sparkSession, f"{target}/{SUCCESS}"):
            return False
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(target, compression="zstd")
        self._show(df.sparkSession, segment)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        paths = self.segments(spark)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


class VersionedTable:
    """A table replaced as a whole: one folder per version, newest complete wins.

    ``base`` is an existing Parquet path read as version 0.
    """

    def __init__(self, path: str, schema: T.StructType, base: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = base
        self.name: str | None = None

    def versions(self, spark: SparkSession) -> list[int]:
        out = [0] if self.base else []
        out += [int(name[2:]) for name in committed_children(spark, self.path, "v=")]
        return sorted(out)

    def current_version(self, spark: SparkSession) -> int | None:
        versions = self.versions(spark)
        return versions[-1] if versions else None

    def write(self, spark: SparkSession, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or as ``version``) and return its number.

        A finished version is never rewritten; writing an explicit version
        that already finished (a replayed micro-batch) is skipped.  Only the
        leftovers of an unfinished write of the same version are replaced.
        """
        if version is None:
            current = self.current_version(spark)
            version = 1 if current is None else current + 1
        target = f"{self.path}/v={version:08d}"
        if exists(spark, f"{target}/{SUCCESS}"):
            return version
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(target)
        self._show(spark)
        return version

    def register(self, spark: SparkSession, name: str) -> list[str]:
        """Keep the catalog table ``name`` at the newest finished version."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(self.schema)}) USING parquet LOCATION '{self.path}'")
        self.name = name
        self._show(spark)
        return [name]

    def _show(self, spark: SparkSession) -> None:
        if self.name:
            path = self.version_path(self.current_version(spark))
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(self.name)

    def version_path(self, version: int) -> str:
        return self.base if version == 0 else f"{self.path}/v={version:08d}"

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.current_version(spark)
        if version is None:
            return spark.createDataFrame([], self.schema)
        df = spark.read.schema(self.schema).parquet(self.version_path(version))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
