"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock for day/hour buckets and the
# zone-less staging timestamps, adaptive execution for runtime re-planning
# (broadcast only when a side turns out small, skew splitting, partition
# coalescing) and microsecond Parquet timestamps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "panelflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it, so it must
    be visible to every executor (HDFS, object store or a shared mount).  When
    the setting is absent the session's warehouse folder is used instead.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is where the cluster keeps its tables.
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_panelflow_work"
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> str:
    """Make this package importable on executors, wherever they run.

    Zips the package in memory, writes the archive into the shared work
    folder and adds it to the Python path of every executor (once per
    SparkContext).  Returns the archive path.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    shipped = getattr(sc, "_panelflow_archive", None)
    if shipped:
        return shipped
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    path = f"{work_root(spark)}/_pyfiles/panelflow-{uuid.uuid4().hex[:12]}.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(path)
    sc._panelflow_archive = path
    return path
