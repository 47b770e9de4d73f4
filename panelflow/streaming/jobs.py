"""Streaming jobs over arriving landing files.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Jobs that write through ``foreachBatch`` make
each micro-batch's write a function of the batch id (segment or version
``<batch_id>``), so a micro-batch replayed after a failure rewrites the same
output instead of adding it twice.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelflow.functions.measures import cost_euro
from panelflow.functions.payload import utc_instant
from panelflow.operators.dimension import (TIE_BREAK_COLUMNS, is_valid_record, latest_per_key, null_safe_differs,
                                           with_release_date)
from panelflow.operators.staging import stage_text_rows
from panelflow.sources import schemas as S
from panelflow.sources.landing import LANDING_COLUMNS
from panelflow.sources.tables import SegmentTable, VersionedTable, committed_children, list_children, measured

# processed_time of file 0 of the stream; file n is n seconds later.
STREAM_PROCESSED_BASE = dt.datetime(2026, 1, 1, 0, 0, 0)

def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


@contextmanager
def _micro_batch_parallelism(spark: SparkSession):
    """Shuffle into one partition per core while a micro-batch writes.

    A micro-batch holds a file or a few; shuffling it into the session's
    default partition count would cost more in task overhead than the work.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _start_stateful(spark: SparkSession, writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a query with state, one state partition per core of the cluster.

    The state partition count is fixed in the checkpoint by the first start;
    sizing it by the cluster's parallelism instead of the session's shuffle
    setting keeps each micro-batch from committing hundreds of tiny stores.
    Restarts reuse the checkpoint's count whatever the session says.
    """
    with _micro_batch_parallelism(spark):
        return _start(writer, checkpoint, trigger)


def _batch_table(path: str, schema) -> VersionedTable:
    return VersionedTable(path, schema)


def _previous_version(spark: SparkSession, table: VersionedTable, batch_id: int) -> int | None:
    older = [v for v in table.versions(spark) if v < batch_id + 1]
    return older[-1] if older else None


# ---------------------------------------------------------------- status counts

STATUS_COUNTS = T.StructType([T.StructField("batch", T.StringType()),
                              T.StructField("http_status", T.LongType()),
                              T.StructField("requests", T.LongType())])


def status_counts(spark: SparkSession, arrivals: DataFrame, out: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Running request counts per batch and HTTP status.

    Complete-mode aggregation: the state holds one row per (batch, status) and
    each micro-batch writes the whole, small result as version ``batch_id``.
    """
    counts = arrivals.groupBy("batch", "http_status").agg(F.count(F.lit(1)).alias("requests"))
    table = _batch_table(out, STATUS_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(spark, batch.select("batch", "http_status", F.col("requests").cast("bigint")),
                    version=batch_id + 1)

    return _start_stateful(spark, counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint,
                           trigger)


def read_latest(spark: SparkSession, out: str, schema) -> DataFrame:
    return VersionedTable(out, schema).read(spark)


# ---------------------------------------------------------------- hourly counts

HOURLY = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("window_end", T.TimestampType()),
                       T.StructField("requests", T.LongType()),
                       T.StructField("failures", T.LongType())])


def hourly_fetch_counts(spark: SparkSession, arrivals: DataFrame, out: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Requests and failures per UTC hour of run time, updated as late files land.

    No watermark: the state is one row per hour, small enough to keep, so a file
    is counted however late it lands.  Each micro-batch merges its updated windows
    into the previous result.
    """
    counts = arrivals.groupBy(F.window("ingestion_time", "1 hour")) \
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count(F.when(F.col("http_status") != 200, 1)).alias("failures")) \
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                F.col("requests").cast("bigint"), F.col("failures").cast("bigint"))
    table = _batch_table(out, HOURLY)

    def write(batch: DataFrame, batch_id: int) -> None:
        with _micro_batch_parallelism(spark):
            _merge_windows(batch, batch_id)

    def _merge_windows(batch: DataFrame, batch_id: int) -> None:
        prev = _previous_version(spark, table, batch_id)
        old = table.read(spark, prev) if prev is not None else spark.createDataFrame([], HOURLY)
        merged = old.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        table.write(spark, merged, version=batch_id + 1)

    return _start_stateful(spark, counts.writeStream.outputMode("update").foreachBatch(write), checkpoint,
                           trigger)


# ---------------------------------------------------------------- dedup

def _row_digest():
    """One value for all columns of a landing row, so bodies are not shuffled to be compared."""
    return F.sha2(F.to_json(F.struct(
        "request_id", "raw_json", "http_status", F.unix_micros("ingestion_time").alias("run"), "batch",
        F.unix_micros("landed_at").alias("landed"))), 256)


def landing_dedup(spark: SparkSession, arrivals: DataFrame, out: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Pass each distinct landing row once, dropping later equal rows.

    The rows already passed are the memory of the job: a micro-batch is compared
    with those that share its span of landing times, a filter that reaches the
    scan.  Nothing is forgotten, so a file may be picked up in any order.
    """
    table = SegmentTable(out, S.LANDING)

    def write(batch: DataFrame, batch_id: int) -> None:
        with _micro_batch_parallelism(spark):
            new = batch.select(*LANDING_COLUMNS).withColumn("_digest", _row_digest()).dropDuplicates(["_digest"])
            done = _segments_before(spark, table, batch_id)
            if done is not None:
                first, last = batch.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
                if first is not None:
                    done = done.where(F.col("landed_at").isNull() | F.col("landed_at").between(
                        F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
                new = new.join(done.select(_row_digest().alias("_digest")), "_digest", "left_anti")
            table.append(new, f"{batch_id:012d}")

    return _start(arrivals.writeStream.foreachBatch(write), checkpoint, trigger)


# ---------------------------------------------------------------- new comic feed

FEED = T.StructType([T.StructField("comic_num", T.IntegerType()),
                     T.StructField("first_batch", T.StringType()),
                     T.StructField("first_landed_at", T.TimestampType()),
                     T.StructField("title", T.StringType())])


def new_comic_feed(spark: SparkSession, arrivals: DataFrame, out: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Announce each comic once: its first file with a successful row, and a title.

    Each micro-batch finds, per comic, its earliest file in the batch and the
    greatest title among that file's successful rows, drops comics announced
    by earlier micro-batches and writes the rest as segment ``batch_id``.
    """
    table = SegmentTable(out, FEED)

    def write(batch: DataFrame, batch_id: int) -> None:
        with _micro_batch_parallelism(spark):
            _announce(batch, batch_id)

    def _announce(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("http_status") == 200)
        staged = stage_text_rows(ok, keep=["batch", "landed_at"]).where(F.col("comic_num").isNotNull())
        first = staged.groupBy("comic_num").agg(F.min(F.struct("landed_at", "batch")).alias("f"))
        rows = staged.join(first, "comic_num").where(
            (F.col("landed_at") == F.col("f.landed_at")) & (F.col("batch") == F.col("f.batch")))
        cand = rows.groupBy("comic_num").agg(F.first("f").alias("f"), F.max("title").alias("title")) \
            .select("comic_num", F.col("f.batch").alias("first_batch"),
                    F.col("f.landed_at").alias("first_landed_at"), "title")
        done = _segments_before(spark, table, batch_id)
        if done is not None:
            cand = cand.join(done.select("comic_num"), "comic_num", "left_anti")
        table.append(cand, f"{batch_id:012d}")

    return _start_stateful(spark, arrivals.writeStream.foreachBatch(write), checkpoint, trigger)


def _segments_before(spark: SparkSession, table: SegmentTable, batch_id: int):
    names = [n for n in list_children(spark, table.path)
             if n.startswith("segment=") and n.split("=", 1)[1] < f"{batch_id:012d}"]
    paths = [f"{table.path}/{n}" for n in names]
    return spark.read.schema(table.schema).parquet(*paths) if paths else None


# ---------------------------------------------------------------- refresh

STAGED_FILES = T.StructType([*S.STAGING.fields, T.StructField("file_seq", T.LongType()),
                             T.StructField("batch", T.StringType()), T.StructField("landed_at", T.TimestampType())])

# A change of the dimension: the comic's row and cost right after it, its number and the file that made it.
CHANGE_FEED = T.StructType([*S.DIMENSION.fields, S.COST["cost_euro"], T.StructField("change_no", T.LongType()),
                            T.StructField("batch", T.StringType()), T.StructField("landed_at", T.TimestampType())])

#: Micro-batches whose changed rows are brought together in one folder of the dimension, and so many folders in the next.
MERGED_BATCHES = 16


class StreamedDimension:
    """The dimension and its costs as changed rows, of which each comic's latest counts.

    A micro-batch writes the rows it changed, which are also the change feed.  Every 16th then
    brings its rows and those of the 15 before it together in a merged folder, every 256th the
    15 larger folders before it, and so on: a row is written once more each time the number of
    micro-batches grows 16-fold, and readers open about 15 folders of each size.
    """

    def __init__(self, root: str):
        self.changes = SegmentTable(f"{root}/comic_dim", CHANGE_FEED)
        self.merged = SegmentTable(f"{root}/comic_dim_merged", CHANGE_FEED)

    @staticmethod
    def folders(last: int, first: int = 0) -> list[int]:
        """Micro-batches (from 1) whose folders together hold the changes after ``first`` up to ``last``."""
        found = []
        while last > first:
            found.append(last)
            last -= _merged_by(last)
        return found

    def _rows(self, spark: SparkSession, last: int, first: int = 0) -> DataFrame:
        """Changes after micro-batch ``first`` up to ``last``, whose own merged folder may not be finished yet."""
        paths = [f"{self.changes.path}/segment={last:012d}"]
        for n in self.folders(last - 1, first):
            paths.append(f"{(self.merged if _merged_by(n) > 1 else self.changes).path}/segment={n:012d}")
        return spark.read.schema(CHANGE_FEED).parquet(*paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per comic after the last finished micro-batch."""
        done = committed_children(spark, self.changes.path, "segment=")
        if not done:
            return spark.createDataFrame([], CHANGE_FEED)
        return _latest_changes(self._rows(spark, int(done[-1].split("=")[1])))

    def read_only(self, spark: SparkSession, last: int, only: DataFrame) -> DataFrame:
        """One row for each comic in ``only`` that was known after micro-batch ``last``."""
        if not last:
            return spark.createDataFrame([], CHANGE_FEED)
        rows = self._rows(spark, last).join(only, "comic_num", "left_semi")
        return latest_per_key(rows, "comic_num", ["change_no"], [f.name for f in CHANGE_FEED.fields[1:]])

    def append(self, spark: SparkSession, changes: DataFrame, number: int) -> None:
        """Add what micro-batch ``number`` changed."""
        self.changes.append(changes, f"{number:012d}")
        merged = _merged_by(number)
        if merged > 1:
            self.merged.append(_latest_changes(self._rows(spark, number, number - merged)), f"{number:012d}")


def _merged_by(number: int) -> int:
    """How many micro-batches the folder of this one holds, itself included."""
    merged = 1
    while number % (merged * MERGED_BATCHES) == 0:
        merged *= MERGED_BATCHES
    return merged


def _latest_changes(rows: DataFrame) -> DataFrame:
    """Each comic's latest change.

    Only numbers are shuffled: those of comics that changed more than once are written apart,
    small enough to broadcast as a rule, and tell which whole rows to leave out.
    """
    repeated = rows.groupBy("comic_num").agg(F.max("change_no").alias("last_no"), F.count(F.lit(1)).alias("n"))
    repeated = measured(repeated.where("n > 1").select("comic_num", "last_no"), "changed_again")
    return rows.join(repeated, "comic_num", "left").where(
        F.col("last_no").isNull() | (F.col("change_no") == F.col("last_no"))).drop("last_no")


def refresh(spark: SparkSession, arrivals: DataFrame, root: str, checkpoint: str,
            trigger: str | None = None) -> StreamingQuery:
    """Keep staging, dimension and cost current, and publish every change of the dimension.

    Every arriving file is staged (late and re-run files included), its winners are
    compared with the dimension's rows of the same comics, and what they insert or change
    is appended to the dimension, whose changes are the feed, before the next micro-batch.  Each
    write is named by the batch id, so a replayed micro-batch adds nothing twice.
    """
    staging = SegmentTable(f"{root}/comic_staging", STAGED_FILES)
    dim = StreamedDimension(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        with _micro_batch_parallelism(spark):
            _refresh_batch(batch, batch_id)

    def _refresh_batch(batch: DataFrame, batch_id: int) -> None:
        # batches that a fetch landed carry no file number; they count in micro-batch order
        batch = batch.withColumn("file_seq", F.coalesce("file_seq", F.lit(batch_id)).cast("long"))
        stamp = F.timestamp_add("SECOND", F.col("file_seq"), utc_instant(STREAM_PROCESSED_BASE))
        segment = f"{batch_id:012d}"
        staging.append(stage_text_rows(batch, processed_time=stamp, keep=["file_seq", "batch", "landed_at"]), segment)
        # Rank from the segment just written rather than decoding the bodies again.
        staged = spark.read.schema(STAGED_FILES).parquet(f"{staging.path}/segment={segment}")
        # Numbers alone are small enough to broadcast, so that the dimension is read but not shuffled.
        known = dim.read_only(spark, batch_id, staged.where(is_valid_record()).select("comic_num"))
        dim.append(spark, _changes(known, _file_winners(staged)), batch_id + 1)

    return _start_stateful(spark, arrivals.writeStream.foreachBatch(write), checkpoint, trigger)


def _file_winners(staged: DataFrame) -> DataFrame:
    """Per comic, the best valid row of the first and of the last file that has one.

    Rows of the newest file of all count for the last only, and for the first where no other file
    has the comic, so that a micro-batch of one file shuffles each row once.
    """
    row = [F.col(c) for c in [*TIE_BREAK_COLUMNS, "batch", "landed_at"]]
    newest = staged.agg(F.max("file_seq")).scalar()
    return with_release_date(staged.where(is_valid_record())).groupBy(
        F.col("comic_num").cast("bigint").alias("comic_num")).agg(
        F.max(F.when(F.col("file_seq") < newest, F.struct((-F.col("file_seq")).alias("order"), *row))).alias("first"),
        F.max(F.struct(F.col("file_seq").alias("order"), *row)).alias("last")).withColumn(
        "first", F.coalesce("first", "last"))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that winners insert or change: updatable columns follow the last file, others and the cost stay."""
    both = new.alias("new").join(old.alias("old"), "comic_num", "left")
    known = F.col("old.change_no").isNotNull()
    changed = ~known
    columns = []
    for c in S.DIMENSION_COLUMNS[1:]:
        if c in S.UPDATABLE_COLUMNS:
            changed = changed | null_safe_differs(F.col(f"old.{c}"), F.col(f"new.last.{c}"))
            columns.append(F.col(f"new.last.{c}").alias(c))
        else:
            columns.append(F.when(known, F.col(f"old.{c}")).otherwise(F.col(f"new.first.{c}")).alias(c))
    cost = F.when(known, F.col("old.cost_euro")).otherwise(cost_euro(F.col("new.first.safe_title")))
    return both.where(changed).select(
        "comic_num", *columns, cost.alias("cost_euro"), (F.coalesce("old.change_no", F.lit(0)) + 1).alias("change_no"),
        "new.last.batch", "new.last.landed_at")


def read_refresh_result(spark: SparkSession, root: str) -> DataFrame:
    """The streamed dimension with each key's cost, as of the last finished micro-batch."""
    return StreamedDimension(root).read(spark).select(*S.DIMENSION_COLUMNS, "cost_euro")


def read_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every change published so far: the comic's row right after it, and the file that made it."""
    return StreamedDimension(root).changes.read(spark).select(
        "comic_num", "change_no", "batch", "landed_at", *S.DIMENSION_COLUMNS[1:], "cost_euro")
