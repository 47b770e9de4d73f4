"""The comic warehouse: staging, dimension, three facts and the mart view.

``full_refresh`` rebuilds everything from the landing zone; ``incremental_refresh``
is one scheduled run against existing tables.  Both write through the table
layouts of :mod:`panelflow.sources.tables`, so a run that stops half-way is
finished by the next run and a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.measures import DEFAULT_SEED
from panelflow.functions.payload import utc_wall_clock
from panelflow.operators import facts as fx
from panelflow.operators.dimension import build_dimension, merge_dimension, winners
from panelflow.operators.mart import MART_VIEW, build_mart, mart_sql
from panelflow.operators.quality import quality_report, raise_on_failures
from panelflow.operators.staging import has_pending, newer_than_mark, stage_landing_zone
from panelflow.sources import schemas as S
from panelflow.sources.api import batch_name, fetch_and_land, land_batch, landed_batches, landing_rows
from panelflow.sources.landing import current_landing
from panelflow.sources.ranges import RangedTable
from panelflow.sources.tables import SegmentTable, measured, read_text, write_text

FACTS = {"comic_cost": S.COST, "comic_views": S.VIEWS, "comic_reviews": S.REVIEWS}


class Warehouse:
    """Table locations below one root folder.

    ``existing`` optionally maps table names to Parquet paths holding the
    tables as they stand before the first run here.  A full refresh builds new
    tables in a folder of their own; once they are complete, the root names that
    folder as the current one and :meth:`open` turns to it.

    The catalog view ``self.view``, named after the root, shows the mart of the last
    finished run or rebuild, and all views made by :meth:`publish` read through it.
    """

    def __init__(self, root: str, existing: dict[str, str] | None = None):
        self.root = root.rstrip("/")
        self.current = f"{self.root}/_current"
        self.view = f"comic_metrics_{_tag(self.root)}"
        self._place(self.root, existing or {})

    def _place(self, folder: str, existing: dict[str, str]) -> None:
        self.folder = folder
        self.staging = SegmentTable(f"{folder}/comic_staging", S.STAGING,
                                    [existing["comic_staging"]] if "comic_staging" in existing else None)
        self.dim = RangedTable(f"{folder}/comic_dim", S.DIMENSION, "comic_num", existing.get("comic_dim"))
        self.facts = {name: SegmentTable(f"{folder}/{name}", schema,
                                         [existing[name]] if name in existing else None)
                      for name, schema in FACTS.items()}
        self.marker = f"{folder}/_last_finished_mark"

    def open(self, spark: SparkSession) -> Warehouse:
        """Turn to the tables of the last finished full refresh, if there was one."""
        name = read_text(spark, self.current)
        if name and self.folder != f"{self.root}/{name.strip()}":
            self._place(f"{self.root}/{name.strip()}", {})
        return self

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return self.open(spark).staging.read(spark)

    def read_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        self.open(spark)
        out = {"comic_dim": self.dim.read(spark)}
        out.update({n: t.read(spark) for n, t in self.facts.items()})
        return out

    def _fact_tables(self) -> dict[str, str]:
        return {n: f"{n}_{_tag(self.folder)}" for n in FACTS}

    def publish(self, spark: SparkSession, name: str = MART_VIEW) -> DataFrame:
        """Show the tables as they are now in all mart views of this root, and add the view ``name``.

        One catalog statement switches all views, so readers see the tables of a whole
        run or rebuild, never some new and some old ones.
        """
        self.open(spark)
        facts = [self.facts[n].register(spark, table) for n, table in self._fact_tables().items()]
        spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {mart_sql([self.dim.relation(spark)], *facts)}")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM {self.view}")
        return spark.table(name)

    def withdraw(self, spark: SparkSession) -> None:
        """Take the tables out of the catalog once no view reads them; their files stay."""
        for table in self._fact_tables().values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def _tag(path: str) -> str:
    return hashlib.md5(path.encode()).hexdigest()[:12]


def _write_together(writes: list[tuple[SegmentTable, DataFrame]], segment: str) -> None:
    """Append to several tables at once: independent jobs share the cluster.

    Each append is its own Spark job; submitting them from threads lets the
    scheduler run their stages side by side.  Any failure is raised after
    all finished; a rerun computes only the rows still missing.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(table.append, df, segment) for table, df in writes]
        for f in futures:
            f.result()


def _segment_name() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _mark_text(mark) -> str:
    return "" if mark is None else mark.isoformat()


def full_refresh(spark: SparkSession, landing: DataFrame, legacy: DataFrame, root: str,
                 processed_time=None, seed: int = DEFAULT_SEED,
                 fail_on_test: bool = False, text_mode: str = "decoded",
                 view: str = MART_VIEW) -> tuple[DataFrame, list]:
    """Rebuild staging, dimension, facts and mart from the landing zone alone.

    Returns the mart (read back from the written tables) and the quality
    report rows.  ``root`` may hold a warehouse in use: the new tables get a
    folder of their own, and readers see the old ones until all are complete.
    ``processed_time`` is the current time when not given.  ``text_mode="json"``
    stages text values as their JSON text (quotes and escapes kept), which prices
    titles as a warehouse does that casts the raw JSON value to text.
    """
    name = f"rebuilt-{_segment_name()}"
    wh = Warehouse(f"{root.rstrip('/')}/{name}")
    staged = stage_landing_zone(current_landing(landing), legacy, processed_time, text_mode=text_mode)
    wh.staging.append(staged, "full")
    dim = build_dimension(wh.read_staging(spark)).select(
        F.col("comic_num").cast("bigint").alias("comic_num"), *S.DIMENSION_COLUMNS[1:])
    wh.dim.write(spark, dim)
    dim = wh.dim.read(spark)
    keys = dim.select("comic_num").distinct()
    _write_together([(wh.facts["comic_cost"], fx.cost_rows(dim)),
                     (wh.facts["comic_views"], fx.view_rows(keys, seed)),
                     (wh.facts["comic_reviews"], fx.review_rows(keys, seed))], "full")
    report = quality_report(wh.read_tables(spark)).collect()
    if fail_on_test:
        raise_on_failures(report)
    write_text(spark, wh.marker, _mark_text(wh.read_staging(spark).agg(F.max("ingestion_time")).first()[0]))
    replaced = Warehouse(root).open(spark)
    write_text(spark, replaced.current, name)
    mart = Warehouse(root).publish(spark, view)
    replaced.withdraw(spark)
    return mart, report


def incremental_refresh(spark: SparkSession, landing: DataFrame, legacy: DataFrame, wh: Warehouse,
                        processed_time=None, seed: int = DEFAULT_SEED,
                        fail_on_test: bool = False, text_mode: str = "decoded",
                        rerank: str | None = None) -> tuple[DataFrame, list, dict]:
    """One scheduled run against the warehouse ``wh``.

    1. stage the landing-zone rows after the staging time mark (none: all);
    2. rank all staging and merge the winners into the dimension (four
       updatable columns change, other columns stay, nothing is deleted);
    3. add fact rows for dimension keys missing from each fact;
    4. publish the mart view and run the fifteen tests.

    When nothing is pending and the last run finished, the run stops after
    step 1 and changes nothing.  A run that stopped after staging is finished
    by the next one, which sees the marker behind the staging mark.

    ``rerank="new"`` ranks only the rows staged after the last finished run and
    rewrites only the key ranges of the dimension that they touch.  New rows carry a
    later processed_time, so they win for their keys and every other key keeps the
    winner it has.  That needs a dimension that these jobs built, so it is the default
    once a run has finished here; the first run over tables built elsewhere ranks
    ``"all"`` staging.

    ``processed_time`` is the current time when not given.
    """
    if rerank not in (None, "all", "new"):
        raise ValueError("rerank must be 'all' or 'new'")
    staging = wh.read_staging(spark)
    mark = staging.agg(F.max("ingestion_time")).first()[0]
    # All files of a batch share their run time, so the mark can come first.
    pending_new = current_landing(newer_than_mark(landing, mark))
    pending_old = newer_than_mark(legacy, mark)
    info = {"mark_before": mark, "skipped": False}
    if not (has_pending(pending_new) or has_pending(pending_old)):
        finished = read_text(spark, wh.marker)
        if finished is not None and finished.strip() == _mark_text(mark):
            info["skipped"] = True
            return wh.publish(spark), [], info
    else:
        # Named after the mark it starts from: a retried run rewrites the same
        # segment, a later run (whose mark moved) writes a new one.
        segment = "after-" + ("none" if mark is None else mark.strftime("%Y%m%dT%H%M%S%f"))
        wh.staging.append(stage_landing_zone(pending_new, pending_old, processed_time, text_mode=text_mode),
                          segment)
    staging = wh.read_staging(spark)
    finished = read_text(spark, wh.marker)
    if rerank != "all" and finished:
        since = dt.datetime.fromisoformat(finished.strip())
        staging = staging.where(F.col("ingestion_time") > utc_wall_clock(since))
    # with the dimension's key type the ranked rows already lie where the merge needs them
    best = winners(staging.withColumn("comic_num", F.col("comic_num").cast("bigint")))
    if rerank != "all" and finished:
        dim = wh.dim.read(spark, wh.dim.merge(spark, measured(best, "winners"), merge_dimension))
    else:
        wh.dim.write(spark, merge_dimension(wh.dim.read(spark), best))
        dim = wh.dim.read(spark)
    tables = wh.read_tables(spark)
    segment = _segment_name()
    _write_together([
        (wh.facts["comic_cost"], fx.new_cost_rows(dim, tables["comic_cost"])),
        (wh.facts["comic_views"], fx.new_view_rows(dim, tables["comic_views"], seed)),
        (wh.facts["comic_reviews"], fx.new_review_rows(dim, tables["comic_reviews"], seed))], segment)
    mart = wh.publish(spark)
    report = quality_report(wh.read_tables(spark)).collect()
    final_mark = wh.read_staging(spark).agg(F.max("ingestion_time")).first()[0]
    write_text(spark, wh.marker, _mark_text(final_mark))
    info["mark_after"] = final_mark
    if fail_on_test:
        raise_on_failures(report)
    return mart, report, info


def run_with_responses(spark: SparkSession, responses: DataFrame, landing: DataFrame, legacy: DataFrame,
                       wh: Warehouse, logical_time: dt.datetime, **options) -> tuple[DataFrame, DataFrame]:
    """Land API responses as one batch and run the refresh over the landing zone with it.

    ``responses`` has request_id, http_status and body, each id requested once.
    Returns the mart and the landed rows.  A run without responses lands nothing;
    a repeated run finds its batch landed and leaves it.
    """
    path = land_batch(spark, landing_rows(responses, logical_time), f"{wh.root}/landing", logical_time)
    landed = spark.read.schema(S.LANDING).parquet(path) if path else spark.createDataFrame([], S.LANDING)
    mart = incremental_refresh(spark, landing.unionByName(landed), legacy, wh, **options)[0]
    return mart, landed


def api_run(spark: SparkSession, landing_root: str, wh: Warehouse, logical_time: dt.datetime,
            transport, host: str, parallelism: int = 8, **options) -> tuple[DataFrame, dict]:
    """One scheduled run from the API to the mart: fetch what is new, land it, refresh, check."""
    fetched = fetch_and_land(spark, landing_root, logical_time, transport, host, parallelism)
    mark = wh.read_staging(spark).agg(F.max("ingestion_time")).first()[0]
    landing = landed_batches(spark, landing_root, batch_name(mark) if mark else "")
    legacy = spark.createDataFrame([], S.LEGACY_LANDING)
    return incremental_refresh(spark, landing, legacy, wh, **options)[0], fetched


def mart_of(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The mart computed from the warehouse tables as DataFrames."""
    t = wh.read_tables(spark)
    return build_mart(t["comic_dim"], t["comic_cost"], t["comic_views"], t["comic_reviews"])
