"""Fetching records from the HTTP API as a distributed Spark job.

The ids to fetch are a DataFrame (usually ``spark.range`` over the pending
range); each partition opens one transport and requests its ids in turn, so
the request rate is bounded by the number of partitions.  A transport is any
picklable callable ``url -> (status, body)``; :class:`HttpTransport` is the
standard-library one with a timeout and bounded retries.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.payload import batch_label, is_json_object, parse_payload, utc_instant
from panelflow.sources.landing import LANDING_COLUMNS
from panelflow.sources.schemas import LANDING
from panelflow.sources.tables import SUCCESS, committed_children, exists, move, read_text, write_text

RECORD_URL = "https://{host}/{id}/info.0.json"
LATEST_URL = "https://{host}/info.0.json"

#: File beside the batches that holds the last fetch's batch name and cursor.
CURSOR = "_cursor"

RESPONSES = T.StructType([T.StructField("request_id", T.LongType()),
                          T.StructField("http_status", T.LongType()),
                          T.StructField("body", T.StringType())])

Transport = Callable[[str], tuple[int, str]]


class HttpTransport:
    """GET with a per-request timeout; retries 429 and 5xx answers a few times."""

    def __init__(self, timeout: float = 10.0, retries: int = 2, backoff: float = 1.0):
        self.timeout, self.retries, self.backoff = timeout, retries, backoff

    def __call__(self, url: str) -> tuple[int, str]:
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, ""
                if err.code != 429 and err.code < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 503, str(err)
            time.sleep(self.backoff * (attempt + 1))
        return status, body


def fetch_records(ids: DataFrame, url_template: str, transport: Transport,
                  parallelism: int) -> DataFrame:
    """One response row per id: request_id, http_status, body.

    ``ids`` has one column ``id``.  Every action on the result repeats the
    requests, so write it once (:func:`land_batch`) and read the landing back.
    """
    from panelflow.session import ship_package

    ship_package(ids.sparkSession)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for i in pdf["id"].tolist():
                status, body = transport(url_template.format(id=int(i)))
                out.append((int(i), int(status), body))
            yield pd.DataFrame(out, columns=["request_id", "http_status", "body"])

    return ids.repartition(parallelism).mapInPandas(fetch, RESPONSES)


def landing_rows(responses: DataFrame, logical_time, landed_at: Column | None = None) -> DataFrame:
    """Wrap responses as landing rows; a non-200 answer keeps ``{}`` as its body."""
    run = utc_instant(logical_time)
    return responses.select(
        F.col("request_id"),
        F.when(F.col("http_status") == 200, F.col("body")).otherwise(F.lit("{}")).alias("raw_json"),
        F.col("http_status"),
        run.alias("ingestion_time"),
        batch_label(run).alias("batch"),
        (F.current_timestamp() if landed_at is None else landed_at).alias("landed_at"))


def batch_name(time: dt.datetime) -> str:
    return time.strftime("%Y%m%d_%H%M%S")


class InvalidResponse(RuntimeError):
    """A successful response whose body is not a JSON object."""


def land_batch(spark: SparkSession, rows: DataFrame, root: str, logical_time: dt.datetime) -> str | None:
    """Write one run's landing rows as ``<root>/batch=<label>`` and return the path.

    Rows are written once, to a pending folder that readers of the landing zone
    skip, then checked there and moved into place.  A successful response whose
    body is not a JSON object fails the run, which then lands nothing; a retry
    fetches and checks anew.  A batch that already landed is left as it is.  Without
    rows nothing lands and the result is None.
    """
    label = batch_name(logical_time)
    path = f"{root.rstrip('/')}/batch={label}"
    if exists(spark, f"{path}/{SUCCESS}"):
        return path
    pending = f"{root.rstrip('/')}/_pending/{label}-{uuid.uuid4().hex[:8]}"
    rows.select(*LANDING_COLUMNS).write.parquet(pending)
    landed = spark.read.schema(LANDING).parquet(pending)
    raw = F.col("raw_json")
    total, bad = landed.agg(F.count("*"), F.count_if(
        (F.col("http_status") == 200) & ~is_json_object(parse_payload(raw), raw))).first()
    if bad:
        raise InvalidResponse(f"{bad} successful responses in {pending} are not JSON objects")
    if not total:
        return None
    move(spark, pending, path)
    return path


def landed_batches(spark: SparkSession, root: str, since: str = "") -> DataFrame:
    """Rows of the batches whose landing finished, from the batch name ``since`` on.

    Older batches are left out by their folder names, so they are not even opened.
    """
    root = root.rstrip("/")
    paths = [f"{root}/{x}" for x in committed_children(spark, root, "batch=") if x.split("=", 1)[1] >= since]
    return spark.read.schema(LANDING).parquet(*paths) if paths else spark.createDataFrame([], LANDING)


def landed_cursor(spark: SparkSession, root: str) -> int:
    """The greatest id in finished batches.

    Each fetch notes its batch and cursor, so only batches from that one on are read.
    """
    since, noted = (read_text(spark, f"{root.rstrip('/')}/{CURSOR}") or " 0").split(" ")
    return max(int(noted), int(landed_batches(spark, root, since).agg(F.max("request_id")).first()[0] or 0))


def latest_head(transport: Transport, url: str) -> int | None:
    """The newest record number the API reports, or None when unusable."""
    import json

    status, body = transport(url)
    if status != 200:
        return None
    try:
        num = json.loads(body).get("num")
    except (ValueError, AttributeError):
        return None
    if isinstance(num, bool):
        return None
    if isinstance(num, int):
        return num
    if isinstance(num, str) and num.isascii() and num.isdigit():
        return int(num)
    return None


def fetch_and_land(spark: SparkSession, landing_root: str, logical_time, transport: Transport,
                   host: str, parallelism: int = 8) -> dict:
    """One extraction run: newest head, pending ids, parallel fetch, landed batch.

    The cursor is the greatest id in finished batches, so it advances exactly
    when a batch is in place.
    """
    from panelflow.operators.polls import pending_ids

    cursor = landed_cursor(spark, landing_root)
    head = latest_head(transport, LATEST_URL.format(host=host))
    if head is None or head <= cursor:
        return {"cursor": cursor, "head": head, "path": None}
    responses = fetch_records(pending_ids(spark, cursor, head), RECORD_URL.replace("{host}", host), transport,
                              parallelism)
    path = land_batch(spark, landing_rows(responses, logical_time), landing_root, logical_time)
    # a run that stops before this note leaves its batch for the next one to read
    write_text(spark, f"{landing_root.rstrip('/')}/{CURSOR}", f"{batch_name(logical_time)} {head}")
    return {"cursor": head, "head": head, "path": path}
