"""The distributed fetch lands one batch per run and resumes after the last landed id."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from panelflow.sources import api
from panelflow.sources.schemas import LANDING


class FakeApi:
    """Made up for the test: an API whose newest record is ``head``; id 3 is missing."""

    def __init__(self, head):
        self.head = head

    def __call__(self, url):
        if url.endswith("/info.0.json") and url.count("/") == 3:
            return 200, json.dumps({"num": self.head, "safe_title": "Latest"})
        num = int(url.split("/")[-2])
        if num == 3:
            return 404, ""
        return 200, json.dumps({"num": num, "title": f"T{num}", "safe_title": f"T{num}"})


def test_fetch_resumes_after_cursor(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp") + "/landing"
    first = api.fetch_and_land(spark, root, dt.datetime(2025, 1, 1), FakeApi(5), "api.invalid", 3)
    assert first["cursor"] == 5
    idle = api.fetch_and_land(spark, root, dt.datetime(2025, 1, 3), FakeApi(5), "api.invalid", 3)
    assert idle["path"] is None
    second = api.fetch_and_land(spark, root, dt.datetime(2025, 1, 6), FakeApi(8), "api.invalid", 3)
    assert second["cursor"] == 8
    landed = spark.read.schema(LANDING).parquet(root)
    ids = sorted(r[0] for r in landed.select("request_id").collect())
    assert ids == list(range(1, 9))
    failed = landed.where("request_id = 3").first()
    assert failed["http_status"] == 404 and failed["raw_json"] == "{}"
    assert landed.select(F.countDistinct("batch")).first()[0] == 2
