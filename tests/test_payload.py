"""Payload decoding on hand-built bodies, including malformed and unusual ones."""

import datetime as dt

from pyspark.sql import functions as F

from panelflow.functions.measures import cost_euro, total_rating, total_view
from panelflow.functions.payload import json_string_literal, release_date, utc_date
from panelflow.operators.staging import stage_struct_rows, stage_text_rows
from panelflow.sources import schemas as S

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _stage(spark, bodies):
    rows = [(i, b, 200, T0, "20250101_000000", T0) for i, b in enumerate(bodies)]
    return {r["request_id"]: r for r in
            stage_text_rows(spark.createDataFrame(rows, S.LANDING), keep=["request_id"]).collect()}


def test_integers_accept_json_integers_and_ascii_digit_strings(spark):
    out = _stage(spark, ['{"num": 7}', '{"num": "12"}', '{"num": ""}', '{"num": 7.0}', '{"num": "1e3"}',
                         '{"num": -5}', '{"num": "-5"}', '{"num": "99999999999"}', '{"num": " 8"}',
                         '{"num": null}', '{}', '{"num": "007"}'])
    assert [out[i]["comic_num"] for i in range(12)] == [7, 12, None, None, None, -5, None, None, None,
                                                        None, None, 7]


def test_text_fields_keep_decoded_values(spark):
    out = _stage(spark, ['{"title": "  Say \\"hi\\"\\n "}', '{"title": ""}', '{"title": 5}',
                         '{"title": {"k": [1, 2]}}', '{"title": null}', '{"title": "Caf\\u00e9 \\ud83d\\ude80"}'])
    assert out[0]["title"] == '  Say "hi"\n '
    assert out[1]["title"] == ""
    assert out[2]["title"] == "5"
    assert out[3]["title"] == '{"k":[1,2]}'
    assert out[4]["title"] is None
    assert out[5]["title"] == "Café 🚀"


def test_invalid_json_counts_as_no_fields(spark):
    out = _stage(spark, ['{"num": 3, "title": "cut', '<html>busy</html>', '[1, 2]', '"text"'])
    for r in out.values():
        assert r["comic_num"] is None and r["title"] is None


def test_legacy_struct_rows(spark):
    payload = {"month": "2", "num": 61, "link": "", "year": "2013", "news": None, "safe_title": "A",
               "transcript": "", "alt": "x", "img": "i", "title": "A", "day": "30"}
    rows = [(payload, 200, T0, "comics_20250101_000000.parquet"),
            ({k: None for k in payload}, 404, T0, "comics_20250101_000000.parquet"),
            (dict(payload, num=2 ** 40, year=""), 200, T0, "comics_20250101_000000.parquet")]
    out = stage_struct_rows(spark.createDataFrame(rows, S.LEGACY_LANDING)).collect()
    assert (out[0]["comic_num"], out[0]["release_year"], out[0]["release_day"]) == (61, 2013, 30)
    assert out[0]["news_section"] is None and out[0]["raw_transcript"] == ""
    assert out[1]["comic_num"] is None and out[1]["http_status"] == 404
    assert out[2]["comic_num"] is None and out[2]["release_year"] is None
    assert out[0]["ingestion_time"] == dt.datetime(2025, 1, 1)


def test_release_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2020, 2, 29), (2021, 2, 29), (2020, 2, 30), (2020, 13, 1), (None, 1, 1),
                                (0, 1, 1), (2020, 1, 0)], "y int, m int, d int")
    got = [r[0] for r in df.select(release_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None]


def test_cost_counts_code_points_and_json_mode_adds_quotes_and_escapes(spark):
    df = spark.createDataFrame([("Red Kite",), ('Say "hi"',), ("Café 🚀",), (None,), ("a\\b\tc",)], "t string")
    rows = df.select(cost_euro(F.col("t")).alias("c"), json_string_literal(F.col("t")).alias("j"),
                     cost_euro(json_string_literal(F.col("t"))).alias("cj")).collect()
    assert [float(r["c"]) if r["c"] is not None else None for r in rows] == [40.0, 40.0, 30.0, None, 25.0]
    assert rows[0]["j"] == '"Red Kite"' and float(rows[0]["cj"]) == 50.0
    assert rows[1]["j"] == '"Say \\"hi\\""' and float(rows[1]["cj"]) == 60.0
    assert rows[2]["j"] == '"Café 🚀"'
    assert rows[4]["j"] == '"a\\\\b\\tc"'


def test_measures_depend_only_on_seed_and_key(spark):
    keys = spark.range(1, 2001).select(F.col("id").alias("k"))
    a = keys.repartition(7).select("k", total_view(F.col("k")).alias("v"), total_rating(F.col("k")).alias("r"))
    b = keys.repartition(3).select("k", total_view(F.col("k")).alias("v"), total_rating(F.col("k")).alias("r"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("v"), F.max("v"), F.min("r"), F.max("r"), F.corr("v", "r")).first()
    assert 0 <= stats[0] and stats[1] <= 10000 and 1.0 <= stats[2] and stats[3] <= 10.0
    assert abs(stats[4]) < 0.1
    other_seed = keys.select(total_view(F.col("k"), seed=7).alias("v")).collect()
    assert sorted(r[0] for r in other_seed) != sorted(r["v"] for r in a.collect())


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_json_text_mode_keeps_quotes_and_escapes(spark):
    out = {}
    bodies = ['{"title": "Red Kite"}', '{"title": "Say \\"hi\\""}', '{"title": 5}', '{"title": null}', '{}',
              '{"title": "Caf\\u00e9"}']
    rows = [(i, b, 200, T0, "20250101_000000", T0) for i, b in enumerate(bodies)]
    for r in stage_text_rows(spark.createDataFrame(rows, S.LANDING), keep=["request_id"],
                             text_mode="json").collect():
        out[r["request_id"]] = r["title"]
    assert out == {0: '"Red Kite"', 1: '"Say \\"hi\\""', 2: "5", 3: None, 4: None, 5: '"Café"'}


def test_json_text_mode_cost_matches_json_mode_cost_job(spark):
    import os
    from panelflow.operators.dimension import build_dimension
    from panelflow.operators.facts import cost_rows, json_mode_cost_rows
    from panelflow.operators.staging import stage_landing_zone
    from panelflow.sources.landing import current_landing, read_landing, read_legacy
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing, legacy = read_landing(spark, folder), read_legacy(spark, folder)
    staged = stage_landing_zone(current_landing(landing), legacy)
    decoded = build_dimension(staged)
    quoted = build_dimension(stage_landing_zone(current_landing(landing), legacy, text_mode="json"))
    # Ties between versions break on the text, and quoted text can order differently,
    # so compare the keys with a single candidate version.
    single = {r[0] for r in staged.where("http_status = 200 and comic_num is not null")
              .groupBy("comic_num").count().where("count = 1").collect()}
    want = {r["comic_num"]: r["cost_euro"] for r in json_mode_cost_rows(decoded).collect()
            if r["comic_num"] in single}
    got = {r["comic_num"]: r["cost_euro"] for r in cost_rows(quoted).collect() if r["comic_num"] in single}
    assert len(got) > 100 and got == want
