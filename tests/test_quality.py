"""The data tests find planted violations in a dirty review fact."""

from panelflow.operators import quality as qx
from panelflow.sources import schemas as S


def _tables(spark):
    dim = spark.createDataFrame([(k, f"t{k}", f"t{k}", None, None, None, None, None, None) for k in (1, 2, 3, 4)],
                                S.DIMENSION)
    reviews = spark.createDataFrame([(1, 1.0), (1, 10.0), (1, 5.0), (2, 0.99), (3, 10.01), (4, None), (9, 5.0),
                                     (None, 5.0), (None, 5.0)], S.REVIEWS)
    cost = spark.createDataFrame([(1, None), (2, None), (3, None), (4, None)], S.COST)
    views = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)], S.VIEWS)
    return {"comic_dim": dim, "comic_cost": cost, "comic_views": views, "comic_reviews": reviews}


def test_report_counts_dirty_review_fact(spark):
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in qx.quality_report(_tables(spark)).collect()}
    assert len(report) == 15
    assert report[("comic_reviews", "comic_num", "unique")] == 1
    assert report[("comic_reviews", "comic_num", "not_null")] == 2
    assert report[("comic_reviews", "comic_num", "relationships")] == 1
    assert report[("comic_reviews", "total_rating", "not_null")] == 1
    assert report[("comic_reviews", "total_rating", "accepted_range")] == 2
    clean = [k for k, v in report.items() if k[0] != "comic_reviews"]
    assert all(report[k] == 0 for k in clean)


def test_violation_lists(spark):
    t = _tables(spark)
    assert sorted(r["total_rating"] for r in qx.rating_range_violations(t["comic_reviews"]).collect()) == [0.99, 10.01]
    assert [(r[0], r[1]) for r in qx.orphan_fact_keys(t).collect()] == [("comic_reviews", 9)]
    unique = qx.unique_key_violations(t).collect()
    assert [(r[0], r[1], r[2]) for r in unique] == [("comic_reviews", 1, 3)]
    nulls = sorted((r[0], r[1]) for r in qx.null_violations(t).collect())
    assert nulls == [("comic_reviews", "comic_num"), ("comic_reviews", "comic_num"),
                     ("comic_reviews", "total_rating")]


def test_failing_test_raises_after_report(spark):
    rows = qx.quality_report(_tables(spark)).collect()
    try:
        qx.raise_on_failures(rows)
    except qx.DataTestFailure as err:
        assert "accepted_range" in str(err)
    else:
        raise AssertionError("expected a failure")
