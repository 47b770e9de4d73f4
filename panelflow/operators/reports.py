"""Reports over the dimension, the facts and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.measures import cost_euro
from panelflow.functions.payload import lower_simple, strip_whitespace
from panelflow.operators.quality import RATING_MAX, RATING_MIN
from panelflow.sources.schemas import DIMENSION_COLUMNS

# ISO weekday names, Monday (1) to Sunday (7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def metrics_by_release_year(mart: DataFrame) -> DataFrame:
    return mart.groupBy(F.year("release_date").alias("release_year")).agg(
        F.count_distinct("comic_num").cast("bigint").alias("comics"),
        F.count(F.lit(1)).cast("bigint").alias("mart_rows"),
        F.sum("cost_euro").cast("decimal(23,1)").alias("total_cost"),
        F.avg("total_view").cast("double").alias("avg_view"),
        F.avg("total_rating").cast("double").alias("avg_rating"))


def top_viewed(dim: DataFrame, views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` comics with the most views (ties to the lower number).

    The limit is the feature: Spark keeps a bounded top-n per partition and
    merges them, so the ranking never sorts the whole table.
    """
    titles = dim.groupBy("comic_num").agg(F.max("safe_title").alias("safe_title"))
    best = views.where(F.col("total_view").isNotNull()).groupBy("comic_num") \
        .agg(F.max("total_view").alias("total_view"))
    cand = titles.join(best, "comic_num", "inner")
    top = cand.orderBy(F.col("total_view").desc(), F.col("comic_num").asc()).limit(n)
    rank = Window.orderBy(F.col("total_view").desc(), F.col("comic_num").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"),
                      F.col("comic_num").cast("bigint"), "safe_title", "total_view")


def top_rated_per_year(dim: DataFrame, reviews: DataFrame) -> DataFrame:
    """Best-rated comic per release year (ties to the lowest number)."""
    years = dim.groupBy("comic_num").agg(F.max("release_date").alias("_d")).where(F.col("_d").isNotNull())
    ratings = reviews.where(F.col("total_rating").between(RATING_MIN, RATING_MAX)) \
        .groupBy("comic_num").agg(F.max("total_rating").alias("rating"))
    rated = years.join(ratings, "comic_num", "inner").withColumn("release_year", F.year("_d"))
    per_year = rated.groupBy("release_year").agg(
        F.max(F.struct(F.col("rating"), (-F.col("comic_num")).alias("neg"))).alias("b"),
        F.count(F.lit(1)).alias("rated_comics"))
    return per_year.select(F.col("release_year").cast("int"), (-F.col("b.neg")).cast("bigint").alias("comic_num"),
                           F.col("b.rating").alias("total_rating"), F.col("rated_comics").cast("bigint"))


def release_weekday_profile(dim: DataFrame) -> DataFrame:
    releases = dim.where(F.col("release_date").isNotNull()).select("comic_num", "release_date").distinct()
    iso = ((F.dayofweek("release_date") + 5) % 7 + 1).cast("int")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return releases.groupBy(iso.alias("weekday")).agg(F.count(F.lit(1)).cast("bigint").alias("comics")) \
        .select("weekday", F.element_at(names, F.col("weekday")).alias("day_name"), "comics")


def release_cadence_gaps(dim: DataFrame) -> DataFrame:
    """Days between consecutive distinct release dates.

    Aggregated to one row per calendar date first; the ordered window then
    runs over dates, a set bounded by the calendar rather than the data.
    """
    per_date = dim.where(F.col("release_date").isNotNull()).groupBy("release_date") \
        .agg(F.count_distinct("comic_num").cast("bigint").alias("comics_on_date"))
    prev = F.lag("release_date").over(Window.orderBy("release_date"))
    return per_date.withColumn("previous_date", prev).where(F.col("previous_date").isNotNull()).select(
        "release_date", "previous_date", F.datediff("release_date", "previous_date").cast("int").alias("gap_days"),
        "comics_on_date")


def transcript_coverage_by_year(dim: DataFrame) -> DataFrame:
    has = F.col("raw_transcript").isNotNull() & (F.length(strip_whitespace(F.col("raw_transcript"))) > 0)
    per = dim.where(F.col("release_date").isNotNull()).groupBy(F.year("release_date").alias("release_year")) \
        .agg(F.count(F.lit(1)).alias("comics"), F.count(F.when(has, 1)).alias("with_transcript"))
    return per.select(F.col("release_year").cast("int"), F.col("comics").cast("bigint"),
                      F.col("with_transcript").cast("bigint"),
                      (F.col("with_transcript") / F.col("comics")).cast("double").alias("coverage"))


def running_view_totals(dim: DataFrame, views: DataFrame) -> DataFrame:
    """Views per release date and their running total (window over dates)."""
    d = dim.where(F.col("release_date").isNotNull()).select("comic_num", "release_date")
    v = views.where(F.col("total_view").isNotNull()).select("comic_num", "total_view")
    per_date = d.join(v, "comic_num", "inner").groupBy("release_date") \
        .agg(F.sum("total_view").cast("double").alias("day_views"))
    upto = Window.orderBy("release_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.withColumn("cumulative_views", F.sum("day_views").over(upto))


def duplicate_titles(dim: DataFrame) -> DataFrame:
    key = lower_simple(strip_whitespace(F.col("title")))
    keyed = dim.select(key.alias("title_key"), "comic_num").where(
        F.col("title_key").isNotNull() & (F.length("title_key") > 0))
    return keyed.groupBy("title_key").agg(
        F.count_distinct("comic_num").cast("bigint").alias("comics"),
        F.min("comic_num").cast("bigint").alias("min_num"),
        F.max("comic_num").cast("bigint").alias("max_num")).where(F.col("comics") >= 2)


def mart_null_measures(dim: DataFrame, cost: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dimension keys missing from at least one fact (NULL fact keys match nothing)."""
    keys = dim.select("comic_num").distinct()
    out = keys
    for fact, flag in ((cost, "no_cost"), (views, "no_view"), (reviews, "no_rating")):
        present = fact.select("comic_num").where(F.col("comic_num").isNotNull()).distinct() \
            .withColumn(flag, F.lit(False))
        out = out.join(present, "comic_num", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))
    return out.where(F.col("no_cost") | F.col("no_view") | F.col("no_rating")).select(
        F.col("comic_num").cast("bigint"), "no_cost", "no_view", "no_rating")


def dim_staging_reconciliation(dim: DataFrame, staging: DataFrame) -> DataFrame:
    staged = staging.where((F.col("http_status") == 200) & F.col("comic_num").isNotNull()) \
        .select(F.col("comic_num").cast("bigint").alias("k")).distinct().withColumn("_s", F.lit(True))
    dims = dim.where(F.col("comic_num").isNotNull()).select(F.col("comic_num").cast("bigint").alias("k")) \
        .distinct().withColumn("_d", F.lit(True))
    joined = staged.join(dims, "k", "full_outer")
    return joined.where(F.col("_s").isNull() | F.col("_d").isNull()).select(
        F.col("k").alias("comic_num"),
        F.when(F.col("_d").isNull(), F.lit("staging_only")).otherwise(F.lit("dim_only")).alias("side"))


def cost_drift(cost: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored costs that differ from 5.0 per character of the current safe title."""
    d = dim.where(F.col("comic_num").isNotNull()).select(F.col("comic_num").alias("_k"), "safe_title")
    pairs = cost.where(F.col("comic_num").isNotNull()).join(d, F.col("comic_num") == F.col("_k"), "inner")
    expected = cost_euro(F.col("safe_title"))
    return pairs.select(F.col("comic_num").cast("bigint"), "cost_euro", expected.alias("expected_cost"),
                        "safe_title").where(~F.col("cost_euro").eqNullSafe(F.col("expected_cost")))


def measure_quantiles(views: DataFrame, reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of views and ratings.

    Greenwald-Khanna sketches merged across partitions; with ``accuracy``
    10000 the rank error is at most n / 10000.
    """
    qs = [0.25, 0.5, 0.75, 0.9]

    def one(df, col):
        v = df.where(F.col(col).isNotNull())
        return v.agg(F.lit(col).alias("measure"), F.count(F.lit(1)).cast("bigint").alias("n"),
                     F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("_p")) \
            .select("measure", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])

    return one(views, "total_view").unionByName(one(reviews, "total_rating"))


def applied_edits(edits: DataFrame, dim: DataFrame) -> DataFrame:
    """Add to each edit (comic_num, column_name, new_value) whether all the comic's rows hold the new value."""
    values = dim.select("comic_num", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in DIMENSION_COLUMNS[1:]])).alias("now")).select("comic_num", "now.*")
    held = edits.join(values, ["comic_num", "column_name"], "left").groupBy("comic_num", "column_name").agg(
        F.bool_and(F.col("value").eqNullSafe(F.col("new_value"))).alias("applied"))
    return edits.join(held, ["comic_num", "column_name"]).select(
        F.col("comic_num").cast("int").alias("comic_num"), "column_name", "old_value", "new_value", "applied")


def raise_on_difference(one: DataFrame, two: DataFrame) -> None:
    """Fail unless two tables hold the same rows equally often.

    Digests of 128 bits are counted, so that whole rows are shuffled only to name one that differs.
    """
    def digests(rows: DataFrame, sign: int) -> DataFrame:
        values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
        return rows.select(*[F.xxhash64(F.lit(seed), *values).alias(f"d{seed}") for seed in (1, 2)],
                           F.lit(sign).alias("n"))

    counts = digests(one, 1).unionByName(digests(two, -1)).groupBy("d1", "d2").agg(F.sum("n").alias("n"))
    if counts.where("n != 0").isEmpty():
        return
    for a, b in ((one, two), (two, one)):
        row = a.exceptAll(b).first()
        if row:
            raise RuntimeError(f"the tables differ, for example in {row}")
