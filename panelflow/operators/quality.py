"""The fifteen data tests of the warehouse and their violation lists.

Each check is a DataFrame of violating rows (or values); a test passes when it
has none.  ``quality_report`` evaluates all fifteen and returns one row per
test; only those fifteen rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_MIN, RATING_MAX = 1.0, 10.0

FACT_MEASURES = {"comic_cost": "cost_euro", "comic_views": "total_view",
                 "comic_reviews": "total_rating"}


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows holding NULL in ``col``."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (repeats kept)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL value is below ``lo`` or above ``hi`` (bounds pass)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test: table_name, column_name, check_name, failures, passed.

    Two grouped passes do all fifteen tests: the dimension grouped by key, and
    the three facts, tagged and unioned, grouped by (table, key) with their
    measure checks as conditional counts.  The fact keys then meet the
    distinct dimension keys in one join, so each table is read once however
    many tests it has.
    """
    dim = tables["comic_dim"]
    per_dim_key = dim.groupBy("comic_num").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("safe_title").isNull(), 1)).alias("null_title"))
    dim_row = per_dim_key.agg(
        F.count(F.when(F.col("comic_num").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("comic_num").isNull(), F.col("n"))), F.lit(0)).alias("key_null"),
        F.coalesce(F.sum("null_title"), F.lit(0)).alias("title_null"))
    dim_rows = dim_row.select(F.explode(F.array(
        _test_row("comic_dim", "comic_num", "unique", F.col("unique")),
        _test_row("comic_dim", "comic_num", "not_null", F.col("key_null")),
        _test_row("comic_dim", "safe_title", "not_null", F.col("title_null")))).alias("r")).select("r.*")

    parts = []
    for name, measure in FACT_MEASURES.items():
        m = F.col(measure)
        out_of_range = m.isNotNull() & ~m.between(RATING_MIN, RATING_MAX) if name == "comic_reviews" \
            else F.lit(False)
        parts.append(tables[name].select(F.lit(name).alias("table_name"), F.col("comic_num").cast("bigint").alias("k"),
                                         m.isNull().alias("_m_null"), out_of_range.alias("_m_range")))
    facts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_key = facts.groupBy("table_name", "k").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_m_null"), 1)).alias("m_null"),
        F.count(F.when(F.col("_m_range"), 1)).alias("m_range"))
    dim_keys = dim.select(F.col("comic_num").cast("bigint").alias("k")).where(F.col("k").isNotNull()) \
        .distinct().withColumn("_in_dim", F.lit(True))
    joined = per_key.join(dim_keys, "k", "left")
    per_table = joined.groupBy("table_name").agg(
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("key_null"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("_in_dim").isNull(), F.col("n"))),
                   F.lit(0)).alias("orphans"),
        F.sum("m_null").alias("m_null"), F.sum("m_range").alias("m_range"))
    names = list(FACT_MEASURES)
    all_tables = F.array(*[F.lit(n) for n in names])
    present = per_table.select("table_name")
    # Tables without rows still get their tests (with zero failures).
    grid = present.sparkSession.range(1).select(F.explode(all_tables).alias("table_name"))
    per_table = grid.join(per_table, "table_name", "left").na.fill(0)
    fact_rows = per_table.select(F.explode(F.array(
        _test_row(F.col("table_name"), "comic_num", "unique", F.col("unique")),
        _test_row(F.col("table_name"), "comic_num", "not_null", F.col("key_null")),
        _test_row(F.col("table_name"), "comic_num", "relationships", F.col("orphans")),
        F.when(F.col("table_name") == "comic_views",
               _test_row(F.col("table_name"), "total_view", "not_null", F.col("m_null"))),
        F.when(F.col("table_name") == "comic_reviews",
               _test_row(F.col("table_name"), "total_rating", "not_null", F.col("m_null"))),
        F.when(F.col("table_name") == "comic_reviews",
               _test_row(F.col("table_name"), "total_rating", "accepted_range", F.col("m_range"))))).alias("r")) \
        .where(F.col("r").isNotNull()).select("r.*")
    return dim_rows.unionByName(fact_rows).withColumn("passed", F.col("failures") == 0)


def _test_row(table, column: str, check: str, failures):
    table = F.lit(table) if isinstance(table, str) else table
    return F.struct(table.alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                    failures.cast("bigint").alias("failures"))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in ("comic_dim", "comic_cost", "comic_views", "comic_reviews"):
        parts.append(check_unique(tables[name], "comic_num").select(
            F.lit(name).alias("table_name"), F.col("comic_num").cast("bigint").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts)


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    tests = [("comic_dim", "comic_num"), ("comic_dim", "safe_title"), ("comic_cost", "comic_num"),
             ("comic_views", "comic_num"), ("comic_reviews", "comic_num"),
             ("comic_views", "total_view"), ("comic_reviews", "total_rating")]
    parts = [check_not_null(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                 F.col("comic_num").cast("bigint").alias("comic_num"))
             for t, c in tests]
    return _union(parts)


def orphan_fact_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [check_relationships(tables[name], "comic_num", tables["comic_dim"], "comic_num")
             .select(F.lit(name).alias("table_name"), F.col("comic_num").cast("bigint").alias("comic_num"))
             for name in ("comic_cost", "comic_views", "comic_reviews")]
    return _union(parts)


def rating_range_violations(reviews: DataFrame) -> DataFrame:
    return check_range(reviews, "total_rating", RATING_MIN, RATING_MAX).select(
        F.col("comic_num").cast("bigint").alias("comic_num"), F.col("total_rating"))


def raise_on_failures(report_rows) -> None:
    """Fail the run when a test failed; nothing written is rolled back."""
    failed = [f"{r['table_name']}.{r['column_name']}:{r['check_name']}={r['failures']}"
              for r in report_rows if not r["passed"]]
    if failed:
        raise DataTestFailure("data tests failed: " + ", ".join(failed))


class DataTestFailure(RuntimeError):
    """Raised when a data test finds violations."""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
