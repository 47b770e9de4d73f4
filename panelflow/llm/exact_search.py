"""Exact top-k inner products through a vector-approximation file.

Rows and queries meet in pairs of blocks of bounded size.  In each, every
component is known by its cell of a coarse grid first; the cells bound all scores.
Exact vectors are then read from the best bound down, until the k-th result is
certain.  The blocks' results are merged by a ranked limit.

Results in particular cases: vectors that are null, empty or hold null or
non-finite components take no part; only vectors of equal length are compared;
equal scores rank the smaller id first; a query never finds its own id; with fewer
than k candidates all are returned; repeated rows are returned each; an empty
table gives an empty result.  Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
CELLS = 32
#: Queries whose bounds are held at once, and exact vectors read in one step.
AT_ONCE, STEP = 128, 64


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False))), F.lit(False))


def best_of(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, upper: np.ndarray, k: int):
    """Read exact vectors by falling upper bound until none can enter the k best."""
    order = np.argsort(-upper, kind="stable")
    scores = np.zeros(0)
    while len(scores) < len(order) and upper[order[len(scores)]] > -np.inf:
        if len(scores) >= k and upper[order[len(scores)]] < np.partition(scores, -k)[-k]:
            break
        some = order[len(scores):len(scores) + STEP]
        some = some[upper[some] > -np.inf]
        scores = np.concatenate((scores, rows[some] @ query))
    read = order[:len(scores)]
    best = np.lexsort((ids[read], -scores))[:k]
    return ids[read[best]], scores[best]


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        x = np.stack(table.column("vector").to_numpy()).astype(float)
        queries, query_ids, rows, ids = x[asks], ids[asks], x[~asks], ids[~asks]
        found: list[tuple] = []
        if len(rows) and len(queries):
            low = rows.min(0)
            width = np.maximum((rows.max(0) - low) / CELLS, 1e-300)
            cell = np.minimum((rows - low) // width, CELLS - 1)
            # the least and greatest value in each row's cell, from the rows themselves
            least, most = np.full((CELLS, len(low)), np.inf), np.full((CELLS, len(low)), -np.inf)
            where = (cell.astype(int), np.arange(len(low))[None, :])
            np.minimum.at(least, where, rows)
            np.maximum.at(most, where, rows)
            least, most = least[where], most[where]
            for first in range(0, len(queries), AT_ONCE):
                some = queries[first:first + AT_ONCE]
                upper = np.maximum(some, 0) @ most.T + np.minimum(some, 0) @ least.T
                upper[query_ids[first:first + AT_ONCE, None] == ids[None, :]] = -np.inf
                for query, own, bounds in zip(some, query_ids[first:first + AT_ONCE], upper):
                    near, scores = best_of(query, rows, ids, bounds, k)
                    found += zip([own] * len(near), near, scores)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "id", "score"])
    return run


def top_k(vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), id and score of the k best rows for each row that ``asks``."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(asks, F.lit(False)).alias("asks")).filter(
        finite(F.col("vector"))).withColumn("length", F.size("vector"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = n // BLOCK_ROWS + 1, n_queries // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, query: bool) -> DataFrame:
        return df.select("length", "id", "vector", F.lit(query).alias("asks"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    both = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(rows.filter("asks"), "query_block", query_blocks, "row_block", row_blocks, True))
    found = both.groupBy("length", "row_block", "query_block").applyInArrow(
        _search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
