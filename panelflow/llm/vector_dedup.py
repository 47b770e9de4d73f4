"""Near-duplicate embeddings by inverted lists with product-quantised residuals.

Equal vectors of a label are one class.  Coarse centroids, fitted on a bounded
sample, split all classes into inverted lists; the residual to the centroid is
coded by one codeword for each subspace, and its exact coding error is kept.  A
query reads distances from a lookup table.  As a true distance lies within the
coding error of the table's, no pair of a probed list is lost; those left get
their exact cosine.

A query probes every list that can hold a vector within the link distance: those
whose border with its own list is no farther away.  So no link is missed, however
many lists a group of near copies is split over.  Where vectors have no clusters
these are most lists, and the work grows with the square of a label's vectors.

Lists are compared in pairs of blocks of bounded size, so a crowded list is
spread over many tasks.  Each pair of blocks returns one row for a linked vector,
with how many others it links and the first one it reaches, never the links themselves.

Results in particular cases: vectors that are null, zero, or hold null or
non-finite components, and those without a label, link with nothing; only equal
labels and equal lengths are compared; equal vectors always link; repeated rows
count as vectors of their own; rows without an id are left out; an empty table gives
an empty result.  Columns other than the named three are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.llm.components import components
from panelflow.llm.exact_search import finite
from panelflow.llm.tables import in_python, own_names, written

#: Vectors the centroids and codewords are fitted on, at most.
SAMPLE_ROWS = 20_000
ROWS_PER_LIST, MOST_LISTS = 256, 1024
SUBSPACES, CODEWORDS, STEPS = 8, 64, 8
BLOCK_ROWS = 2048


class Index(NamedTuple):
    """Coarse centroids, and codewords for each group of components."""

    centroids: np.ndarray
    codewords: list[np.ndarray]
    parts: list[np.ndarray]


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all rows of y."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1)[None, :], 0)


def _means(x: np.ndarray, k: int) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows of x."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(STEPS):
        nearest = _distances(x, centres).argmin(1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def fit(sample: np.ndarray, lists: int) -> Index:
    """Fit the index on unit vectors."""
    centroids = _means(sample, lists)
    rest = sample - centroids[_distances(sample, centroids).argmin(1)]
    parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
    return Index(centroids, [_means(rest[:, p], CODEWORDS) for p in parts], parts)


def _unit(column: pa.Array) -> np.ndarray:
    x = np.stack(column.to_numpy(zero_copy_only=False)).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _reach(least: float) -> float:
    """Greatest distance of two unit vectors with a cosine of ``least``."""
    return np.sqrt(2 - 2 * least) + 1e-9


def _probes(x: np.ndarray, centroids: np.ndarray, reach: float) -> list[np.ndarray]:
    """Each vector's own list, then the later ones that can hold a vector within ``reach``.

    Earlier lists are left out, as their vectors probe this one.
    """
    near = _distances(x, centroids)
    own = near.argmin(1)
    # the difference of squared distances is twice the centroids' distance times that to the border
    border = 2 * reach * np.sqrt(_distances(centroids, centroids))[own] + 1e-9
    able = near - near[np.arange(len(x)), own][:, None] <= border
    able &= np.arange(len(centroids)) >= own[:, None]
    return [np.flatnonzero(row) for row in able]


def _list(indexes: dict[int, Index], least: float):
    """The lists each vector probes, its own first."""
    def run(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            for n in np.unique(length):
                rows = batch.filter(pa.array(length == n))
                probes = _probes(_unit(rows.column("vector")), indexes[n].centroids, _reach(least))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(probes, pa.list_(pa.int64()))], [*rows.schema.names, "probes"])
    return run


def _first_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of n nodes that each one reaches over the links between a and b."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(indexes: dict[int, Index], least: float):
    """Link the queries and rows of one list that have a cosine of ``least`` or more."""
    reach = _reach(least)

    def run(table: pa.Table) -> pa.Table:
        asks, at_home = table.column("asks").to_numpy(), table.column("at_home").to_numpy()
        ids, first, at = np.unique(table.column("id").to_numpy(), return_index=True, return_inverse=True)
        copies = table.column("copies").to_numpy()[first]
        x = _unit(table.column("vector").combine_chunks())
        index = indexes[x.shape[1]]
        centre = index.centroids[table.column("list")[0].as_py()]
        queries, rows = x[asks] - centre, x[~asks] - centre
        table_distance, error = np.zeros((len(queries), len(rows))), np.zeros(len(rows))
        for part, words in zip(index.parts, index.codewords):
            code = _distances(rows[:, part], words).argmin(1)
            error += ((rows[:, part] - words[code])**2).sum(1)
            table_distance += _distances(queries[:, part], words)[:, code]
        a, b = np.nonzero(np.sqrt(table_distance) - np.sqrt(error)[None, :] <= reach)
        # two vectors of this list ask for each other; one time is enough
        once = ~at_home[asks][a] | (at[asks][a] < at[~asks][b])
        a, b = a[once], b[once]
        linked = np.concatenate([np.zeros(0, bool)] + [
            np.einsum("ij,ij->i", x[asks][a[i:i + 100_000]], x[~asks][b[i:i + 100_000]]) >= least
            for i in range(0, len(a), 100_000)])
        a, b = at[asks][a[linked]], at[~asks][b[linked]]
        others = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        return pa.table({"id": ids, "others": others, "first": ids[_first_reached(a, b, len(ids))]}).filter(
            pa.array(others > 0))
    return run


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links, component_id (smallest linked id) and kept."""
    source = own_names(vectors, id=id_col, vector=vector_col, label=label_col)
    usable = F.col("label").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    classes = written(source.filter(usable).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("vector")), "classes")
    indexes = {}
    # a list is compared within one label, so the largest label decides how many there are
    largest = classes.groupBy("length", "label").count().groupBy("length").agg(F.max("count"))
    for length, n in largest.collect():
        sample = (classes.filter(F.col("length") == length).orderBy(F.xxhash64("id"), "id")
                  .limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks())
        indexes[length] = fit(_unit(sample), min(n // ROWS_PER_LIST + 1, MOST_LISTS))

    unlisted = classes.select("id", "label", "length", "copies", "vector")
    schema = classes.select(unlisted.columns).schema.add("probes", T.ArrayType(T.LongType()))
    listed = written(in_python(unlisted, _list(indexes, least), schema), "lists")
    key = ["label", "length", "list"]
    rows = listed.withColumn("list", F.col("probes")[0])
    queries = listed.withColumn("list", F.explode("probes"))
    blocks = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    sizes = blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), key)

    def dealt(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return df.join(sizes, key).select(
            *key, "id", "copies", "vector", F.lit(asks).alias("asks"), (F.col("list") == F.col("probes")[0]).alias("at_home"),
            F.pmod(F.xxhash64("id"), F.col(f"{own}s")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other))

    both = dealt(rows, "row_block", "query_block", False).unionByName(
        dealt(queries, "query_block", "row_block", True))
    links = written(both.groupBy(*key, "row_block", "query_block").applyInArrow(
        _compare(indexes, least), "id long, others long, first long"), "links")

    others = links.groupBy(F.col("id").alias("class_id")).agg(F.sum("others").alias("others"))
    found = (classes.select("label", "vector", F.col("id").alias("class_id"), "copies")
             .join(others, "class_id", "left")
             .join(components(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
                   .withColumnRenamed("node", "class_id"), "class_id", "left"))
    return source.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "class_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))
