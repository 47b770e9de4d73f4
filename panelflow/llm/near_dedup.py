"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

Each document's distinct word runs are hashed into ``BANDS * ROWS`` bins in
rounds: a round throws every run into one random bin, and a bin keeps its least
(round, hash) value.  After as many rounds as there are bins, the missing bins
are filled in turn, so every coordinate holds a value, and two sketches agree in
a coordinate with the probability of the sets' Jaccard similarity.  Documents
that agree in a whole band are candidates; a link needs the exact similarity of
the full sets.  With 40 bands of 5 rows a pair at similarity 0.8 is missed with
probability 1e-7.

Results in particular cases: null or empty texts have an empty set and link with
nothing; a text of fewer words than a run is one run as a whole; equal sets are
one class and always link; repeated rows of an id count once per row but share
their component; rows without an id are left out; an empty table gives an empty
result.  Columns other than the named id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.components import components
from panelflow.llm.tables import in_python, own_names, written
from panelflow.llm.words import find_words, mix, salts, shingle_set, slices

BANDS, ROWS = 40, 5
#: Texts in a block; two blocks are compared at once.
BLOCK_ROWS = 256
#: Pairs of one hub that are compared in one task.
HUB_ROWS = 2000


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The fast similarity sketch of a set of 64-bit hashes (not empty)."""
    full = np.uint64(2**64 - 1)
    bins = np.full(size, full)
    at_once = max(1, min(size, round(1.5 * size * np.log(size) / len(items))))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)
        thrown = mix(items[None, :] ^ salts(size)[rounds.astype(np.int64)][:, None])
        place = (thrown % np.uint64(size)).astype(np.int64)
        value = (rounds[:, None] << np.uint64(52)) | (mix(thrown) >> np.uint64(12))
        np.minimum.at(bins, place.ravel(), value.ravel())
        if (bins != full).all():
            return bins
    for i in np.flatnonzero(bins == full):
        bins[i] = (np.uint64(size + i) << np.uint64(52)) | (
            mix(items ^ salts(2 * size)[size + i]) >> np.uint64(12)).min()
    return bins


def _signatures(width: int):
    def run(batches):
        weights = salts(ROWS, 7)
        for batch in batches:
            column = batch.column("text")
            n, low, high, bands = [], [], [], []
            for texts in slices(column):
                words = find_words(texts, lower=True)
                for a, b in zip(words.firsts[:-1], words.firsts[1:]):
                    items = shingle_set(words.codes[a:b], width)
                    n.append(len(items))
                    low.append(int(mix(items).sum().astype(np.int64)) if len(items) else None)
                    high.append(int(np.bitwise_xor.reduce(mix(items + np.uint64(9))).astype(np.int64))
                                if len(items) else None)
                    bands.append((mix((sketch(items).reshape(BANDS, ROWS) * weights).sum(1))
                                  .astype(np.int64)) if len(items) else None)
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": pa.array(n, pa.int64()),
                "low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})
    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            items = []
            for texts in slices(batch.column("text")):
                codes, firsts = find_words(texts, lower=True)[2:]
                items += [shingle_set(codes[a:b], width).tobytes() for a, b in zip(firsts, firsts[1:])]
            yield pa.record_batch({"id": batch.column("id"), "items": pa.array(items, pa.binary())})
    return run


def _similar(percent: int):
    """Keep the pairs whose full sets are similar enough."""
    def run(batches):
        for batch in batches:
            linked = []
            for one, two in zip(batch.column("hub_items"), batch.column("items")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _connected(percent: int):
    """Compare all texts of a block exactly; give each linked text the first one it reaches."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("items")]
        sizes = np.array([len(x) for x in sets])
        _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        shared = counts > 1
        item, row = (np.cumsum(shared) - 1)[item[shared[item]]], row[shared[item]]
        order = np.argsort(item, kind="stable")
        item, row = item[order], row[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(item, [first, first + 4096])
            holds = np.zeros((len(ids), 4096), np.float32)
            holds[row[a:b], item[a:b] - first] = 1
            common += holds @ holds.T
        links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(ids))
        while True:
            least = np.where(links, label[None, :], len(ids)).min(1)
            if (least >= label).all():
                break
            label = np.minimum(label, least)
        return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(ids))))
    return run


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pair all members of each bucket with its hub, the one that meets most others.

    A text that many were copied from shares more bands with the copies than they
    share with each other, so the hub links most of a bucket at once.
    """
    hub = members.groupBy("bucket").agg(
        F.max(F.struct("degree", (-F.col("id")).alias("least"))).alias("hub"))
    hub = hub.select("bucket", (-F.col("hub.least")).alias("a"))
    return members.join(hub, "bucket").select("a", F.col("id").alias("b")).filter("a <> b").distinct()


def _with_hub_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sets of both texts; the pairs of a hub with very many members are split into parts."""
    crowded = written(pairs.groupBy("a").agg(F.floor(F.count("*") / HUB_ROWS).alias("more")).filter("more > 0"), "hubs")
    more = F.coalesce("more", F.lit(0))
    members = pairs.join(crowded, "a", "left").select("a", "b", F.pmod(F.xxhash64("b"), more + 1).alias("part"))
    hubs = (sets.withColumnsRenamed({"id": "a", "items": "hub_items"}).join(crowded, "a", "left")
            .select("a", "hub_items", F.explode(F.sequence(F.lit(0).cast("long"), more)).alias("part")))
    return (members.join(sets.withColumnRenamed("id", "b"), "b").join(hubs, ["a", "part"])
            .select("a", "b", "hub_items", "items"))


def _open_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks in which each bucket's texts outside its largest component meet all its texts.

    Members of one component need no comparison with each other, so those of the
    largest, mostly nearly all, are copied once for every block of the few others.
    """
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component_id", "id").alias("component"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.sum("size").alias("all"),
        (F.sum("size") - F.max("size")).alias("others")).filter("others > 0")
    rows = grouped.join(mixed, "bucket").select(
        "bucket", "id", (F.col("component") != F.col("largest")).alias("other"),
        F.floor((F.col("others") - 1) / BLOCK_ROWS).alias("last_other"),
        F.floor((F.col("all") - 1) / BLOCK_ROWS).alias("last"))

    def own(last: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(last) + 1)

    def each(last: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), last))

    return (rows.select("bucket", "id", each("last_other").alias("block"), own("last").alias("with"))
            .union(rows.filter("other").select("bucket", "id", own("last_other"), each("last"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest linked id) and kept.

    ``width`` words make a run; documents link at ``percent`` Jaccard similarity.

    Buckets of candidates are never expanded into rows of pairs.  First every
    bucket compares its members with one hub, and buckets whose members are then
    all connected are done.  In the others the texts outside the largest component are
    compared exactly with all, in blocks of bounded size that return one row for each
    linked text, so no link between different components is lost.
    """
    source = own_names(docs, id=id_col, text=text_col)
    signed = written(in_python(source, _signatures(width),
                               "id long, n_shingles long, low long, high long, bands array<long>"),
                     "signatures")
    digest = ["n_shingles", "low", "high"]
    classes = signed.filter("n_shingles > 0").groupBy(*digest).agg(
        F.min("id").alias("class_id"), F.first("bands").alias("bands"))
    members = classes.select(F.col("class_id").alias("id"), F.posexplode("bands").alias("band", "value"))
    members = members.select("id", F.xxhash64("band", "value").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(members.join(shared, "bucket"), "buckets")
    degree = members.groupBy("id").agg(F.sum("size").alias("degree"))
    members = written(members.select("bucket", "id").join(degree, "id"), "buckets")

    sets = written(in_python(source.join(degree.select("id"), "id", "left_semi"), _sets(width),
                             "id long, items binary").dropDuplicates(["id"]), "sets")
    links = written(in_python(_with_hub_sets(written(_hub_pairs(members), "hub-pairs"), sets), _similar(percent),
                              "a long, b long"), "links")
    groups = written(components(links), "groups")
    rest = _open_blocks(members, groups)
    more = written(rest.join(sets, "id").groupBy("bucket", "block", "with").applyInArrow(
        _connected(percent), "a long, b long"), "links")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
                        .union(more))

    result = signed.drop("bands").join(classes.drop("bands"), digest, "left")
    result = result.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    return result.select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "class_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))
