"""Vector search and dedup, shards and the quality classifier on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm import exact_search, quality, sharding, vector_dedup
from tests.llm.odd_rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 12))
    near = base[rng.integers(0, 20, 240)] + rng.normal(size=(240, 12)) * 0.08
    rows = [(i, x.tolist(), int(i % 3)) for i, x in enumerate(np.concatenate((base, near, base[:30])))]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(1000 + i, x, 1) for i, x in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))


def _usable(rows):
    return [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]


def test_search_equals_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 70)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 9)
    steps = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 4).cast("double")))
    steps = steps.filter(exact_search.finite(vectors["embedding"]))
    rows = _usable(steps.collect())
    got = {}
    for r in exact_search.top_k(steps, F.col("vec_id") % 10 == 0, k=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in [r for r in rows if r["vec_id"] % 10 == 0]:
        scores = sorted((-float(np.dot(q["embedding"], r["embedding"])), r["vec_id"]) for r in rows
                        if r["vec_id"] != q["vec_id"] and len(r["embedding"]) == len(q["embedding"]))
        assert sorted(got.get(q["vec_id"], [])) == [(i + 1, v, -s) for i, (s, v) in enumerate(scores[:7])]
    assert exact_search.top_k(steps.limit(0), F.lit(True)).count() == 0


def test_near_vectors_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_LIST", 10)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    rows = vectors.collect()
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(vectors).collect()}
    assert len(got) == len(rows)
    good = [r for r in _usable(rows) if any(r["embedding"]) and r["label"] is not None]
    first = {r["vec_id"]: r["vec_id"] for r in rows}
    linked = []
    for r in good:
        links = [s["vec_id"] for s in good if s["vec_id"] != r["vec_id"] and s["label"] == r["label"]
                 and len(s["embedding"]) == len(r["embedding"]) and np.dot(r["embedding"], s["embedding"])
                 >= 0.93 * np.linalg.norm(r["embedding"]) * np.linalg.norm(s["embedding"])]
        assert got[r["vec_id"]]["n_links"] == len(links)
        linked += [(r["vec_id"], other) for other in links]
    while any(first[a] > first[b] for a, b in linked):
        for a, b in linked:
            first[a] = min(first[a], first[b])
    assert len(linked) > 1000 and {i: r["component_id"] for i, r in got.items()} == first
    assert all(r["kept"] == (first[i] == i) for i, r in got.items())
    for i in [*range(1000, 1006), 2000]:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert got[2001]["component_id"] == 0
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_near_copies_in_many_lists_all_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_LIST", 10)
    rng = np.random.default_rng(3)
    copies = rng.normal(size=24) + rng.normal(size=(600, 24)) * 0.1
    unit = copies / np.linalg.norm(copies, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(copies)],
                                 "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicates(rows).collect()}
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert links.min() > 500 and got == dict(enumerate(links.tolist()))


def test_shards_balance_and_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ITEMS_PER_TASK", 60)  # so that tasks' partitions are combined in turn
    texts = odd_texts()[:8] + [prose(i % 150, 5 + i % 150) for i in range(400)]
    rows = sharding.shard(documents(spark, texts), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    where, sizes, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert where.setdefault(text, r["shard"]) == r["shard"]
        assert r["size"] == len(text.encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(x) == list(range(len(x))) for x in slots)
    assert sharding.shard(documents(spark, []), shards=4).count() == 0


def test_differencing_of_a_known_case():
    places = sharding.difference([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])
    sums = [0, 0]
    for size, place in zip([8, 7, 6, 5, 4], places):
        sums[place[0]] += size
    assert sorted(sums) == [14, 16]  # as Karmarkar and Karp's method gives it


def test_classifier_separates_held_out_texts(spark):
    texts = [prose(i, 40 + i % 50) if i % 2 else " ".join([prose(i, 3)] * 20).upper() for i in range(400)]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None), (9999, 1)], "doc_id long, quality int")
    trees = quality.train(docs, labels.filter("doc_id % 4 < 2 OR doc_id > 400"))
    rows = quality.scored(docs, trees, name="quality_score").collect()
    assert len(rows) == docs.count() and all(0 <= r["quality_score"] <= 1 for r in rows)
    held = [r for r in rows if r["doc_id"] < 400 and r["doc_id"] % 4 >= 2]
    assert np.mean([(r["quality_score"] >= 0.5) == r["doc_id"] % 2 for r in held]) > 0.95
    nothing = quality.scored(docs, quality.train(docs, labels.limit(0)), name="quality_score")
    assert {r["quality_score"] for r in nothing.collect()} == {0.5}
    assert quality.scored(docs.limit(0), trees, name="quality_score").count() == 0
