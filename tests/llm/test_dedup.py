"""Deduplication operators against brute force over small made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm import near_dedup, site_lines, substring_dedup
from panelflow.llm.components import components
from panelflow.llm.words import find_words, slices
from tests.llm.odd_rows import documents, odd_texts, prose


def _edited(text: str, every: int, seed: int) -> str:
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"w{seed}x{i}"
    return " ".join(words)


def _smallest_linked(linked: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_words_equal_split_by_bytes():
    import pyarrow as pa
    texts = odd_texts()
    found = []
    for part in slices(pa.array(texts), 1000):
        words, data = find_words(part), part.data.tobytes()
        spans = [data[a:b] for a, b in zip(words.starts, words.ends)]
        found += [spans[a:b] for a, b in zip(words.firsts, words.firsts[1:])]
    assert found == [(t or "").encode().split() for t in texts]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(1000, i) for i in range(1001, 1300)] + [
        (rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(70)] + [(7, 7), (None, 3)]
    real = [(a, b) for a, b in edges if a is not None and a != b]
    want = _smallest_linked(real, sorted({x for e in real for x in e}))
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["component_id"] for r in got} == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)  # so that groups are split over several blocks
    base = [prose(s, 90) for s in range(10, 14)]
    texts = odd_texts() + base + [_edited(base[i % 4], every, i) for i in range(60) for every in (25 + i,)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, width=4).collect()}

    def runs(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [runs(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _smallest_linked(linked, list(range(len(sets))))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_agree_like_the_sets():
    items = np.random.default_rng(1).integers(0, 2**63, 1200).astype(np.uint64)
    agree = np.mean([(near_dedup.sketch(items[i:i + 800]) == near_dedup.sketch(items[i + 100:i + 900])).mean()
                     for i in range(0, 300, 10)])
    assert abs(agree - 700 / 900) < 0.05
    assert len(np.unique(near_dedup.sketch(items[:1]))) == near_dedup.BANDS * near_dedup.ROWS


@pytest.mark.parametrize("fan", [256, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, fan):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 40_000)  # so that several buckets and homes exist
    monkeypatch.setattr(substring_dedup, "FAN", fan)  # few, so that they are dealt to in several steps
    shared, rng = prose(3, 40), random.Random(4)
    texts = odd_texts() + [" ".join([prose(s, rng.randint(0, 30)), *shared.split()[rng.randint(0, 20):], prose(-s, 9)])
                           for s in range(20, 50)] + [prose(7, 12), prose(7, 12), prose(8, 13), prose(8, 13)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in substring_dedup.cut_repeats(docs).collect()}
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        assert got[i]["text"].encode().split() == [x for k, x in enumerate(w) if k not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert sum(r["n_words"] for r in got[i]["repeats"]) == len(gone)
        if not gone:
            assert got[i]["text"] == (texts[i] or "")
    assert substring_dedup.cut_repeats(docs.limit(0)).count() == 0


def test_rows_of_a_slice_do_not_grow_with_the_buckets():
    codes = np.random.default_rng(3).integers(0, 2**63, 200_000).astype(np.uint64)
    for n in (200, 20_000, 3_000_000):
        dealt = substring_dedup._deal(np.arange(len(codes)) // 50, substring_dedup._short(codes, n),
                                      codes % 7 == 0, n, substring_dedup.spans(n)[0])
        assert 0 < len(dealt) <= substring_dedup.FAN


def test_homes_equal_the_sql_hash(spark):
    ids = [0, 1, -5, 2**62, 123456789]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").select(F.pmod(F.xxhash64("id"), F.lit(17)))
    assert [r[0] for r in rows.collect()] == substring_dedup.homes(np.array(ids), 17).tolist()


def test_boilerplate_goes_by_share_of_the_site(spark):
    footer = "All rights reserved"
    texts = [f"{prose(i, 5)}\n\n{footer if i % 2 else 'own ' + str(i)}\n{'rare' if i < 3 else prose(-i, 3)}" for i in range(40)]
    docs = documents(spark, texts + [None, ""]).withColumn("source", F.when(F.col("doc_id") != 39, F.lit("site")))
    got = {r["doc_id"]: r for r in site_lines.drop_boilerplate(docs, F.col("source")).collect()}
    assert len(got) == 42 and got[40]["text"] is None and got[41]["text"] == ""
    assert got[39]["text"] == texts[39]  # no site
    for i in range(39):
        assert got[i]["text"] == texts[i].replace(f"\n{footer}", "")
        assert got[i]["item"] == i and got[i]["id"] == "x"
    assert site_lines.drop_boilerplate(docs.limit(0), F.col("source")).columns == docs.columns


def test_the_share_decides_on_small_sites_too(spark):
    pages = documents(spark, [f"menu\nown {i}" + "\nhalf" * (i < 2) for i in range(10)] + ["alone\nmenu"])
    site = F.when(F.col("doc_id") < 10, "small").otherwise("single")
    for ratio, kept in ((0.1, "own 0"), (0.2, "own 0\nhalf")):
        got = {r["doc_id"]: r["text"] for r in site_lines.drop_boilerplate(pages, site, ratio=ratio).collect()}
        assert (got[0], got[5], got[10]) == (kept, "own 5", "alone\nmenu")


def test_html_becomes_lines(spark):
    page = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><!-- ad -->"
            "<nav><li><a href='/x'>Home</a></li></nav><p>One <b>two</b><br>three</p></body></html>")
    rows = spark.createDataFrame([(page,), (None,), ("",)], "html string").select(site_lines.html_lines(F.col("html")))
    assert [r[0] for r in rows.collect()] == ["T\nHome\nOne two\nthree", None, ""]
