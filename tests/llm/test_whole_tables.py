"""Values of the whole-table queries against plain Python, over small made-up tables."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from panelflow.llm import queries
from tests.llm.odd_rows import documents, odd_texts, prose

SHARED = prose(50, 20)
TEXTS = odd_texts() + [f"{prose(i, i)}\n\t{SHARED}  {prose(-i, 3)} \n" for i in range(60, 90)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    x = np.random.default_rng(8).normal(size=(90, 6)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)] + [(100, None, 1), (120, [float("nan")] * 6, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_shards_tell_size_and_checksum(spark, folder):
    rows = queries.byte_balanced_shards(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        text = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["law"], r["grown_shard"]) == (len(text) + 1, "bytes", None)
        assert TEXTS[r["doc_id"]] is None or r["text_crc32"] == zlib.crc32(text)
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS))) and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_kept_words_have_the_digest_of_brute_force(spark, folder):
    words = [(t or "").encode().split() for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
           for r in queries.repeated_passages(spark, folder).collect()}
    want = {}
    for i, w in enumerate(words):
        gone = {x for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for x in range(k, k + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert got == want and sum(n for _, n, _ in want.values()) > 400


@pytest.mark.parametrize("query, end", [(queries.packed_documents, 1), (queries.documents_in_fewest_sequences, 0)])
def test_pieces_have_the_checksum_of_their_ids(spark, folder, query, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in TEXTS]
    ends, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(query(spark, folder).collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == ends[r["doc_id"]]
        ends[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:ends[r["doc_id"]]].tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ends == {i: len(x) for i, x in enumerate(ids)}
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 2048


def test_scores_decide_at_seven_tenths(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_best_products_of_stepped_vectors(spark, folder):
    steps = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 64).astype(int)
             for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r["vec_id"] < 100}
    want = {(q, rank, i, -score) for q in range(0, 90, 20) for rank, (score, i) in enumerate(
        sorted((-int(steps[q] @ x), i) for i, x in steps.items() if i != q)[:20], 1)}
    got = queries.most_similar_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
