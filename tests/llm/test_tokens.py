"""Token counts, packing and the SentencePiece codec against plain versions of each."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelflow.llm import packing, piece_codec, token_counts
from panelflow.llm.words import slices
from tests.llm.odd_rows import documents, odd_texts, prose


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _longest_first(word: bytes, entries: set[bytes]) -> int:
    n, begin, longest = 0, 0, max(map(len, entries))
    while begin < len(word):
        end = next((e for e in range(min(len(word), begin + longest), begin, -1) if word[begin:e] in entries), None)
        if end is None:
            return 1
        begin, n = end, n + 1
    return n


def test_automaton_counts_like_longest_match_first():
    rng = random.Random(3)
    for _ in range(300):
        entries = [bytes(rng.choices(b" abc", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 9))]
        words = [bytes(rng.choices(b"abc", k=rng.randint(1, 9))) for _ in range(6)]
        ends = np.cumsum([len(w) for w in words])
        got = token_counts.Automaton(entries).count(np.frombuffer(b"".join(words), np.uint8),
                                                    ends - [len(w) for w in words], ends)
        assert got.tolist() == [_longest_first(b" " + w, set(entries)) for w in words]


def test_counts_of_odd_texts(spark):
    path, texts = _vocabulary("byte_bpe_50k.tiktoken"), [t for t in odd_texts() if len(t or "") < 1000]
    entries = set(token_counts.read_vocabulary(path))
    got = token_counts.count_tokens(documents(spark, texts), path).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_tokens"]) for r in got] == [
        (len((t or "").encode().split()), sum(_longest_first(b" " + w, entries) for w in (t or "").encode().split()))
        for t in texts]
    assert token_counts.count_tokens(documents(spark, texts).limit(0), path).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    path = _vocabulary("word_bpe_49k.json")
    texts = odd_texts() + [prose(i, 20 * i) for i in range(40)]
    tokenizer, docs = Tokenizer.from_file(path), documents(spark, texts)
    pieces = packing.token_pieces(docs, path)
    rows = packing.pack(pieces).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[i], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == ids
        assert [r["start"] for r in parts] == np.cumsum([0] + [r["length"] for r in parts])[:-1].tolist()
        assert {r["doc_tokens"] for r in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == np.cumsum([0] + [r["length"] for r in parts])[:-1].tolist()
        assert sum(r["length"] for r in parts) <= packing.CAPACITY
    assert sum(r["length"] for r in rows) > 0.97 * packing.CAPACITY * len(by_sequence)
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def _best_score(codec: piece_codec.Codec, text: str) -> float:
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for begin in range(end):
            entry = codec.pieces.get(text[begin:end])
            if entry:
                best[end] = max(best[end], best[begin] + entry[1])
            elif end == begin + 1:
                best[end] = max(best[end], best[begin] + piece_codec.BYTE_SCORE * len(text[begin].encode()))
    return best[-1]


def test_streaming_finds_the_best_split():
    rng = random.Random(1)
    for _ in range(300):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))): i for i in range(rng.randint(1, 12))}
        codec = piece_codec.Codec(pieces, list(range(1000, 1256)))
        text = "".join(rng.choices("abcdé", k=rng.randint(1, 300)))
        ids = [i for some in codec.stream(text) for i in some]
        score = {v[0][0]: v[1] for v in codec.pieces.values() if v}
        assert sum(score.get(i, piece_codec.BYTE_SCORE) for i in ids) == pytest.approx(_best_score(codec, text))
        assert b"".join(codec.spelled[i] for i in ids).decode() == text


def test_short_stretches_are_searched_together(monkeypatch):
    rng = random.Random(4)
    one_by_one, stream = [], piece_codec.Codec.stream
    monkeypatch.setattr(piece_codec.Codec, "stream", lambda self, text: one_by_one.append(text) or stream(self, text))
    for _ in range(60):
        pieces = {"".join(rng.choices("▁abé日", k=rng.randint(1, 4))): i for i in range(rng.randint(1, 30))}
        codec = piece_codec.Codec(pieces, list(range(1000, 1256)))
        texts = ["".join(rng.choices("  abcé日本▁🙂\n", k=rng.randint(0, 90))) for _ in range(20)] + [None, "ab" * 100]
        one_by_one.clear()
        got = [(ids[firsts[i]:firsts[i + 1]].tolist()) for some in slices(pa.array(texts))
               for ids, firsts in [codec.encode(some)] for i in range(len(firsts) - 1)]
        assert all(len(x.encode()) > piece_codec.SHORT for x in one_by_one) and "ab" * 100 in one_by_one
        for text, ids in zip(texts, got, strict=True):
            assert b"".join(codec.spelled[i] for i in ids).decode() == (text or "")
            parts = re.findall(" *[^ ]+| +$", text or "")
            assert ids == [i for part in parts for some in stream(codec, part) for i in some]


def test_long_unspaced_text_is_committed_early():
    codec = piece_codec.Codec.load(_vocabulary("piece_bpe_32k.model"))
    parts = list(codec.stream(prose(2, 2000).replace(" ", "")))
    assert len(parts) > 50 and max(map(len, parts)) < 300


def test_ids_decode_to_the_same_texts(spark):
    path = _vocabulary("piece_bpe_32k.model")
    docs = documents(spark, odd_texts() + ["  two  spaces \n", " "])
    encoded = piece_codec.encode(docs, path)
    texts = piece_codec.decode(encoded, path).withColumnRenamed("text", "decoded")
    rows = docs.join(texts, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "decoded").collect()
    assert len(rows) == docs.count() and all(r["text"] == r["decoded"] for r in rows)
    assert piece_codec.encode(docs.limit(0), path).count() == 0


def test_the_sentencepiece_library_reads_the_ids(spark):
    from sentencepiece import SentencePieceProcessor
    path = _vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [prose(i, 40) for i in range(20)] + ["two  spaces", "no break é日本🙂", "Line\nbreak\tand tab", "x" * 3000]
    encoded = piece_codec.encode(documents(spark, texts), path).collect()
    assert {r["doc_id"]: library.decode(list(r["ids"])) for r in encoded} == dict(enumerate(texts))
