"""Collocations, source divergence and exchange packing against plain versions of each."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm import collocations, divergence, swap_packing, tables
from tests.llm.odd_rows import documents, odd_texts, prose


def _made_up(n: int) -> list[str]:
    """Sentences over few words, so that phrases repeat."""
    rng = random.Random(6)
    words = ["Red", "red", "kite", "é", "sea", "of", "the", "old", "x-y", "<b>"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ?! "])
                    for _ in range(rng.randint(0, 60))) for _ in range(n)]


def _phrases(docs, least, widest, top, covered):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for r in docs:
        lang = r["lang"] or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for width in range(1, widest + 1):
                counts[lang].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(x) > len(phrase) and 100 * n >= covered * a and n >= least
                   and any(x[i:i + len(phrase)] == phrase for i in range(len(x))) for x, n in f.items()):
                continue
            cuts = [(1000 * a * total[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,widest,top,covered", [(4, 5, 2000, 100), (2, 3, 7, 80), (9, 4, 50, 100)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, widest, top, covered):
    monkeypatch.setattr(collocations.slices, "__defaults__", (4000,))  # so that several shards exist
    docs = documents(spark, odd_texts()[:8] + _made_up(120)).repartition(3)
    got = collocations.collocations(docs, least=least, widest=widest, top=top, covered=covered).collect()
    assert sorted(map(tuple, got)) == _phrases(docs.collect(), least, widest, top, covered)
    assert got


def test_tasks_report_at_most_one_phrase_for_a_word(spark, monkeypatch):
    sent = []

    def in_python(df, function, schema):
        rows = tables.in_python(df, function, schema)
        if "text" in df.columns:
            sent.append(rows)
        return rows

    monkeypatch.setattr(collocations, "in_python", in_python)
    # every run of two to five words is common, but no run repeats within a text
    docs = documents(spark, [" ".join(f"w{i}" for i in range(50))] * 4).withColumn("lang", F.lit("en")).repartition(4)
    monkeypatch.setattr(collocations.slices, "__defaults__", (1,))
    counts = collocations.phrase_counts(docs, least=4)
    assert counts.filter("width > 0").count() == 50 + 49 + 48 + 47 + 46
    assert sent and all(rows.count() <= 4 * (50 + 1) for rows in sent)


def test_rare_words_make_no_phrase_where_all_pairs_are_marked(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_marks", lambda pairs: np.full(collocations.MARKS // 8, 255, np.uint8))
    docs = documents(spark, [f"of the r{i} sea of the" for i in range(9)]).withColumn("lang", F.lit("en"))
    got = collocations.phrase_counts(docs, least=9).filter("width > 1").collect()
    assert sorted((r["phrase"], r["n"]) for r in got) == [("of the", 18), ("sea of", 9), ("sea of the", 9)]


def test_collocations_of_nothing(spark):
    assert collocations.collocations(documents(spark, [None, "", " . "])).count() == 0
    assert collocations.collocations(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("shortest,longest,count", [(500, 1100, 400), (300, 900, 400), (1, 2048, 900), (2048, 2049, 5)])
def test_exchanges_empty_bins_of_a_best_fit(shortest, longest, count):
    rng = random.Random(longest)
    lengths = [rng.randrange(shortest, longest) for _ in range(count)]
    start = swap_packing.best_fit(lengths, 2048)
    bins = swap_packing.pack_items(lengths, 2048)
    assert sorted(i for own in bins for i in own) == list(range(count))
    assert all(sum(lengths[i] for i in own) <= 2048 for own in bins)
    assert len(bins) < len(start) or len(bins) <= -(-sum(lengths) // 2048) + count // 100


def test_whole_documents_are_packed_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    from panelflow.llm import packing
    monkeypatch.setattr(swap_packing, "GROUP_PIECES", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + [prose(i, 20 * i) for i in range(60)]
    docs = documents(spark, texts)
    pieces = packing.token_pieces(docs, path, end_id=0, cut=swap_packing.whole_lengths)
    rows, tokenizer = swap_packing.pack(pieces).collect(), Tokenizer.from_file(path)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == ids
        assert [r["length"] for r in parts[:-1]] == [2048] * (len(parts) - 1) and parts[-1]["length"] <= 2048
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == np.cumsum([0] + [r["length"] for r in parts])[:-1].tolist()
        assert parts[-1]["offset"] + parts[-1]["length"] <= 2048
    assert swap_packing.pack(pieces.limit(0)).count() == 0


def test_ids_of_odd_words_equal_the_tokenizer():
    import pyarrow as pa

    from panelflow.llm.packing import WordIds
    from panelflow.llm.words import slices
    encoder = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, signs = random.Random(1), "İक़aHtTwyj.,;:!?'sSdD ̱̈̊éÉßΣσ日12-<>≠́\t\nA"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += ["a<|endoftext|>b", "<|ENDOFTEXT|>", "<|endOftext|>", "x<|startoftext|>.", "<|endoftext|", "T|", ""]
    for some in slices(pa.array(texts)):
        ids, firsts = encoder.of(some)
        for i, (a, b) in enumerate(zip(firsts, firsts[1:])):
            assert encoder.tokenizer.encode(texts[some.first + i], add_special_tokens=False).ids == ids[a:b].tolist()


def _divergence(docs, least_docs, top):
    counts, held, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for r in docs:
        lang, source = r["lang"] or "", r["source"] or ""
        groups.add((lang, source))
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang, source].update(terms)
        held.update((lang, t) for t in set(terms))
    out = []
    for lang in {x for x, _ in groups}:
        kept = {t for (x, t), n in held.items() if x == lang and n >= least_docs}
        own = {s: {t: counts[x, s][t] for t in kept} for x, s in groups if x == lang}

        def price(count, some):
            return 1 + 10**9 * (count + 5) // (sum(some.values()) + 5 * len(kept))

        everything = {t: sum(c[t] for c in own.values()) for t in kept}
        for source, c in own.items():
            pairs = [(-sum(abs(price(c[t], c) - price(d[t], d)) for t in kept), other.encode())
                     for other, d in own.items() if other != source]
            terms = [(price(everything[t], everything) - price(c[t], c), t.encode()) for t in kept
                     if c[t] and price(c[t], c) > price(everything[t], everything)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least_docs,top", [(3, 50), (8, 2), (10_000, 50)])
def test_divergence_equals_brute_force(spark, monkeypatch, least_docs, top):
    monkeypatch.setattr(divergence, "TASK_TERMS", 7)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    docs = documents(spark, odd_texts()[:8] + _made_up(90)).withColumn(
        "source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 6))).repartition(3)
    got = divergence.divergence(docs, least_docs=least_docs, top_terms=top).collect()
    assert sorted(map(tuple, got)) == _divergence(docs.collect(), least_docs, top) and got
    assert divergence.divergence(docs.limit(0)).count() == 0
