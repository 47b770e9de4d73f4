"""Phrases whose words occur together far more often than apart.

Texts are cut into shards of about ``SLICE_BYTES``.  Each shard gets an FM-index over
word ids: the Burrows-Wheeler transform of its words, in which a phrase's interval grows
by the word before it.  All phrases of a shard grow at once, and Spark sums their counts
over the shards.

Words are counted first, then pairs, then longer runs.  Common words get numbers, which
name the phrases made of them, so that only phrases common in the whole corpus are
spelled out, and once each.  A phrase grows only over common words and pairs, as no
common phrase holds a rare one.  A shard reports each run once, at its full length, so
at most one row for a word of text; Spark counts the shorter endings from these.

Common pairs are marked in a bitmap of fixed size.  It never hides a common pair; chance
marks only add rows, which the sums drop.  Tasks also hold 8 bytes for each common word.

Results in particular cases: a null language counts as ``und``; null and empty texts
hold no words; texts of any length are searched whole; a repeated row counts again; an
empty table gives an empty result.  Columns other than the named ones are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, written
from panelflow.llm.words import Texts, find_words, mix, name_codes, slices, spelled

#: Bits that mark the common pairs: 8 MB, whatever the corpus.
MARKS = 1 << 26
#: The largest prime below that, by which pairs are dealt over the bits.
SLOTS = MARKS - 5
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BETWEEN = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


class Index:
    """FM-index of a sequence of ids, its rotations sorted by their first ``depth`` ids."""

    def __init__(self, ids: np.ndarray, depth: int):
        key, width = ids, 1
        while width < depth:
            rank = ids if width == 1 else np.unique(key, return_inverse=True)[1]
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
            width *= 2
        self.order = np.argsort(key, kind="stable")
        self.before = ids[self.order - 1]
        self.seen = np.sort(self.before * len(ids) + np.arange(len(ids)))

    def step(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the rows of each id, followed by what begins at a row of ``starts``, begin."""
        return np.searchsorted(self.seen, ids * len(self.order) + starts)


class Common(NamedTuple):
    """What is common in the whole corpus: sorted hashes of words, and a bitmap of pairs once they are counted."""

    words: np.ndarray
    pairs: np.ndarray | None = None

    @property
    def base(self) -> int:
        """One more than the largest number of a word."""
        return len(self.words) + 1

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word, from 1; 0 for rare ones."""
        at = np.searchsorted(self.words, codes)
        found = (at < len(self.words)) & (np.append(self.words, np.uint64(0))[at] == codes)
        return np.where(found, at + 1, 0)

    def marked(self, keys: np.ndarray) -> np.ndarray:
        """Which pairs are marked: all common ones, and by chance a few others."""
        slot = keys % SLOTS
        return (self.pairs[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


class Phrases(NamedTuple):
    """Phrases of one width: first rows in the index, counts, and the place of one occurrence."""

    starts: np.ndarray
    counts: np.ndarray
    places: np.ndarray


class Shard:
    """The words of some texts as ids, 0 after each piece, with their index."""

    def __init__(self, texts: Texts, languages: np.ndarray, depth: int, known: Common | None = None):
        words = find_words(texts, lower=True, between=BETWEEN)
        self.texts, self.words, self.depth = texts, words, depth
        self.rows = np.repeat(np.arange(len(languages)), np.diff(words.firsts))
        own = mix(words.codes ^ languages[self.rows])
        self.codes, self.first_words, ids = np.unique(own, return_index=True, return_inverse=True)
        self.known, self.numbers = known, known.numbers(self.codes) if known else None
        ended = np.concatenate(([0], np.cumsum(ENDS_PIECE[texts.data])))[words.starts]
        new = np.concatenate(([False], (np.diff(ended) > 0) | (np.diff(self.rows) > 0)))[:len(ids)]
        place = np.arange(len(ids)) + np.cumsum(new)
        self.ids = np.zeros(len(ids) + int(new.sum()) + 1, np.int64)
        self.ids[place] = ids + 1

    @functools.cached_property
    def index(self) -> Index:
        return Index(self.ids, self.depth)

    def keys(self, places: np.ndarray, width: int) -> list[np.ndarray]:
        """The phrases of common words that begin at some places, named by their words' numbers.

        The last word comes first, and two numbers make one key.
        """
        numbers = [self.numbers[self.ids[places + i] - 1] for i in reversed(range(width))] + [0]
        return [numbers[i] * self.known.base + numbers[i + 1] for i in range(0, width, 2)]

    def begins_common(self, places: np.ndarray, width: int) -> np.ndarray:
        """Whether the word at each place, and the pair if there are two words, is common in the corpus."""
        common = self.numbers[self.ids[places] - 1] > 0
        if width > 1 and self.known.pairs is not None:
            common[common] = self.known.marked(self.keys(places[common], 2)[0])
        return common

    def single(self) -> Phrases:
        """Every word as a phrase."""
        counts = np.bincount(self.ids, minlength=len(self.codes) + 1)
        starts = (np.cumsum(counts) - counts)[1:]
        return Phrases(starts, counts[1:], self.index.order[starts])

    def grown(self, phrases: Phrases, width: int) -> tuple[Phrases, np.ndarray]:
        """All phrases one word longer to the left that begin with a common word and pair.

        Also how often each of the given phrases occurs without growing.
        """
        first = np.cumsum(phrases.counts) - phrases.counts
        owner = np.repeat(np.arange(len(first)), phrases.counts)
        row = np.arange(len(owner)) + (phrases.starts - first)[owner]
        order = np.argsort(owner * (len(self.codes) + 1) + self.index.before[row], kind="stable")
        row, ids = row[order], self.index.before[row[order]]  # by phrase, then by the word before it
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(ids) != 0) | (np.diff(owner) != 0))))[:len(ids)]
        counts = np.diff(np.append(begins, len(ids)))
        owner, ids, places = owner[begins], ids[begins], self.index.order[row[begins]] - 1
        whole = np.flatnonzero(ids > 0)
        kept = whole[self.begins_common(places[whole], width + 1)]
        owner, counts = owner[kept], counts[kept]
        alone = phrases.counts - np.bincount(owner, counts, len(first)).astype(np.int64)
        return Phrases(self.index.step(ids[kept], phrases.starts[owner]), counts, places[kept]), alone

    def spell(self) -> pa.Array:
        """Every word once, in the order of ``single``."""
        starts, ends = self.words.starts[self.first_words], self.words.ends[self.first_words]
        return spelled(self.texts, starts, ends, lower=True).cast(pa.string())


def _shards(batches, depth: int, known: Common | None = None) -> Iterator[tuple[Shard, list[str]]]:
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        codes = name_codes(languages, "und")
        for texts in slices(batch.column("text")):
            yield (Shard(texts, codes[texts.first:texts.last], depth, known),
                   ["und" if x is None else x for x in languages[texts.first:texts.last]])


def _words(batches) -> Iterator[pa.RecordBatch]:
    """Counts of every word, and of all words of each language as the empty phrase."""
    for shard, languages in _shards(batches, 1):
        names, at = np.unique(languages, return_inverse=True)
        total = np.bincount(at[shard.rows], minlength=len(names))
        langs = pa.array(names.tolist(), pa.string())
        yield pa.record_batch({"lang": langs, "phrase": pa.array([""] * len(names)), "n": pa.array(total, pa.int64())})
        yield pa.record_batch({"lang": langs.take(pa.array(at[shard.rows[shard.first_words]])), "phrase": shard.spell(),
                               "n": pa.array(shard.single().counts, pa.int64())})


def _word_codes(batch: pa.RecordBatch) -> np.ndarray:
    """The hash that shards give to each word of a table."""
    codes = [find_words(texts, between=BETWEEN).codes for texts in slices(batch.column("phrase"))]
    return mix(np.concatenate(codes or [np.zeros(0, np.uint64)]) ^ name_codes(batch.column("lang").to_pylist()))


def _coded(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"code": pa.array(_word_codes(batch).view(np.int64))})


def _numbered(known: Common):
    """The number by which phrases name each common word."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch({"number": pa.array(known.numbers(_word_codes(batch)), pa.int64()),
                                   "lang": batch.column("lang"), "word": batch.column("phrase")})
    return run


def _counted(first: int, last: int, known: Common):
    """Counts of the runs of common words that end at each word, as long as they can be.

    A run has ``first`` to ``last`` words.  Its shorter endings are not counted again.
    """
    def run(batches):
        for shard, _ in _shards(batches, last - 1, known):
            phrases = shard.single()
            common = shard.begins_common(phrases.places, 1)
            phrases = Phrases(*[x[common] for x in phrases])
            for width in range(1, last + 1):
                longer, alone = shard.grown(phrases, width) if width < last else (None, phrases.counts)
                if width >= first:
                    ends = np.flatnonzero(alone)
                    keys = shard.keys(phrases.places[ends], width)
                    keys += [np.zeros(len(ends), np.int64)] * ((last + 1) // 2 - len(keys))
                    yield pa.record_batch({f"key{i}": pa.array(key, pa.int64()) for i, key in enumerate(keys)}
                                          | {"n": pa.array(alone[ends], pa.int64())})
                phrases = longer
    return run


def _marks(pairs: DataFrame) -> np.ndarray:
    """A bitmap of some pairs."""
    slot = F.pmod("key0", F.lit(SLOTS)) + 1
    maps = (pairs.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    bits = np.zeros(MARKS // 8, np.uint8)
    for part, some in maps.collect():  # at most MARKS bits in all
        bits[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def _endings(runs: DataFrame, width: int, keys: list[str], base: int) -> DataFrame:
    """The last words of each run that has as many."""
    whole, odd = divmod(width, 2)
    cut = [F.expr(f"{keys[whole]} - {keys[whole]} % {base}L").alias(keys[whole])] if odd else []
    none = [F.lit(0).cast("long").alias(key) for key in keys[whole + odd:]]
    has = F.col(keys[whole]) > 0 if odd else F.expr(f"{keys[whole - 1]} % {base}L > 0")
    return runs.filter(has).select(*keys[:whole], *cut, *none, "n")


def _spelled(phrases: DataFrame, words: DataFrame, keys: list[str], base: int) -> DataFrame:
    """Phrases named by numbers as (lang, width, phrase, n)."""
    numbers = F.array(*[F.expr(f"{key} {part} {base}L") for key in keys for part in ("div", "%")])
    parts = phrases.select(F.array_remove(numbers, 0).alias("numbers"), "n").select(
        "numbers", "n", F.posexplode("numbers").alias("at", "number"))
    return (parts.join(words, "number").groupBy("numbers", "n")
            .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word")), asc=False).alias("parts"))
            .select("lang", F.size("numbers").alias("width"), F.concat_ws(" ", "parts.word").alias("phrase"), "n"))


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100,
                  widest: int = 5) -> DataFrame:
    """Words and phrases (lang, width, phrase, n) that occur ``least`` times in a language.

    Rows of width 0 hold the number of all words of each language.
    """
    source = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text"))
    words = written(in_python(source, _words, "lang string, phrase string, n long").groupBy("lang", "phrase")
                    .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")), "common-words")
    single = words.filter("phrase != ''")
    codes = in_python(single, _coded, "code long").toArrow().column("code").to_numpy()
    known = Common(np.sort(codes.view(np.uint64)))
    numbered = in_python(single, _numbered(known), "number long, lang string, word string")
    keys = [f"key{i}" for i in range((widest + 1) // 2)]

    def common(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns[:-1]).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)

    pairs = written(common(in_python(source, _counted(2, 2, known), "key0 long, n long")), "common-pairs")
    phrases = pairs.select("key0", *[F.lit(0).cast("long").alias(key) for key in keys[1:]], "n")
    if widest > 2:
        known = known._replace(pairs=_marks(pairs))
        runs = written(in_python(source, _counted(3, widest, known), ", ".join(f"{x} long" for x in [*keys, "n"])), "runs")
        for width in range(3, widest + 1):
            phrases = phrases.unionByName(common(_endings(runs, width, keys, known.base)))
    single = words.select("lang", F.when(F.col("phrase") == "", 0).otherwise(1).alias("width"), "phrase", "n")
    return single.unionByName(_spelled(phrases, numbered, keys, known.base))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100,
                 widest: int = 5, top: int = 2000, covered: int = 100) -> DataFrame:
    """The best-scored phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase cut in two parts scores 1000 times its count (a) over the count expected of
    its parts (l, r) among n words; its lowest-scoring cut counts.  A phrase goes if a
    longer one that holds it occurs at least ``covered`` percent as often.
    """
    counts = written(phrase_counts(docs, lang_col, text_col, least, widest), "phrase-counts")
    totals = written(counts.filter("width = 0").select("lang", F.col("n").cast("decimal(19,0)").alias("n")), "totals")
    phrases = counts.filter("width > 1").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counts.filter("width > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1))).withColumns({
        "head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - width)")})
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a AS decimal(19,0)) * n) div (cast(l AS decimal(19,0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("n").cast("long").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # a longer phrase of any width occurs no more often than the one of a single word more between them
    longer = phrases.filter("width > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', width - 1)"), F.expr("substring_index(phrase, ' ', 1 - width)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
