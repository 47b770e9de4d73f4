"""How far the sources of a language differ in their use of terms.

A term's price in a source is its smoothed share of the source's words, in whole
billionths.  Two sources differ by the sum of the price differences over all terms.  A
source holds few distinct counts, so prices form few levels: each (source, level) is an
indicator column over the terms, and the product of these columns with their transpose
gives, for every two sources, how many terms lie at each pair of levels.  That joint
table is then priced once, not term by term.  The products run over blocks of terms and
of sources; their entries are small whole numbers, so 32-bit floats hold them exactly.

Results in particular cases: null texts, languages and sources count as empty strings;
a source without terms still takes part; a language without kept terms differs by 0
everywhere; texts of any length count whole; repeated rows count again; an empty table
gives an empty result.  Columns other than the named ones are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, written
from panelflow.llm.words import find_words, slices, spelled

IS_LETTER = np.array([chr(i).isalpha() and i < 128 or i >= 128 for i in range(256)])
#: Terms in one matrix product, and in one task.
BLOCK_TERMS, TASK_TERMS = 128, 8192
#: Sources on one side of a task's joint tables.
BLOCK_SOURCES = 200


def _counted(batches):
    """Occurrences of each term in each source's texts, and the texts that hold it."""
    for batch in batches:
        groups = pa.Table.from_batches([batch.select(["lang", "source"])]).to_pandas().fillna("")
        number, names = groups.groupby(["lang", "source"], sort=False).ngroup().to_numpy(), groups.drop_duplicates()
        langs, sources = (pa.array(names[c].tolist(), pa.string()) for c in ("lang", "source"))
        for texts in slices(batch.column("text")):
            words = find_words(texts, lower=True, between=~IS_LETTER)
            codes, first, ids = np.unique(words.codes, return_index=True, return_inverse=True)
            text = np.repeat(np.arange(texts.first, texts.last), np.diff(words.firsts))
            held, times = np.unique(text * len(codes) + ids, return_counts=True)
            own = number[held // max(len(codes), 1)] * len(codes) + held % max(len(codes), 1)
            own, at, docs = np.unique(own, return_inverse=True, return_counts=True)
            group, term = own // max(len(codes), 1), own % max(len(codes), 1)
            strings = spelled(texts, words.starts[first], words.ends[first], lower=True).cast(pa.string())
            yield pa.record_batch({
                "lang": langs.take(pa.array(group)), "source": sources.take(pa.array(group)),
                "term": strings.take(pa.array(term)),
                "n": pa.array(np.bincount(at, times, len(own)).astype(np.int64)), "docs": pa.array(docs, pa.int64())})


def joint_distance(prices: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sums over terms of price differences, for each row of ``prices`` and each of ``others``."""
    def levels(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(some, axis=1, kind="stable")
        ordered = np.take_along_axis(some, order, 1)
        new = np.concatenate((np.ones((len(some), 1), bool), np.diff(ordered, axis=1) != 0), 1)
        column = np.empty(some.shape, np.int64)
        np.put_along_axis(column, order, (np.cumsum(new) - 1).reshape(some.shape), 1)
        one_hot = np.zeros((int(new.sum()), some.shape[1]), np.float32)
        one_hot[column, np.arange(some.shape[1])] = 1
        return one_hot, ordered[new], np.flatnonzero(new) // some.shape[1]

    (x, price, row), (y, other, column) = levels(prices), levels(others)
    value = (x @ y.T).astype(np.int64) * np.abs(price[:, None] - other)
    value = np.add.reduceat(value, np.searchsorted(row, np.arange(len(prices))), axis=0)
    return np.add.reduceat(value, np.searchsorted(column, np.arange(len(others))), axis=1)


def _distances(table: pa.Table) -> pa.Table:
    """Distances between the sources of two blocks over the terms of one task."""
    rows = table.select(["source", "side", "term", "price", "total"]).to_pandas()
    heads, rows = rows[rows["term"].isna()], rows[rows["term"].notna()]
    terms = rows.groupby("term", sort=False)["total"].first().sort_values(kind="stable").index
    sides = []
    for side in (0, 1):
        head, own = heads[heads["side"] == side], rows[rows["side"] == side]
        names = head["source"].tolist()
        prices = np.repeat(head["price"].to_numpy(np.int64)[:, None], len(terms), 1)
        at = {x: i for i, x in enumerate(names)}
        prices[own["source"].map(at).to_numpy(np.int64), terms.get_indexer(own["term"])] = own["price"]
        sides.append((names, prices))
    (names, prices), (others, other_prices) = sides
    total = np.zeros((len(names), len(others)), np.int64)
    for i in range(0, len(terms), BLOCK_TERMS):  # terms of like counts share levels
        total += joint_distance(prices[:, i:i + BLOCK_TERMS], other_prices[:, i:i + BLOCK_TERMS])
    one, two = np.divmod(np.arange(total.size), max(len(others), 1))
    lang = table.column("lang").slice(0, 1).to_pylist() * total.size
    return pa.table({"lang": pa.array(lang, pa.string()), "source": pa.array(names, pa.string()).take(pa.array(one)),
                     "item": pa.array(others, pa.string()).take(pa.array(two)), "value": total.ravel()})


def _price(count: str, words: str) -> F.Column:
    """A smoothed share in billionths; whole numbers of any size."""
    return F.expr(f"1 + (1000000000 * cast({count} + 5 AS decimal(20,0))) div ({words} + 5 * terms)")


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
               least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between sources, and the terms that each source uses more than its language.

    Rows (lang, source, part, item, value, rank): part ``pair`` has every other source of
    the language, part ``term`` the ``top_terms`` terms of greatest excess.  Terms in fewer
    than ``least_docs`` documents of a language are left out.
    """
    named = docs.select(docs[lang_col].alias("lang"), docs[source_col].alias("source"), docs[text_col].alias("text"))
    counts = written(in_python(named, _counted, "lang string, source string, term string, n long, docs long")
                     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).filter(
        F.col("docs") >= least_docs).drop("docs")
    counts = written(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_words"))
    order = Window.partitionBy("lang").orderBy("source")
    groups = written(
        named.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
        .distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["words", "terms", "lang_words"])
        .withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK_SOURCES)), "sources")

    priced = written(counts.join(groups, ["lang", "source"]).withColumns({
        "price": _price("n", "words"), "lang_price": _price("total", "lang_words"),
        "slice": F.pmod(F.xxhash64("term"), F.floor(F.col("terms") / TASK_TERMS) + 1)}), "prices")
    excess = priced.filter("price > lang_price").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("price") - F.col("lang_price")).alias("value"))

    # what a source pays for terms it lacks goes to every slice of the terms
    heads = groups.withColumns({
        "term": F.lit(None).cast("string"), "total": F.lit(0).cast("long"),
        "price": F.when(F.col("terms") > 0, _price("0", "words")).otherwise(1),
        "slice": F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("terms") / TASK_TERMS)))})
    blocks = groups.groupBy("lang").agg(F.max("block").alias("last"))
    columns = ["lang", "source", "term", "total", "price", "slice", "block"]
    rows = priced.select(columns).union(heads.select(columns)).join(blocks, "lang").withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    both = rows.select("*", F.col("block").alias("one"), F.col("with").alias("two"), F.lit(0).alias("side")).union(
        rows.select("*", F.col("with").alias("one"), F.col("block").alias("two"), F.lit(1).alias("side")))
    pairs = (both.groupBy("lang", "slice", "one", "two").applyInArrow(
        _distances, "lang string, source string, item string, value long")
        .filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(best))
            .union(excess.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)))
