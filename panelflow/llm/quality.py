"""A quality classifier: histogram gradient-boosted trees over text statistics.

The trees are fitted on at most ``SAMPLE_ROWS`` labelled documents, whose
statistics fit the driver, and flattened into arrays; every document is then
scored where it is read, by stepping all rows of a batch down each tree at once.
Labels, language, source and id are no inputs of a score.

Results in particular cases: null and empty texts are scored by their all-zero
statistics; equal texts get equal scores; labels that are null take no part;
without labels of both kinds every score is the share of good labels (0.5
without labels); an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, own_names
from panelflow.llm.words import IS_SPACE, find_words, slices

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 120, 4, 64, 0.15
SMALLEST_LEAF = 8.0

UPPER, LOWER, DIGIT = (np.isin(np.arange(256), list(x)) for x in (
    range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1)))
WIDE = np.arange(256) >= 128
STOP = np.isin(np.arange(256), [ord(x) for x in ".,"])
OTHER = ~(UPPER | LOWER | DIGIT | WIDE | STOP | IS_SPACE)
LINE = np.arange(256) == ord("\n")
KINDS = [UPPER, DIGIT, WIDE, STOP, OTHER, LINE]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text: length, character kinds, word lengths, repetition."""
    rows = [np.zeros((0, len(KINDS) + 8))]
    for texts in slices(column):
        words, n_texts = find_words(texts), texts.last - texts.first
        size = np.maximum(np.diff(texts.offsets), 1)
        n = np.diff(words.firsts)
        some = np.maximum(n, 1)
        text = np.repeat(np.arange(n_texts), n)
        found = [np.log1p(n)]
        for kind in KINDS:
            total = np.concatenate(([0], np.cumsum(kind[texts.data])))
            found.append(np.diff(total[texts.offsets]) / size)
        lengths = (words.ends - words.starts).astype(float)
        mean = np.bincount(text, lengths, n_texts) / some
        found += [mean, np.sqrt(np.maximum(np.bincount(text, lengths**2, n_texts) / some - mean**2, 0))]
        last = OTHER[texts.data[words.ends - 1]] if len(text) else text
        found.append(np.bincount(text, last, n_texts) / some)
        same = (text[1:] == text[:-1]) & (words.codes[1:] == words.codes[:-1])
        found.append(np.bincount(text[1:], same, n_texts) / some)
        order = np.lexsort((words.codes, text))
        codes, text = words.codes[order], text[order]
        new = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])))
                             ) if len(codes) else text
        times = np.diff(np.append(new, len(codes)))
        most = np.zeros(n_texts)
        np.maximum.at(most, text[new], times)
        # distinct words fall with length in any prose, about as its square root
        distinct = np.bincount(text[new], minlength=n_texts)
        found += [most / some, distinct / some, distinct / np.sqrt(some)]
        rows.append(np.stack(found, axis=1))
    return np.concatenate(rows)


class Trees(NamedTuple):
    """Trees of one depth as arrays: a node's children follow at 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on the logistic loss with histograms of first and second derivatives."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    start = float(np.log(share / (1 - share)))
    n_nodes, n_features = 2**DEPTH - 1, x.shape[1]
    if not len(good) or good.min() == good.max():
        return Trees(start, np.zeros((0, n_nodes), int), np.zeros((0, n_nodes)), np.zeros((0, n_nodes + 1)))
    limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(limits[:, i], x[:, i]) for i in range(n_features)], axis=1)
    cell = binned + np.arange(n_features) * BINS
    total, trees = np.full(len(x), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = good - p, p * (1 - p)
        feature, limit = np.zeros(n_nodes, int), np.full(n_nodes, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * BINS) + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, n_features), width * n_features * BINS)
                    .reshape(width, n_features, BINS).cumsum(2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < SMALLEST_LEAF / 4) | (all_h - h < SMALLEST_LEAF / 4)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            split = gain.reshape(width, -1).max(1) > 1e-6
            own = first + np.arange(width)
            feature[own] = best // BINS
            bin_ = np.where(split, best % BINS, BINS)
            limit[own] = np.where(split, limits[np.minimum(best % BINS, BINS - 2), best // BINS], np.inf)
            right = binned[np.arange(len(x)), feature[node]] > bin_[node - first]
            node = 2 * node + 1 + right
        node -= n_nodes
        leaf = RATE * np.bincount(node, slope, n_nodes + 1) / (np.bincount(node, bend, n_nodes + 1) + 1)
        total += leaf[node]
        trees.append((feature, limit, leaf))
    return Trees(start, *(np.stack(v) for v in zip(*trees)))


def _describe(batches):
    for batch in batches:
        rows = statistics(batch.column("text"))
        yield pa.record_batch({"good": batch.column("good"),
                               "x": pa.array(list(rows), pa.list_(pa.float64()))})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on ``sample_rows`` labelled documents at most, chosen by the hash of their ids."""
    sample = (own_names(labels, id=id_col, good=label_col).filter("id IS NOT NULL AND good IS NOT NULL")
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    known = own_names(docs, id=id_col, text=text_col).join(F.broadcast(sample), "id")
    rows = in_python(known.select("text", F.col("good").cast("long")), _describe,
                     "good long, x array<double>").collect()
    rows = sorted((tuple(r.x), r.good) for r in rows)
    x = np.array([r[0] for r in rows]).reshape(len(rows), len(KINDS) + 8)
    return fit(x, np.array([r[1] for r in rows], float))


def scored(docs: DataFrame, trees: Trees, text_col: str = "text", name: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the score of their texts, as column ``name``."""
    from pyspark.sql.types import DoubleType, StructField, StructType

    def run(batches):
        for batch in batches:
            score = pa.array(trees.score(statistics(batch.column(text_col))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, name])

    return in_python(docs, run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
