"""Packing whole documents into few sequences by exchanges between underfull ones.

Documents longer than a sequence are cut into full sequences and a rest; all others
stay whole.  Pieces are dealt evenly over groups of bounded size, which are packed
independently.  A group starts from a best-fit packing.  Then the emptiest sequence
gives length to fuller ones: it moves a piece, exchanges one for a shorter one, one
for two or two for one.  Every exchange makes the sum of squared fills grow, so the
search ends; it goes on while the free room elsewhere could hold a whole sequence.

Results in particular cases: a null or empty text is its end token alone; texts of
any length are packed whole; equal documents and repeated ids are packed one by one;
an empty table gives an empty result.  Rows without an id take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.llm.packing import CAPACITY
from panelflow.llm.tables import written

#: Pieces that one task packs together; a group wastes less than one sequence more than a larger one.
GROUP_PIECES = 10_000


def whole_lengths(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences, and what is left."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [rest] * (rest > 0)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place items, longest first, where they leave the least room; the items of each bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        left = room - lengths[i]
        by_room.setdefault(left, []).append(k)
        rooms |= 1 << left
    return bins


class Exchanges:
    """The underfull bins of a packing, and the search that empties some of them."""

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int):
        fills = [sum(lengths[i] for i in own) for own in bins]
        self.closed = [own for own, fill in zip(bins, fills) if fill == capacity]
        bins = [own for own, fill in zip(bins, fills) if fill < capacity]
        self.items = np.array([i for own in bins for i in own], np.int64)
        self.length = np.array([lengths[i] for i in self.items], np.int64)
        self.bin = np.repeat(np.arange(len(bins)), [len(own) for own in bins])
        self.room = np.array([capacity - fill for fill in fills if fill < capacity], np.int64)
        self.capacity = capacity

    def _shift(self, given: list[int], taken: list[int], source: int, target: int) -> None:
        gain = int(self.length[given].sum() - self.length[taken].sum())
        self.bin[given], self.bin[taken] = target, source
        self.room[source] += gain
        self.room[target] -= gain

    def _pairs(self, source: int) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours by length within each other bin, as pairs to exchange for one item."""
        order = np.lexsort((self.length, self.bin))
        one, two = order[:-1], order[1:]
        same = (self.bin[one] == self.bin[two]) & (self.bin[one] != source)
        return one[same], two[same]

    def _step(self, source: int) -> bool:
        """Shift as much length as one exchange can from a bin to one at least as full."""
        own = np.flatnonzero(self.bin == source)
        own = own[np.argsort(-self.length[own], kind="stable")]
        fuller = self.room <= self.room[source]
        fuller[source] = False
        best = (0, [], [], 0)
        for a in own.tolist():
            fits = np.flatnonzero(fuller & (self.room >= self.length[a]))
            if len(fits):
                self._shift([a], [], source, int(fits[np.argmin(self.room[fits])]))
                return True
        room = np.where(fuller, self.room, 0)[self.bin]
        one, two = self._pairs(source)
        both = self.length[one] + self.length[two]
        for n, a in enumerate(own.tolist()):
            offers = [([a], self.length[a])] + [([a, b], self.length[a] + self.length[b]) for b in own[n + 1:n + 2]]
            for given, size in offers:
                gain = size - self.length
                gain[gain > room] = 0
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (int(gain[k]), given, [k], int(self.bin[k]))
            if len(both):
                gain = self.length[a] - both
                gain[gain > room[one]] = 0
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (int(gain[k]), [a], [int(one[k]), int(two[k])], int(self.bin[one[k]]))
        if best[0]:
            self._shift(*best[1:3], source, best[3])
        return best[0] > 0

    def run(self) -> list[list[int]]:
        """Empty what can be emptied; the items of each remaining bin."""
        left = len(self.room)
        least = max(-(-int(self.length.sum()) // self.capacity), int((2 * self.length > self.capacity).sum()))
        tried = np.zeros(left, bool)
        while left > least and not tried.all():
            source = int(np.argmax(np.where(tried, -1, self.room)))
            tried[source] = True
            while self.room[source] < self.capacity and self._step(source):
                pass
            if self.room[source] == self.capacity:
                self.room[source] = 0  # empty now, and not to be filled again
                left -= 1
        order = np.argsort(self.bin, kind="stable")
        parts = np.split(self.items[order], np.flatnonzero(np.diff(self.bin[order])) + 1)
        return self.closed + [x.tolist() for x in parts if len(x)]


def pack_items(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Items of each bin after best fit and exchanges."""
    return Exchanges(lengths, best_fit(lengths, capacity), capacity).run()


def _place(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_length", "descending"), ("_id", "ascending"), ("_start", "ascending")])
        lengths = table.column("_length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack_items(lengths, capacity)):
            sizes = [lengths[i] for i in items]
            sequence[items] = number
            offset[items] = np.cumsum(sizes) - sizes
        group = table.column("_group").to_numpy()
        row = table.column("row").combine_chunks()
        return pa.table({"row": row, "sequence_id": (group.astype(np.int64) << 32) + sequence, "offset": offset})
    return run


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (id, start, length and any others)."""
    table = written(pieces, "whole-pieces")
    groups = table.count() // GROUP_PIECES + 1
    keyed = table.select(
        F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col("start").alias("_start"),
        F.col("length").alias("_length"), F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)).alias("_group"))
    out = T.StructType([keyed.schema["row"], T.StructField("sequence_id", T.LongType()),
                        T.StructField("offset", T.LongType())])
    return keyed.groupBy("_group").applyInArrow(_place(capacity), out).select("row.*", "sequence_id", "offset")
