"""Words of whole Arrow text columns as numpy arrays, hashed without a Python loop.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Text bytes handled at once; the arrays below need about 40 bytes for each.
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def salts(n: int, seed: int = 1) -> np.ndarray:
    """The first n odd numbers of a fixed pseudo-random sequence."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


class Texts(NamedTuple):
    """Rows first to last of a column: their bytes, and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts: byte spans, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    firsts: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of about ``size`` bytes, whole rows each."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, lower: bool = False, between: np.ndarray = IS_SPACE,
               cuts: np.ndarray | None = None) -> Words:
    """Spans and 64-bit hashes of every word; ``lower`` folds A-Z before hashing.

    ``between`` marks the bytes that separate words; a word also ends before each
    position in ``cuts``.
    """
    data, offsets = texts.data, texts.offsets
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), firsts)
    lengths = ends - starts
    own = data[inside]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(own)) - np.repeat(begins, lengths)
    terms = salts(int(lengths.max()))[place]
    terms *= (LOWER[own] if lower else own).astype(np.uint64) + np.uint64(1)
    return Words(starts, ends, mix(np.add.reduceat(terms, begins)), firsts)


def windows(codes: np.ndarray, width: int, seed: int = 2) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, salt in enumerate(salts(width, seed)):
        total += codes[i:i + n] * salt
    return mix(total)


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct word runs of one text; a shorter text is one run as a whole."""
    if not len(codes):
        return codes
    return np.unique(windows(codes, min(width, len(codes)), seed=2 + min(width, len(codes))))


def spelled(texts: Texts, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> pa.Array:
    """The strings between some byte positions; ``lower`` folds A-Z."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    data = texts.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    data = LOWER[data] if lower else data
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def name_codes(names: list[str | None], other: str = "") -> np.ndarray:
    """A 64-bit hash of each name; null counts as ``other``."""
    known = {x: int.from_bytes(blake2b((other if x is None else x).encode(), digest_size=8).digest(), "little")
             for x in set(names)}
    return np.array([known[x] for x in names], np.uint64)
