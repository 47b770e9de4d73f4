"""Harmonic packing of tokenised documents into sequences of fixed capacity.

Documents are cut into whole sequences, halves, quarters and so on down to
``SMALLEST_CUT`` tokens, and a last piece below that.  Pieces of one length form
a reciprocal-capacity class: ``capacity // length`` of them fill a sequence.  As
the count is fixed, the piece's number within its class says which sequence it
joins and where it lies, so every part of the data is packed independently.
Only the pieces of each class's last, unfilled sequence (fewer than a sequence
each, whatever the table's size) are packed together, longest first.

Results in particular cases: a null or empty text is its end token alone; texts
of any length are packed whole; equal documents are packed one after another;
an empty table gives an empty result.  Rows without an id are left out; ids must be
unique.
"""

from __future__ import annotations

import itertools
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, numbered, own_names, written
from panelflow.llm.words import LOWER, Texts, find_words, slices

CAPACITY = 2048
SMALLEST_CUT = 64
#: Distinct word parts whose ids one Python worker remembers.
REMEMBERED = 1_000_000
IS_LETTER = np.isin(LOWER, list(range(ord("a"), ord("z") + 1)))
#: Signs and digits; without the bar, which follows a letter in special tokens such as <|endoftext|>.
IS_OTHER = ~IS_LETTER & (np.arange(256) < 128) & (np.arange(256) != ord("|"))


def _ends_of_letters(data: np.ndarray) -> np.ndarray:
    """Where a digit or sign follows a letter of a to z or the accented ones of Latin-1."""
    letter = IS_LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return np.flatnonzero(letter[:-1] & IS_OTHER[data[1:]]) + 1


class WordIds:
    """Token ids of texts, each distinct part of a word encoded once.

    For tokenizers that fold case, whose pieces neither cross white space nor join
    letters with digits or signs: a text's ids are those of its parts in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.array([i for x, i in self.tokenizer.get_vocab().items() if x.endswith("</w>")])
        self.longest_special = max([len(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()] or [0])
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encode(self, parts: list[str]) -> list[list[int]]:
        found, rest = [], []
        for part in parts:
            if part.isascii() and part.isalpha() and part.islower():  # nothing to normalise or split
                found.append([x.id for x in self.tokenizer.model.tokenize(part)])
            else:
                rest.append(len(found))
                found.append([])
        # a run of letters ends with its only id of a word's end, so many are encoded in one call
        runs = [i for i in rest if unicodedata.normalize("NFC", parts[i]).lower().isalpha()]
        for i in range(0, len(runs), 5000):
            some = runs[i:i + 5000]
            ids = np.array(self.tokenizer.encode(" ".join([parts[x] for x in some]), add_special_tokens=False).ids)
            for x, own in zip(some, np.split(ids, np.flatnonzero(np.isin(ids, self.last)) + 1)):
                found[x] = own.tolist()
        for i in rest:
            if not found[i]:
                found[i] = self.tokenizer.encode(parts[i], add_special_tokens=False).ids
        return found

    def _learn(self, codes: list[int], parts: list[str]) -> None:
        found = self._encode(parts)
        for code in codes:
            self.known[code] = len(self.known)
        new = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        first = self.starts[-1]
        while first + len(new) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[first:first + len(new)] = new
        self.starts = np.concatenate((self.starts, first + np.cumsum([len(x) for x in found])))

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """A-Z folded where case makes no difference to the ids."""
        # a letter and a combining mark may be composed in one case only
        kept = np.append(data[1:] >= 128, False)[:len(data)]
        for i in np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))).tolist():
            kept[i:i + self.longest_special] = True
        return np.where(kept, data, LOWER[data])

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where each text's begin."""
        if len(self.known) > REMEMBERED:
            self.forget()
        texts = texts._replace(data=self._folded(texts.data))
        parts = find_words(texts, cuts=_ends_of_letters(texts.data))
        codes, first, inverse = np.unique(parts.codes, return_index=True, return_inverse=True)
        places = [self.known.get(x, -1) for x in codes.tolist()]
        new = [i for i, x in enumerate(places) if x < 0]
        if new:
            data = texts.data.tobytes()
            at = first[new]
            self._learn(codes[new].tolist(), [data[a:b].decode() for a, b in zip(
                parts.starts[at].tolist(), parts.ends[at].tolist())])
            places = [self.known[x] for x in codes.tolist()]
        places = np.array(places, np.int64)[inverse] if len(places) else np.zeros(0, np.int64)
        begins = self.starts[places]
        sizes = self.starts[places + 1] - begins if len(places) else begins
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[parts.firsts]


#: Encoders by path; a worker keeps its own over all its tasks.
_loaded: dict[str, WordIds] = {}


def cut_lengths(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces, in order."""
    pieces = [capacity] * (length // capacity)
    rest, half = length % capacity, capacity // 2
    while half >= SMALLEST_CUT:
        if rest >= half:
            pieces.append(half)
            rest -= half
        half //= 2
    return pieces + [rest] if rest else pieces


def _pieces(path: str, end_id: int, capacity: int, cut: Callable[[int, int], list[int]]):
    def run(batches):
        if path not in _loaded:
            _loaded[path] = WordIds(path)
        encoder = _loaded[path]
        for batch in batches:
            own = batch.column("id").to_pylist()
            for texts in slices(batch.column("text")):
                ids, firsts = encoder.of(texts)
                rows = []
                for i, (a, b) in enumerate(zip(firsts.tolist(), firsts[1:].tolist())):
                    whole = ids[a:b].astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                    start = 0
                    for length in cut(b - a + 1, capacity):
                        rows.append((own[texts.first + i], start, length, b - a + 1,
                                     whole[4 * start:4 * (start + length)]))
                        start += length
                yield pa.record_batch([pa.array(x, t) for x, t in zip(
                    zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    names=["id", "start", "length", "doc_tokens", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, capacity: int = CAPACITY,
                 cut: Callable[[int, int], list[int]] = cut_lengths) -> DataFrame:
    """Tokenise whole texts and cut them: id, start, length, doc_tokens and the piece's ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; ``end_id`` ends each document.
    ``cut`` gives the lengths of a document's pieces from its length and the capacity.
    """
    source = own_names(docs, id=id_col, text=text_col)
    return in_python(source, _pieces(tokenizer, end_id, capacity, cut),
                     "id long, start long, length long, doc_tokens long, ids binary"
                     ).withColumnRenamed("id", id_col)


def _fill(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        used: list[int] = []
        sequence, offset = [], []
        for length in table.column("length").to_pylist():
            i = next((i for i, x in enumerate(used) if x + length <= capacity), len(used))
            if i == len(used):
                used.append(0)
            sequence.append(i)
            offset.append(used[i])
            used[i] += length
        return pa.table({"id": table.column("id"), "start": table.column("start"),
                         "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})
    return run


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (id, start, length and any others)."""
    table = written(pieces, "pieces")
    sizes = table.groupBy("length").agg(F.count("*").alias("_all"))
    fit = F.floor(F.lit(capacity) / F.col("length"))
    placed = (numbered(table, "length", [F.col(id_col), F.col("start")], "_number")
              .join(sizes, "length").withColumn("_fit", fit)
              .withColumn("_full", F.col("_number") < F.col("_all") - F.col("_all") % F.col("_fit")))
    placed = written(placed, "numbered-pieces")
    full = placed.filter("_full").withColumns({
        "sequence_id": F.shiftleft(F.col("length"), 48) + F.floor(F.col("_number") / F.col("_fit")),
        "offset": F.col("_number") % F.col("_fit") * F.col("length")})
    # below one sequence for each piece length, of which there are fewer than 80
    rest = placed.filter("NOT _full")
    filled = (rest.select(F.col(id_col).alias("id"), "start", "length", F.lit(0).alias("all")).groupBy("all")
              .applyInArrow(_fill(capacity), "id long, start long, sequence_id long, offset long")
              .withColumnRenamed("id", id_col))
    return full.unionByName(rest.join(filled, [id_col, "start"])).drop("_number", "_all", "_fit", "_full")
