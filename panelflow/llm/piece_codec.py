"""SentencePiece ids of whole texts by streaming Viterbi, and texts back from ids.

The best split of a text into vocabulary pieces is searched from left to right.
Scores are needed only for the last positions that a piece can reach back to.  As
soon as the backpointers of all surviving paths meet in one boundary, the ids
before it are final and leave memory.

No piece spans the place where a run of spaces begins, so all paths meet there
and the stretch in between has the same ids wherever it occurs.  All distinct short
stretches of a slice of text are searched together, one position of each at a time;
longer ones are searched one by one.

The model file ranks its pieces instead of giving probabilities, so the n-th piece
scores log(1 / n).  Characters outside the vocabulary become their bytes.

Results in particular cases: null and empty texts have no ids; texts of any length
and white space are encoded whole; of equally good splits the one with the longer
last piece wins; decoding returns the text exactly; repeated rows each get their
ids; rows without a document id are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, own_names
from panelflow.llm.words import Texts, find_words, slices

#: The sign that stands for a space in the vocabulary.
SPACE = "▁"
#: Bytes of the longest stretches that are searched together.
SHORT = 128
#: Score of each byte of a character outside the vocabulary.
BYTE_SCORE = -20.0
#: Positions after which the paths are traced back to a common boundary.
TRACE_EVERY = 64
#: Node of the trie of pieces where each begins.
ROOT = 5
#: No UTF-8 text holds this byte, so no piece goes past it.
STOP = 255
#: Bytes of the character that begins with a byte; 0 inside a character.
CHARACTER = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Codec:
    """Encodes and decodes by the pieces of a model (piece to id) and its byte ids."""

    def __init__(self, pieces: dict[str, int], byte_ids: list[int]):
        pieces = {p.replace(SPACE, " "): i for p, i in pieces.items()}
        # pieces with their ids and scores, and mere beginnings of pieces without
        self.pieces: dict[str, tuple[tuple[int, ...], float] | None] = {
            p[:n]: None for p in pieces for n in range(1, len(p))}
        self.pieces |= {p: ((i,), -math.log(rank)) for rank, (p, i) in enumerate(pieces.items(), 1)}
        self.byte_ids = byte_ids
        self.spelled = {i: p.encode() for p, i in pieces.items()}
        self.spelled |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[str, int]) -> None:
        """The pieces by their bytes: nodes 1 to 4 are that many bytes outside the vocabulary, 5 is the root.

        The children of all nodes share one table: that of a node by a byte lies at the
        node's own place plus the byte, if the slot there names the node as its parent.
        """
        children: dict[int, dict[int, int]] = {ROOT: {}}
        ids, scores, sizes = [-1] * 6, [BYTE_SCORE * n for n in range(5)] + [0.0], [*range(5), 0]
        for piece in pieces:
            node = ROOT
            for size, byte in enumerate(piece.encode(), 1):
                below = children.setdefault(node, {})
                if byte not in below:
                    below[byte] = len(ids)
                    ids.append(-1)
                    scores.append(-math.inf)
                    sizes.append(size)
                node = below[byte]
            (ids[node],), scores[node] = self.pieces[piece]
        self.node_ids, self.node_scores, self.node_sizes = np.array(ids), np.array(scores), np.array(sizes)
        # with three of four slots free, a place that fits is found after a few tries
        n_places = 4 * len(ids)
        self.places = np.zeros(len(ids), np.int64)
        parent, child = [0] * (n_places + 256), [0] * (n_places + 256)
        for node, below in sorted(children.items(), key=lambda x: -len(x[1])):
            place = node * 2_654_435_761 % n_places
            while any([parent[place + byte] for byte in below]):
                place += 1
                if place + 256 > len(parent):
                    parent += [0] * 256
                    child += [0] * 256
            self.places[node] = place
            for byte, other in below.items():
                parent[place + byte], child[place + byte] = node, other
        self.parent, self.child = np.array(parent), np.array(child)

    @classmethod
    def load(cls, path: str) -> Codec:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        ranked = sorted((i for i in ids if i not in special), key=lambda i: (-model.get_score(i), i))
        return cls({model.id_to_piece(i): i for i in ranked},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def stream(self, text: str) -> Iterator[list[int]]:
        """Final ids, as soon as all surviving paths agree on them."""
        n, done, traced = len(text), 0, 0
        # best score, and begin and ids of the last piece, for positions that paths reach
        score, back = {0: 0.0}, {}
        for at in range(n):
            if at - traced >= TRACE_EVERY:
                common, traced = self._common(back, [p for p in score if p >= at]), at
                if common > done:
                    yield self._trace(back, done, common)
                    back = {p: v for p, v in back.items() if p > common}
                    done = common
            here = score.pop(at, None)
            if here is None:
                continue
            end = at + 1
            entry = self.pieces.get(text[at])
            if entry is None:
                raw = text[at].encode()
                offers = [(end, tuple(self.byte_ids[b] for b in raw), here + BYTE_SCORE * len(raw))]
            else:
                offers = []
            while True:
                if entry:
                    offers.append((end, entry[0], here + entry[1]))
                end += 1
                if end > n:
                    break
                entry = self.pieces.get(text[at:end], 0)
                if entry == 0:
                    break
            for end, ids, value in offers:
                if end not in score or value > score[end]:
                    score[end], back[end] = value, (at, ids)
        if n > done:
            yield self._trace(back, done, n)

    @staticmethod
    def _common(back: dict, ends: list[int]) -> int:
        """The last boundary that the paths to all of these positions share."""
        while len(ends) > 1:
            last = max(ends)
            ends = list({back[last][0], *(p for p in ends if p != last)})
        return ends[0]

    @staticmethod
    def _trace(back: dict, begin: int, end: int) -> list[int]:
        found: list[tuple[int, ...]] = []
        while end > begin:
            end, ids = back[end]
            found.append(ids)
        return [i for ids in reversed(found) for i in ids]

    def _together(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches data[start:end] one after another, and how many each has."""
        sizes = ends - starts
        # room behind each for its end and for what a damaged last character lacks
        first = np.cumsum(sizes + 4) - sizes - 4
        own = np.full(int(np.sum(sizes + 4)), STOP, np.uint8)
        inside = np.arange(np.sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own[np.repeat(first, sizes) + inside] = data[np.repeat(starts, sizes) + inside]
        # best score of each position, and the node of the last piece there
        score, last = np.full(len(own), -np.inf), np.ones(len(own), np.int64)
        score[first] = 0.0

        def offer(end, value, node):
            better = np.flatnonzero(value > score[end])
            end = end[better]
            score[end], last[end] = value[better], node[better]

        order = np.argsort(-sizes, kind="stable")
        longest_first, begins = -sizes[order], first[order]
        for place in range(int(sizes.max(initial=0))):
            at = begins[:np.searchsorted(longest_first, -place)] + place
            width = CHARACTER[own[at]]
            at, width = at[width > 0], width[width > 0]
            here = score[at]
            # worse than any piece, so it counts only where the character is none
            offer(at + width, here + self.node_scores[width], width)
            node = np.full(len(at), ROOT)
            while len(at):
                slot = self.places[node] + own[at]
                known = np.flatnonzero(self.parent[slot] == node)
                at, here, node = at[known] + 1, here[known], self.child[slot[known]]
                offer(at, here + self.node_scores[node], node)

        ids = np.full(len(own), -1)
        at, begins = first + sizes, first
        byte_ids = np.array(self.byte_ids)
        while len(at):
            node = last[at]
            at = at - self.node_sizes[node]
            ids[at] = self.node_ids[node]
            for i in range(4):
                byte = at[(node < ROOT) & (node > i)] + i
                ids[byte] = byte_ids[own[byte]]
            at, begins = at[at > begins], begins[at > begins]
        kept = ids >= 0
        return ids[kept], np.add.reduceat(kept, first, dtype=np.int64) if len(first) else first

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where each text's begin."""
        data = texts.data
        stretches = find_words(texts, between=np.zeros(256, bool),
                               cuts=np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] != ord(" "))) + 1)
        _, distinct, inverse = np.unique(stretches.codes, return_index=True, return_inverse=True)
        starts, ends = stretches.starts[distinct], stretches.ends[distinct]
        short = ends - starts <= SHORT
        ids, counts = self._together(data, starts[short], ends[short])
        long = [np.array([i for some in self.stream(data[a:b].tobytes().decode()) for i in some])
                for a, b in zip(starts[~short].tolist(), ends[~short].tolist())]
        ids, sizes = np.concatenate([ids, *long]), np.zeros(len(starts), np.int64)
        sizes[short], sizes[~short] = counts, [len(x) for x in long]
        begins = np.zeros(len(starts), np.int64)
        order = np.concatenate((np.flatnonzero(short), np.flatnonzero(~short)))
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        begins, sizes = begins[inverse], sizes[inverse]
        to = np.concatenate(([0], np.cumsum(sizes)))
        return ids[np.arange(to[-1]) + np.repeat(begins - to[:-1], sizes)], to[stretches.firsts]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return b"".join([self.spelled[i] for i in ids])[1:].decode(errors="replace")


#: Codecs by path; a worker keeps its own over all its tasks.
_loaded: dict[str, Codec] = {}


def _codec(path: str) -> Codec:
    if path not in _loaded:
        _loaded[path] = Codec.load(path)
    return _loaded[path]


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ids (array of int) of every text."""
    def run(batches):
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, firsts = _codec(model).encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"id": batch.column("id")[texts.first:texts.last], "ids": lists})

    # the vocabulary spells a text with a space in front
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return in_python(own_names(docs, id=id_col, text=text_col).withColumn("text", spaced), run,
                     "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """id and text of every list of ids; null ids give an empty text."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(
                [_codec(model).decode(x.as_py()) for x in batch.column("ids")], pa.string())})

    source = own_names(encoded, id=id_col, ids=ids_col)
    return in_python(source.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>"))), run,
                     "id long, text string").withColumnRenamed("id", id_col)
