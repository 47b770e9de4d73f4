"""Word-piece counts by a linear longest-match automaton.

The vocabulary is a trie.  Where no vocabulary entry continues the text, a
node's failure link leads to the node that the rest of the matched text ends at
once its longest entries are taken off, and a stored number says how many entries
those are.  So each byte is read once and no piece is built.  All distinct words
of a slice of text step through the automaton together.

A word is matched with a leading space, which vocabularies of this kind keep for
pieces that begin a word.

Results in particular cases: null and empty texts have no words and no tokens; a
word that the vocabulary cannot spell counts as one unknown token; very long
words are matched whole; repeated rows each get their count; rows without an id are
left out; an empty table gives an empty result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelflow.llm.tables import in_python, own_names
from panelflow.llm.words import Texts, Words, find_words, slices


def read_vocabulary(path: str) -> list[bytes]:
    """The entries of a rank file: one base64 entry and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Automaton:
    """Counts the pieces that repeatedly taking the longest entry gives."""

    def __init__(self, vocabulary: list[bytes]):
        child: dict[int, int] = {}
        final = {0: False}
        for entry in vocabulary:
            node = 0
            for byte in entry:
                key = node << 8 | byte
                if key not in child:
                    child[key] = len(final)
                    final[len(final)] = False
                node = child[key]
            final[node] = node > 0
        fail, popped = np.full(len(final), -1), np.zeros(len(final), np.int64)
        rest = np.full(len(final), -1)
        rest[0] = 0
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in below.get(parent, ()):
                    if final[node]:
                        fail[node], popped[node] = 0, 1
                    else:
                        at, n = int(fail[parent]), int(popped[parent])
                        while at >= 0 and at << 8 | byte not in child:
                            n += int(popped[at])
                            at = int(fail[at])
                        if at >= 0:
                            fail[node], popped[node] = child[at << 8 | byte], n
                    if fail[node] >= 0 and rest[fail[node]] >= 0:
                        rest[node] = popped[node] + rest[fail[node]]
                    following.append(node)
            level = following
        self.fail, self.popped, self.rest = fail, popped, rest
        self.keys = np.array(sorted(child), np.int64)
        self.nodes = np.array([child[key] for key in self.keys.tolist()], np.int64)

    def _step(self, node: np.ndarray, count: np.ndarray, at: np.ndarray, byte: np.ndarray) -> None:
        """Read one byte in each of the words ``at``; a word that cannot go on gets node -1."""
        while len(at):
            key = node[at] << 8 | byte
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[place] == key
            node[at[found]] = self.nodes[place[found]]
            at, byte = at[~found], byte[~found]
            count[at] += self.popped[node[at]]
            node[at] = self.fail[node[at]]
            able = node[at] >= 0
            at, byte = at[able], byte[able]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end]."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        node, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        every = np.arange(len(order))
        if not len(self.keys):
            return np.ones(len(order), np.int64)
        self._step(node, count, every, np.full(len(order), ord(" ")))
        for place in range(int(lengths.max(initial=0))):
            longer = every[:np.searchsorted(-lengths, -place, side="left")]
            longer = longer[node[longer] >= 0]
            self._step(node, count, longer, data[starts[longer] + place].astype(np.int64))
        known = (node >= 0) & (self.rest[node] >= 0)
        result = np.ones(len(order), np.int64)
        result[order] = np.where(known, count + self.rest[node], 1)
        return result

    def count_texts(self, texts: Texts, words: Words) -> np.ndarray:
        """Pieces of each text; each distinct word is matched once."""
        _, first, inverse = np.unique(words.codes, return_index=True, return_inverse=True)
        each = self.count(texts.data, words.starts[first], words.ends[first])
        total = np.concatenate(([0], np.cumsum(each[inverse])))
        return np.diff(total[words.firsts])


#: Automata by path; a worker keeps its own over all its tasks.
_built: dict[str, Automaton] = {}


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """id, n_words and n_tokens of every text, by the vocabulary in the rank file."""
    def run(batches):
        if vocabulary not in _built:
            _built[vocabulary] = Automaton(read_vocabulary(vocabulary))
        for batch in batches:
            n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in slices(batch.column("text")):
                words = find_words(texts)
                n_words.append(np.diff(words.firsts))
                n_tokens.append(_built[vocabulary].count_texts(texts, words))
            yield pa.record_batch({"id": batch.column("id"), "n_words": np.concatenate(n_words),
                                   "n_tokens": np.concatenate(n_tokens)})

    return in_python(own_names(docs, id=id_col, text=text_col), run,
                     "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)
