"""Repeated passages found through fixed-block anchors and cut from later documents.

Every document is cut into non-overlapping reference blocks of half a window,
so any repeat of a whole window holds at least one complete block.  Each rolling
run of that many words probes the blocks of all other documents.  Around the
hits, the windows are compared exactly (64-bit hashes of all their words), and
neighbouring repeated windows join to maximal repeats.

Blocks and probes meet in buckets of bounded size; what is found returns packed
to groups of documents of the same size.  A task first settles what
repeats among its own texts and sends one holder of each run, so a passage that
a third of all documents share puts one entry for each slice of text into its
bucket.  Many buckets are dealt to in steps of ``FAN``, so that the rows a slice
sends do not grow with the corpus.

Results in particular cases: null and empty texts have no words; texts shorter
than a window lose nothing; a repeat inside one document only is no repeat; of
equal passages the smallest id keeps its own; windows are judged on the input
texts, not on what is left of them.  Rows without an id are left out; ids must be
unique.  Columns other than the
id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import in_python, own_names, written
from panelflow.llm.words import Words, find_words, slices, windows
from panelflow.session import ship_package

#: Text bytes whose runs meet in one bucket: about three million words.
BUCKET_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
#: Keys that one step of dealing sends rows to.
FAN = 256
#: Buckets whose text one task deals on at least, and packed bytes that it deals on at once.
BUCKETS_PER_TASK, DEALT_BYTES = 16, 32 << 20

FOUND = "key long, ids binary, counts binary, codes binary"
DEALT = FOUND + ", found binary"
DEALT_TYPES = pa.schema([("key", pa.int64())] + [(x, pa.binary()) for x in ("ids", "counts", "codes", "found")])


def spans(n: int) -> list[int]:
    """How many of n buckets share a key in each step of dealing; 1 in the last."""
    steps = [1]
    while steps[0] * FAN < n:
        steps.insert(0, steps[0] * FAN)
    return steps


def _runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place of every run of words that lies in one text."""
    codes = windows(words.codes, width, seed=width)
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    whole = np.flatnonzero(text[:len(codes)] == text[width - 1:]) if len(codes) else np.zeros(0, int)
    return codes[whole], text[whole], whole


def _short(codes: np.ndarray, buckets: int) -> np.ndarray:
    """The part of a hash that blocks and probes are compared by: bucket and 31 bits."""
    n = np.uint64(buckets)
    return (codes // n % np.uint64(1 << 31)) * n + codes % n


def homes(ids: np.ndarray, n: int) -> np.ndarray:
    """Which of n groups of documents each id is in; equals pmod(xxhash64(id), n) in SQL."""
    one, two, three, four, five = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    x = np.full(len(ids), 42 + 8, np.uint64) + five
    x = turn(x ^ (turn(ids.astype(np.uint64) * two, 31) * one), 27) * one + four
    x = (x ^ (x >> np.uint64(33))) * two
    x = (x ^ (x >> np.uint64(29))) * three
    return (x ^ (x >> np.uint64(32))).astype(np.int64) % n


def _grouped(codes: np.ndarray, ids: np.ndarray):
    """Order by code and id; where groups of equal codes begin; whether a row's id is not the first."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    begins = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else order
    sizes = np.diff(np.append(begins, len(codes)))
    later = ids != np.repeat(ids[begins], sizes)
    return order, begins, sizes, later


def _parcels(key: np.ndarray, ids: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    """One row for each key: its ids, how many codes each has, and the codes."""
    order = np.lexsort((ids, key))
    keys, first = np.unique(key[order], return_index=True)
    rows = []
    for part in np.split(order, first[1:]) if len(order) else []:
        own, counts = np.unique(ids[part], return_counts=True)
        rows.append((own.tobytes(), counts.astype(np.int32).tobytes(), codes[part].tobytes()))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(keys.astype(np.int64)), *(pa.array(x, pa.binary()) for x in columns)],
                           names=["key", "ids", "counts", "codes"])


def _to_homes(ids: np.ndarray, codes: np.ndarray, n: int, span: int) -> pa.RecordBatch:
    """Codes on their way to the groups of documents that their ids are in."""
    return _parcels(homes(ids, n) // span, ids, codes)


def _to_buckets(ids: np.ndarray, codes: np.ndarray, blocks: bool, n: int, span: int) -> pa.RecordBatch:
    """Codes on their way to their buckets; those of blocks hold the bucket in the upper half until they arrive."""
    bucket = (codes >> np.uint64(32) if blocks else codes % np.uint64(n)).astype(np.int64)
    return _parcels(bucket // span, ids, codes.astype(np.uint32) if blocks and span == 1 else codes)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deal(ids: np.ndarray, codes: np.ndarray, blocks: np.ndarray | None, n: int, span: int) -> pa.RecordBatch:
    """One row per key: codes by document, each code once, and what is settled here already.

    With ``blocks`` (which codes are reference blocks) any second document makes
    a hit for all; without, every document but the smallest has a repeat.
    """
    order, begins, sizes, later = _grouped(codes, ids)
    ids, codes = ids[order], codes[order]
    many = np.logical_or.reduceat(later, begins) if len(begins) else later
    settled = later if blocks is None else np.repeat(many, sizes)
    here = _packed(_to_homes(ids[settled], codes[settled], n, span))
    if blocks is not None and len(begins):
        flag = np.logical_or.reduceat(blocks[order], begins) | many
        bucket, rest = codes[begins] % np.uint64(n), codes[begins] // np.uint64(n)
        codes = bucket << np.uint64(32) | rest << np.uint64(1) | flag.astype(np.uint64)
    else:
        codes = codes[begins]
    rows = _to_buckets(ids[begins], codes, blocks is not None, n, span)
    # what is settled here only passes through, by way of any bucket
    carrier = int(ids[0]) % len(rows) if len(rows) else 0
    found = pa.array([here if i == carrier else None for i in range(len(rows))], pa.binary())
    return pa.RecordBatch.from_arrays([*rows.columns, found], schema=DEALT_TYPES)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one key at a time, about DEALT_BYTES of them at most; they arrive in order of their keys."""
    held, size = [], 0
    for batch in batches:
        cuts = (np.flatnonzero(np.diff(batch.column("key").to_numpy())) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
            part = batch.slice(a, b - a)
            if held and (size >= DEALT_BYTES or held[0].column("key")[0] != part.column("key")[0]):
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _deal_on(blocks: bool, n: int, span: int):
    """The next step to the buckets."""
    def run(batches):
        for table in _gathered(batches):
            rows = _to_buckets(*_unpacked(table, np.uint64), blocks, n, span)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(len(rows), pa.binary())], schema=DEALT_TYPES)
            passing = table.column("found").drop_null().combine_chunks()
            key = table.column("key")[0].as_py() * FAN + np.arange(len(passing)) % FAN
            none = pa.array([b""] * len(passing), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(key), none, none, none, passing], schema=DEALT_TYPES)
    return run


def _return_on(n: int, span: int):
    """The next step to the groups of documents."""
    def run(batches):
        for table in _gathered(batches):
            yield _to_homes(*_unpacked(table, np.uint64), n, span)
    return run


def _stepwise(rows: DataFrame, step, n: int, schema: str) -> DataFrame:
    """Deal rows on until each key is one bucket; a key's rows are spread over tasks by their size."""
    for span in spans(n)[1:]:
        salt = F.pmod(F.xxhash64("ids", "codes"), F.lit(span * FAN // BUCKETS_PER_TASK + 1))
        rows = in_python(rows.repartition("key", salt).sortWithinPartitions("key"), step(span), schema)
    return rows


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Ids and codes, one for one, of rows that hold them packed."""
    ids = [np.repeat(np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int32))
           for a, b in zip(table.column("ids"), table.column("counts"))]
    codes = [np.frombuffer(x.as_buffer(), kind) for x in table.column("codes")]
    return np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate([np.zeros(0, kind), *codes])


def _meet(blocks: bool, buckets: int, span: int):
    """Compare the codes of one bucket over all documents."""
    def run(table: pa.Table) -> pa.Table:
        ids, codes = _unpacked(table, np.uint32 if blocks else np.uint64)
        flag = codes & codes.dtype.type(1)
        if blocks:
            codes = codes >> np.uint32(1)
        order, begins, sizes, later = _grouped(codes, ids)
        ids, codes = ids[order], codes[order]
        if blocks:
            hit = ((sizes > 1) & np.logical_or.reduceat(flag[order] > 0, begins)) if len(begins) else sizes > 1
            later = np.repeat(hit, sizes)
            codes = codes.astype(np.uint64) * np.uint64(buckets) + np.uint64(table.column("key")[0].as_py())
        here = pa.Table.from_batches([_to_homes(ids[later], codes[later], buckets, span)])
        return pa.concat_tables([here] + [pa.ipc.open_stream(x.as_buffer()).read_all()
                                          for x in table.column("found") if x.is_valid])
    return run


def _blocks(width: int, buckets: int, span: int):
    def run(batches):
        for batch in batches:
            own = batch.column("id").to_numpy()
            for texts in slices(batch.column("text"), SLICE_BYTES):
                words = find_words(texts)
                codes, text, place = _runs(words, width)
                yield _deal(own[texts.first + text], _short(codes, buckets),
                            (place - words.firsts[text]) % width == 0, buckets, span)
    return run


def _marked(codes: np.ndarray, ids: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which runs, each of a text with an id, are among the codes found for that id."""
    known_ids, known = found
    marked = np.zeros(len(codes), bool)
    begins = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else ids
    ends = np.append(begins[1:], len(ids))
    for a, b, x, y in zip(begins, ends, np.searchsorted(known_ids, ids[begins]),
                          np.searchsorted(known_ids, ids[begins], side="right")):
        if x < y:
            marked[a:b] = np.isin(codes[a:b], known[x:y])
    return marked


def _by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, codes = _unpacked(table, np.uint64)
    order = np.argsort(ids, kind="stable")
    return ids[order], codes[order]


def _covered(places: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a run of ``width`` that begins at one of the places."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, np.minimum(places + width, n), -1)
    return np.cumsum(steps[:n]) > 0


def _extend(window: int, width: int, buckets: int, span: int):
    """Whole windows around the hits, to be compared exactly."""
    def run(docs: pa.Table, hits: pa.Table) -> pa.Table:
        own, found, dealt = docs.column("id").to_numpy(), _by_id(hits), []
        for texts in slices(docs.column("text").combine_chunks(), SLICE_BYTES):
            words = find_words(texts)
            codes, text, place = _runs(words, width)
            hit = place[_marked(_short(codes, buckets), own[texts.first + text], found)]
            codes, text, place = _runs(words, window)
            # a window holds a hit if the hit begins in its first words
            near = _covered(np.maximum(hit - (window - width), 0), window - width + 1,
                            len(words.codes))[place]
            dealt.append(_deal(own[texts.first + text[near]], codes[near], None, buckets, span))
        return pa.Table.from_batches(dealt, DEALT_TYPES)
    return run


def _cut(window: int):
    """Texts without their repeated windows."""
    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        own, found = docs.column("id").to_numpy(), _by_id(repeated)
        kept, n_words, n_removed, repeats = [], [], [], []
        for texts in slices(docs.column("text").combine_chunks(), SLICE_BYTES):
            words = find_words(texts)
            codes, text, place = _runs(words, window)
            gone = _covered(place[_marked(codes, own[texts.first + text], found)], window, len(words.codes))
            for i, (a, b) in enumerate(zip(words.firsts, words.firsts[1:])):
                begin, end = texts.offsets[i], texts.offsets[i + 1]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False]))))
                spans = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
                parts = []
                for x, y in spans:
                    parts.append(texts.data[begin:words.starts[a + x]].tobytes())
                    begin = words.starts[a + y] if a + y < b else end
                parts.append(texts.data[begin:end].tobytes())
                kept.append(b"".join(parts))
                n_words.append(b - a)
                n_removed.append(int(gone[a:b].sum()))
                repeats.append([{"first_word": x, "n_words": y - x} for x, y in spans])
        return pa.table({
            "id": docs.column("id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "repeats": pa.array(repeats, pa.list_(pa.struct(
                [("first_word", pa.int64()), ("n_words", pa.int64())])))})
    return run


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                window: int = 13) -> DataFrame:
    """Remove every word inside a run of ``window`` words that a smaller id also holds.

    Returns id, text (what is left, layout kept), n_words, n_removed and repeats,
    the maximal repeated spans as (first_word, n_words).
    """
    source = own_names(docs, id=id_col, text=text_col)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, width = size // BUCKET_BYTES + 1, (window + 1) // 2
    span = spans(buckets)[0]
    ship_package(docs.sparkSession)
    grouped = source.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(buckets))).groupBy("home")

    def meet(dealt: DataFrame, blocks: bool):
        dealt = _stepwise(dealt, lambda to: _deal_on(blocks, buckets, to), buckets, DEALT)
        found = dealt.groupBy("key").applyInArrow(_meet(blocks, buckets, span), FOUND)
        return written(_stepwise(found, lambda to: _return_on(buckets, to), buckets, FOUND), "repeats").groupBy("key")

    hits = meet(in_python(source, _blocks(width, buckets, span), DEALT), True)
    repeated = meet(grouped.cogroup(hits).applyInArrow(_extend(window, width, buckets, span), DEALT), False)
    return grouped.cogroup(repeated).applyInArrow(
        _cut(window), "id long, text string, n_words long, n_removed long, "
        "repeats array<struct<first_word: long, n_words: long>>").withColumnRenamed("id", id_col)
