"""Shards of nearly equal bytes from indivisible groups, by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together.  Differencing keeps
partial partitions, each a size for every shard, and repeatedly combines the two
with the largest spread in opposite order, so that their differences cancel.
Here it runs in levels: each task differences a bounded number of groups into one
partial partition, then the tasks' partitions are differenced in the same way.

Results in particular cases: a null or empty text counts one byte and both are
equal texts; a group larger than a fair share fills its shard alone as far as
sizes allow; repeated rows go to one shard; an empty table gives an empty result.
Rows without an id are left out.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import numbered, own_names, written

#: Partial partitions that one task combines.
ITEMS_PER_TASK = 50_000


def difference(items: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions into one; for each, where each of its parts went."""
    n, shards = len(items), len(items[0])
    merges: list[tuple[int, int, list[int], list[int]]] = []

    def entry(node: int, sums: list[int]) -> tuple:
        # parts ordered by falling size
        order = sorted(range(shards), key=lambda i: (-sums[i], i))
        return sums[order[-1]] - sums[order[0]], node, [sums[i] for i in order], order

    heap = [entry(i, x) for i, x in enumerate(items)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, one, large, order = heapq.heappop(heap)
        _, two, small, other = heapq.heappop(heap)
        merges.append((one, two, order, other[::-1]))
        heapq.heappush(heap, entry(n + len(merges) - 1, [a + b for a, b in zip(large, small[::-1])]))
    place: list[list[int] | None] = [None] * (n + len(merges))
    place[-1] = list(range(shards))
    for i in range(len(merges) - 1, -1, -1):
        own = place[n + i]
        for node, order in ((merges[i][0], merges[i][2]), (merges[i][1], merges[i][3])):
            where = [0] * shards
            for to, part in enumerate(order):
                where[part] = own[to]
            place[node] = where
        place[n + i] = None
    return place[:n]


def _level(table: pa.Table) -> pa.Table:
    table = table.sort_by("item")
    return pa.table({"item": table.column("item"), "task": table.column("task"),
                     "place": pa.array(difference(table.column("sums").to_pylist()), pa.list_(pa.int32()))})


def assign(groups: DataFrame, shards: int) -> DataFrame:
    """(item, shard) for groups (item, size), with nearly equal total sizes."""
    sums = F.array(F.col("size"), *[F.lit(0).cast("long")] * (shards - 1))
    items, found = groups.select("item", sums.alias("sums")), None
    while True:
        tasks = items.count() // ITEMS_PER_TASK + 1
        placed = written(items.withColumn("task", F.pmod(F.xxhash64("item"), F.lit(tasks)).cast("string"))
                         .groupBy("task").applyInArrow(_level, "item string, task string, place array<int>"),
                         "partial-partitions")
        if found is None:
            found = placed.select("item", "task", F.col("place")[0].alias("shard"))
        else:
            found = found.join(placed.select(F.col("item").alias("task"), F.col("task").alias("next"), "place"),
                               "task").select("item", F.col("next").alias("task"),
                                              F.col("place")[F.col("shard")].alias("shard"))
        if tasks == 1:
            return found.select("item", "shard")
        parts = (items.join(placed, "item").select("task", F.explode(F.arrays_zip("place", "sums")).alias("part"))
                 .groupBy("task", "part.place").agg(F.sum("part.sums").alias("size")))
        items = written(parts.groupBy(F.col("task").alias("item")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "size"))), lambda x: x["size"])
            .alias("sums")), "partial-sums")


def shard(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, size (UTF-8 bytes and one), text_crc32, shard and slot (row number in the shard)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(own_names(docs, id=id_col, text=text_col).select(
        "id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("item")), "sizes")
    groups = written(rows.groupBy("item").agg(F.sum("size").alias("size")), "groups")
    placed = written(rows.join(assign(groups, shards), "item").drop("item"), "sharded")
    return numbered(placed, "shard", [F.col("id")], "slot").withColumnRenamed("id", id_col)
