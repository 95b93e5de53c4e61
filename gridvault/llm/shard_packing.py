"""Shards of nearly equal size by best-fit-decreasing bin packing.

Equal texts form a group that stays together. Groups are packed from the largest to the smallest, each into
the fullest shard that still has room, found in a balanced tree of remaining capacities. The capacity is the
smallest with which the wanted number of shards suffices.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.llm.staging import Stage

#: Parcels that a group of equal texts above an even share is dealt into.
PARCELS = 4096
#: Parts in which the groups of a size, and the rows of a shard, are numbered.
PARTS = 64


class RoomTree:
    """Treap of ``(room, shard)`` pairs that finds the tightest fit in logarithmic time."""

    def __init__(self):
        self.root, self.random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            left, right = self._split(node[3], key)
            return (node[0], node[1], node[2], left), right
        left, right = self._split(node[2], key)
        return left, (node[0], node[1], right, node[3])

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._merge(a[3], b)
        return b[0], b[1], self._merge(a, b[2]), b[3]

    def add(self, room: int, shard: int) -> None:
        """Put a shard into the tree."""
        left, right = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(left, ((room, shard), self.random.random(), None, None)), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that ``size`` fits into."""
        left, right = self._split(self.root, (size, -1))
        node = right
        while node is not None and node[2] is not None:
            node = node[2]
        if node is not None:
            right = self._split(right, (node[0][0], node[0][1] + 1))[1]
        self.root = self._merge(left, right)
        return node and node[0]


def best_fit(runs: Sequence[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int]] | None:
    """Pack ``runs`` of items, ``(size, items)`` by decreasing size, into shards of a fixed capacity.

    Returns ``(size, shard, items)`` in the order of packing, or None if ``most`` shards are too few. The tightest shard stays
    the tightest until the next item no longer fits, so it takes as many items of a run at once as it has room for.
    """
    tree, packed, used = RoomTree(), [], 0
    for size, left in runs:
        while left:
            found = tree.take(size)
            if found is None:
                if used == most or size > capacity:
                    return None
                found, used = (capacity, used), used + 1
            items = min(left, found[0] // size) if size else left
            tree.add(found[0] - items * size, found[1])
            packed.append((size, found[1], items))
            left -= items
    return packed


def pack_evenly(runs: Sequence[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Pack runs of items into ``shards`` shards of the smallest capacity that best fit can keep, to 1 in 10,000.

    Takes and returns what :func:`best_fit` does. An item larger than an even share of what is left gets a
    shard of its own.
    """
    runs, rest, alone = sorted(runs, reverse=True), sum(size * items for size, items in runs), []
    while runs and len(alone) < shards - 1 and runs[0][0] * (shards - len(alone)) > rest:
        size, items = runs[0]
        alone.append((size, len(alone), 1))
        rest -= size
        runs[:1] = [(size, items - 1)] if items > 1 else []
    bins = shards - len(alone)
    low = high = max(-(-rest // bins), runs[0][0] if runs else 1)
    step = max(1, low // 2000)
    while (best := best_fit(runs, high, bins)) is None:
        low, high, step = high + 1, high + step, step * 2
    while high - low > low // 10_000:
        middle = (low + high) // 2
        if (found := best_fit(runs, middle, bins)) is None:
            low = middle + 1
        else:
            best, high = found, middle
    return alone + [(size, shard + len(alone), items) for size, shard, items in best]


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``), ``text_crc32``, ``law`` (always
    ``bytes``), ``shard``, ``slot`` (position in the shard, from 0 without gaps) and ``grown_shard`` (null). Null counts
    as an empty text. Equal texts share a shard, unless their group is larger than an even share: then it is
    dealt out by ``doc_id`` in parcels. Repeated rows each get a slot.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    stage = Stage(spark)
    rows = stage.keep(docs.select("doc_id", (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"),
                                  F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    same = ["key", "text_crc32", "size"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    huge = F.broadcast(rows.groupBy(*same).agg(F.sum("size").alias("bytes")).filter(F.col("bytes") * shards > total)
                           .select(*same, F.lit(True).alias("huge")))  # fewer than shards
    parcel = F.when(F.col("huge"), F.pmod(F.xxhash64("doc_id"), F.lit(PARCELS))).otherwise(-1).cast("int")
    rows = stage.keep(rows.join(huge, same, "left").withColumn("parcel", parcel).drop("huge"))
    group = [*same, "parcel"]
    groups = stage.keep(rows.groupBy(*group).agg(F.sum("size").alias("bytes")).withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")))

    # Groups of one size are numbered, and each shard takes a range of these numbers. Different sizes add up to at most all bytes,
    # so there are fewer of them than the square root of twice the bytes.
    parts = groups.groupBy("bytes", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("bytes").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage.keep(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    runs = [tuple(r) for r in parts.groupBy("bytes").agg(F.sum("n")).collect()]
    ranges, taken = [], {}
    for size, shard, items in pack_evenly(runs, shards):
        start = taken.get(size, 0)
        taken[size] = start + items
        ranges.append((size, shard, start, taken[size]))
    ranges = stage.keep(spark.createDataFrame(pd.DataFrame(ranges, columns=["bytes", "shard", "start", "end"], dtype="int64"),
                                              "bytes bigint, shard int, start bigint, end bigint"))
    number = F.row_number().over(Window.partitionBy("bytes", "part").orderBy(*group)) - 1
    numbered = groups.withColumn("number", number).join(parts.drop("n"), ["bytes", "part"]).withColumn("number", F.col("number") + F.col("before"))
    chosen = stage.keep(numbered.join(ranges, "bytes").filter("start <= number AND number < end").select(*group, "shard"))
    assigned = stage.keep(rows.join(chosen, group).select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")))
    counts = assigned.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))  # at most PARTS rows for each shard
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return assigned.withColumn("place", place).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
