"""Pack groups of equal documents into shards by best-fit decreasing.

Groups are never cut unless one alone exceeds a shard. Cells of groups are
packed side by side into parcels of a small fixed capacity; the parcels, whose
number depends on the shards and cells but not on the data, are then packed
into shards by the same rule.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import read_documents

ROW_BYTES = 16
PARCELS_PER_SHARD = 64
GROUPS_PER_CELL = 2000
MAX_CELLS = 4096
SLOT_CELLS = 64


class CapacityTree:
    """Bins in the order of free space: a two-level balanced tree whose leaves split when full."""

    LEAF = 256

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def _leaf(self, item: tuple[int, int]) -> int:
        low, high = 0, len(self.leaves) - 1
        while low < high:
            middle = (low + high) // 2
            if self.leaves[middle][-1] < item:
                low = middle + 1
            else:
                high = middle
        return low

    def add(self, free: int, number: int) -> None:
        at = self._leaf((free, number))
        leaf = self.leaves[at]
        insort(leaf, (free, number))
        if len(leaf) > self.LEAF:
            self.leaves[at : at + 1] = [leaf[: self.LEAF // 2], leaf[self.LEAF // 2 :]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that still holds ``size``."""
        at = self._leaf((size, -1))
        leaf = self.leaves[at]
        place = bisect_left(leaf, (size, -1))
        if place == len(leaf):
            return None
        found = leaf.pop(place)
        if not leaf and len(self.leaves) > 1:
            del self.leaves[at]
        return found


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; an item above ``capacity`` gets a bin of its own."""
    bins, tree, count = np.zeros(len(sizes), np.int64), CapacityTree(), 0
    for i in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = int(sizes[i])
        free, number = tree.take_tightest(size) or (max(capacity, size), count)
        count += number == count
        bins[i] = number
        tree.add(free - size, number)
    return bins


def even_bins(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Best-fit decreasing at the smallest capacity that needs no more than ``n_bins`` bins."""
    total = int(np.sum(sizes))
    low, high = max(1, -(-total // n_bins)), max(1, 2 * -(-total // n_bins) + int(np.max(sizes, initial=0)))
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if bins.max(initial=0) < n_bins:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def pack_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Deal all documents into ``n_shards`` shards of nearly equal bytes.

    Equal texts stay together; only a group larger than a shard is cut, into
    pieces of about half a shard. A null text counts as empty. Returns doc_id,
    size (UTF-8 bytes plus a fixed amount for the row), text_crc32, shard and
    slot, which numbers a shard's rows from 0 without gaps. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
    ).checkpoint()
    group = ["content", "text_crc32", "size"]
    groups = rows.groupBy(group).agg(F.sum("size").alias("bytes"))
    total, n_groups = groups.agg(F.sum("bytes"), F.count("*")).first()
    room = max(1, -(-(total or 0) // n_shards))
    # At most n_shards groups can each exceed a shard.
    large = groups.filter(F.col("bytes") > room).collect()
    piece = F.lit(0)
    for g in large:
        same = (F.col("content") == g.content) & (F.col("text_crc32") == g.text_crc32) & (F.col("size") == g["size"])
        piece = F.when(same, F.pmod(F.xxhash64("doc_id"), F.lit(-(-2 * g.bytes // room)))).otherwise(piece)
    rows, group = rows.withColumn("piece", piece.cast("long")), [*group, "piece"]
    cells = min(MAX_CELLS, -(-n_groups // GROUPS_PER_CELL) or 1)
    parcel_room = max(1, room // PARCELS_PER_SHARD)

    def pack_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(group, ignore_index=True)
        return cell.assign(parcel=best_fit_decreasing(cell["bytes"].to_numpy(), parcel_room))

    packed = (
        rows.groupBy(group).agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
        .withColumn("cell", F.pmod(F.xxhash64(*group), F.lit(cells)))
        .groupBy("cell")
        .applyInPandas(pack_cell, "content long, text_crc32 long, size long, piece long, bytes long, n_rows long, cell long, parcel long")
        .checkpoint()
    )
    parcels = packed.groupBy("cell", "parcel").agg(F.sum("bytes").alias("bytes")).orderBy("cell", "parcel").toPandas()
    parcels["shard"] = even_bins(parcels["bytes"].to_numpy(), n_shards).astype(np.int32)
    spark = docs.sparkSession
    places = spark.createDataFrame(parcels[["cell", "parcel", "shard"]], "cell long, parcel long, shard int")
    sharded = rows.join(packed.join(F.broadcast(places), ["cell", "parcel"]).select(*group, "shard"), group)
    return number_slots(sharded).select("doc_id", "size", "text_crc32", "shard", "slot")


def number_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, a part of a shard at a time."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SLOT_CELLS)))
    parts = rows.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("own", own).join(parts, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("own"))


def pack_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    return pack_documents(read_documents(spark, folder), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
