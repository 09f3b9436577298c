"""Link documents whose word shingles have a high Jaccard similarity.

Each document lists its shingles from the rarest to the most common. Two
similar documents must share a shingle early in these lists, and two longer
starts of the lists must share correspondingly more. How far a document's
list is searched depends on what the search would cost: where its early
shingles are common, a longer start with more required matches leaves fewer
documents to compare in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.corpus_counts import block_totals, count_over_corpus, pack_blocks, unpack_docs
from ridelens.llm.tables import read_documents
from ridelens.llm.text_arrays import chain, mix, text_slices, word_hashes
from ridelens.llm.worker_memory import releasing
from ridelens.session import work_path

MAX_MATCHES = 8
COMPARE_COST = 50  # a full comparison against one entry of a shingle's document list
LEADERS = 16  # of each shingle's list
# Counting by the upper 44 bits of a hash halves what is sent. Shingles that share them share one count,
# which can only be too high, so none is taken for unique that is not, and the order stays the same everywhere.
COUNTED_BITS = np.uint64((1 << 64) - (1 << 20))
FEW_PAIRS = 500_000
SLICE_BYTES = 1 << 20  # texts of a block that are worked on at once


class Shingles:
    """The distinct shingles of each text of a batch: ``doc`` and ``place`` in the sorted distinct ``hashes``."""

    def __init__(self, docs: pa.RecordBatch, size: int):
        words, counts = word_hashes(docs)
        doc, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        shingles = chain(words, size)
        whole = doc[: len(shingles)] == doc[len(doc) - len(shingles) :]
        of, found = [doc[: len(shingles)][whole]], [shingles[whole]]
        for n in range(1, size):  # a text with fewer words is one shingle
            texts = np.flatnonzero(counts == n)
            of.append(texts)
            found.append(mix(chain(words, n)[first[texts]] + np.uint64(n)) if len(texts) else shingles[:0])
        self.hashes, place = np.unique(np.concatenate(found), return_inverse=True)
        pairs = np.unique(np.concatenate(of) * max(1, len(self.hashes)) + place)
        self.doc, self.place = (x.astype(np.int32) for x in np.divmod(pairs, max(1, len(self.hashes))))
        self.sizes = np.bincount(self.doc, minlength=len(counts))
        cells = self.hashes & COUNTED_BITS
        new = np.diff(cells, prepend=np.uint64(1)) != 0
        self.cells, self.cell = cells[new], np.cumsum(new, dtype=np.int32) - 1  # the cells, and the one of each hash


def cells_of(found: Iterable[Shingles]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct cells of several slices of a block, and how many documents' shingles fall into each."""
    counted = [(x.cells, np.bincount(x.cell[x.place], minlength=len(x.cells))) for x in found]
    cells = np.concatenate([np.zeros(0, np.uint64), *[x for x, _ in counted]])
    counts = np.concatenate([np.zeros(0, np.int64), *[x for _, x in counted]])
    del counted
    distinct, place = np.unique(cells, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct))


def search_depth(costs: np.ndarray, first: int) -> int:
    """The number of required matches at which searching a list is cheapest.

    ``costs`` holds, from the rarest shingle on, how many other documents have
    it; ``first`` is the start that must be searched for one match.
    """
    levels = np.arange(1, min(MAX_MATCHES, len(costs) - first + 1) + 1)
    read = np.cumsum(costs)[first + levels - 2]
    return int(levels[np.argmin(read + COMPARE_COST * read / levels)])


def shingle_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: n_shingles, a signature of its set, and what is needed to find and compare it.

    shingles (the set), early (positions of the searched start that other
    documents share) and matches (the number of common early shingles required)
    are null where no other document can be similar.
    """

    def slices(block: pa.RecordBatch) -> list[pa.RecordBatch]:
        return list(text_slices(block, limit=SLICE_BYTES))

    def items(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = cells_of(Shingles(x, shingle_words) for x in slices(block))
        return cells, counts[None]

    @releasing
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                yield from describe_block(*batch.slice(n, 1).to_pylist())

    def describe_block(row: dict) -> Iterator[pa.RecordBatch]:
        parts = slices(unpack_docs(row["docs"]))
        shingles = [Shingles(x, shingle_words) for x in parts]
        cells, totals = cells_of(shingles)[0], block_totals(row["answers"], 1)[0].astype(np.int64)
        del row
        for texts, found in zip(parts, shingles, strict=True):
            yield describe_slice(texts, found, totals[np.searchsorted(cells, found.cells)])

    def describe_slice(texts: pa.RecordBatch, found: Shingles, totals: np.ndarray) -> pa.RecordBatch:
        common = totals[found.cell[found.place]]
        order = np.lexsort((found.place, common, found.doc))
        hashes, others, sizes = found.hashes[found.place[order]], common[order] - 1, found.sizes
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
        ends = np.cumsum(sizes)
        sums = [(x[ends] - x[ends - sizes]).view(np.int64).tolist() for x in sums]
        firsts = sizes + percent * -sizes // 100 + 1  # size - ceil(size * percent / 100) + 1
        known = np.concatenate([[0], np.cumsum(others > 0)])
        shared = known[np.minimum(ends - sizes + firsts, ends)] > known[ends - sizes]
        rows = []
        for size, end, first, some, *own in zip(sizes.tolist(), ends.tolist(), firsts.tolist(), shared.tolist(), *sums, strict=True):
            if not some:
                rows.append((size, *own, None, None, None))
                continue
            costs = others[end - size : end]
            depth = search_depth(costs, first)
            early = np.flatnonzero(costs[: first + depth - 1] > 0).astype(np.int32)
            rows.append((size, *own, hashes[end - size : end].view(np.int64), early, depth))
        columns = zip(*rows, strict=True)
        types = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32()
        names = ["doc_id", "n_shingles", "sum1", "sum2", "shingles", "early", "matches"]
        return pa.RecordBatch.from_arrays([texts["doc_id"], *map(pa.array, columns, types)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, sum1 long, sum2 long, shingles array<long>, early array<int>, matches int"
    return count_over_corpus(pack_blocks(docs), items).mapInArrow(describe, schema).checkpoint()


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose whole shingle sets are similar enough. ``pairs`` is a stored table."""
    if pairs.count() <= FEW_PAIRS:  # two ids each, a few megabytes: only the sets that they name then move
        few = F.broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        sets = sets.join(few, "doc_id", "left_semi")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(shared * 100 >= union * percent).select("a", "b")


def pairs_with(chosen: DataFrame, listed: DataFrame) -> DataFrame:
    """Pair the documents of each shingle's list with those ``chosen`` from it (shingle, leader, other) in other components."""
    pairs = listed.join(chosen, "shingle").filter("component <> other")
    return pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def pairs_with_plainest(placed: DataFrame) -> DataFrame:
    """Pair the documents of each list with the one that has the fewest rarer shingles: the closest to what they have in common."""
    plainest = placed.groupBy("shingle").agg(F.min(F.struct("at", "doc_id", "component")).alias("least"))
    return pairs_with(plainest.select("shingle", F.col("least.doc_id").alias("leader"), F.col("least.component").alias("other")), placed)


def pairs_with_leaders(placed: DataFrame) -> DataFrame:
    """Pair the documents of each list with about ``LEADERS`` of them, chosen by hash."""
    listed = placed.join(placed.groupBy("shingle").count(), "shingle")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = listed.filter(place * F.col("count") < LEADERS)
    return pairs_with(chosen.select("shingle", F.col("doc_id").alias("leader"), F.col("component").alias("other")), listed)


def lists_apart(early: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Early shingles with each document's component, without lists whose documents are all in one."""
    placed = early.withColumn("component", F.col("doc_id"))
    if groups is not None:
        placed = early.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    return placed.join(apart.select("shingle"), "shingle").checkpoint()


def candidates(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share as many early shingles as the shorter search of the two requires.

    The sizes of two sets tell how many shingles they must have in common, and
    so how early in both lists the first of these must stand: nothing before it
    is shared. Only pairs that meet this early are formed. What a document has
    for itself alone comes first in its list, so pairs below the limit rarely
    do, even among thousands of documents made from the same text.
    """
    columns = ("doc_id", "at", "n_shingles", "component")
    a, b = (placed.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    common = F.expr(f"({percent} * (n_shingles_a + n_shingles_b) + {99 + percent}) div {100 + percent}")
    met = (
        a.join(b, "shingle")
        .filter("doc_id_a < doc_id_b and component_a <> component_b")
        .filter(F.greatest(F.col("at_a") - F.col("n_shingles_a"), F.col("at_b") - F.col("n_shingles_b")) + common <= 0)
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    searched = placed.groupBy("doc_id").agg(F.first("matches").alias("matches"), F.collect_list("shingle").alias("early"))
    of_a, of_b = (searched.select(*[F.col(c).alias(f"{c}_{side}") for c in searched.columns]) for side in "ab")
    both = met.join(of_a, F.col("a") == F.col("doc_id_a")).join(of_b, F.col("b") == F.col("doc_id_b"))
    return both.filter(F.size(F.array_intersect("early_a", "early_b")) >= F.least("matches_a", "matches_b")).select("a", "b")


def link_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """The size of each document's shingle set and its group of similar documents.

    Words are runs of non-white-space with ASCII letters in lower case. Two
    documents link when 100 * common shingles >= ``percent`` * all shingles of
    both. component_id is the smallest doc_id that links lead to. Texts
    without words, null or empty, have no shingles and no links. Rows that
    share a doc_id count as one document where links are concerned; a null
    doc_id has no component.

    Copies are compared once. Large groups of near copies are first tied
    together by comparing them with the plainest document of each shingle's list,
    then with some more of those left over; all that are still apart are then
    compared with each other.
    """
    rows = shingle_documents(docs, shingle_words, percent)
    alike = ["n_shingles", "sum1", "sum2"]
    classes = rows.filter("n_shingles > 0").groupBy(alike).agg(F.min("doc_id").alias("first_id"))
    first = classes.select(F.col("first_id").alias("doc_id")).distinct()
    sets = rows.filter("matches is not null").join(first, "doc_id", "left_semi").checkpoint()
    early = sets.select("doc_id", "matches", "n_shingles", F.explode("early").alias("at"), "shingles").withColumn(
        "shingle", F.get("shingles", F.col("at"))).drop("shingles")

    groups = None
    for choose in (pairs_with_plainest, pairs_with_leaders, partial(candidates, percent=percent)):
        links = similar(choose(lists_apart(early, groups)).checkpoint(), sets, percent)
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(links)

    members = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in alike], F.coalesce("component", "first_id").alias("component_id"))
    same = [F.col(c) == F.col(f"_{c}") for c in alike]
    return rows.select("doc_id", *alike).join(members, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a column _row that tells all rows apart: the doc_id, unless ids repeat or are missing.

    Then rows are numbered in a stored copy, so that every later read sees the same numbers.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    path = work_path(docs.sparkSession, f"numbered-{uuid4().hex}")
    names = [f"c{n}" for n in range(len(docs.columns))]
    docs.toDF(*names).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path).toDF(*docs.columns, "_row")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, unchanged: that with the smallest id.

    Where ids repeat or are missing in the table, it is the first row of each
    group. Documents without words are similar to nothing and all stay.
    """
    rows = with_row_ids(docs)
    kept = link_documents(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80).filter("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document."""
    return link_documents(read_documents(spark, folder))
