"""Count hashed items over a whole corpus and bring the totals back to the texts.

Documents are packed into blocks of a few megabytes. Each block sends the
sorted hashes of its items, once each, to the tasks that add up one range of
hashes, and gets the totals back in the same order, so neither the hashes nor
any text travels with the answer. An item found everywhere is one entry per
block, and the ranges are equally full whatever the items are. In a large corpus
blocks ask in teams, so the number of messages grows in step with the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text_arrays import text_slices
from ridelens.llm.worker_memory import released, releasing

BLOCK_BYTES = 8 << 20
CODEC = "zstd"
TEXT_LEVEL = 6  # blocks are stored and moved several times, so a smaller form pays

# The items of a block: their sorted, distinct hashes, and one row of counts for each kind of total.
Items = tuple[np.ndarray, np.ndarray]
Summary = Callable[[np.ndarray, np.ndarray], list[int]]
FAN_OUT = 1024  # hash ranges that a block writes to, and blocks that one task hears
MESSAGE = "part long, block long, hashes binary, counts array<binary>"
MESSAGE_TYPES = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("counts", pa.list_(pa.binary()))])
ANSWER = "block long, part long, totals binary, summary array<long>"


def pack_array(values: np.ndarray) -> bytes:
    """Compress integers below 2^64 by byte planes, which are mostly zero for small values."""
    planes = np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), CODEC, asbytes=True)


def unpack_array(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def unpack_docs(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack doc_id and text into rows of about ``block_bytes`` of text: block, docs. Kept in the shared checkpoint folder."""

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, limit=block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec(CODEC, TEXT_LEVEL))) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_pydict({"block": [number], "docs": [sink.getvalue().to_pybytes()]})
                number += 1

    return docs.select("doc_id", "text").mapInArrow(pack, "block long, docs binary").checkpoint()


def messages(block: int, hashes: np.ndarray, counts: np.ndarray, n_ranges: int, parts: np.ndarray | None = None) -> dict:
    """What a block sends: one row for each of ``n_ranges`` equal hash ranges, of which it names ``parts`` or those it has items in."""
    part = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    parts = np.unique(part) if parts is None else parts.astype(np.uint64)
    spans = [slice(*x) for x in zip(np.searchsorted(part, parts), np.searchsorted(part, parts, "right"), strict=True)]
    return {
        "part": parts.astype(np.int64),
        "block": [block] * len(parts),
        "hashes": [pack_array(np.diff(hashes[s], prepend=np.uint64(0))) for s in spans],
        "counts": [[pack_array(kind[s]) for kind in counts] for s in spans],
    }


def merge(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct hashes of several messages of one range, their added counts, and where those of each message are."""
    asked = [np.cumsum(unpack_array(x), dtype=np.uint64) for x in rows["hashes"]]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = zip(*[[unpack_array(kind) for kind in x] for x in rows["counts"]], strict=True)
    totals = np.stack([np.bincount(place, np.concatenate(kind), len(distinct)) for kind in counts])
    return distinct, totals, np.split(place, np.cumsum([len(x) for x in asked])[:-1])


def ask(blocks: DataFrame, items: Callable[[pa.RecordBatch], Items], n_ranges: int) -> DataFrame:
    """The messages of all blocks: part, block, hashes, counts."""

    @releasing
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"].to_pylist(), batch["docs"], strict=True):
                yield pa.RecordBatch.from_pydict(messages(block, *items(unpack_docs(docs.as_buffer())), n_ranges), MESSAGE_TYPES)

    return blocks.mapInArrow(send, MESSAGE)


def ask_as_teams(asked: DataFrame, n_ranges: int, finer: int) -> DataFrame:
    """The messages of each ``team`` of blocks, added up and cut into ``finer`` parts of their range.

    Empty parts are sent as well, so that each team hears the summary of its whole range.
    """

    def join_up(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        distinct, totals, _ = merge(rows)
        parts = np.arange(part * finer, (part + 1) * finer)
        return pd.DataFrame(messages(int(rows["team"].iloc[0]), distinct, totals, n_ranges * finer, parts))

    return asked.groupBy("team", "part").applyInPandas(lambda rows: released(join_up(rows)), MESSAGE)


def answer(asked: DataFrame, n_blocks: int, n_ranges: int, summary: Summary, fan_out: int) -> DataFrame:
    """The corpus totals for each message: block, part, totals, summary.

    Up to ``fan_out`` blocks, one task adds up each range. More blocks form
    teams of about that many, which ask as one for finer ranges and share out
    what they hear.
    """

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        distinct, totals, places = merge(rows)
        return pd.DataFrame({
            "block": rows["block"], "part": rows["part"], "totals": [pack_array(totals[:, x].ravel()) for x in places],
            "summary": [summary(distinct, totals)] * len(rows),
        })

    if n_blocks <= fan_out:
        return asked.groupBy("part").applyInPandas(lambda rows: released(add_up(rows)), ANSWER)

    def share_out(rows: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
        distinct, counts, places = merge(rows)
        heard = heard.sort_values("finer")
        totals = np.concatenate([unpack_array(x).reshape(len(counts), -1) for x in heard["totals"]], axis=1)
        return pd.DataFrame({
            "block": rows["block"], "part": rows["part"], "totals": [pack_array(totals[:, x].ravel()) for x in places],
            "summary": [[sum(x) for x in zip(*heard["summary"], strict=True)]] * len(rows),
        })

    n_teams = -(-n_blocks // fan_out)
    finer = min(n_teams, fan_out)
    asked = asked.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(n_teams))).checkpoint()
    heard = answer(ask_as_teams(asked, n_ranges, finer), n_teams, n_ranges * finer, summary, fan_out).select(
        F.col("block").alias("team"), F.expr(f"part div {finer}").alias("part"), F.col("part").alias("finer"), "totals", "summary")
    return asked.groupBy("team", "part").cogroup(heard.groupBy("team", "part")).applyInPandas(
        lambda rows, heard: released(share_out(rows, heard)), ANSWER)


def count_over_corpus(
    blocks: DataFrame,
    items: Callable[[pa.RecordBatch], Items],
    summary: Summary = lambda hashes, totals: [],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add to each block the corpus totals of its items.

    Returns block, docs and answers, an array by hash range of the packed
    totals and of ``summary``, which sees every distinct item once, a part of
    the range at a time; its numbers are added up. ``block_totals`` reads them.
    No block sends more than ``fan_out`` messages, however many blocks there are.
    """
    n_blocks = max(1, blocks.count())
    n_ranges = min(n_blocks, fan_out)
    answers = (
        answer(ask(blocks, items, n_ranges), n_blocks, n_ranges, summary, fan_out)
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("part", "totals", "summary"))).alias("answers"))
    )
    return blocks.join(answers, "block", "left")


def block_totals(answers: list, n_kinds: int) -> np.ndarray:
    """The totals of a block's items, in the order of their hashes; one row for each kind."""
    found = [unpack_array(x["totals"]).reshape(n_kinds, -1) for x in answers or []]
    return np.concatenate(found, axis=1) if found else np.zeros((n_kinds, 0), np.uint64)
