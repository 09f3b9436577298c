"""Remove long passages that already stand earlier in the corpus.

Texts are parsed into phrases by rolling-hash triggers (``phrase_parse``), so
that equal passages lie in phrases with equal triggers. Phrases whose trigger
stands in one place only are never looked at again. The others form a
dictionary, in which identical phrases of a block appear once; its stretches
are sorted together with their places in the corpus, which tells for each
whether it has been seen before. Phrases of very common triggers are first
reduced to one of each kind over the whole corpus, and only these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.corpus_counts import block_totals, count_over_corpus, pack_blocks, unpack_docs
from ridelens.llm.phrase_parse import LENGTH, parse
from ridelens.llm.tables import read_documents
from ridelens.llm.text_arrays import mix, running_hash, span_hashes
from ridelens.session import work_path

COMMON = 20_000  # phrases with the same trigger that one task may compare
NO_ID = -(1 << 63)
SPAN = ["block", "row", "start", "end"]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def trigger_items(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    places = [x.places for x in parse(docs)]
    hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *places]), return_counts=True)
    return hashes, counts[None]


def repeated_phrases(docs: pa.RecordBatch, totals: np.ndarray, hashes: np.ndarray) -> pd.DataFrame:
    """Phrases of a block that may repeat: id, row, start, stretches, phrase, common and key.

    ``common`` is the trigger of a phrase where it is a very common one, else
    0. Such phrases meet by what they are (``key``), all others by trigger. A
    later copy in the block has no phrase: it is settled, and any task can report it.
    """
    ids = docs["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
    found = [pd.DataFrame({"id": ids[:0], "row": [], "start": [], "stretches": [], "common": [], "key": [], "same": [], "phrase": []})]
    for x in parse(docs):
        total = totals[np.searchsorted(hashes, x.trigger)]
        some = np.flatnonzero(total > 1)
        at, end = x.at[some], x.at[some] + x.stretches[some] + LENGTH - 1
        same = span_hashes(running_hash(x.raw), at, end)
        common = np.where(total[some] > COMMON, x.trigger[some], np.uint64(0))
        raw = x.raw.tobytes()
        found.append(pd.DataFrame({
            "id": ids[x.row[some]], "row": x.row[some], "start": x.start[some], "stretches": x.stretches[some], "common": common.view(np.int64),
            "key": np.where(common, same, x.trigger[some]), "same": same,
            "phrase": [raw[a:b] for a, b in zip(at.tolist(), end.tolist(), strict=True)],
        }))
    out = pd.concat(found[1:] or found, ignore_index=True).sort_values(["id", "row", "start"], ignore_index=True)
    later = out.duplicated("same")
    out.loc[later, "phrase"] = None
    out.loc[later, "common"] = 0
    out.loc[later, "key"] = mix(np.flatnonzero(later).astype(np.uint64))
    return out.drop(columns="same")


def whole_spans(phrases: pd.DataFrame) -> pd.DataFrame:
    """The byte ranges of whole phrases: block, row, start, end."""
    return phrases[["block", "row", "start"]].assign(end=phrases["start"] + phrases["stretches"] + LENGTH - 1)


def settle(phrases: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges that stand earlier, and the first phrase of each kind of a common trigger, whose ``end`` is -1."""
    common = phrases["common"] != 0
    some = phrases[common].sort_values(["id", "block", "row", "start"])
    again = some["phrase"].duplicated()
    spans = pd.concat([seen_before(phrases[~common]), whole_spans(some[again])], ignore_index=True)
    spans = spans.assign(id=0, stretches=0, common=0, phrase=None)
    return pd.concat([spans, some[~again].assign(end=-1)[spans.columns]], ignore_index=True)


def seen_before(phrases: pd.DataFrame) -> pd.DataFrame:
    """The byte ranges (block, row, start, end) of all stretches that stand earlier, given all phrases that could hold them."""
    phrases = phrases.sort_values(["id", "block", "row", "start"], ignore_index=True)
    first = (phrases["phrase"].notna() & ~phrases["phrase"].duplicated()).to_numpy(bool)
    later, phrases = phrases[~first], phrases[first]
    full = whole_spans(later)
    if phrases.empty:
        return full
    raw = np.frombuffer(b"".join(phrases["phrase"]), np.uint8)
    sizes = phrases["stretches"].to_numpy(np.int64)
    spans = sizes + LENGTH - 1
    at = ranges(np.cumsum(spans) - spans, sizes)
    _, earliest = np.unique(span_hashes(running_hash(raw), at, at + LENGTH), return_index=True)
    again = np.ones(len(at), bool)
    again[earliest] = False
    edges = np.cumsum(sizes) - sizes
    opens, closes = again.copy(), again.copy()
    opens[1:] &= ~again[:-1]
    opens[edges] = again[edges]
    closes[:-1] &= ~again[1:]
    closes[edges[1:] - 1] = again[edges[1:] - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    of = np.searchsorted(edges, opens, "right") - 1
    start = phrases["start"].to_numpy(np.int64)[of] - edges[of]
    parts = pd.DataFrame({"block": phrases["block"].to_numpy()[of], "row": phrases["row"].to_numpy()[of],
                          "start": start + opens, "end": start + closes + LENGTH})
    return pd.concat([full, parts], ignore_index=True)


def to_compare(phrases: DataFrame) -> DataFrame:
    """Phrases of common triggers, one of each kind, under the ``key`` by which they meet.

    That is the trigger, if one task can hold its phrases. Those of the few
    triggers with more are cut into stretches, which meet by their bytes.
    """
    kinds = phrases.groupBy("common").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    counted = phrases.join(kinds, "common")
    whole = counted.filter(F.col("kinds") <= COMMON).withColumn("key", F.col("common"))
    cut = counted.filter(F.col("kinds") > COMMON).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("stretches").cast("int") - 1)))
    cut = cut.withColumns({
        "start": F.col("start") + F.col("at"), "stretches": F.lit(1).cast("long"),
        "phrase": F.substring("phrase", F.col("at") + 1, F.lit(LENGTH))}).withColumn("key", F.xxhash64("phrase"))
    columns = ["id", "block", "row", "start", "stretches", "phrase", "key"]
    return whole.select(*columns).unionByName(cut.select(*columns))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one;
    ids are whole numbers, a null id comes first, and rows with the same id
    follow each other in a fixed order. Strings never cross documents and are
    judged on the texts as given. Null texts count as empty. Returns doc_id,
    n_bytes, n_removed, n_spans (separate cuts) and kept (the bytes left, which
    may begin or end inside a character).
    """
    blocks = pack_blocks(docs)
    n_buckets = 16 + 4 * blocks.count()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                (entry,) = batch.slice(n, 1).to_pylist()
                texts = unpack_docs(entry["docs"])
                hashes, _ = trigger_items(texts)
                out = repeated_phrases(texts, block_totals(entry["answers"], 1)[0], hashes)
                out["bucket"] = (out.pop("key").to_numpy(np.uint64) % np.uint64(n_buckets)).astype(np.int64)
                out["block"] = entry["block"]
                for a in range(0, len(out), 20_000):
                    yield pa.RecordBatch.from_pandas(out[a : a + 20_000], schema, preserve_index=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs_in, spans in zip(batch["docs"].to_pylist(), batch["spans"], strict=True):
                texts = unpack_docs(docs_in)
                spans = spans.values if spans.is_valid else None
                row, start, end = (spans.field(k).to_numpy() for k in range(3)) if spans else (np.zeros(0, np.int64),) * 3
                order = np.argsort(row, kind="stable")
                row, start, end = row[order], start[order], end[order]
                edges, rows = np.searchsorted(row, np.arange(texts.num_rows + 1)), []
                for k, text in enumerate(texts["text"]):
                    raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                    own = slice(edges[k], edges[k + 1])
                    depth = np.bincount(start[own], minlength=len(raw) + 1) - np.bincount(end[own], minlength=len(raw) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((len(raw), int(gone.sum()), n_spans, raw[~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([texts["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    fields = "id long, row long, start long, stretches long, common long, phrase binary, bucket long, block long"
    schema = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.int64()) for x in fields.split(", ")])
    settled = work_path(docs.sparkSession, f"phrases-{uuid4().hex}")
    count_over_corpus(blocks, trigger_items).mapInArrow(find, fields).groupBy("bucket").applyInPandas(
        settle, "block long, row long, start long, end long, id long, stretches long, common long, phrase binary").write.parquet(settled)
    stored = docs.sparkSession.read.parquet(settled)
    compared = to_compare(stored.filter("end < 0")).withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    spans = (
        stored.filter("end >= 0").select(*SPAN)
        .unionByName(compared.groupBy("bucket").applyInPandas(seen_before, "block long, row long, start long, end long"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("row", "start", "end")).alias("spans"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return blocks.join(spans, "block", "left").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
