"""Encode and decode whole documents with a SentencePiece model.

Texts up to one stretch are encoded where they lie. Longer ones are cut into
stretches that are searched as separate rows. Their small boundary matrices
are combined into one for each span of stretches, the text's path is found
over its spans and then inside each of them, and the stretches are traced as
separate rows again. So one giant text keeps many tasks busy and none of them
holds it whole before the result row is put together.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ridelens.llm.piece_model import PieceModel, boundary_states, combine, marked
from ridelens.llm.tables import read_documents
from ridelens.llm.text_arrays import text_slices
from ridelens.llm.worker_memory import releasing

STRETCH = 1 << 14
SPAN = 64  # stretches whose matrices one step combines
TRACED_AT_ONCE = 64  # stretches whose words are encoded together


@cache
def load_model(model: bytes) -> PieceModel:
    """The model, built once in each Python worker."""
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, stretch: int = STRETCH, decoded: str | None = None) -> DataFrame:
    """``pieces``: the piece numbers of each text, beside the columns of ``docs`` but text.

    Null and empty texts have no pieces. The numbers are those of the
    SentencePiece library for the same model. ``decoded`` names a further
    column for the text that the pieces decode to, which the same pass finds.
    """
    long_text = F.length("text") > stretch
    kept = [c for c in docs.columns if c != "text"]
    found = ["pieces", *([decoded] if decoded else [])]
    types = [StructField("pieces", ArrayType(IntegerType())), StructField("decoded", StringType())]
    schema = StructType([*[docs.schema[c] for c in kept], *[StructField(c, x.dataType) for c, x in zip(found, types, strict=False)]])

    @releasing
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_model(model)
        for batch in batches:
            for part in text_slices(batch, limit=1 << 20):
                columns = [tokenizer.encode([x or "" for x in part["text"].to_pylist()])]
                if decoded:
                    columns.append(pa.array(tokenizer.decode(columns[0]), pa.string()))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *columns], [*kept, *found])
        tokenizer.forget_pairs()

    short = docs.filter(~F.coalesce(long_text, F.lit(False))).select(*kept, "text").mapInArrow(encode_batches, schema)
    giant = docs.filter(long_text).withColumn("_text_key", F.sha2("text", 256))
    encoded = encode_long_texts(giant.select("_text_key", "text").dropDuplicates(["_text_key"]), model, stretch, decoded is not None)
    columns = [F.col(f"_{x.name}").alias(c) for c, x in zip(found, types, strict=False)]
    return short.unionByName(giant.drop("text").join(encoded, "_text_key").select(*kept, *columns))


def encode_long_texts(texts: DataFrame, model: bytes, stretch: int, decode: bool) -> DataFrame:
    """_pieces and _decoded (null unless asked for) of texts, each with a unique ``_text_key``, found a stretch at a time."""

    @releasing
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_model(model).reach
        for batch in batches:
            for key, text in zip(batch["_text_key"], batch["text"], strict=True):
                text = marked(text)
                rows = []
                for number, a in enumerate(range(0, len(text), stretch)):
                    b, low = min(a + stretch, len(text)), max(0, a - reach)
                    rows.append((key, number, text[low : b + reach], a - low, b - low))
                yield pd.DataFrame(rows, columns=["_text_key", "number", "part", "a", "b"])

    @releasing
    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_model(model)
        for batch in batches:
            matrices = [pickle.dumps(tokenizer.transfer(*row)) for row in zip(batch["part"], batch["a"], batch["b"], strict=True)]
            yield batch[["_text_key", "number"]].assign(matrix=matrices)
        tokenizer.forget_pairs()

    def combine_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [pickle.dumps(combine([pickle.loads(x) for x in row])) for row in batch["matrices"]]
            yield batch[["_text_key"]].assign(number=batch["span"], matrix=matrices)

    def cross(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The boundary states of each matrix in a row; ``ends`` has those of the whole row, null for a whole text."""
        for batch in batches:
            rows = []
            for key, numbers, matrices, ends in zip(*[batch[c] for c in ("_text_key", "numbers", "matrices", "ends")], strict=True):
                states = boundary_states([pickle.loads(x) for x in matrices], *(pickle.loads(ends) if ends else ()))
                rows += [(key, number, pickle.dumps(x)) for number, x in zip(numbers, states, strict=True)]
            yield pd.DataFrame(rows, columns=["_text_key", "number", "states"])

    def in_order(matrices: DataFrame, *keys: str) -> DataFrame:
        """The matrices of each key in one row, by number."""
        rows = matrices.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("number", "matrix"))).alias("rows"))
        return rows.select(*keys, F.col("rows.number").alias("numbers"), F.col("rows.matrix").alias("matrices"))

    @releasing
    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_model(model)
        for batch in batches:
            for start in range(0, len(batch), TRACED_AT_ONCE):
                some = batch.iloc[start : start + TRACED_AT_ONCE]
                rows = zip(some["part"], some["a"], some["b"], some["states"], strict=True)
                pieces = tokenizer.trace_all((t, a, b, *pickle.loads(s)) for t, a, b, s in rows)
                texts = tokenizer.joined(pieces) if decode else None
                yield some[["_text_key", "number"]].assign(pieces=pieces.to_numpy(zero_copy_only=False), decoded=texts)
        tokenizer.forget_pairs()

    # The cut is kept, as it is read twice and texts are spread over tasks by stretch, not by document.
    parts = texts.mapInPandas(cut, "_text_key string, number int, part string, a int, b int").repartition(
        "_text_key", "number").checkpoint()
    matrices = parts.mapInPandas(transfer, "_text_key string, number int, matrix binary").withColumn(
        "span", F.floor(F.col("number") / SPAN).cast("int")).checkpoint()
    spans = in_order(matrices, "_text_key", "span")
    combined = spans.mapInPandas(combine_spans, "_text_key string, number int, matrix binary")
    crossed = "_text_key string, number int, states binary"
    ends = in_order(combined, "_text_key").withColumn("ends", F.lit(None).cast("binary")).mapInPandas(cross, crossed)
    states = spans.join(ends.toDF("_text_key", "span", "ends"), ["_text_key", "span"]).mapInPandas(cross, crossed)
    traced = parts.join(states, ["_text_key", "number"]).mapInPandas(
        trace, "_text_key string, number int, pieces array<int>, decoded string")
    ordered = F.array_sort(F.collect_list(F.struct("number", "pieces", "decoded")))
    text = F.array_join(F.transform("rows", lambda x: x.decoded), "")
    return traced.groupBy("_text_key").agg(ordered.alias("rows")).select(
        "_text_key", F.flatten(F.transform("rows", lambda x: x.pieces)).alias("_pieces"),
        F.when(F.startswith(text, F.lit(" ")), F.substr(text, F.lit(2))).otherwise(text).alias("_decoded"))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``text`` in place of ``pieces``; null pieces give an empty text."""
    kept = [c for c in encoded.columns if c != "pieces"]
    schema = ", ".join([*[f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept], "text string"])

    @releasing
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_model(model).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array(decode(part["pieces"]), pa.string())
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], texts], [*kept, "text"])

    return encoded.mapInArrow(decode_batches, schema)


def encode_corpus(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """doc_id, n_pieces and pieces of every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), model or read_model())
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece numbers of every whole document, and the SHA-256 digest of the text they decode to."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    encoded = encode_texts(docs, read_model(), decoded="decoded")
    return encoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2("decoded", 256).alias("text_digest"))
