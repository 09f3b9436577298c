"""Align the tokens that two tokenizers cut the same texts into, and count which of them meet.

Both tokenizers cut the same bytes, so a token is known by where it ends. One
Arrow join on these ends lays both cuts of many texts over each other: where
only one side ends a token, the other's token goes on, and where both do, a
group of tokens closes that stand for the same bytes.

Texts are worked through in blocks of a few megabytes. A block counts its
pairs of tokens, Spark adds these counts up, and each block gets the totals of
its own pairs back, so no link between two tokens ever travels by itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.corpus_counts import pack_array, unpack_array
from ridelens.llm.tables import read_documents
from ridelens.llm.text_arrays import joined_bytes, text_slices
from ridelens.session import work_path

BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
LONG_TEXT = 100_000  # characters; the faster library fails on very long runs of white space

# How this family of byte-level tokenizers cuts text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

A_ENDS, B_ENDS = 1, 2


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}


class BytePairs:
    """A byte-level byte-pair tokenizer file: ``encode`` and the bytes of each token."""

    def __init__(self, file: bytes):
        self.exact = tokenizers.Tokenizer.from_str(file.decode())
        self.exact.encode_special_tokens = True
        letters = byte_letters()
        ranks = {bytes(letters[x] for x in token): n for token, n in json.loads(file)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("byte pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        table = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            table[n] = token
        self.bytes = pa.array(table, pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.fast.encode_ordinary(x) if len(x) < LONG_TEXT else self.exact.encode(x, add_special_tokens=False).ids
            for x in (" " + text for text in texts)
        ]


class Pieces:
    """A SentencePiece model, which puts the space in front of a text itself."""

    def __init__(self, file: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        table = []
        for n in range(model.get_piece_size()):
            piece = model.id_to_piece(n)
            table.append(
                bytes([int(piece[3:-1], 16)]) if model.is_byte(n)
                else b"" if model.is_control(n) or model.is_unknown(n)
                else piece.replace("▁", " ").encode()
            )
        self.bytes = pa.array(table, pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


@cache
def load_tokenizer(kind: type, file: bytes) -> BytePairs | Pieces:
    """The tokenizer, built once in each Python worker."""
    return kind(file)


def token_ends(lists: pa.Array, table: pa.Array, name: str) -> pa.Table:
    """One row per token: its number under ``name``, and its text and end in bytes as one key."""
    tokens, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pc.binary_length(pc.take(table, tokens)))
    before = np.concatenate([[0], np.asarray(ends)])[np.asarray(lists.offsets)[:-1]]
    own = pc.subtract(ends, pc.take(pa.array(before), text))
    return pa.table({"end": pc.bit_wise_or(pc.shift_left(text.cast(pa.int64()), 40), own), name: tokens})


def links(texts: pa.Array, a: BytePairs, b: Pieces) -> tuple[pa.Table, np.ndarray]:
    """All overlapping pairs of tokens in order, with what ends there, and their number in each text."""
    filled = np.flatnonzero(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
    strings = pc.take(texts, pa.array(filled)).to_pylist()
    lists = [pa.array(x.encode(strings), pa.list_(pa.int32())) for x in (a, b)]
    wanted = pa.array([b" " + x.encode() for x in strings], pa.large_binary())
    whole = pc.and_(*[pc.equal(joined_bytes(x, of.bytes), wanted) for x, of in zip(lists, (a, b), strict=True)])
    if not pc.all(whole, min_count=0).as_py():
        lists, filled = [x.filter(whole) for x in lists], filled[np.asarray(whole)]
    of_a, of_b = (token_ends(x, of.bytes, name) for x, of, name in zip(lists, (a, b), "ab", strict=True))
    both = of_a.join(of_b, "end", join_type="full outer", use_threads=False).combine_chunks()
    both = both.take(pc.array_sort_indices(both["end"].combine_chunks()))
    ends = [pc.is_valid(both[x]).cast(pa.uint8()) for x in "ab"]
    found = pa.table({
        "a": pc.fill_null_backward(both["a"]),
        "b": pc.fill_null_backward(both["b"]),
        "ends": pc.add(ends[0], pc.multiply(ends[1], pa.scalar(B_ENDS, pa.uint8()))),
    })
    counts = np.zeros(len(texts), np.int64)
    counts[filled] = np.bincount(np.asarray(both["end"]) >> 40, minlength=len(filled))
    return found, counts


def align_blocks(docs: DataFrame, byte_pairs: bytes, pieces: bytes, folder: str) -> DataFrame:
    """Store and return the blocks: the links of each text as places in the block's list of counted pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_tokenizer(BytePairs, byte_pairs), load_tokenizer(Pieces, pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, limit=BLOCK_BYTES):
                found, counts = zip(*[links(x["text"], a, b) for x in text_slices(part, limit=SLICE_BYTES)], strict=True)
                table = pa.concat_tables(found)
                pair = pc.bit_wise_or(pc.shift_left(table["a"].cast(pa.int64()), 32), table["b"].cast(pa.int64()))
                counted = pa.table({"pair": pair}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
                # Frequent pairs come first, so most links are small numbers.
                counted = counted.sort_by([("count_all", "descending")]).combine_chunks()
                keys = np.asarray(counted["pair"])
                listed = pa.StructArray.from_arrays(
                    [pa.array(keys >> 32, pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32()), counted["count_all"].combine_chunks()],
                    ["a", "b", "n"])
                one = pa.array([0, 0], pa.int32())
                places = np.asarray(pc.index_in(pair, counted["pair"].combine_chunks())).astype(np.uint64)
                per_text = pa.array(np.concatenate(counts))
                span = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], one.type), values)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int64()),
                    "doc_ids": span(part["doc_id"]),
                    "n_links": span(per_text),
                    "links": pa.array([pack_array(places)], pa.binary()),
                    "ends": pa.array([pack_array(np.asarray(table["ends"]))], pa.binary()),
                    "pairs": span(listed),
                })
                number += 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, doc_ids array<{id_type}>, n_links array<long>, links binary, ends binary, "
        "pairs array<struct<a: int, b: int, n: long>>"
    )
    docs.select("doc_id", "text").mapInArrow(align, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def joined_numbers(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The numbers of each group, which ends before the given place, with commas between them."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(numbers).cast(pa.string())), ",")


def describe_block(block: pa.Table, totals: pa.Table) -> pa.Table:
    """The alignment and figures of each text of a block, from the corpus totals of its pairs."""
    if not block.num_rows:
        return pa.table({})
    row = {name: block[name][0] for name in block.column_names}
    totals = totals.sort_by("place")
    place, ends = unpack_array(row["links"].as_py()).astype(np.int64), unpack_array(row["ends"].as_py())
    a, b, total, best = (np.asarray(totals[x])[place] for x in ("a", "b", "total", "best"))
    a_ends, b_ends = ends & A_ENDS > 0, ends & B_ENDS > 0
    both = a_ends & b_ends
    per_text = np.cumsum([0, *np.asarray(row["n_links"].values)])

    def sums(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[per_text])

    groups = pc.binary_join_element_wise(
        joined_numbers(a[a_ends], np.cumsum(a_ends)[both]), joined_numbers(b[b_ends], np.cumsum(b_ends)[both]), "|")
    n_groups = sums(both)
    per_text_groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32()), groups)
    return pa.table({
        "doc_id": row["doc_ids"].values,
        "n_a": sums(a_ends), "n_b": sums(b_ends), "n_groups": n_groups, "n_links": np.diff(per_text),
        "n_best": sums(best), "count_sum": sums(total),
        "groups": pc.binary_join(per_text_groups, ";"),
    })


def align_tokens(docs: DataFrame, byte_pairs: bytes, pieces: bytes) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over every text.

    One row per row of ``docs`` (doc_id, text), whatever its id:

    - groups: the numbers of the tokens that stand for the same bytes, as
      ``a1,a2|b1;a3|b2,b3``;
    - n_a, n_b, n_groups, n_links: tokens, groups, and pairs of an A and a B
      token that overlap;
    - count_sum: over these links, how many links of the corpus join the same
      two token numbers; n_best: links whose number of A is, for its number of
      B, the most frequent one of the corpus, ties included.

    Both tokenizers see the text with a space in front and take the names of
    special tokens for plain text. Null and empty texts, and those that either
    tokenizer changes, have no tokens: all figures are 0 and groups is empty.
    A text is never cut, so a task needs memory for its longest text. Blocks
    stay in the shared checkpoint folder.
    """
    blocks = align_blocks(docs, byte_pairs, pieces, work_path(docs.sparkSession, f"token-blocks-{uuid4().hex}"))
    asked = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).select("of", "place", "pair.*")
    # A window holds the partners of one B token: no more than the vocabulary of A.
    top = F.max("total").over(Window.partitionBy("b"))
    totals = asked.groupBy("a", "b").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == top)
    answers = asked.drop("n").join(totals, ["a", "b"]).select("of", "place", "a", "b", "total", "best")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    texts = blocks.drop("pairs").groupBy("block")
    return texts.cogroup(answers.groupBy("of")).applyInArrow(describe_block, schema)


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every whole document, with a digest in place of its groups."""
    aligned = align_tokens(read_documents(spark, folder), read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return aligned.select(*[c for c in aligned.columns if c != "groups"], digest.alias("groups_sha256"))
