"""Score documents with an n-gram model smoothed by deleted interpolation.

The probability of a word mixes its share among the words that followed the
same word before, its share among all words, and an even share for anything
else. How far each is trusted depends on how often the previous word was
seen; the weights come from expectation-maximisation on a part of the
training documents that is left out of the counts for this purpose.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.corpus_counts import block_totals, count_over_corpus, pack_blocks, unpack_docs
from ridelens.llm.tables import read_documents
from ridelens.llm.text_arrays import mix, word_hashes

FOLDS = 10
HELD_OUT, DELETED = 0, 1
END = np.uint64(0x2545F4914F6CDD1C)
PAIR_BITS = np.uint64((1 << 64) - (1 << 16))  # enough to tell pairs apart, and shorter to send
BUCKETS = 16
STEPS = 8  # probabilities are grouped by eighths of a doubling when weights are learnt
FLOOR = 48 * STEPS
ROUNDS = 60


def folds(doc_ids: pa.Array) -> np.ndarray:
    """Each document's part of ten, from its id; a null id counts as an empty string."""
    return np.array([zlib.crc32(b"" if x is None else str(x).encode()) % FOLDS for x in doc_ids.to_pylist()], np.int64)


class Tokens:
    """The words and ends of a batch of texts with their hashes: even for single tokens, odd for pairs."""

    def __init__(self, docs: pa.RecordBatch):
        words, counts = word_hashes(docs)
        self.doc = np.repeat(np.arange(len(counts)), counts + 1)
        ends = np.cumsum(counts + 1) - 1
        tokens = np.full(len(self.doc), END)
        inside = np.ones(len(tokens), bool)
        inside[ends] = False
        tokens[inside] = words
        tokens &= ~np.uint64(1)
        # The token before a text's first one is the end of the text before, which stands for any start.
        before = np.concatenate([np.array([END & ~np.uint64(1)]), tokens[:-1]]) if len(tokens) else tokens
        pairs = mix(before * np.uint64(3) + tokens) & PAIR_BITS | np.uint64(1)
        self.fold = folds(docs["doc_id"])[self.doc]
        self.hashes, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        self.single, self.pair = place[: len(tokens)], place[len(tokens) :]
        start = np.searchsorted(self.hashes, END & ~np.uint64(1))
        self.before = np.concatenate([[start], self.single[:-1]]) if len(tokens) else self.single

    def counts(self) -> np.ndarray:
        """How often each hash occurs in training texts: those counted, and those left out to learn the weights."""
        both = np.concatenate([self.single, self.pair])
        fold = np.tile(self.fold, 2)
        kinds = (fold != HELD_OUT) & (fold != DELETED), fold == DELETED
        return np.stack([np.bincount(both[kind], minlength=len(self.hashes)) for kind in kinds])


def token_items(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens(docs)
    return tokens.hashes, tokens.counts()


def vocabulary_summary(hashes: np.ndarray, totals: np.ndarray) -> list[int]:
    """Number of different training tokens, tokens counted and tokens left out."""
    single = totals[:, hashes & np.uint64(1) == 0]
    return [int((single.sum(axis=0) > 0).sum()), *single.sum(axis=1).astype(int).tolist()]


def bucket(seen: np.ndarray) -> np.ndarray:
    """The group of a previous word by how often it was seen; each is twice as wide as the one before."""
    return np.minimum(np.log2(seen + 1.0).astype(np.int64), BUCKETS - 1)


def shares(tokens: Tokens, totals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the bucket of the previous word, and the maximum-likelihood shares after it and overall."""
    seen = totals[tokens.before].astype(float)
    after = np.divide(totals[tokens.pair], seen, out=np.zeros(len(seen)), where=seen > 0)
    return bucket(seen), after, totals[tokens.single] / max(1, size)


def learn_weights(cells: np.ndarray, even: float) -> np.ndarray:
    """Mixture weights for each bucket: after the previous word, overall, even share.

    ``cells`` has rows of bucket, grouped share after the previous word,
    grouped share overall, and number of held-out tokens. Buckets without
    held-out tokens trust the overall share.
    """
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    of, n = cells[:, 0], cells[:, 3].astype(float)
    values = np.column_stack([*(np.where(cells[:, k] < FLOOR, 2.0 ** (-cells[:, k] / STEPS), 0) for k in (1, 2)), np.full(len(cells), even)])
    for _ in range(ROUNDS):
        parts = weights[of] * values
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(of, parts[:, k], BUCKETS) for k in range(3)])
        # One token's worth of each start value keeps every weight above 0.
        weights = (sums + [0.4, 0.5, 0.1]) / (sums.sum(axis=1, keepdims=True) + 1)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text; rows whose id falls into the held-out tenth are not learnt from.

    Words are runs of non-white-space with ASCII letters in lower case, and
    each text has one more token for its end; null texts have only that.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single tokens with a tenth added to each count)
    and score, both sums of base-10 logarithms of probabilities.
    """
    counted = count_over_corpus(pack_blocks(docs), token_items, vocabulary_summary).checkpoint()
    parts = counted.select(F.explode("answers").alias("x")).groupBy("x.part").agg(F.first("x.summary").alias("s"))
    types, kept, deleted = (int(x or 0) for x in parts.agg(*[F.sum(F.col("s")[k]) for k in range(3)]).first())
    size, even = kept + deleted, 1 / (types + 1)

    def held_out_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(unpack_docs(row["docs"]))
                of, after, overall = shares(tokens, block_totals(row["answers"], 2)[0], kept)
                grouped = [np.minimum(-np.log2(np.maximum(x, 1e-99)) * STEPS + 0.5, FLOOR).astype(np.int64) for x in (after, overall)]
                cells = np.column_stack([of, *grouped])[tokens.fold == DELETED]
                cells, n = np.unique(cells, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells.T), pa.array(n)], ["of", "after", "overall", "n"])

    cells = counted.mapInArrow(held_out_cells, "of long, after long, overall long, n long")
    # At most BUCKETS * FLOOR * FLOOR rows whatever the corpus; in practice some ten thousand.
    cells = cells.groupBy("of", "after", "overall").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    weights = learn_weights(cells, even)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = unpack_docs(row["docs"])
                tokens, n = Tokens(texts), texts.num_rows
                totals = block_totals(row["answers"], 2).sum(axis=0)
                of, after, overall = shares(tokens, totals, size)
                mixed = np.log10(weights[of, 0] * after + weights[of, 1] * overall + weights[of, 2] * even)
                seen = totals[tokens.single]
                base = np.log10((seen + 0.1) / (size + 0.1 * (types + 1)))
                yield pa.RecordBatch.from_arrays([
                    texts["doc_id"], pa.array(folds(texts["doc_id"]) == HELD_OUT), pa.array(np.bincount(tokens.doc, minlength=n)),
                    pa.array(np.bincount(tokens.doc[seen > 0], minlength=n)), pa.array(np.full(n, size)),
                    pa.array(np.bincount(tokens.doc, base, n)), pa.array(np.bincount(tokens.doc, mixed, n)),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document."""
    return score_texts(read_documents(spark, folder))
