"""Split and hash the texts of an Arrow batch with whole-array numpy steps.

The texts of a batch lie back to back in one byte array. Words are maximal
runs of bytes other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return); they never reach across two texts. Any
substring's 64-bit hash comes from two entries of one running sum, so hashing
every word or every window of a batch costs a few operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

BATCH_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` text bytes; one text is never cut."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
    pieces = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the offsets of the texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def joined_bytes(lists: pa.Array, table: pa.Array) -> pa.Array:
    """The bytes of each text's tokens, joined; ``table`` has the bytes of every token."""
    tokens = pc.take(table, pc.list_flatten(lists))
    _, offsets, data = tokens.buffers()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(lists), 0)), dtype=np.int64)
    at = np.frombuffer(offsets, np.int64)[: len(tokens) + 1][np.concatenate([[0], ends])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at), data])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that stay within one text."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    last = np.append(edges[1:], len(inside)) - 1
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one entry more than texts)."""
    starts, ends = runs(~WHITE_SPACE[raw], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    out = np.full(size, BASE_INVERSE if inverse else BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    return _powers(1 << max(16, int(size).bit_length()), inverse)[:size]


def running_hash(raw: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads any substring's hash."""
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(len(raw)), out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end); equal bytes give equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(batch: pa.RecordBatch, column: str = "text", slice_bytes: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch with ASCII letters in lower case, and each row's number of words."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(batch, column, slice_bytes):
        raw, offsets = text_bytes(part[column])
        starts, ends, first = words(raw, offsets)
        hashes.append(span_hashes(running_hash(ASCII_LOWER[raw]), starts, ends))
        counts.append(np.diff(first))
    return np.concatenate(hashes), np.concatenate(counts)


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries, whatever text they belong to; ``len - n + 1`` of them."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(3) + hashes[k : k + size])
    return out
