"""Parse texts into phrases that depend only on the bytes around them.

Every stretch of ``LENGTH`` bytes has a smallest rolling hash among the
``TRIGGER``-byte strings inside it. A phrase is a maximal run of neighbouring
stretches with the same smallest hash. The rule sees nothing but a stretch's
own bytes, so equal stretches, wherever they stand, lie in phrases with the
same trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridelens.llm.text_arrays import powers, running_hash, text_bytes, text_slices

LENGTH = 100
TRIGGER = 32
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class Phrases(NamedTuple):
    """Phrases of some texts, by the texts' row numbers; a phrase spans ``stretches + LENGTH - 1`` bytes of ``raw``."""

    raw: np.ndarray
    row: np.ndarray
    start: np.ndarray  # in its text
    at: np.ndarray  # in ``raw``
    stretches: np.ndarray
    trigger: np.ndarray
    places: np.ndarray  # the triggers' hashes, once for each place where one stands


def sliding(pick: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, from running picks in both directions of fixed blocks."""
    size = len(values)
    blocks = np.concatenate([values, np.full(-size % width, fill, values.dtype)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[: size - width + 1], ahead[width - 1 : size])


def parse(docs: pa.RecordBatch, length: int = LENGTH, trigger: int = TRIGGER) -> Iterator[Phrases]:
    """The phrases of all texts of a batch, some texts at a time."""
    before, width = 0, length - trigger + 1
    for part in text_slices(docs, limit=1 << 19):
        raw, offsets = text_bytes(part["text"])
        rows, before = before + np.arange(part.num_rows), before + part.num_rows
        if len(raw) < length:
            continue
        sums = running_hash(raw)
        hashes = (sums[trigger:] - sums[:-trigger]) * powers(len(sums), inverse=True)[: len(raw) - trigger + 1]
        hashes = (hashes ^ hashes >> np.uint64(32)) * SPREAD
        lowest = sliding(np.minimum, hashes, width, np.iinfo(np.uint64).max)
        whole = np.zeros(len(lowest), bool)
        for a, b in zip(offsets, offsets[1:], strict=False):
            whole[a : max(a, b - length + 1)] = True
        lowest[~whole] = 0
        edge = np.concatenate([np.full(width - 1, 0, np.uint64), lowest, np.full(width - 1, 0, np.uint64)])
        chosen = hashes[(sliding(np.maximum, edge, width, 0) == hashes) & (hashes != 0)]
        starts = np.flatnonzero(whole & np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        ends = np.flatnonzero(whole & np.concatenate([lowest[1:] != lowest[:-1], [True]])) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        yield Phrases(raw, rows[text], starts - offsets[text], starts, ends - starts, lowest[starts], chosen)
