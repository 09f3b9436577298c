"""Give memory that Python workers no longer use back to the machine."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")
Result = TypeVar("Result")


def release_memory() -> None:
    """Return what was freed but is still held for later use: by Arrow, and by the C library where it has a call for that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(result: Result) -> Result:
    """``result`` of a function called for one group, once what the function used besides has gone back to the machine."""
    release_memory()
    return result


def releasing(step: Callable[[Iterator[Batch]], Iterator[Result]]) -> Callable[[Iterator[Batch]], Iterator[Result]]:
    """``step`` over the batches of a partition, followed by ``release_memory``.

    Spark keeps its Python workers for later tasks. Without this, an idle
    worker holds as much memory as its largest partition took, and that adds
    to what the executor needs for joins and aggregations meanwhile.
    """

    @wraps(step)
    def run(batches: Iterator[Batch]) -> Iterator[Result]:
        yield from step(batches)
        release_memory()

    return run
