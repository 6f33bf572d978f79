"""Give memory that a Python worker no longer uses back to the system."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back() -> None:
    """Release what Arrow's memory pool and, where it can be asked to (glibc), the C library hold unused."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(step: Step) -> Step:
    """``step`` for ``mapInArrow``, with unused memory given back when a task ends.

    Spark keeps its Python workers for later tasks.  They would go on holding what their largest task needed, while
    the executor needs the memory for sorts and joins.
    """
    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        give_back()

    return run
