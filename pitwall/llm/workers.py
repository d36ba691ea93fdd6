"""Memory of the Python workers that run the corpus kernels."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Return memory that finished work has freed to the system.

    Spark keeps Python workers for later tasks. What their allocators hold
    back would else be missing to whatever an executor runs next.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc only
    if trim:
        trim(0)


def batch_by_batch(kernel: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``kernel`` for the batches of a task, after which the worker's memory is released."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield kernel(batch)
        batch = None
        release_memory()

    return run
