"""Keep a Python worker's memory usage proportional to the current batch."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batch = TypeVar("Batch")


def _release_unused_memory() -> None:
    """Trim Arrow's memory pool and the C heap. Input batches use the heap, which glibc shrinks only on request."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def process_batches(
    func: Callable[[Batch], Iterable[Batch]], batches: Iterable[Batch]
) -> Iterator[Batch]:
    """Yield the output of ``func`` for each batch, returning freed memory to the OS between batches.

    Varying batch sizes cause fragmentation, leaving memory that allocators retain but cannot reuse.
    Spark reuses workers across tasks, so this overhead would otherwise grow with the table size.
    """
    for batch in batches:
        _release_unused_memory()
        yield from func(batch)
        del batch
    _release_unused_memory()
