"""Release unused memory to the OS. Spark reuses Python workers, so idle ones would otherwise stay at peak usage."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory held by the Arrow memory pool and the C allocator to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(func: BatchMap) -> BatchMap:
    """Wrap a ``mapInArrow`` function so that unused memory is released after it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper
