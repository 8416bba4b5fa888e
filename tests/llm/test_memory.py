"""Tests for the memory a worker retains after a task ends."""

import mmap
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from matinee.llm.texts import iter_text_batches


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    sys.platform != "linux", reason="Reads the process's size from /proc."
)
def test_freed_memory_is_released_to_os_after_batch():
    for _ in iter_text_batches(pa.array(["a few words"])):
        blocks = [b"x" * size for size in [50_000] * 2000]
        # The retained blocks fragment the heap, so the allocator cannot trim it automatically.
        blocks = blocks[49::50]
        rss_during_batch = resident_bytes()
    assert resident_bytes() < rss_during_batch - 50_000_000
