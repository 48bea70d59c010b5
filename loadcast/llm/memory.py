"""Python workers outlive their tasks, and so does the memory that their allocators keep for later."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def free_unused() -> None:
    """Give memory that nothing uses any more back to the machine."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task over batches end with its worker holding no more than it needs."""
    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            free_unused()

    return run
