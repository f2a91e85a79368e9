"""Bounded memory for Python functions that run over long texts."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa

PART_ROWS = 500


def release_memory() -> None:
    """Gives memory that is free inside this process back to the system.

    Spark keeps Python workers for later tasks. Without this, each of them holds on to
    as much memory as its largest task ever took.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def in_parts(batches: Iterator, rows: int = PART_ROWS) -> Iterator:
    """The pandas rows of a task in parts of at most ``rows``; releases memory after the last."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]
    release_memory()
