"""What a Python worker keeps from one batch or task to the next."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_KEPT: dict[Hashable, object] = {}


def trim() -> None:
    """Give freed memory back to the system; do so at the end of a task.

    It would otherwise stay with the worker's allocators, and count against its
    executor while other workers need it.
    """
    pa.default_memory_pool().release_unused()
    give_back = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if give_back is not None:
        give_back(0)


def release() -> None:
    """Drop what is kept; functions that keep nothing begin with this."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
        trim()


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What `make` gives, kept until another key is asked for.

    Spark hands a worker from job to job. If each operator kept its own store
    of words, those of all earlier jobs would add up.
    """
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]
