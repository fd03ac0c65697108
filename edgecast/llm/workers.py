"""Python workers that give their memory back between tasks."""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable


def _release() -> None:
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(function: Callable) -> Callable:
    """Let a function for Arrow batches or groups return freed memory to the system when it ends.

    Spark keeps its Python workers for later tasks. What one stage freed would
    otherwise still count against the executor while the next stage runs.
    """
    if inspect.isgeneratorfunction(function):

        def over_batches(batches):
            yield from function(batches)
            _release()

        return over_batches

    def over_group(table):
        result = function(table)
        _release()
        return result

    def over_groups(left, right):
        result = function(left, right)
        _release()
        return result

    return over_group if len(inspect.signature(function).parameters) == 1 else over_groups
