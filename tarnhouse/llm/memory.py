"""Utilities for returning memory to the OS after building a model or an index.

The Arrow and libc allocators both retain freed memory for reuse. Without an explicit release, the process that fits a
model would hold its training sample's memory through all later jobs, while the JVM on the same host needs it.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def release_memory() -> None:
    """Return this process's freed memory to the OS. Trimming the C heap is supported only on glibc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def releases_memory(build: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a function to call `release_memory` after it returns, once its locals have been freed."""

    @wraps(build)
    def build_and_release(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        result = build(*args, **kwargs)
        release_memory()
        return result

    return build_and_release
