"""Helpers for functions over Arrow batches, which keep nulls and 64-bit ids exact."""

from __future__ import annotations

import ctypes
import gc
import sys
import types
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def extended(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` followed by ``columns`` (in DDL form)."""
    return T.StructType(df.schema.fields + T.StructType.fromDDL(columns).fields)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` followed by ``columns``."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, so that what a function derives from a batch stays small.

    Objects that ``kept_in_worker`` made for other functions are let go first, so a
    function that keeps such an object itself must not use this.
    """
    _let_go()
    for batch in batches:
        rows = max(1, len(batch) * most_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _kept_objects() -> dict[Hashable, Any]:
    """The objects of this process, held by a module since only modules outlast a task."""
    module = sys.modules.setdefault("_corpus_worker_objects", types.ModuleType("_corpus_worker_objects"))
    return module.__dict__.setdefault("objects", {})


def _let_go() -> None:
    """Free the kept objects, and with them the memory of earlier tasks."""
    if kept := _kept_objects():
        kept.clear()
        gc.unfreeze()
        gc.collect()
    _return_memory()


def _return_memory() -> None:
    """Give the system back what freed objects of earlier tasks occupied; Arrow and the C library would hold it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object made once in each Python worker process and kept for the tasks that follow there.

    Functions reach a worker anew with every task, so their own globals do not last;
    caches that pay off over many tasks do better here.  They are left out of garbage
    collection, which would walk through all their entries again and again.  They go when
    the worker turns to a function that reads its rows ``in_slices``.
    """
    kept = _kept_objects()
    if key not in kept:
        _return_memory()
        kept[key] = make()
        gc.freeze()
    return kept[key]
