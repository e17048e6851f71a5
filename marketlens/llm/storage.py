"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_run_dir


#: Bytes of rows handed to a Python worker at a time; buffers on both sides of the exchange grow with it.
BATCH_BYTES = 8 << 20

#: Compression for tables of whole texts or their tokens. They take a third less room than with Spark's usual one.
DENSE = "zstd"

#: Folders written since the innermost ``stored_alone`` began; None outside of one.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


#: The one large table that this process keeps: which function made it, from what, and the table.
_held: list[tuple[Callable, Any, Any]] = []


def let_go() -> None:
    """Drop the table that this process keeps, and give back what memory it no longer uses.

    Allocators keep freed memory for later. In a Python worker that memory is missing to the rest of its executor.
    """
    _held.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only where the C library is glibc
        trim(0)


def held_alone(make: Callable[[Any], Any]) -> Callable[[Any], Any]:
    """Keep what ``make`` returned last, until any function marked like this is called for something else.

    Python workers live on from job to job. Without this, each would keep the tables of all jobs that it ever ran.
    """

    @wraps(make)
    def held(source: Any) -> Any:
        if not (_held and _held[0][0] is make and (_held[0][1] is source or _held[0][1] == source)):
            let_go()
            _held.append((make, source, make(source)))
        return _held[0][2]

    return held


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in small batches, so that long texts do not add up in an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(rows: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` once as Parquet under ``spark.checkpoint.dir`` and read them back.

    Later steps start from the files, so a lost executor costs no earlier step. Without a ``compression``, the session's counts.
    """
    bound_batches(rows.sparkSession)
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], label: str, compression: str | None = None) -> DataFrame:
    """Store the rows that ``make()`` returns, then remove the tables that it stored on the way.

    Nothing but the result may be read afterwards of what ``make`` stored. If it fails, its tables stay.
    """
    folders: list[str] = []
    outer = _on_the_way.set(folders)
    try:
        rows = make()
    finally:
        _on_the_way.reset(outer)
    result = stored(rows, label, compression)
    context = rows.sparkSession.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result
