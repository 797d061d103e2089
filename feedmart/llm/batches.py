"""Values that Spark sends to Python tasks, and small slices of the batches it hands them."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from feedmart.session import ship_library

Batch = TypeVar("Batch", pd.DataFrame, pd.Series)


def release_memory() -> None:
    """Give freed memory back to the system: idle Python workers stay alive and would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[Batch], rows: int = 500) -> Iterator[Batch]:
    """The same rows in slices, so that what is made from them and sent back stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]
        del batch
        release_memory()


def broadcast_to_tasks(spark: SparkSession, value: object) -> Broadcast:
    """``value`` on every executor, beside the library code that reads it."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)
