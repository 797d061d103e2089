"""Top-k reports.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge, so no global sort and no single-partition shuffle
of the whole input happen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_column: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``; with ``rank_column`` they are numbered 1..k.

    The numbering window runs over at most ``k`` rows, after the limit.
    """
    best = df.orderBy(*order).limit(k)
    if rank_column is None:
        return best
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))
