"""Keep one row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row, so "first" needs an order. Both operators pack the
order columns and the payload into one struct and take its ``min`` (or ``max``) per key. That
is an ordinary partial-then-final aggregate (sort-based, as struct buffers have variable
width): each task pre-aggregates its rows before the shuffle, so a key holding a third of all
rows still ships one row per task, not the whole group, and no window has to sort a hot key's
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None,
          agg) -> DataFrame:
    keys = list(keys)
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_fields = [(F.col(c) if isinstance(c, str) else c).alias(f"_order{i}") for i, c in enumerate(order)]
    # A payload column that is also an order column travels once.
    places = {c: f"_order{i}" for i, c in enumerate(order) if isinstance(c, str)}
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in payload if c not in places])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_picked"))
    return picked.select(*keys, *[F.col("_picked")[places.get(c, c)].alias(c) for c in payload])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, nulls first).

    ``order`` must identify rows within a key (add a position column if needed), otherwise
    the pick among ties is by the payload values. ``columns`` limits the payload kept.
    """
    return _pick(df, keys, order, columns, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts last by ``order``. Negate a numeric order
    column to prefer its smallest value among the latest rows."""
    return _pick(df, keys, order, columns, F.max)
