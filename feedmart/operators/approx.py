"""Approximate reports in bounded memory.

- :func:`approx_top_counts` uses Spark's ``approx_top_k`` (a frequent-items sketch): each task
  keeps a fixed-size sketch, sketches merge, and counts are off by at most about
  3.5 / max_tracked of the row count.
- :func:`approx_top_weights` handles weighted counts, which ``approx_top_k`` cannot: every task
  folds its rows into a Misra-Gries summary of at most ``capacity`` counters (mergeable
  summaries), and the summaries are added up. An estimate undercounts by at most
  total weight / (capacity + 1) and never overcounts.
- :func:`approx_distinct` is HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_counts(df: DataFrame, column: str, k: int, max_tracked: int = 10_000,
                      count_name: str = "n") -> DataFrame:
    """About the ``k`` most frequent values of ``column`` (nulls form a group) with estimates.

    With far more distinct values than ``max_tracked``, the sketch may know fewer than ``k`` frequent
    ones. All others are then rare, and the smallest of each of 64 hash buckets fill up the result,
    with the estimate 1.
    """
    sketch = df.select(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_tracked)})").alias("_top"))
    top = sketch.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias(column), F.col("_e.count").cast("long").alias(count_name))
    # At most k values, so they fit any task.
    known = F.broadcast(top.select(F.col(column).alias("_known")))
    others = (df.select(column).join(known, F.col(column).eqNullSafe(F.col("_known")), "left_anti")
              .groupBy(F.pmod(F.xxhash64(column), F.lit(64))).agg(F.min(F.struct(column)).alias("_least"))
              .select(F.col(f"_least.{column}").alias(column), F.lit(1).cast("long").alias(count_name)))
    ranked = top.withColumn("_turn", F.lit(0)).unionByName(others.withColumn("_turn", F.lit(1)))
    return ranked.orderBy("_turn", F.desc(count_name), F.col(column).asc_nulls_last()).limit(k).drop("_turn")


def _misra_gries(counters: dict, capacity: int) -> dict:
    """Shrink to the ``capacity`` largest counters, each less the (capacity+1)-th largest value.

    Counters that drop to zero are kept, so a flat distribution still leaves ``capacity``
    candidates; estimates stay within total / (capacity + 1) below the truth.
    """
    if len(counters) <= capacity:
        return counters
    ranked = sorted(counters.items(), key=lambda kv: kv[1], reverse=True)
    cut = ranked[capacity][1]
    return {key: value - cut for key, value in ranked[:capacity]}


def _summarise(key: str, weight: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            sums = batch.groupby(key, dropna=False, sort=False)[weight].sum()
            for item, value in sums.items():
                counters[item] = counters.get(item, 0) + int(value)
            counters = _misra_gries(counters, capacity)
        yield pd.DataFrame({key: list(counters.keys()), weight: list(counters.values())})
    return summarise


def approx_top_weights(df: DataFrame, key: str, weight: str, k: int, capacity: int = 1_000) -> DataFrame:
    """About the ``k`` keys with the largest total ``weight`` (non-negative), with estimates.

    Each task emits at most ``capacity`` counters; the final sum and top-k run over
    partitions x capacity rows whatever the input size.
    """
    schema = f"`{key}` string, `{weight}` long"
    partial = df.select(F.col(key).cast("string"), F.col(weight).cast("long")).mapInPandas(
        _summarise(key, weight, capacity), schema)
    merged = partial.groupBy(key).agg(F.sum(weight).alias(weight))
    return merged.orderBy(F.col(weight).desc(), F.col(key).asc()).limit(k)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01):
    """Column expression: approximate number of distinct non-null values."""
    return F.approx_count_distinct(column, rsd)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
