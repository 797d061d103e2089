"""Key statistics of the raw order-load inputs, to size deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.approx import approx_distinct
from feedmart.sources.documents import payment_entries


def key_uniqueness(order_lines: DataFrame, payment_docs: DataFrame, customers: DataFrame,
                   goods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(input, n_rows exact, n_distinct estimated by HyperLogLog++ with relative error ``rsd``)."""
    parts = [("orders", order_lines, "id"), ("transactions", payment_entries(payment_docs), "uuid"),
             ("customers", customers, "id"), ("goods", goods, "id")]
    out = None
    for name, df, key in parts:
        part = df.agg(F.count(F.lit(1)).alias("n_rows"), approx_distinct(df, key, rsd).alias("n_distinct")).select(
            F.lit(name).alias("input"), F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
