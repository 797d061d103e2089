"""Sales reports over the compiled orders dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.running import ranked_running_total


def sales_by_good(dataset: DataFrame) -> DataFrame:
    """Goods ranked by paid sales: rows, units, money paid and not paid, and the cumulative share of all paid sales.

    Money is added up in whole cents. Rows repeated by a shared e-mail or title all count. ``share`` is null
    if nothing was paid.
    """
    price = F.col("total_price").cast("decimal(18,2)")
    money = lambda which: F.coalesce(F.sum(F.when(which, price)), F.lit(0)).cast("decimal(18,2)")
    paid = F.coalesce("payment_status", F.lit(False))
    sales = dataset.groupBy("good_title").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("units"),
        money(paid).alias("paid"), money(~paid).alias("unpaid"))
    ranked = ranked_running_total(sales, [F.desc("paid"), F.asc("good_title")], "paid")
    share = F.when(F.col("total") != 0, F.col("running").cast("double") / F.col("total").cast("double"))
    return ranked.select(*sales.columns, F.col("rank").cast("long").alias("rank"), share.alias("share"))
