"""Ranks and running totals over a whole table, without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import work_area


def ranked_running_total(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ... by ``order``), ``running`` (sum of ``value`` up to the row) and ``total``.

    Rows are sorted into ranges, which are stored. Each range is numbered and summed up on its own, and
    then shifted by the counts and sums of the ranges before it: one row per range, so they are collected.
    """
    spark = rows.sparkSession
    path = work_area(spark, "ranges")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    kind = stored.agg(F.sum(value).alias("s")).schema["s"].dataType.simpleString()
    sums = stored.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("s")).orderBy("_range").collect()
    shifts, count, total = [], 0, 0
    for r in sums:
        shifts.append((r["_range"], count, str(total)))
        count, total = count + r["n"], total + (r["s"] or 0)
    before = spark.createDataFrame(shifts, "_range int, _count bigint, _sum string")
    ordered = Window.partitionBy("_range").orderBy(*order)
    so_far = F.coalesce(F.sum(value).over(ordered.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return stored.join(before, "_range").select(
        *rows.columns, (F.row_number().over(ordered) + F.col("_count")).alias("rank"),
        (so_far + F.col("_sum").cast(kind)).alias("running"), F.lit(str(total)).cast(kind).alias("total"))
