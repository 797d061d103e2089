"""Relational tables read over JDBC in parallel slices.

The table is split on a numeric column into ``slices`` ranges between its minimum and maximum.
Spark's partitioned JDBC read gives every row to exactly one slice: the first slice also takes
values below the first bound and nulls, the last takes everything from the last bound up. So
repeated and skewed ids near slice borders are neither lost nor doubled. The bounds come from
one aggregate query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, split_column: str, slices: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Read ``table`` whole, in up to ``slices`` parallel range slices of ``split_column``."""
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    count = max(1, min(slices, hi - lo + 1))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=count, properties=props)


def read_shop_tables(spark: SparkSession, url: str, properties: dict | None = None,
                     slices: int = 8) -> tuple[DataFrame, DataFrame]:
    """The shop's goods and customers tables, each split by id."""
    return (read_jdbc_table(spark, url, "goods", "id", slices, properties),
            read_jdbc_table(spark, url, "customers", "id", slices, properties))
