"""The open-data portal's JSON files: a catalog array, and one array of rows per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import path_exists
from feedmart.sources.json_arrays import read_json_arrays


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The portal's catalog file: dataset_id, category_id, caption."""
    rows = read_json_arrays(spark, [path], "Id bigint, CategoryId int, Caption string")
    return rows.select(F.col("Id").alias("dataset_id"), F.col("CategoryId").alias("category_id"), F.col("Caption").alias("caption"))


def read_dataset_rows(spark: SparkSession, root: str, dataset_ids: list[int]) -> DataFrame:
    """Rows of the datasets named, each from its own file ``root/ID.json``: global_id, dataset_id, cells (JSON text).

    No other file is opened. A missing file or one that is no array fails by name.
    """
    paths = [f"{root.rstrip('/')}/{i}.json" for i in dataset_ids]
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"no file for the datasets: {', '.join(missing)}")
    if not paths:
        return spark.createDataFrame([], "global_id bigint, dataset_id bigint, cells string")
    rows = read_json_arrays(spark, paths, "global_id bigint, Cells string")
    return rows.select("global_id", F.regexp_extract("file_name", r"^(\d+)", 1).cast("long").alias("dataset_id"), F.col("Cells").alias("cells"))
