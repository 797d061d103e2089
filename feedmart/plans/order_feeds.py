"""The orders dataset straight from landed files: order CSVs, payment JSON files and two table exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.plans.orders import orders_dataset
from feedmart.sources.documents import invalid_documents, read_listed_documents
from feedmart.sources.order_files import scan_order_files

EXPORT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "multiLine": "true",
                  "enforceSchema": "false", "mode": "FAILFAST"}


@dataclass
class FileDataset:
    """The dataset, and what was set aside on the way."""
    dataset: DataFrame
    rejected_files: DataFrame
    invalid_documents: DataFrame
    unreadable_dates: DataFrame


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table exported as CSV with its column names as header; empty text is null.

    Values may hold line breaks, so a file is read by one task: export large tables as several files.
    """
    rows = spark.read.options(**EXPORT_OPTIONS).schema(ddl).csv(path)
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in rows.columns])


def strict_date(text: Column | str, pattern: str) -> Column:
    """The real day that ``text`` names in exactly this pattern, else null."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("date")


def dataset_from_files(spark: SparkSession, order_files: str, feed_list: DataFrame, payment_files: str, payment_list: DataFrame,
                       customers: str, goods: str, as_of: dt.datetime | str, birth_pattern: str = "dd.MM.yyyy") -> FileDataset:
    """Compile the orders dataset from files alone.

    ``feed_list`` (file_name, file_id, delivered_at) and ``payment_list`` (file_name, doc_id, delivered_at) tell when
    files came. Birth dates are text in ``birth_pattern``; any other text, or one that names no real
    day, gives a null age and a row (id, birth_date) in ``unreadable_dates``.
    """
    scan = scan_order_files(spark, order_files, feed_list)
    feeds = scan.files.select("file_id", "header").join(feed_list.select("file_id", "delivered_at"), "file_id")
    texts = ["good_title", "username", "email"]
    lines = scan.lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    documents = read_listed_documents(spark, payment_files, payment_list)
    people = read_export(spark, customers, "id bigint, email string, full_name string, birth_date string, registered_at string")
    born = people.withColumn("born", strict_date("birth_date", birth_pattern))
    stock = read_export(spark, goods, "id bigint, name string, price double, row_pos bigint")
    dataset = orders_dataset(feeds, lines, documents, born.select("email", F.col("born").alias("birth_date")), stock, as_of)
    return FileDataset(dataset, scan.rejected, invalid_documents(documents, "payment_docs", "delivered_at"),
                       born.where("birth_date is not null and born is null").select("id", "birth_date"))
