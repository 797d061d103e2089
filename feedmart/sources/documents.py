"""Keyed and nested JSON documents delivered as one text per row.

Each row holds one whole document. A strict validity check decides quarantine. Reading a document
as ``map<string,string>`` keeps every entry in written order, repeated keys included, and keeps
each value as its JSON text, so that one odd value cannot null the rest of the document.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.json_text import (STRICT_JSON, boolean_value, field, is_json_object, json_fields, plain_text,
                                          signed_json, string_value)

PAID_AT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def empty_files(spark: SparkSession, paths: list[str]) -> list[tuple[str, str, dt.datetime, str]]:
    """The empty files at or directly under ``paths``, which Spark's file sources leave out: path, name, time (UTC) and ''."""
    jvm, found = spark.sparkContext._jvm, []
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for top in system.globStatus(place) or []:
            for file in system.listStatus(top.getPath()):
                name = file.getPath().getName()
                if file.isFile() and file.getLen() == 0 and name[0] not in "._":
                    written = dt.datetime.fromtimestamp(file.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
                    found.append((file.getPath().toString(), name, written, ""))
    return found


def whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file, empty ones included: path, file_name, written (UTC) and its text, character for character."""
    written = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    filled = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), written.alias("written"),
        F.col("content").cast("string").alias("body"))
    empty = spark.createDataFrame(empty_files(spark, [path] if isinstance(path, str) else path), filled.schema)
    return filled.unionByName(empty)


def read_documents(spark: SparkSession, path: str, received_at: str = "delivered_at") -> DataFrame:
    """The files under ``path`` as documents, one row each: doc_id, the time it was written (UTC) and body.

    The id is a hash of the file's path, so it stays the same from run to run.
    """
    return whole_files(spark, path).select(F.xxhash64("path").alias("doc_id"), F.col("written").alias(received_at), "body")


def read_listed_documents(spark: SparkSession, path: str, listed: DataFrame) -> DataFrame:
    """The files under ``path`` that ``listed`` names in ``file_name``: its other columns and body."""
    return whole_files(spark, path).select("file_name", "body").join(listed, "file_name").select(
        *[c for c in listed.columns if c != "file_name"], "body")


def read_numbered_documents(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The files of several folders, keyed by source name: source, doc_id (the number in the file name) and body."""
    parts = [whole_files(spark, path).select(F.lit(source).alias("source"),
                                              F.regexp_extract("file_name", r"(\d+)", 1).cast("long").alias("doc_id"), "body")
             for source, path in folders.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def with_validity(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``: the body is exactly one standard JSON object."""
    return docs.withColumn("valid", is_json_object(body))


def json_entries(signed: Column) -> Column:
    """The entries of a signed JSON object as ``map<string,string>``, keys and values still signed."""
    return F.from_json(signed, "map<string,string>", STRICT_JSON)


def payment_entries(payment_docs: DataFrame) -> DataFrame:
    """One row per key-value entry of each valid payment document, repeated keys included.

    Columns: doc_id, delivered_at, pos (0-based place of the entry in its document), uuid (the
    key exactly as written), success (when it is a JSON boolean), method (when it is a string) and
    paid_at (when it is a string like 2020-06-01T10:00:00 that names a real time); else null.
    Invalid documents give no rows; see :func:`invalid_documents`.
    """
    valid = with_validity(payment_docs.select("doc_id", "delivered_at", "body")).where("valid")
    entries = valid.select("doc_id", "delivered_at",
                           F.posexplode(json_entries(signed_json("body"))).alias("pos", "uuid", "value"))
    read = entries.select("doc_id", "delivered_at", F.col("pos").cast("int").alias("pos"), plain_text(F.col("uuid")).alias("uuid"),
                          json_fields(F.col("value"), "success", "method", "paid_at").alias("entry"))
    paid_at = string_value(field(F.col("entry"), "paid_at"))
    return read.select(
        "doc_id", "delivered_at", "pos", "uuid", boolean_value(field(F.col("entry"), "success")).alias("success"),
        string_value(field(F.col("entry"), "method")).alias("method"),
        F.when(paid_at.rlike(PAID_AT), paid_at.try_cast("timestamp_ntz")).alias("paid_at"))


def invalid_documents(docs: DataFrame, source: str, received_at: str) -> DataFrame:
    """Rows whose body is not one valid JSON object: (source, doc_id, received_at)."""
    checked = with_validity(docs.select("doc_id", F.col(received_at).alias("received_at"), "body"))
    return checked.where(~F.col("valid")).select(F.lit(source).alias("source"), "doc_id", "received_at")
