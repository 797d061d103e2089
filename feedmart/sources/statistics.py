"""Nested regional-statistics downloads, one JSON document per row.

A download looks like ``{"stat_struct": {"dates": [...], "data": {region_id: {"info": {"name",
"population"}, "cases": [{"v": n}, ...], "cured": [...], "deaths": [...]}}}}``. Each level is
read as JSON text first and parsed further only when it has the expected JSON type, so that an
odd value in one region leaves the others intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json_text import (STRICT_JSON, STRING_SIGN, field, integer_value, json_fields, plain_text,
                                          signed_json)
from feedmart.operators.dedup import keep_first
from feedmart.schemas import MAX_REGION_POPULATION
from feedmart.sources.documents import json_entries, with_validity

SERIES_NAMES = ("cases", "cured", "deaths")


def _elements(signed: Column) -> Column:
    """The elements of a signed JSON array, still signed; null when it is not an array."""
    return F.when(signed.startswith("["), F.from_json(signed, "array<string>", STRICT_JSON))


def _values(elements: Column) -> Column:
    """Field ``v`` of each series element when it is a JSON integer, else null."""
    return F.transform(elements, lambda e: integer_value(field(json_fields(e, "v"), "v")))


def parse_downloads(stat_docs: DataFrame) -> DataFrame:
    """One row per download: doc_id, fetched_at, valid, dates (array, null when absent or not an
    array), data_text (stat_struct.data as signed JSON when it is an object, else null)."""
    docs = with_validity(stat_docs.select("doc_id", "fetched_at", "body"))
    top = field(json_fields(signed_json("body"), "stat_struct"), "stat_struct")
    parsed = docs.select("doc_id", "fetched_at", "valid", json_fields(top, "dates", "data").alias("_ss"))
    data_text = field(F.col("_ss"), "data")
    # ``valid`` is referenced once, so the check runs once per document; callers filter on it.
    return parsed.select(
        "doc_id", "fetched_at", "valid",
        F.transform(_elements(field(F.col("_ss"), "dates")), plain_text).alias("dates"),
        F.when(data_text.startswith("{"), data_text).alias("data_text"))


def region_entries(downloads: DataFrame) -> DataFrame:
    """One row per region entry of each download with an object at stat_struct.data (pass
    valid downloads only).

    A region key repeated inside one data object counts once, at its first occurrence.
    Columns: doc_id, region_id, name, population (null when absent or not an integer),
    population_given (the key holds a non-null value), has_deaths (the key is present), the
    three series as value arrays (null when absent, null or not an array) and kept
    (population <= 25,000,000).
    """
    exploded = downloads.where(F.col("data_text").isNotNull()).select(
        "doc_id", F.posexplode(json_entries(F.col("data_text"))).alias("pos", "key", "entry")).select(
        "doc_id", "pos", plain_text(F.col("key")).alias("region_id"), "entry")
    first = keep_first(exploded, ["doc_id", "region_id"], ["pos"], columns=["entry"])
    fields = json_fields(F.col("entry"), "info", *SERIES_NAMES)
    info = json_fields(field(fields, "info"), "name", "population")
    keys = F.map_keys(json_entries(F.col("entry")))
    cols = [
        "doc_id", "region_id",
        plain_text(field(info, "name")).alias("name"),
        integer_value(field(info, "population")).alias("population"),
        field(info, "population").isNotNull().alias("population_given"),
        F.coalesce(F.array_contains(keys, STRING_SIGN + "deaths"), F.lit(False)).alias("has_deaths"),
    ]
    for name in SERIES_NAMES:
        cols.append(field(fields, name).isNotNull().alias(f"{name}_given"))
        cols.append(_values(_elements(field(fields, name))).alias(name))
    parsed = first.select(*cols)
    return parsed.withColumn("kept", F.col("population") <= F.lit(MAX_REGION_POPULATION))
