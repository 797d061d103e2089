"""Data-quality reports. Each returns a small report DataFrame; callers branch on it.

Spark's own checks are weaker than these (``enforceSchema=False`` ignores case, ``FAILFAST``
accepts missing JSON keys, an unused ``assert_true`` column is pruned), so every check here is
an explicit report that a job collects before it writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.schemas import ALERT_SCHEMA, EXPECTED_ORDER_HEADER


def header_report(files: DataFrame, expected: str = EXPECTED_ORDER_HEADER, header: str = "header") -> DataFrame:
    """One row per file: (file_id, ok, reason).

    ok means the header equals ``expected`` character for character (case, spaces, a
    byte-order mark, extra or missing columns all count). reason is null when ok, 'count'
    when splitting at commas gives another number of fields, else 'names'.
    """
    n_expected = len(expected.split(","))
    text = F.col(header)
    ok = F.coalesce(text == F.lit(expected), F.lit(False))
    n_fields = F.size(F.split(text, ",", -1))
    reason = F.when(ok, F.lit(None).cast("string")).when(text.isNull() | (n_fields != n_expected), "count").otherwise("names")
    return files.select("file_id", ok.alias("ok"), reason.alias("reason"))


def duplicate_keys(df: DataFrame, key: str = "uuid") -> DataFrame:
    """Keys on more than one row, plus one null-key row when any key is null: (key, n_rows).

    An empty report means the table may be upserted on ``key``.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col(key).isNull())


SANITY_SCHEMA = T.StructType([
    T.StructField("input", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def sanity_report(spark: SparkSession, inputs: dict[str, DataFrame | None],
                  order: Sequence[str] | None = None) -> DataFrame:
    """One row per staged input: (input, present, n_rows, ok).

    ``inputs`` maps a name to its staged table, or to None when it could not be read. All
    row counts run as one job: one count per present table, unioned. Repeated keys do not
    matter; ok = present and at least one row.
    """
    names = list(order or inputs)
    parts = []
    for name in names:
        df = inputs.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None)], "input string, present boolean, n_rows bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("input"), F.lit(True).alias("present"), F.col("n_rows").cast("long")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    ok = F.coalesce(F.col("present") & (F.col("n_rows") > 0), F.lit(False))
    return report.select("input", "present", "n_rows", ok.alias("ok"))


def gate_passes(report_rows) -> bool:
    """Verdict over collected sanity rows: every input ok."""
    return all(bool(r["ok"]) for r in report_rows)


def alert_rows(spark: SparkSession, report_rows, job: str, step: str) -> DataFrame:
    """Alert rows for the failed inputs of a collected sanity report."""
    rows = []
    for r in report_rows:
        if r["ok"]:
            continue
        reason = "absent" if not r["present"] else "empty"
        message = f"{job}: step {step} stopped the load: input {r['input']} is {reason}"
        rows.append((r["input"], reason, job, step, message))
    return spark.createDataFrame(rows, ALERT_SCHEMA)
