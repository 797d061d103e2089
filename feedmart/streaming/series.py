"""Daily regional-statistics snapshots published as downloads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.plans.series import _problems, daily_last_downloads, rejected_downloads, series_rows, stage_statistics
from feedmart.schemas import SERIES_COLUMNS, SNAPSHOT_SCHEMA
from feedmart.streaming.common import changelog_path, landed_stream, read_changelog, run_to_end

REJECT_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("region_id", T.StringType()),
                              T.StructField("field", T.StringType())])
DAY_SCHEMA = T.StructType([SNAPSHOT_SCHEMA["snapshot_date"]])
# The most downloads that a stream catching up takes at once.
DOWNLOADS_PER_BATCH = 200


def _publish(root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = stage_statistics(batch.sparkSession, batch, f"{root}/parsed/batch={batch_id}")
        problems = _problems(parsed.downloads, parsed.entries)
        rejected_downloads(problems, parsed.invalid).write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id}")
        usable = parsed.downloads.join(problems.select("doc_id"), "doc_id", "left_anti").select("doc_id", "fetched_at", "dates")
        days = daily_last_downloads(usable).select("doc_id", "dates", "snapshot_date")
        days.select("snapshot_date").write.mode("overwrite").parquet(changelog_path(f"{root}/days", batch_id))
        rows = series_rows(days, parsed.entries).select(*SNAPSHOT_SCHEMA.fieldNames())
        rows.write.mode("overwrite").parquet(changelog_path(f"{root}/daily", batch_id))
    return publish


def stream_series_snapshots(spark: SparkSession, pattern: str, schema: T.StructType, root: str) -> DataFrame:
    """Each usable download replaces the snapshot of its fetch day; unusable ones change
    nothing and are reported under ``root/rejected`` (field 'body' for an invalid document).
    Downloads arrive in fetched_at order. A micro-batch takes all that have arrived, up to a limit, and
    publishes only the last usable one of each day."""
    downloads = landed_stream(spark, pattern, schema, DOWNLOADS_PER_BATCH)
    run_to_end(downloads.writeStream.foreachBatch(_publish(root)), f"{root}/checkpoint")
    # A day is what its last download says, even if that has no rows.
    last = read_changelog(spark, f"{root}/days", DAY_SCHEMA).groupBy("snapshot_date").agg(F.max("batch").alias("batch"))
    rows = read_changelog(spark, f"{root}/daily", SNAPSHOT_SCHEMA)
    return rows.join(last, ["snapshot_date", "batch"], "left_semi").select("snapshot_date", *SERIES_COLUMNS)
