"""The orders load run on a schedule against one kept target, with a log of what each run did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.merge import changed_rows
from feedmart.plans import orders as o
from feedmart.plans.loads import ParsedFeeds, compile_as_of, compile_delivery, delivery_instants, stage_feeds
from feedmart.schemas import TARGET_KEY, TARGET_SCHEMA
from feedmart.session import work_area
from feedmart.sinks.files import latest_version, read_changes, read_version, version_path, write_version

RUN_SCHEMA = T.StructType(
    [T.StructField("run_at", T.TimestampNTZType()), T.StructField("blocked", T.BooleanType())]
    + [T.StructField(n, T.LongType()) for n in ("n_rows", "n_repeated", "n_inserted", "n_changed", "n_target")])


def dataset_growth(feeds: ParsedFeeds, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Per delivery instant: rows that it adds to the compiled dataset, and uuids that it gives a second row.

    A row is there once its order and the first payment of its uuid are delivered, and it stays.
    """
    paid = feeds.entries.groupBy("uuid").agg(F.min("delivered_at").alias("paid_at"))
    rows = (feeds.orders.select("uuid", "email", "good_title", "delivered_at").join(paid, "uuid")
            .join(customers.select("email"), "email")
            .join(o.dedup_goods(goods).select(F.col("name").alias("good_title")), "good_title"))
    added = rows.groupBy("uuid", F.greatest("delivered_at", "paid_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # A uuid has one row per delivery at most.
    so_far = added.withColumn("total", F.sum("n").over(Window.partitionBy("uuid").orderBy("at")))
    second = (F.col("total") > 1) & (F.col("total") - F.col("n") <= 1)
    return so_far.groupBy("at").agg(F.sum("n").alias("n_rows"), F.count_if(second).alias("n_repeated"))


def run_scheduled_loads(spark: SparkSession, feed_files: DataFrame, order_lines: DataFrame, payment_docs: DataFrame,
                        customers: DataFrame, goods: DataFrame, root: str, first_run: dt.datetime,
                        every: dt.timedelta = dt.timedelta(hours=4), until: dt.datetime | None = None) -> DataFrame:
    """Run every load due up to ``until`` that has something new to read; return the log of all runs so far.

    ``root`` keeps the target and the log. A later call goes on after the last logged run, and repeating a call
    changes nothing. A run during which a uuid repeats is blocked: it is logged and leaves the target alone. Other
    runs write only the rows that they add or change. A run that was cut off is done again with the same result.
    """
    target_root, log_root = f"{root.rstrip('/')}/target", f"{root.rstrip('/')}/log"
    last = latest_version(spark, log_root)
    n_target = read_version(spark, log_root, last, RUN_SCHEMA).first()["n_target"] if last else 0
    # Runs are numbered from 1, whether or not they have anything to read.
    numbers = {max(0, -((first_run - at) // every)) + 1 for at in delivery_instants(feed_files, payment_docs)}
    due = [(n, first_run + (n - 1) * every) for n in sorted(numbers) if n > (last or 0)]
    due = [(n, at) for n, at in due if until is None or at <= until]
    if due:
        feeds = stage_feeds(spark, feed_files, order_lines, payment_docs, work_area(spark, "scheduled-feeds"))
        growth = dataset_growth(feeds, customers, goods).collect()  # one row per delivery
    merged_at = None
    for number, run_at in due:
        n_rows, n_repeated = (sum(g[c] for g in growth if g["at"] <= run_at) for c in ("n_rows", "n_repeated"))
        n_inserted = n_changed = 0
        if not n_repeated:
            # Customers and goods may have changed since the last call, so its first merge compiles everything.
            source = (compile_delivery(feeds, customers, goods, run_at, after=merged_at) if merged_at
                      else compile_as_of(feeds, customers, goods, run_at))
            target = read_changes(spark, target_root, TARGET_SCHEMA, TARGET_KEY, before=number)
            write_version(changed_rows(target, source, run_at), target_root, number)
            n_inserted, n_changed = spark.read.parquet(version_path(target_root, number)).agg(
                F.count_if("inserted"), F.count_if(~F.col("inserted"))).first()
            n_target, merged_at = n_target + n_inserted, run_at
        entry = (run_at, n_repeated > 0, n_rows, n_repeated, n_inserted, n_changed, n_target)
        write_version(spark.createDataFrame([entry], RUN_SCHEMA).coalesce(1), log_root, number)
    if latest_version(spark, log_root) is None:
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(log_root).select(*RUN_SCHEMA.fieldNames())
