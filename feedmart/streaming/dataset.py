"""The compiled orders dataset kept current as order files and payment documents arrive.

Both feeds come through one stream of deliveries in delivery order (delivered_at, order files
before payment documents, then id). A micro-batch takes every delivery that has arrived, up to a limit,
as each one also looks up what came before it. Three changelogs hold the state: first lines per order
id (orders waiting for a payment included), payment status per uuid, and the dataset rows of each order
id as of the last micro-batch that touched it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.dedup import keep_first, keep_last
from feedmart.plans.orders import accepted_files, compile_dataset, dedup_goods
from feedmart.schemas import DATASET_COLUMNS, DATASET_SCHEMA, ORDER_LINE_COLUMNS, ORDER_CSV_SCHEMA
from feedmart.sources.documents import payment_entries
from feedmart.streaming.common import changelog_path, landed_stream, read_changelog, run_to_end

# One landed delivery: either the lines of one order file or one payment document.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
     T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + list(ORDER_CSV_SCHEMA.fields)
    + [T.StructField("doc_id", T.LongType()), T.StructField("body", T.StringType())])
ORDER_KIND = "order_lines"
PAYMENT_KIND = "payment_doc"
# The most deliveries that a stream catching up takes at once.
DELIVERIES_PER_BATCH = 200

_ORDERS_SCHEMA = T.StructType([DELIVERY_SCHEMA[c] for c in ORDER_LINE_COLUMNS])
_PAYMENTS_SCHEMA = T.StructType([T.StructField("uuid", T.StringType()), T.StructField("success", T.BooleanType()),
                                 T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("doc_id", T.LongType()),
                                 T.StructField("pos", T.IntegerType())])
_ROWS_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + list(DATASET_SCHEMA.fields))


def _apply(spark: SparkSession, root: str, feed_files: DataFrame, customers: DataFrame, goods: DataFrame,
           as_of: dt.datetime):
    accepted = accepted_files(feed_files)
    goods_first = dedup_goods(goods)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = F.col("batch") < batch_id
        seen = read_changelog(spark, f"{root}/orders", _ORDERS_SCHEMA).where(earlier)

        lines = batch.where(F.col("kind") == ORDER_KIND).select(*ORDER_LINE_COLUMNS).join(accepted, "file_id")
        first = keep_first(lines, ["id"], ["delivered_at", "file_id", "line_no"], columns=ORDER_LINE_COLUMNS)
        new_orders = first.join(seen.select("id"), "id", "left_anti").select(*ORDER_LINE_COLUMNS)
        new_orders.write.mode("overwrite").parquet(changelog_path(f"{root}/orders", batch_id))

        docs = batch.where(F.col("kind") == PAYMENT_KIND).select("doc_id", "delivered_at", "body")
        entries = payment_entries(docs)
        latest = keep_last(entries, ["uuid"], ["delivered_at", "doc_id", -F.col("pos")],
                           columns=["success", "delivered_at", "doc_id", "pos"])
        latest.select(*_PAYMENTS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            changelog_path(f"{root}/payments", batch_id))

        orders_now = read_changelog(spark, f"{root}/orders", _ORDERS_SCHEMA).where(F.col("batch") <= batch_id)
        pays_now = read_changelog(spark, f"{root}/payments", _PAYMENTS_SCHEMA).where(F.col("batch") <= batch_id)
        state = keep_last(pays_now, ["uuid"], ["delivered_at", "doc_id", -F.col("pos")], columns=["success"])
        touched_uuids = spark.read.parquet(changelog_path(f"{root}/payments", batch_id)).select("uuid")
        fresh_ids = spark.read.parquet(changelog_path(f"{root}/orders", batch_id)).select("id")
        affected = (orders_now.join(touched_uuids, "uuid", "left_semi").select("id")
                    .unionByName(fresh_ids).distinct())
        touched = orders_now.drop("batch").join(affected, "id", "left_semi")
        rows = compile_dataset(touched, state, customers, goods_first, as_of, extra=["id"])
        rows.select("id", *DATASET_COLUMNS).write.mode("overwrite").parquet(changelog_path(f"{root}/rows", batch_id))
    return apply


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dataset now: for each order id, its rows from the last micro-batch that touched it."""
    log = read_changelog(spark, f"{root}/rows", _ROWS_SCHEMA)
    last = log.groupBy("id").agg(F.max("batch").alias("batch"))
    return log.join(last, ["id", "batch"]).select(*DATASET_COLUMNS)


def stream_orders_dataset(spark: SparkSession, pattern: str, feed_files: DataFrame, customers: DataFrame,
                          goods: DataFrame, as_of: dt.datetime, root: str) -> DataFrame:
    """Keep the orders dataset current over the delivery stream; return it after the last one."""
    deliveries = landed_stream(spark, pattern, DELIVERY_SCHEMA, DELIVERIES_PER_BATCH)
    run_to_end(deliveries.writeStream.foreachBatch(_apply(spark, root, feed_files, customers, goods, as_of)),
               f"{root}/checkpoint")
    return current_rows(spark, root)
