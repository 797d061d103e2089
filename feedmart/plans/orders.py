"""The orders feed: accepted order lines, payment state, dimensions and the compiled dataset.

Every function takes DataFrames and returns a lazy DataFrame; nothing here acts or writes.
Joins are left to Catalyst and adaptive execution: a side measured below the broadcast
threshold is broadcast, anything larger is sort-merge joined with skewed partitions split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.scalar import age_years, round_half_even
from feedmart.operators.dedup import keep_first, keep_last
from feedmart.operators.quality import header_report
from feedmart.schemas import DATASET_COLUMNS, ORDER_LINE_COLUMNS
from feedmart.sources.documents import payment_entries


def accepted_files(feed_files: DataFrame) -> DataFrame:
    """Delivered order files whose header passes the header contract: (file_id, delivered_at)."""
    report = header_report(feed_files.select("file_id", "header"))
    return feed_files.select("file_id", "delivered_at").join(F.broadcast(report.where("ok").select("file_id")), "file_id", "left_semi")


def accepted_lines(feed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines of accepted files, with their file's delivery time. The list of files is broadcast: it has a row per file."""
    return order_lines.join(F.broadcast(accepted_files(feed_files)), "file_id")


def dedup_orders(feed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The first line of each order id in delivery order (file delivered_at, file_id, line_no),
    with all its values as they are, even when a later copy differs."""
    lines = accepted_lines(feed_files, order_lines)
    first = keep_first(lines, ["id"], ["delivered_at", "file_id", "line_no"], columns=ORDER_LINE_COLUMNS)
    return first.select(*ORDER_LINE_COLUMNS)


def dedup_orders_timed(feed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """:func:`dedup_orders` plus ``delivered_at`` of the file holding the first line."""
    lines = accepted_lines(feed_files, order_lines)
    return keep_first(lines, ["id"], ["delivered_at", "file_id", "line_no"],
                      columns=ORDER_LINE_COLUMNS + ["delivered_at"])


def payment_state(payment_docs: DataFrame) -> DataFrame:
    """Current status per exact uuid: the latest valid document holding it (delivered_at, then
    doc_id) and, inside it, the entry with the smallest position. (uuid, success, doc_id)."""
    entries = payment_entries(payment_docs)
    latest = keep_last(entries, ["uuid"], ["delivered_at", "doc_id", -F.col("pos")], columns=["success", "doc_id"])
    return latest.select("uuid", "success", "doc_id")


def payment_methods(payment_docs: DataFrame) -> DataFrame:
    """Current payment method and time per uuid, from the entry that gives its current status."""
    entries, found = payment_entries(payment_docs), ["success", "method", "paid_at"]
    return keep_last(entries, ["uuid"], ["delivered_at", "doc_id", -F.col("pos")], columns=found).select("uuid", *found)


def payment_status_history(payment_docs: DataFrame) -> DataFrame:
    """Periods in which a uuid's status stood: uuid, doc_id (starts it), success, valid_from, valid_to.

    A uuid has at most one row per document here, so its window grows with deliveries, not with data.
    """
    by_time = Window.partitionBy("uuid").orderBy("delivered_at", "doc_id")
    marked = first_entries(payment_docs).select(
        "*", F.row_number().over(by_time).alias("n"), F.lag("success").over(by_time).alias("before"))
    starts = marked.where((F.col("n") == 1) | ~F.col("success").eqNullSafe(F.col("before")))
    return starts.select("uuid", "doc_id", "success", F.col("delivered_at").alias("valid_from"),
                         F.lead("delivered_at").over(by_time).alias("valid_to"))


def first_entries(payment_docs: DataFrame) -> DataFrame:
    """Per (document, uuid) the entry with the smallest position, with the document's time."""
    entries = payment_entries(payment_docs)
    return keep_first(entries, ["doc_id", "uuid"], ["pos"], columns=["delivered_at", "success"])


def payment_status_changes(payment_docs: DataFrame) -> DataFrame:
    """Uuids found in two or more valid documents, with how their status moved.

    The window runs per uuid over at most one row per document (first entries are taken
    first), so a uuid's partition is bounded by the number of deliveries, not by data size.
    """
    per_doc = first_entries(payment_docs)
    w = Window.partitionBy("uuid").orderBy("delivered_at", "doc_id")
    ordered = per_doc.withColumn("_prev", F.lag("success").over(w)).withColumn("_n", F.row_number().over(w))
    changed = (F.col("_n") > 1) & ~F.col("success").eqNullSafe(F.col("_prev"))
    summary = ordered.groupBy("uuid").agg(
        F.count("*").alias("n_docs"),
        F.min(F.struct("delivered_at", "doc_id", "success"))["success"].alias("first_success"),
        F.max(F.struct("delivered_at", "doc_id", "success"))["success"].alias("last_success"),
        F.sum(changed.cast("long")).alias("n_changes"))
    return summary.where(F.col("n_docs") >= 2).select("uuid", "n_docs", "first_success", "last_success", "n_changes")


def dedup_goods(goods: DataFrame) -> DataFrame:
    """The first stored row of each goods id (smallest row_pos), with all its values."""
    return keep_first(goods, ["id"], ["row_pos"], columns=["name", "price", "row_pos"]).select("id", "name", "price", "row_pos")


def customer_ages(customers: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every customer's age as of ``as_of`` (elapsed days rounded up, 365.25-day years)."""
    return customers.select("id", "email", age_years("birth_date", as_of).alias("age"))


def order_totals(orders: DataFrame, goods: DataFrame) -> DataFrame:
    """Price each order line against goods rows whose name equals its title exactly.

    ``orders`` are deduplicated order lines and ``goods`` deduplicated goods; a title carried
    by two goods rows gives two rows. total_price is price x amount rounded half to even to cents.
    """
    priced = orders.select("id", "good_title", "amount").join(
        goods.select(F.col("name").alias("good_title"), "price"), "good_title")
    return priced.select("id", "good_title", "price", "amount",
                         round_half_even(F.col("price") * F.col("amount")).alias("total_price"))


def compile_dataset(orders: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame,
                    as_of: dt.datetime | str, extra: tuple | list = ()) -> DataFrame:
    """The orders dataset from staged inputs.

    ``orders`` are deduplicated order lines, ``payments`` the payment state (uuid, success),
    ``customers`` the customer table and ``goods`` deduplicated goods. Inner joins on uuid,
    email and title = goods name; keys match exactly and nulls never match, and every
    matching combination gives a row, so a uuid may repeat (see the key check). ``extra``
    order columns are carried through in front of the dataset columns.
    """
    o = orders.select(*extra, "uuid", F.col("username").alias("name"), "good_title", "date", "amount", "email")
    p = payments.select("uuid", F.col("success").alias("payment_status"))
    c = customers.select("email", "birth_date")
    g = goods.select(F.col("name").alias("good_title"), "price")
    joined = o.join(p, "uuid").join(c, "email").join(g, "good_title")
    return joined.select(
        *extra, "uuid", "name", age_years("birth_date", as_of).alias("age"), "good_title", "date", "payment_status",
        round_half_even(F.col("price") * F.col("amount")).alias("total_price"), "amount").select(*extra, *DATASET_COLUMNS)


def orders_dataset(feed_files: DataFrame, order_lines: DataFrame, payment_docs: DataFrame,
                   customers: DataFrame, goods: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Compile the orders dataset straight from the landed feeds."""
    return compile_dataset(dedup_orders(feed_files, order_lines), payment_state(payment_docs), customers,
                           dedup_goods(goods), as_of)


def dropped_orders(orders: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Deduplicated orders that yield no dataset row, with the first join that loses them:
    'no_payment', then 'unknown_customer', then 'unknown_good'."""
    pay_keys = payments.select(F.col("uuid").alias("_p")).distinct()
    mail_keys = customers.where(F.col("email").isNotNull()).select(F.col("email").alias("_c")).distinct()
    title_keys = goods.where(F.col("name").isNotNull()).select(F.col("name").alias("_g")).distinct()
    o = orders.select("id", "uuid", "email", "good_title")
    flagged = (o.join(pay_keys, o.uuid == pay_keys._p, "left")
               .join(mail_keys, o.email == mail_keys._c, "left")
               .join(title_keys, o.good_title == title_keys._g, "left"))
    reason = (F.when(F.col("_p").isNull(), "no_payment")
              .when(F.col("_c").isNull(), "unknown_customer")
              .when(F.col("_g").isNull(), "unknown_good"))
    return flagged.select("id", "uuid", reason.alias("reason")).where(F.col("reason").isNotNull())


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """E-mails (exact text, nulls ignored) held by two or more customer rows."""
    counts = customers.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("n_customers"))
    return counts.where(F.col("n_customers") >= 2)


def shared_goods_titles(goods: DataFrame) -> DataFrame:
    """Names (exact text, nulls ignored) carried by two or more deduplicated goods rows."""
    counts = goods.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("n_goods"))
    return counts.where(F.col("n_goods") >= 2)


def orphan_payments(payments: DataFrame, feed_files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Payment-state rows whose uuid equals no uuid of an accepted order line (exact text)."""
    known = accepted_lines(feed_files, order_lines).select("uuid")
    return payments.join(known, "uuid", "left_anti").select("uuid", "success", "doc_id")


def payment_lag(feed_files: DataFrame, order_lines: DataFrame, payment_docs: DataFrame) -> DataFrame:
    """Per deduplicated order: when its file arrived and when its first payment status arrived."""
    orders = dedup_orders_timed(feed_files, order_lines).select("id", "uuid", F.col("delivered_at").alias("ordered_file_at"))
    first_pay = payment_entries(payment_docs).groupBy("uuid").agg(F.min("delivered_at").alias("first_payment_at"))
    return orders.join(first_pay, "uuid", "left").select("id", "uuid", "ordered_file_at", "first_payment_at")
