"""Audits of the orders feed: what blocks a load, what is lost and why, and where repeated rows disagree.

All take the deduplicated orders, the payment state, the customers and the deduplicated goods unless they say
otherwise. Text is compared exactly, and nulls never match.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.quality import header_report
from feedmart.plans.orders import accepted_lines
from feedmart.sources.documents import payment_entries

# The three keys of an order, each with the column that counts its matches.
_MATCHES = {"uuid": "n_payments", "email": "n_customers", "good_title": "n_goods"}


def match_orders(orders: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Every order once, with its payment ``success`` and how many payments, customers and goods match it.

    An order gives n_payments x n_customers x n_goods rows of the compiled dataset, so none has to be repeated here.
    """
    def holders(stored: DataFrame, column: str, key: str) -> DataFrame:
        named = stored.where(F.col(column).isNotNull())
        return named.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias(_MATCHES[key]))

    states = payments.select("uuid", "success", F.lit(1).cast("long").alias("n_payments"))
    return (orders.join(states, "uuid", "left")
            .join(holders(customers, "email", "email"), "email", "left")
            .join(holders(goods, "name", "good_title"), "good_title", "left")
            .fillna(0, list(_MATCHES.values())))


def load_blockers(orders: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """The shared uuids, e-mails and titles that make uuids repeat in the compiled dataset: field, value,
    n_holders (orders, customers or goods sharing the value) and n_uuids (repeated uuids whose orders carry it)."""
    matched = match_orders(orders.select("id", *_MATCHES), payments, customers, goods)
    n_rows = F.col("n_payments") * F.col("n_customers") * F.col("n_goods")
    present = matched.withColumn("n_rows", n_rows).where(F.col("n_rows") > 0)
    repeated = present.groupBy("uuid").agg(F.sum("n_rows").alias("all_rows"), F.count(F.lit(1)).alias("n_orders"))
    blocked = present.join(repeated.where(F.col("all_rows") > 1), "uuid")
    shared = {"uuid": "n_orders", "email": "n_customers", "good_title": "n_goods"}
    causes = F.array(*[F.when(F.col(n) > 1, F.struct(F.lit(key).alias("field"), F.col(key).alias("value"), F.col(n).alias("n")))
                       for key, n in shared.items()])
    found = blocked.select("uuid", F.explode(causes).alias("cause")).where(F.col("cause").isNotNull())
    return found.groupBy("cause.field", "cause.value").agg(
        F.max("cause.n").alias("n_holders"), F.count_distinct("uuid").alias("n_uuids"))


def _folded(text: Column) -> Column:
    """Text without outer spaces (U+0020 only) and in lower case."""
    return F.lower(F.trim(text))


def recoverable_orders(orders: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Corrections for order keys that match nothing only because of letter case or outer spaces.

    One row per unmatched key with a near stored value: id, field, value, suggestion (the first near value in
    code-point order) and whether every unmatched key of the order has a suggestion.
    """
    matched = match_orders(orders.select("id", *_MATCHES), payments, customers, goods)
    unmatched = F.array(*[F.when(F.col(n) == 0, F.struct(F.lit(key).alias("field"), F.col(key).alias("value")))
                          for key, n in _MATCHES.items()])
    lost = (matched.select("id", F.explode(unmatched).alias("key")).where(F.col("key").isNotNull())
            .select("id", "key.field", "key.value", _folded(F.col("key.value")).alias("folded")))
    stored = functools.reduce(DataFrame.unionByName, [
        df.select(F.lit(key).alias("field"), F.col(column).alias("value"))
        for key, df, column in (("uuid", payments, "uuid"), ("email", customers, "email"), ("good_title", goods, "name"))])
    near = stored.where(F.col("value").isNotNull()).groupBy("field", _folded(F.col("value")).alias("folded")).agg(
        F.min("value").alias("suggestion"))
    # At most three keys an order.
    per_order = lost.join(near, ["field", "folded"], "left").groupBy("id").agg(
        F.collect_list(F.struct("field", "value", "suggestion")).alias("keys"))
    complete = F.forall("keys", lambda k: k["suggestion"].isNotNull())
    return (per_order.select("id", F.explode("keys").alias("key"), complete.alias("recoverable"))
            .where(F.col("key.suggestion").isNotNull()).select("id", "key.*", "recoverable"))


def _conflicts(rows: DataFrame, name: str, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Keys whose rows differ in ``values``. One aggregate finds the difference and compares the first row with the
    last, so a hot key sends one partial row per task."""
    value = F.struct(*values)
    placed = F.struct(*order, value.alias("value"))
    found = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(value).alias("lowest"), F.max(value).alias("highest"),
        F.min(placed)["value"].alias("first"), F.max(placed)["value"].alias("last"))
    document = F.col("doc_id") if "doc_id" in keys else F.lit(None)
    return found.where(~F.col("lowest").eqNullSafe(F.col("highest"))).select(
        F.lit(name).alias("input"), document.cast("long").alias("doc_id"), F.col(keys[-1]).cast("string").alias("key"),
        "n_rows", (~F.col("first").eqNullSafe(F.col("last"))).alias("last_differs"))


def keep_first_conflicts(feed_files: DataFrame, order_lines: DataFrame, payment_docs: DataFrame, goods: DataFrame) -> DataFrame:
    """Repeated keys of the landed orders, payments and goods whose rows disagree: input, doc_id (transactions only),
    key, n_rows, and whether keeping the last row instead of the first would change the result."""
    lines = accepted_lines(feed_files, order_lines)
    orders = _conflicts(lines, "orders", ["id"], ["delivered_at", "file_id", "line_no"],
                        ["uuid", "good_title", "date", "amount", "username", "email"])
    entries = _conflicts(payment_entries(payment_docs), "transactions", ["doc_id", "uuid"], ["pos"], ["success"])
    return orders.unionByName(_conflicts(goods, "goods", ["id"], ["row_pos"], ["name", "price"])).unionByName(entries)


def order_file_accounting(feed_files: DataFrame, order_lines: DataFrame, orders: DataFrame, payments: DataFrame,
                          customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Where the lines of each delivered order file went; one row per file found in ``feed_files`` or ``order_lines``.

    n_lines = n_rejected (unknown file or wrong header) + n_repeated (the order id came earlier) + n_no_payment +
    n_unknown_customer + n_unknown_good (the first join that loses the order) + n_loaded. n_paid_lost counts the orders
    with an unknown customer or good that were paid.
    """
    count = lambda which, name: F.count_if(which).alias(name)
    paid, customer, good = (F.col(n) > 0 for n in _MATCHES.values())
    matched = match_orders(orders.select("id", "file_id", *_MATCHES), payments, customers, goods)
    fates = matched.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_first"), count(~paid, "n_no_payment"), count(paid & ~customer, "n_unknown_customer"),
        count(paid & customer & ~good, "n_unknown_good"), count(paid & customer & good, "n_loaded"),
        count(F.col("success") & ~(customer & good), "n_paid_lost"))
    lines = order_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    files = header_report(feed_files).select("file_id", "ok").join(lines, "file_id", "full_outer").join(fates, "file_id", "left")
    n_lines, ok = F.coalesce("n_lines", F.lit(0)), F.coalesce("ok", F.lit(False))
    known = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return files.select(
        "file_id", n_lines.alias("n_lines"), F.when(ok, 0).otherwise(n_lines).cast("long").alias("n_rejected"),
        F.when(ok, n_lines - F.coalesce("n_first", F.lit(0))).otherwise(0).cast("long").alias("n_repeated"),
        *[known(n) for n in ("n_no_payment", "n_unknown_customer", "n_unknown_good", "n_loaded", "n_paid_lost")])
