"""Join and dedup edge cases of the orders dataset on hand-written feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from feedmart.operators.quality import duplicate_keys
from feedmart.plans.orders import dedup_goods, dedup_orders, dropped_orders, orders_dataset, payment_state
from feedmart.schemas import EXPECTED_ORDER_HEADER

T0 = dt.datetime(2020, 6, 1, 10, 0)
T1 = dt.datetime(2020, 6, 2, 10, 0)
AS_OF = dt.datetime(2020, 6, 15, 6, 0)
LINE = ("file_id long, line_no long, id long, uuid string, good_title string, date timestamp_ntz, amount int, "
        "username string, email string")


@pytest.fixture()
def feeds(spark):
    files = spark.createDataFrame([(1, "a.csv", T0, EXPECTED_ORDER_HEADER), (2, "b.csv", T1, EXPECTED_ORDER_HEADER)],
                                  "file_id long, file_name string, delivered_at timestamp_ntz, header string")
    lines = spark.createDataFrame([
        (1, 1, 1, "u1", "Lamp", T0, 1, "Buyer One", "unknown@x"),
        (2, 1, 1, "u1", "Lamp", T0, 1, "Buyer One", "known@x"),
        (1, 2, 2, "u2", "Lamp", T0, 2, "Buyer Two", None),
        (1, 3, 3, "u3", "Mug", T0, 3, "Buyer Three", "known@x"),
        (2, 2, 4, "u4", "Lamp", T0, 1, "Buyer Four", "known@x"),
    ], LINE)
    docs = spark.createDataFrame([(1, T1, '{"u1": {"success": true}, "u2": {"success": true}, '
                                         '"u3": {"success": false}, "u4": {"success": null}}')],
                                 "doc_id long, delivered_at timestamp_ntz, body string")
    customers = spark.createDataFrame([(1, "known@x", "K", dt.date(1990, 1, 1), T0),
                                       (2, None, "N", dt.date(1990, 1, 1), T0)],
                                      "id long, email string, full_name string, birth_date date, registered_at timestamp_ntz")
    goods = spark.createDataFrame([(10, "Lamp", 2.5, 1), (11, "Mug", 1.125, 2), (12, "Mug", 3.0, 3)],
                                  "id long, name string, price double, row_pos long")
    return files, lines, docs, customers, goods


def test_first_copy_with_an_unknown_email_wins_and_drops_the_order(spark, feeds):
    files, lines, docs, customers, goods = feeds
    first = {r["id"]: r["email"] for r in dedup_orders(files, lines).collect()}
    assert first[1] == "unknown@x"
    rows = orders_dataset(files, lines, docs, customers, goods, AS_OF).collect()
    assert "u1" not in {r["uuid"] for r in rows}
    reasons = {r["id"]: r["reason"] for r in dropped_orders(
        dedup_orders(files, lines), payment_state(docs), customers, dedup_goods(goods)).collect()}
    assert reasons == {1: "unknown_customer", 2: "unknown_customer"}


def test_null_emails_never_match_and_shared_titles_multiply_rows(spark, feeds):
    files, lines, docs, customers, goods = feeds
    rows = orders_dataset(files, lines, docs, customers, goods, AS_OF).collect()
    assert "u2" not in {r["uuid"] for r in rows}
    mugs = sorted(r["total_price"] for r in rows if r["uuid"] == "u3")
    assert mugs == [3.38, 9.0]
    lamp = [r for r in rows if r["uuid"] == "u4"]
    assert len(lamp) == 1 and lamp[0]["payment_status"] is None and lamp[0]["name"] == "Buyer Four"
    dataset = orders_dataset(files, lines, docs, customers, goods, AS_OF)
    assert {r["uuid"]: r["n_rows"] for r in duplicate_keys(dataset).collect()} == {"u3": 2}
