"""Dedup, upsert and quality operators on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedmart.operators.dedup import keep_first, keep_last
from feedmart.operators.quality import alert_rows, duplicate_keys, gate_passes, header_report, sanity_report
from feedmart.schemas import EXPECTED_ORDER_HEADER, TARGET_SCHEMA

T0 = dt.datetime(2020, 6, 1, 0, 0)
T1 = dt.datetime(2020, 6, 2, 0, 0)


def test_keep_first_takes_the_earliest_row_whatever_the_partitioning(spark):
    rows = [(k % 7, i, f"v{i}") for i, k in enumerate(range(500))]
    df = spark.createDataFrame(rows, "k int, pos int, v string")
    expected = {k: f"v{min(i for i, kk in enumerate(range(500)) if kk % 7 == k)}" for k in range(7)}
    for parts in (1, 3, 17):
        got = {r["k"]: r["v"] for r in keep_first(df.repartition(parts), ["k"], ["pos"]).collect()}
        assert got == expected


def test_keep_first_keeps_nulls_of_the_first_row(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, "later")], "k int, pos int, v string")
    assert keep_first(df, ["k"], ["pos"]).collect()[0]["v"] is None


def test_keep_last_with_negated_position(spark):
    df = spark.createDataFrame([("u", 1, 0, True), ("u", 2, 1, False), ("u", 2, 0, None), ("w", 1, 0, True)],
                               "uuid string, doc int, pos int, success boolean")
    got = {r["uuid"]: (r["doc"], r["success"]) for r in
           keep_last(df, ["uuid"], ["doc", -F.col("pos")], columns=["doc", "success"]).collect()}
    assert got == {"u": (2, None), "w": (1, True)}


def _dataset_row(uuid, status=True, price=10.0, age=30):
    return (uuid, "name", age, "title", T0, status, price, 1)


def _target(spark, rows):
    return spark.createDataFrame([r + (T0,) for r in rows], TARGET_SCHEMA)


def test_duplicate_keys_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,)], "uuid string")
    got = {r["uuid"]: r["n_rows"] for r in duplicate_keys(df).collect()}
    assert got == {"a": 2, None: 3}


def test_header_report(spark):
    names = EXPECTED_ORDER_HEADER.split(",")
    rows = [
        (1, EXPECTED_ORDER_HEADER),
        (2, ",".join([names[1], names[0]] + names[2:])),
        (3, EXPECTED_ORDER_HEADER.replace("email", "Email")),
        (4, EXPECTED_ORDER_HEADER + ",extra"),
        (5, ",".join(names[:-1])),
        (6, "﻿" + EXPECTED_ORDER_HEADER),
        (7, EXPECTED_ORDER_HEADER + " "),
    ]
    got = {r["file_id"]: (r["ok"], r["reason"]) for r in
           header_report(spark.createDataFrame(rows, "file_id long, header string")).collect()}
    assert got == {1: (True, None), 2: (False, "names"), 3: (False, "names"), 4: (False, "count"),
                   5: (False, "count"), 6: (False, "names"), 7: (False, "names")}


def test_sanity_report_and_alerts(spark):
    full = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    report = sanity_report(spark, {"orders": full, "transactions": None, "customers": empty, "goods": full},
                           ["orders", "transactions", "customers", "goods"]).collect()
    assert [(r["input"], r["present"], r["n_rows"], r["ok"]) for r in report] == [
        ("orders", True, 1, True), ("transactions", False, None, False), ("customers", True, 0, False),
        ("goods", True, 1, True)]
    assert not gate_passes(report)
    alerts = alert_rows(spark, report, "guarded_orders_load", "check_data").collect()
    assert [(a["input"], a["reason"]) for a in alerts] == [("transactions", "absent"), ("customers", "empty")]
    assert all("guarded_orders_load" in a["message"] and "check_data" in a["message"] for a in alerts)


def test_approximate_top_counts_with_more_values_than_the_sketch_tracks(spark):
    from feedmart.operators.approx import approx_top_counts
    even = spark.range(15_000).selectExpr("concat('name', id) AS name")
    rare = spark.range(30_000).selectExpr("concat('rare', id) AS name")
    frequent = spark.range(9_000).selectExpr("concat('top', id % 3) AS name")
    assert approx_top_counts(even, "name", 10).select("name").distinct().count() == 10
    found = {r["name"]: r["n"] for r in approx_top_counts(rare.union(frequent), "name", 10).collect()}
    assert len(found) == 10 and all(abs(found[f"top{k}"] - 3_000) <= 195 for k in range(3))


def test_an_order_column_that_is_kept_travels_once(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 5, None)], "id int, place int, v string")
    first = keep_first(rows, ["id"], ["place"], columns=["place", "v"])
    assert first.columns == ["id", "place", "v"]
    assert sorted(tuple(r) for r in first.collect()) == [(1, 1, "a"), (2, 5, None)]
    plan = first._jdf.queryExecution().analyzed().toString()
    assert "_order0, place#" in plan and ", place, place#" not in plan
