"""Order CSV files written by the test and read back by the scan."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from feedmart.plans.orders import accepted_lines
from feedmart.schemas import EXPECTED_ORDER_HEADER
from feedmart.sources.order_files import scan_order_files


def _write(folder, name, header, lines, newline_at_end=True):
    text = "\n".join([header] + lines) + ("\n" if newline_at_end else "")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def delivered(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    tricky = [
        '1,u1,"Плед, красный",2020-06-05T15:27:34.572882,1,Иванов Иван,a@example.org',
        '2,u2,"Say ""hi""",2020-06-05T15:27:34,2, leading and trailing ,b@example.org',
        '3,u3,,2020-06-05T15:27:34.5,,,',
        '4,u4,"",2020-06-05T15:27:34.5,999,Ёлкин  Пётр,',
    ]
    _write(folder, "good.csv", EXPECTED_ORDER_HEADER, tricky, newline_at_end=False)
    _write(folder, "bom.csv", "﻿" + EXPECTED_ORDER_HEADER, ["5,u5,t,2020-06-05T15:27:34,1,n,e"])
    _write(folder, "case.csv", EXPECTED_ORDER_HEADER.replace("email", "Email"), ["6,u6,t,2020-06-05T15:27:34,1,n,e"])
    _write(folder, "extra.csv", EXPECTED_ORDER_HEADER + ",note", ["7,u7,t,2020-06-05T15:27:34,1,n,e,x"])
    catalog = spark.createDataFrame([(1, "good.csv"), (2, "bom.csv"), (3, "case.csv"), (4, "extra.csv")],
                                    "file_id long, file_name string")
    return folder, catalog


def test_values_survive_and_bad_headers_reject_whole_files(spark, delivered):
    folder, catalog = delivered
    scan = scan_order_files(spark, folder, catalog)
    rows = {r["id"]: r for r in scan.lines.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["good_title"] == "Плед, красный"
    assert rows[1]["date"] == dt.datetime(2020, 6, 5, 15, 27, 34, 572882)
    assert rows[2]["good_title"] == 'Say "hi"' and rows[2]["username"] == " leading and trailing "
    assert rows[3]["good_title"] is None and rows[3]["amount"] is None and rows[3]["email"] is None
    assert rows[4]["username"] == "Ёлкин  Пётр" and rows[4]["amount"] == 999
    assert [rows[i]["line_no"] for i in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert {r["file_id"] for r in scan.lines.collect()} == {1}
    rejected = {r["file_name"]: r["reason"] for r in scan.rejected.collect()}
    assert rejected == {"bom.csv": "names", "case.csv": "names", "extra.csv": "count"}
    assert [r["header"] for r in scan.rejected.collect() if r["file_name"] == "bom.csv"] == ["﻿" + EXPECTED_ORDER_HEADER]


def test_line_positions_survive_file_splits(spark, scratch):
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    lines = [f"{i},u{i},title number {i} with some padding text,2020-06-05T15:27:34,{i % 7},name {i},m{i}@x"
             for i in range(1, 4001)]
    _write(folder, "big.csv", EXPECTED_ORDER_HEADER, lines)
    _write(folder, "bom_big.csv", "﻿" + EXPECTED_ORDER_HEADER, lines[:2000])
    catalog = spark.createDataFrame([(1, "big.csv"), (2, "bom_big.csv")], "file_id long, file_name string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        scan = scan_order_files(spark, folder, catalog)
        assert scan.lines.rdd.getNumPartitions() >= 1
        got = [(r["line_no"], r["id"]) for r in scan.lines.collect()]
        rejected = [r["file_name"] for r in scan.rejected.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == [(i, i) for i in range(1, 4001)]
    assert rejected == ["bom_big.csv"]


def test_compressed_deliveries_are_read(spark, scratch):
    import gzip
    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "packed.csv.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write(EXPECTED_ORDER_HEADER + "\n1,u1,t,2020-06-05T15:27:34,1,n,e\n2,u2,t,2020-06-05T15:27:34,2,n,e\n")
    catalog = spark.createDataFrame([(9, "packed.csv.gz")], "file_id long, file_name string")
    scan = scan_order_files(spark, folder, catalog)
    assert sorted((r["file_id"], r["line_no"], r["id"]) for r in scan.lines.collect()) == [(9, 1, 1), (9, 2, 2)]
    assert scan.rejected.count() == 0


def test_carriage_returns_in_data_lines_keep_the_file(spark, scratch):
    _write(scratch, "crlf.csv", EXPECTED_ORDER_HEADER, ["1,u1,t,2020-06-05T15:27:34,1,n,e\r", "2,u2,a\rb,2020-06-05T15:27:34,1,n,e\r"])
    _write(scratch, "header.csv", EXPECTED_ORDER_HEADER + "\r", ["3,u3,t,2020-06-05T15:27:34,1,n,e"])
    scan = scan_order_files(spark, scratch)
    assert sorted((r["line_no"], r["good_title"], r["email"]) for r in scan.lines.collect()) == [(1, "t", "e"), (2, "a\rb", "e")]
    assert [r["file_name"] for r in scan.rejected.collect()] == ["header.csv"]


def _scan_in_small_splits(spark, folder, size):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        scan = scan_order_files(spark, folder)
        return sorted((r["line_no"], r["id"], r["good_title"], r["email"]) for r in scan.lines.collect()), {
            r["file_name"]: r["reason"] for r in scan.rejected.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", [64, 97, 1000, 1 << 20])
def test_line_breaks_in_quoted_fields_survive_any_split(spark, scratch, size):
    titles = ["plain", "two\nlines", "three\n\nlines", 'a "quoted"\nbreak, and more', "text " * 30 + "\n" + "more " * 30, "x\r\ny"]
    want = [(i, i, titles[i % len(titles)], f"m{i}@x") for i in range(1, 60)]
    quoted = [(i, '"' + t.replace('"', '""') + '"', m) for i, _, t, m in want]
    _write(scratch, "folded.csv", EXPECTED_ORDER_HEADER, [f"{i},u{i},{t},2020-06-05T15:27:34,1,n,{m}" for i, t, m in quoted])
    assert _scan_in_small_splits(spark, scratch, size) == (want, {})


def test_open_quotes_and_carriage_returns(spark, scratch):
    _write(scratch, "open.csv", EXPECTED_ORDER_HEADER, ['1,u1,"t,2020-06-05T15:27:34,1,n,e', "2,u2,t,2020-06-05T15:27:34,1,n,e"])
    _write(scratch, "windows.csv", EXPECTED_ORDER_HEADER + "\r", ["3,u3,t,2020-06-05T15:27:34,1,n,e\r", "4,u4,t,2020-06-05T15:27:34,1,n,e\r"])
    assert _scan_in_small_splits(spark, scratch, 1 << 20) == ([(1, 3, "t", "e"), (2, 4, "t", "e")], {"open.csv": "quotes"})


def test_lines_are_joined_where_they_are_read(spark, scratch):
    Path(scratch, "a.csv").write_text(EXPECTED_ORDER_HEADER + "\n1,u1,t,2020-06-05T15:27:34,2,n,e\n", encoding="utf-8")
    catalog = spark.createDataFrame([(1, "a.csv", EXPECTED_ORDER_HEADER, dt.datetime(2020, 6, 5))],
                                    "file_id long, file_name string, header string, delivered_at timestamp_ntz")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = scan_order_files(spark, scratch, catalog).lines
        for found in (lines, accepted_lines(catalog, lines)):
            assert [r["uuid"] for r in found.collect()] == ["u1"]
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
