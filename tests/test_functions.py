"""Scalar expressions on hand-written rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from feedmart.functions.json_text import is_json_object
from feedmart.functions.scalar import age_years, contains_ci, round_half_even, second_token


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_rounds_elapsed_days_up(spark):
    rows = [(dt.date(1990, 6, 15),), (dt.date(2021, 1, 1),), (None,), (dt.date(2020, 6, 14),)]
    at_nine = _one(spark, rows, "b date", age_years("b", dt.datetime(2020, 6, 14, 9, 0)))
    at_midnight = _one(spark, rows, "b date", age_years("b", dt.datetime(2020, 6, 14, 0, 0)))
    assert at_nine == [30, 0, None, 0]
    assert at_midnight == [29, 0, None, 0]


def test_age_of_a_birth_date_a_year_ahead(spark):
    assert _one(spark, [(dt.date(2022, 6, 20),)], "b date", age_years("b", dt.datetime(2020, 6, 15, 6, 0))) == [-2]


def test_round_half_even_in_double_arithmetic(spark):
    rows = [(0.125,), (0.575,), (1.005,), (2.675,), (None,), (0.5 / 100,), (1.0,)]
    got = _one(spark, rows, "x double", round_half_even("x"))
    assert got == [0.12, 0.57, 1.0, 2.68, None, 0.0, 1.0]


def test_total_price_from_price_and_amount(spark):
    rows = [(1.125, 1), (0.115, 5), (2.675, 3), (None, 2), (3.0, None)]
    got = _one(spark, rows, "p double, a int", round_half_even(F.col("p") * F.col("a")))
    expected = [float(np.rint(p * a * 100) / 100) for p, a in rows[:3]] + [None, None]
    assert got == expected


def test_second_token_keeps_spaces_and_handles_missing_commas(spark):
    rows = [("a, b,c",), ("a",), ("a,",), ("a,  b",), (None,), ("город, улица Ленина, дом 1",)]
    assert _one(spark, rows, "s string", second_token("s")) == [" b", None, "", "  b", None, " улица Ленина"]


def test_contains_ci_ignores_case_but_not_look_alikes(spark):
    rows = [("City Wi-Fi",), ("WI-FI parks",), ("Wifi",), ("Wi Fi",), ("Wi‑Fi",), ("Wі-Fі",), (None,)]
    assert _one(spark, rows, "s string", contains_ci("s", "wi-fi")) == [True, True, False, False, False, False, None]


def test_json_object_check_is_strict(spark):
    # Corrupted document bodies made up for the test.
    good = ['{"a": 1, "a": 2}', '  {"a": {"success": true}}  ', "{}", '\n\t{"a": "}"}\r\n', '{"a": "\\"x\\\\"}']
    bad = ['{"a": 1} trailing', '{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1},', '{"a": 1', "{'a': 1}",
           '{"a": NaN}', '{"a": 01}', '{"a": 1,}', "[1, 2]", '"text"', "", "null", None]
    assert _one(spark, [(x,) for x in good + bad], "s string", is_json_object("s")) == [True] * len(good) + [False] * len(bad)
