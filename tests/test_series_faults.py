"""Faults in cumulative regional series."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.plans.series import series_faults


def test_falls_gaps_and_excesses(spark):
    numbers = lambda *values: [{"v": v} for v in values]
    # A made-up download, its dates out of order: in order, cases are 5, null, 4, 9 and recoveries null, 1, 5, null.
    region = {"info": {"name": "A", "population": 10}, "cases": numbers(None, 5, 4, 9), "cured": numbers(1, None, 5, None),
              "deaths": numbers(0, 0, 0, 0)}
    dates = ["2020-05-02", "2020-05-01", "2020-05-03", "2020-05-04"]
    body = json.dumps({"stat_struct": {"dates": dates, "data": {"7": region}}})
    docs = spark.createDataFrame([(1, dt.datetime(2020, 6, 1), body)], "doc_id long, fetched_at timestamp_ntz, body string")
    assert sorted(tuple(r)[1:] for r in series_faults(docs).collect()) == [
        ("7", "2020-05-02", "infected", "gap", None, None),
        ("7", "2020-05-03", "infected", "excess", 4, 5),
        ("7", "2020-05-03", "infected", "fell", 4, 5)]
