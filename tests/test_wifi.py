"""Wi-Fi selection, typed rows, street totals and top-k on hand-written rows."""

from __future__ import annotations

import json

from feedmart import jobs


def _tables(spark):
    catalog = spark.createDataFrame([(1, 121, "City Wi-Fi"), (2, 121, "WI-FI в парках"), (3, 7, "Wi-Fi elsewhere"),
                                     (4, 121, "Wifi"), (5, 121, "Wі-Fі")],
                                    "dataset_id long, category_id int, caption string")
    cells = [
        (10, 1, {"Location": "город, улица А, дом 1", "NumberOfAccessPoints": 3}),
        (11, 1, {"Location": "город, улица Б, дом 2", "NumberOfAccessPoints": 3}),
        (12, 2, {"Location": "a, b,c", "NumberOfAccessPoints": 2}),
        (13, 2, {"Location": "a", "NumberOfAccessPoints": 5}),
        (14, 2, {"Location": "x, b", "NumberOfAccessPoints": 0}),
        (15, 2, {"Location": None, "NumberOfAccessPoints": 4}),
        (16, 2, {"NumberOfAccessPoints": 4}),
        (17, 1, {"Location": "x,  улица А", "NumberOfAccessPoints": -1}),
        (18, 1, {"Location": 5, "NumberOfAccessPoints": 1}),
        (19, 1, {"Location": "q, улица В", "NumberOfAccessPoints": 2.0}),
        (20, 3, {"Location": "q, улица Г", "NumberOfAccessPoints": 9}),
        (21, 2, {"Location": "q, b", "NumberOfAccessPoints": 1}),
    ]
    rows = spark.createDataFrame([(g, d, json.dumps(c, ensure_ascii=False)) for g, d, c in cells] + [(22, 1, "[1, 2]")],
                                 "global_id long, dataset_id long, cells string")
    return catalog, rows


def test_approximate_top_services_within_the_stated_error(spark, sf001):
    exact = {r["service_name"]: r["n"] for r in jobs.service_counts(spark, sf001).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = jobs.approx_top_services(spark, sf001).collect()
    assert len(approx) == 10
    for r in approx:
        assert abs(r["n"] - exact[r["service_name"]]) <= 0.005 * n
        assert exact[r["service_name"]] >= tenth - 0.01 * n


def test_key_uniqueness_estimates(spark, sf001):
    from feedmart.plans.orders_sql import KEY_UNIQUENESS_ROWS_SQL
    from tests.compare import duck
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(KEY_UNIQUENESS_ROWS_SQL).fetchall()}
    got = {r["input"]: (r["n_rows"], r["n_distinct"]) for r in jobs.approx_key_uniqueness(spark, sf001).collect()}
    assert set(got) == {"orders", "transactions", "customers", "goods"}
    for name, (rows, distinct) in exact.items():
        assert got[name][0] == rows
        assert abs(got[name][1] - distinct) <= 0.05 * distinct


def test_weighted_summary_keeps_k_candidates_on_a_flat_distribution(spark):
    from feedmart.operators.approx import approx_top_weights
    flat = spark.createDataFrame([(f"s{i}", 1) for i in range(300)], "street string, points long").repartition(2)
    got = approx_top_weights(flat, "street", "points", 5, capacity=20).collect()
    assert len(got) == 5
    assert all(0 <= r["points"] <= 1 for r in got)
