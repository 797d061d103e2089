"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import datetime as dt

from feedmart import jobs
from feedmart.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_dataset_plan(spark, sf001):
    plan = _plan(jobs.orders_dataset(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "partial_min" in plan and "partial_max" in plan
    assert "Window" not in plan


def test_top_services_prunes_columns_and_keeps_only_k_rows_per_task(spark, sf001):
    df = jobs.top_services(spark, sf001)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<service_name:string>" in df._jdf.queryExecution().toString() or \
        "struct<service_name:string>" in plan


def test_street_points_plan_is_all_jvm(spark, sf001):
    plan = _plan(jobs.street_points(spark, sf001))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_statistics_reports_read_the_staged_parse_without_python(spark, sf001, scratch):
    from feedmart.plans.series import series_all_fetches, stage_statistics
    parsed = stage_statistics(spark, Tables(spark, sf001).stat_docs, f"{scratch}/parsed")
    plan = _plan(series_all_fetches(parsed))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
