"""Each batch job equals its DuckDB reference statement, row for row, on two table sets:
the regular sf0.01 tables and the odd copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from feedmart import jobs
from feedmart.plans import order_audit_sql as asql
from feedmart.plans import orders_sql as osql
from feedmart.plans import series_sql as ssql
from feedmart.plans import services_sql as vsql
from feedmart.plans import wifi_sql as wsql
from feedmart.plans.sales_sql import SALES_BY_GOOD_SQL
from feedmart.plans.schedule_sql import SCHEDULED_LOAD_LOG_SQL
from tests.compare import diff, duck

CASES = {
    "header_contract": (jobs.header_contract, osql.HEADER_CONTRACT_SQL),
    "dedup_orders": (jobs.dedup_orders, osql.DEDUP_ORDERS_SQL),
    "dedup_goods": (jobs.dedup_goods, osql.DEDUP_GOODS_SQL),
    "customer_ages": (jobs.customer_ages, osql.CUSTOMER_AGES_SQL),
    "payment_entries": (jobs.payment_entries, osql.PAYMENT_ENTRIES_SQL),
    "payment_state": (jobs.payment_state, osql.PAYMENT_STATE_SQL),
    "payment_methods": (jobs.payment_methods, osql.PAYMENT_METHODS_SQL),
    "payment_status_history": (jobs.payment_status_history, osql.PAYMENT_STATUS_HISTORY_SQL),
    "payment_status_changes": (jobs.payment_status_changes, osql.PAYMENT_STATUS_CHANGES_SQL),
    "order_totals": (jobs.order_totals, osql.ORDER_TOTALS_SQL),
    "orders_dataset": (jobs.orders_dataset, osql.ORDERS_DATASET_SQL),
    "dropped_orders": (jobs.dropped_orders, osql.DROPPED_ORDERS_SQL),
    "duplicate_dataset_keys": (jobs.duplicate_dataset_keys, osql.DUPLICATE_DATASET_KEYS_SQL),
    "shared_customer_emails": (jobs.shared_customer_emails, osql.SHARED_CUSTOMER_EMAILS_SQL),
    "shared_goods_titles": (jobs.shared_goods_titles, osql.SHARED_GOODS_TITLES_SQL),
    "orphan_payments": (jobs.orphan_payments, osql.ORPHAN_PAYMENTS_SQL),
    "payment_lag": (jobs.payment_lag, osql.PAYMENT_LAG_SQL),
    "sales_by_good": (jobs.sales_by_good, SALES_BY_GOOD_SQL),
    "scheduled_load_log": (jobs.scheduled_load_log, SCHEDULED_LOAD_LOG_SQL),
    "load_blockers": (jobs.load_blockers, asql.LOAD_BLOCKERS_SQL),
    "recoverable_orders": (jobs.recoverable_orders, asql.RECOVERABLE_ORDERS_SQL),
    "keep_first_conflicts": (jobs.keep_first_conflicts, asql.KEEP_FIRST_CONFLICTS_SQL),
    "order_file_accounting": (jobs.order_file_accounting, asql.ORDER_FILE_ACCOUNTING_SQL),
    "orders_load": (jobs.orders_load, osql.ORDERS_LOAD_SQL),
    "guarded_orders_load": (jobs.guarded_orders_load, osql.ORDERS_LOAD_SQL),
    "sanity_report": (jobs.sanity_report, osql.SANITY_REPORT_SQL),
    "region_entries": (jobs.region_entries, ssql.REGION_ENTRIES_SQL),
    "required_fields": (jobs.required_fields, ssql.REQUIRED_FIELDS_SQL),
    "regional_series": (jobs.regional_series, ssql.REGIONAL_SERIES_SQL),
    "series_all_fetches": (jobs.series_all_fetches, ssql.SERIES_ALL_FETCHES_SQL),
    "series_snapshots": (jobs.series_snapshots, ssql.SERIES_SNAPSHOTS_SQL),
    "malformed_documents": (jobs.malformed_documents, ssql.MALFORMED_DOCUMENTS_SQL),
    "wifi_dataset_selection": (jobs.wifi_dataset_selection, wsql.WIFI_DATASET_SELECTION_SQL),
    "wifi_points_scan": (jobs.wifi_points_scan, wsql.WIFI_POINTS_SCAN_SQL),
    "street_points": (jobs.street_points, wsql.STREET_POINTS_SQL),
    "top_wifi_streets": (jobs.top_wifi_streets, wsql.TOP_WIFI_STREETS_SQL),
    "service_counts": (jobs.service_counts, vsql.SERVICE_COUNTS_SQL),
    "top_services": (jobs.top_services, vsql.TOP_SERVICES_SQL),
    "service_bulletin": (jobs.service_bulletin, vsql.SERVICE_BULLETIN_SQL),
    "delivery_replay": (jobs.delivery_replay, osql.FINAL_TARGET_SQL),
    "incremental_upsert": (jobs.incremental_upsert, osql.FINAL_TARGET_SQL),
    "final_target_direct": (jobs.final_target_direct, osql.FINAL_TARGET_SQL),
}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, folder, name):
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck(folder).execute(sql).fetchall()
    assert not diff(got, want), diff(got, want)


def test_regional_series_is_ordered_by_date(spark, sf001):
    dates = [r["date"] for r in jobs.regional_series(spark, sf001).collect()]
    assert dates == sorted(dates)


def test_top_streets_are_ranked(spark, sf001):
    rows = jobs.top_wifi_streets(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["points"] for r in rows] == sorted((r["points"] for r in rows), reverse=True)
