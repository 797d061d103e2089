"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls. Each returns the job's result as a DataFrame;
jobs that publish (stage, upsert, extract) write under a fresh folder of the shared
checkpoint area and return what they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import orders as o
from feedmart.sources.tables import Tables

# The fixed instant the orders jobs compute ages and load stamps for.
AS_OF = dt.datetime(2020, 6, 15, 6, 0, 0)
# When the scheduled loads start.
FIRST_RUN = dt.datetime(2020, 6, 7, 9, 0, 0)


def header_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Which delivered order files carry exactly the expected header."""
    from feedmart.operators.quality import header_report
    return header_report(Tables(spark, folder).feed_files)


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """First delivered line of each order id across accepted files."""
    t = Tables(spark, folder)
    return o.dedup_orders(t.feed_files, t.order_lines)


def dedup_goods(spark: SparkSession, folder: str) -> DataFrame:
    """First stored row of each goods id."""
    return o.dedup_goods(Tables(spark, folder).goods)


def customer_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's age as of the load instant."""
    return o.customer_ages(Tables(spark, folder).customers, AS_OF)


def payment_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry of each valid payment document."""
    from feedmart.sources.documents import payment_entries as entries
    return entries(Tables(spark, folder).payment_docs).select("doc_id", "pos", "uuid", "success")


def payment_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current payment status per order uuid."""
    return o.payment_state(Tables(spark, folder).payment_docs)


def payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Current payment method and payment time per order uuid."""
    return o.payment_methods(Tables(spark, folder).payment_docs)


def payment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment status an order had, with the time it stood."""
    return o.payment_status_history(Tables(spark, folder).payment_docs)


def payment_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Payment statuses that change between deliveries."""
    return o.payment_status_changes(Tables(spark, folder).payment_docs)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated order lines priced against deduplicated goods."""
    t = Tables(spark, folder)
    return o.order_totals(o.dedup_orders(t.feed_files, t.order_lines), o.dedup_goods(t.goods))


def orders_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The compiled orders dataset as of the load instant, without writing it."""
    t = Tables(spark, folder)
    return o.orders_dataset(t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods, AS_OF)


def dropped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders missing from the dataset, with the join that loses them."""
    t = Tables(spark, folder)
    return o.dropped_orders(o.dedup_orders(t.feed_files, t.order_lines), o.payment_state(t.payment_docs),
                            t.customers, o.dedup_goods(t.goods))


def duplicate_dataset_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated uuids of the compiled dataset, which would fail the upsert."""
    from feedmart.operators.quality import duplicate_keys
    return duplicate_keys(orders_dataset(spark, folder), "uuid")


def shared_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails held by more than one customer."""
    return o.shared_customer_emails(Tables(spark, folder).customers)


def shared_goods_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by more than one deduplicated goods row."""
    return o.shared_goods_titles(o.dedup_goods(Tables(spark, folder).goods))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment keys that match no delivered order."""
    t = Tables(spark, folder)
    return o.orphan_payments(o.payment_state(t.payment_docs), t.feed_files, t.order_lines)


def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """When each order's file and its first payment status arrived."""
    t = Tables(spark, folder)
    return o.payment_lag(t.feed_files, t.order_lines, t.payment_docs)


# Regional statistics ------------------------------------------------------------------------

def _staged_statistics(spark: SparkSession, folder: str, job: str):
    from feedmart.plans.series import stage_statistics
    from feedmart.session import work_area
    root = work_area(spark, job)
    return root, stage_statistics(spark, Tables(spark, folder).stat_docs, f"{root}/parsed")


def region_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per region entry of each parsed statistics download."""
    from feedmart.plans.series import region_report
    return region_report(_staged_statistics(spark, folder, "region_entries")[1])


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or empty required fields that make a statistics download unusable."""
    from feedmart.plans.series import required_fields as check
    return check(_staged_statistics(spark, folder, "required_fields")[1])


def malformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Payment and statistics documents that are not one valid JSON object."""
    from feedmart.plans.series import malformed_documents as bad
    t = Tables(spark, folder)
    return bad(t.payment_docs, t.stat_docs)


def regional_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job: flatten the newest usable download, publish the current and the dated CSV
    extract, and return the series ordered by date."""
    from feedmart.plans.series import publish_regional_series
    root, parsed = _staged_statistics(spark, folder, "regional_series")
    return publish_regional_series(spark, parsed, f"{root}/extracts")


def series_all_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: every usable download flattened."""
    from feedmart.plans.series import series_all_fetches as flatten
    return flatten(_staged_statistics(spark, folder, "series_all_fetches")[1])


def series_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One dated snapshot per fetch day, published as dated CSV extracts and returned."""
    from feedmart.plans.series import publish_series_snapshots
    root, parsed = _staged_statistics(spark, folder, "series_snapshots")
    return publish_series_snapshots(spark, parsed, f"{root}/extracts")


def series_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative regional values that cannot be right, such as totals that fall."""
    from feedmart.plans.series import series_faults as report
    return report(_staged_statistics(spark, folder, "series_faults")[1])


# Open-data Wi-Fi ---------------------------------------------------------------------------

def wifi_dataset_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog datasets that hold Wi-Fi access points."""
    from feedmart.plans.wifi import wifi_datasets
    return wifi_datasets(Tables(spark, folder).wifi_catalog)


def wifi_points_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the selected Wi-Fi datasets."""
    from feedmart.plans.wifi import wifi_points
    t = Tables(spark, folder)
    return wifi_points(t.wifi_catalog, t.wifi_rows)


def street_points(spark: SparkSession, folder: str) -> DataFrame:
    """Total access points per street."""
    from feedmart.plans.wifi import street_points as per_street, wifi_points
    t = Tables(spark, folder)
    return per_street(wifi_points(t.wifi_catalog, t.wifi_rows))


def top_wifi_streets(spark: SparkSession, folder: str) -> DataFrame:
    """The five streets with the most access points, ranked."""
    from feedmart.plans.wifi import top_streets, wifi_points
    t = Tables(spark, folder)
    return top_streets(wifi_points(t.wifi_catalog, t.wifi_rows), 5)


def approx_top_streets(spark: SparkSession, folder: str) -> DataFrame:
    """About the five streets with the most access points, in bounded memory."""
    from feedmart.plans.wifi import approx_top_streets as approx, wifi_points
    t = Tables(spark, folder)
    return approx(wifi_points(t.wifi_catalog, t.wifi_rows), 5)


# Public services ---------------------------------------------------------------------------

def service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per exact service name."""
    from feedmart.plans.services import service_counts as counts
    return counts(Tables(spark, folder).service_orders)


def top_services(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested services."""
    from feedmart.plans.services import top_services as top
    return top(Tables(spark, folder).service_orders, 10)


def service_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly requests and refusals per service and district, with totals."""
    from feedmart.plans.services import service_bulletin as report
    return report(Tables(spark, folder).service_orders)


def approx_top_services(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten most requested services, in bounded memory."""
    from feedmart.plans.services import approx_top_services as approx
    return approx(Tables(spark, folder).service_orders, 10)


def approx_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row counts and estimated distinct keys of the four raw order-load inputs."""
    from feedmart.plans.keys import key_uniqueness
    t = Tables(spark, folder)
    return key_uniqueness(t.order_lines, t.payment_docs, t.customers, t.goods)


# Loads -------------------------------------------------------------------------------------

def sanity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four order-load inputs and report whether each exists and has rows."""
    from feedmart.operators.quality import sanity_report as report
    from feedmart.plans.loads import STAGED_INPUTS, read_staged, stage_inputs
    from feedmart.session import work_area
    t = Tables(spark, folder)
    stage_root = work_area(spark, "sanity_report") + "/stage"
    stage_inputs(t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods, stage_root)
    return report(spark, read_staged(spark, stage_root), STAGED_INPUTS)


def orders_load(spark: SparkSession, folder: str, target_root: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Stage, compile, key-check and upsert into the target under ``target_root``; return the target.

    Without a ``target_root`` the load starts an empty target of its own.
    """
    from feedmart.plans.loads import run_load, stage_inputs
    from feedmart.session import work_area
    t = Tables(spark, folder)
    root = work_area(spark, "orders_load")
    stage_inputs(t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods, f"{root}/stage")
    return run_load(spark, f"{root}/stage", target_root or f"{root}/target", as_of).target


def guarded_orders_load(spark: SparkSession, folder: str, target_root: str | None = None,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """The orders load behind the sanity gate; return the target after the run."""
    from feedmart.plans.loads import run_guarded_load, stage_inputs
    from feedmart.session import work_area
    t = Tables(spark, folder)
    root = work_area(spark, "guarded_orders_load")
    stage_inputs(t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods, f"{root}/stage")
    return run_guarded_load(spark, f"{root}/stage", target_root or f"{root}/target", f"{root}/alerts", as_of).target


def delivery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the keyed target by applying every delivery in order; return the final target."""
    from feedmart.plans.loads import replay_deliveries
    from feedmart.session import work_area
    t = Tables(spark, folder)
    return replay_deliveries(spark, t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods,
                             work_area(spark, "delivery_replay")).target


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Compile and publish every delivery, then stream them into the keyed target in order."""
    from feedmart.session import work_area
    from feedmart.streaming.upsert import incremental_upsert as run
    t = Tables(spark, folder)
    return run(spark, t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods,
               work_area(spark, "incremental_upsert"))


def final_target_direct(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed target after every delivery, computed in one pass instead of replayed."""
    from feedmart.plans.loads import final_target
    t = Tables(spark, folder)
    return final_target(t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods)


def scheduled_load_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the orders load every four hours over all deliveries; return what each run did.

    ``root`` keeps the target and the log between calls; without it, both start empty.
    """
    from feedmart.plans.schedule import run_scheduled_loads
    from feedmart.session import work_area
    t = Tables(spark, folder)
    return run_scheduled_loads(spark, t.feed_files, t.order_lines, t.payment_docs, t.customers, t.goods,
                               root or work_area(spark, "scheduled_loads"), FIRST_RUN)


def sales_by_good(spark: SparkSession, folder: str) -> DataFrame:
    """Goods ranked by paid sales, with unpaid money and the cumulative share of all paid sales."""
    from feedmart.plans.sales import sales_by_good as report
    return report(orders_dataset(spark, folder))


def regional_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per day and seven-day incidence of every region."""
    from feedmart.plans.series import regional_incidence as report
    return report(_staged_statistics(spark, folder, "regional_incidence")[1])


def series_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Published regional values that the next download changed."""
    from feedmart.plans.series import series_revisions as report
    return report(_staged_statistics(spark, folder, "series_revisions")[1])


# Audits of the orders feed -------------------------------------------------------------------

def _load_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return o.dedup_orders(t.feed_files, t.order_lines), o.payment_state(t.payment_docs), t.customers, o.dedup_goods(t.goods)


def load_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Shared uuids, e-mails and titles that make uuids repeat and so block the orders load."""
    from feedmart.plans.order_audit import load_blockers as report
    return report(*_load_inputs(Tables(spark, folder)))


def recoverable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected keys for orders lost only because of letter case or outer spaces."""
    from feedmart.plans.order_audit import recoverable_orders as report
    return report(*_load_inputs(Tables(spark, folder)))


def keep_first_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys whose rows disagree, so that it matters which row is kept."""
    from feedmart.plans.order_audit import keep_first_conflicts as report
    t = Tables(spark, folder)
    return report(t.feed_files, t.order_lines, t.payment_docs, t.goods)


def order_file_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered order line accounted for, file by file."""
    from feedmart.plans.order_audit import order_file_accounting as report
    t = Tables(spark, folder)
    return report(t.feed_files, t.order_lines, *_load_inputs(t))
