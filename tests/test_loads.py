"""The orders load: idempotent re-runs, the all-or-nothing key check and the gate."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from feedmart.sources.tables import Tables
from feedmart.plans.orders import orders_dataset

AS_OF = dt.datetime(2020, 6, 15, 6, 0)


def _sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_later_payments_update_only_the_status_of_a_kept_target(spark, scratch):
    from feedmart import jobs
    t = Tables(spark, _sf0001())
    last = t.payment_docs.agg(F.max("delivered_at")).first()[0]
    for name in ("feed_files", "order_lines", "customers", "goods"):
        getattr(t, name).write.parquet(f"{scratch}/early/{name}.parquet")
    t.payment_docs.where(F.col("delivered_at") < F.lit(last)).write.parquet(f"{scratch}/early/payment_docs.parquet")
    before = {r["uuid"]: r for r in jobs.orders_load(spark, f"{scratch}/early", f"{scratch}/kept", AS_OF).collect()}
    later = AS_OF + dt.timedelta(days=400)
    after = {r["uuid"]: r for r in jobs.orders_load(spark, _sf0001(), f"{scratch}/kept", later).collect()}
    fixed = ("name", "age", "good_title", "date", "total_price", "amount", "last_modified_at")
    assert before and all(after[u][c] == r[c] for u, r in before.items() for c in fixed)
    assert all(after[u]["last_modified_at"] == later for u in after.keys() - before.keys())
    expected = {r["uuid"]: r["success"] for r in jobs.payment_state(spark, _sf0001()).collect()}
    assert all(r["payment_status"] == expected[u] for u, r in after.items())
