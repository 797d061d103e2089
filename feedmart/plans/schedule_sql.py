"""DuckDB reference SQL of the scheduled orders loads, in closed form: every run compared with the one before it."""

from feedmart.plans.orders_sql import DEDUP_GOODS_SQL, DEDUP_ORDERS_SQL, PAYMENT_ENTRIES_SQL

SCHEDULED_LOAD_LOG_SQL = f"""
WITH deliveries AS (SELECT delivered_at FROM feed_files UNION SELECT delivered_at FROM payment_docs),
runs AS (
  SELECT DISTINCT TIMESTAMP '2020-06-07 09:00:00' + INTERVAL 4 HOUR * greatest(0,
    ceil((epoch_us(delivered_at) - epoch_us(TIMESTAMP '2020-06-07 09:00:00')) / 14400000000))::INTEGER AS run_at
  FROM deliveries
),
payments AS (SELECT e.*, d.delivered_at FROM ({PAYMENT_ENTRIES_SQL}) e JOIN payment_docs d USING (doc_id)),
status AS (
  SELECT run_at, uuid, success FROM runs JOIN payments ON delivered_at <= run_at
  QUALIFY row_number() OVER (PARTITION BY run_at, uuid ORDER BY delivered_at DESC, doc_id DESC, pos) = 1
),
compiled AS (
  SELECT s.run_at, s.uuid, s.success
  FROM ({DEDUP_ORDERS_SQL}) o JOIN feed_files f USING (file_id) JOIN status s ON s.uuid = o.uuid AND f.delivered_at <= s.run_at
  JOIN customers c ON c.email = o.email JOIN ({DEDUP_GOODS_SQL}) g ON g.name = o.good_title
),
uuids AS (
  SELECT run_at, uuid, count(*) AS n, any_value(success) AS success,
         row_number() OVER w AS nth, lag(any_value(success)) OVER w AS success_before
  FROM compiled GROUP BY run_at, uuid WINDOW w AS (PARTITION BY uuid ORDER BY run_at)
),
counted AS (
  SELECT run_at, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (nth = 1) AS n_new,
         count(*) FILTER (nth > 1 AND success IS DISTINCT FROM success_before) AS n_moved
  FROM runs LEFT JOIN uuids USING (run_at) GROUP BY run_at
)
SELECT run_at, n_repeated > 0 AS blocked, n_rows, n_repeated, CASE WHEN n_repeated = 0 THEN n_new ELSE 0 END AS n_inserted,
       CASE WHEN n_repeated = 0 THEN n_moved ELSE 0 END AS n_changed,
       coalesce(max(n_rows) FILTER (n_repeated = 0) OVER (ORDER BY run_at), 0) AS n_target
FROM counted
"""
