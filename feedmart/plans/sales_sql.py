"""DuckDB reference SQL of the sales reports."""

from feedmart.plans.orders_sql import ORDERS_DATASET_SQL

SALES_BY_GOOD_SQL = f"""
WITH sales AS (
  SELECT good_title, count(*) AS n_rows, coalesce(sum(amount), 0)::BIGINT AS units,
         coalesce(sum(total_price::DECIMAL(18,2)) FILTER (payment_status), 0)::DECIMAL(18,2) AS paid,
         coalesce(sum(total_price::DECIMAL(18,2)) FILTER (payment_status IS NOT TRUE), 0)::DECIMAL(18,2) AS unpaid
  FROM ({ORDERS_DATASET_SQL}) GROUP BY good_title)
SELECT *, row_number() OVER (ORDER BY paid DESC, good_title) AS rank,
       sum(paid) OVER (ORDER BY paid DESC, good_title ROWS UNBOUNDED PRECEDING)::DOUBLE
         / nullif(sum(paid) OVER (), 0)::DOUBLE AS share
FROM sales
"""
