"""DuckDB reference SQL of the orders-feed audits, over the landed tables as views."""

from feedmart.plans.orders_sql import (ACCEPTED_ORDER_LINES_SQL, DEDUP_GOODS_SQL, DEDUP_ORDERS_SQL, DROPPED_ORDERS_SQL,
                                       HEADER_CONTRACT_SQL, PAYMENT_ENTRIES_SQL, PAYMENT_STATE_SQL, SHARED_CUSTOMER_EMAILS_SQL,
                                       SHARED_GOODS_TITLES_SQL)

LOAD_BLOCKERS_SQL = f"""
WITH dataset_rows AS (
  SELECT o.id, o.uuid, o.email, o.good_title
  FROM ({DEDUP_ORDERS_SQL}) o JOIN ({PAYMENT_STATE_SQL}) p ON o.uuid = p.uuid
  JOIN customers c ON o.email = c.email JOIN ({DEDUP_GOODS_SQL}) g ON o.good_title = g.name
),
blocked AS (
  SELECT DISTINCT * FROM dataset_rows WHERE uuid IN (SELECT uuid FROM dataset_rows GROUP BY uuid HAVING count(*) > 1)
)
SELECT 'uuid' AS field, uuid AS value, count(*) AS n_holders, 1 AS n_uuids FROM blocked GROUP BY uuid HAVING count(*) > 1
UNION ALL
SELECT 'email', email, any_value(n_customers), count(DISTINCT uuid)
FROM blocked JOIN ({SHARED_CUSTOMER_EMAILS_SQL}) USING (email) GROUP BY email
UNION ALL
SELECT 'good_title', name, any_value(n_goods), count(DISTINCT uuid)
FROM blocked JOIN ({SHARED_GOODS_TITLES_SQL}) ON name = good_title GROUP BY name
"""

RECOVERABLE_ORDERS_SQL = f"""
WITH stored AS (
  SELECT 'uuid' AS field, uuid AS value FROM ({PAYMENT_STATE_SQL})
  UNION SELECT 'email', email FROM customers
  UNION SELECT 'good_title', name FROM ({DEDUP_GOODS_SQL})
),
keys AS (
  SELECT id, unnest(['uuid', 'email', 'good_title']) AS field, unnest([uuid, email, good_title]) AS value
  FROM ({DEDUP_ORDERS_SQL}) WHERE id IN (SELECT id FROM ({DROPPED_ORDERS_SQL}))
),
unmatched AS (SELECT * FROM keys k WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.field = k.field AND s.value = k.value)),
near AS (SELECT field, lower(trim(value, ' ')) AS folded, min(value) AS suggestion FROM stored GROUP BY ALL),
suggested AS (
  SELECT u.*, n.suggestion, bool_and(n.suggestion IS NOT NULL) OVER (PARTITION BY id) AS recoverable
  FROM unmatched u LEFT JOIN near n ON u.field = n.field AND lower(trim(u.value, ' ')) = n.folded
)
SELECT * FROM suggested WHERE suggestion IS NOT NULL
"""


def _conflicts(name: str, rows: str, document: str, key: str, order: str, values: str) -> str:
    return f"""
SELECT '{name}' AS input, {document}::BIGINT AS doc_id, {key}::VARCHAR AS key, count(*) AS n_rows,
       first(({values})::VARCHAR ORDER BY {order}) <> last(({values})::VARCHAR ORDER BY {order}) AS last_differs
FROM ({rows}) GROUP BY {document}, {key} HAVING count(DISTINCT ({values})::VARCHAR) > 1
"""


KEEP_FIRST_CONFLICTS_SQL = " UNION ALL ".join([
    _conflicts("orders", f"SELECT l.*, f.delivered_at FROM ({ACCEPTED_ORDER_LINES_SQL}) l JOIN feed_files f USING (file_id)",
               "NULL", "id", "delivered_at, file_id, line_no", "row(uuid, good_title, date, amount, username, email)"),
    _conflicts("goods", "SELECT * FROM goods", "NULL", "id", "row_pos", "row(name, price)"),
    _conflicts("transactions", PAYMENT_ENTRIES_SQL, "doc_id", "uuid", "pos", "row(success)"),
])

ORDER_FILE_ACCOUNTING_SQL = f"""
WITH lines AS (
  SELECT l.file_id, h.ok, o.id IS NOT NULL AS is_first, d.reason, p.success
  FROM order_lines l LEFT JOIN ({HEADER_CONTRACT_SQL}) h ON l.file_id = h.file_id
  LEFT JOIN ({DEDUP_ORDERS_SQL}) o ON l.file_id = o.file_id AND l.line_no = o.line_no
  LEFT JOIN ({DROPPED_ORDERS_SQL}) d ON o.id = d.id
  LEFT JOIN ({PAYMENT_STATE_SQL}) p ON o.uuid = p.uuid
)
SELECT file_id, count(l.file_id) AS n_lines,
       count(l.file_id) FILTER (ok IS NOT TRUE) AS n_rejected,
       count(l.file_id) FILTER (ok AND NOT is_first) AS n_repeated,
       count(*) FILTER (reason = 'no_payment') AS n_no_payment,
       count(*) FILTER (reason = 'unknown_customer') AS n_unknown_customer,
       count(*) FILTER (reason = 'unknown_good') AS n_unknown_good,
       count(*) FILTER (is_first AND reason IS NULL) AS n_loaded,
       count(*) FILTER (reason IN ('unknown_customer', 'unknown_good') AND success) AS n_paid_lost
FROM (SELECT file_id FROM feed_files UNION SELECT file_id FROM order_lines) LEFT JOIN lines l USING (file_id)
GROUP BY file_id
"""
