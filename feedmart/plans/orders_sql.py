"""DuckDB reference SQL for the orders-feed queries, over the landed tables as views.

These are plain statements of what each query returns, used to test the Spark jobs. They are
written for clarity, not scale (windows over whole tables, a lateral JSON expansion).
"""

_ACCEPTED_LINES = """
accepted_lines AS (
  SELECT l.*, f.delivered_at
  FROM order_lines l JOIN feed_files f ON l.file_id = f.file_id
  WHERE f.header = 'id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email'
)"""

_DEDUP_ORDERS = _ACCEPTED_LINES + """,
dedup_orders AS (
  SELECT file_id, line_no, id, uuid, good_title, date, amount, username, email, delivered_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivered_at, file_id, line_no) AS rn
        FROM accepted_lines)
  WHERE rn = 1
)"""

_PAYMENT_ENTRIES = """
valid_payment_docs AS (
  SELECT * FROM payment_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
payment_entries AS (
  SELECT doc_id, delivered_at, CAST(pos AS INTEGER) AS pos, uuid,
         CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.success') = 'BOOLEAN'
              THEN CAST(json_extract(value, '$.success') AS BOOLEAN) END AS success,
         CASE WHEN json_type(value, '$.method') = 'VARCHAR' THEN value->>'$.method' END AS method,
         CASE WHEN json_type(value, '$.paid_at') = 'VARCHAR'
               AND regexp_full_match(value->>'$.paid_at', '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d')
              THEN TRY_CAST(value->>'$.paid_at' AS TIMESTAMP) END AS paid_at
  FROM (SELECT doc_id, delivered_at, unnest(range(len(k))) AS pos, unnest(k) AS uuid, unnest(v) AS value
        FROM (SELECT doc_id, delivered_at, json_keys(body) AS k, json_extract(body, '$.*') AS v
              FROM valid_payment_docs))
)"""

_PAYMENT_STATE = _PAYMENT_ENTRIES + """,
payment_state AS (
  SELECT uuid, success, doc_id
  FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY delivered_at DESC, doc_id DESC, pos) AS rn
        FROM payment_entries)
  WHERE rn = 1
)"""

_DEDUP_GOODS = """
dedup_goods AS (
  SELECT id, name, price, row_pos
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_pos) AS rn FROM goods)
  WHERE rn = 1
)"""


def _age(birth: str, as_of: str) -> str:
    """Age SQL; ``as_of`` is a SQL timestamp expression."""
    micros = f"(epoch_us({as_of}) - epoch_us(CAST({birth} AS TIMESTAMP)))"
    days_up = (f"CASE WHEN {micros} > 0 THEN ({micros} + 86400000000 - 1) // 86400000000 "
               f"ELSE -((-{micros}) // 86400000000) END")
    return f"CAST(trunc(({days_up}) / 365.25) AS INTEGER)"


def _total(price: str, amount: str) -> str:
    return f"round_even({price} * {amount} * 100, 0) / 100"


def _dataset(as_of: str) -> str:
    return f"""
dataset AS (
  SELECT o.uuid, o.username AS name, {_age('c.birth_date', f"TIMESTAMP '{as_of}'")} AS age, o.good_title, o.date,
         p.success AS payment_status, {_total('g.price', 'o.amount')} AS total_price, o.amount
  FROM dedup_orders o
  JOIN payment_state p ON o.uuid = p.uuid
  JOIN customers c ON o.email = c.email
  JOIN dedup_goods g ON o.good_title = g.name
)"""


AS_OF_TEXT = "2020-06-15 06:00:00"

HEADER_CONTRACT_SQL = """
SELECT file_id,
       coalesce(header = 'id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email', false) AS ok,
       CASE WHEN header = 'id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email' THEN NULL
            WHEN len(string_split(header, ',')) <> 7 THEN 'count' ELSE 'names' END AS reason
FROM feed_files
"""

DEDUP_ORDERS_SQL = f"""
WITH {_DEDUP_ORDERS}
SELECT file_id, line_no, id, uuid, good_title, date, amount, username, email FROM dedup_orders
"""

DEDUP_GOODS_SQL = f"WITH {_DEDUP_GOODS} SELECT * FROM dedup_goods"

_AS_OF_SQL = f"TIMESTAMP '{AS_OF_TEXT}'"

CUSTOMER_AGES_SQL = f"SELECT id, email, {_age('birth_date', _AS_OF_SQL)} AS age FROM customers"

PAYMENT_ENTRIES_SQL = f"WITH {_PAYMENT_ENTRIES} SELECT doc_id, pos, uuid, success FROM payment_entries"

PAYMENT_STATE_SQL = f"WITH {_PAYMENT_STATE} SELECT * FROM payment_state"

PAYMENT_METHODS_SQL = f"""
WITH {_PAYMENT_ENTRIES}
SELECT uuid, success, method, paid_at FROM payment_entries
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY delivered_at DESC, doc_id DESC, pos) = 1
"""

PAYMENT_STATUS_HISTORY_SQL = f"""
WITH {_PAYMENT_ENTRIES},
per_doc AS (
  SELECT uuid, doc_id, delivered_at, success FROM payment_entries
  QUALIFY row_number() OVER (PARTITION BY doc_id, uuid ORDER BY pos) = 1
),
starts AS (
  SELECT * FROM per_doc
  WINDOW w AS (PARTITION BY uuid ORDER BY delivered_at, doc_id)
  QUALIFY row_number() OVER w = 1 OR success IS DISTINCT FROM lag(success) OVER w
)
SELECT uuid, doc_id, success, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY uuid ORDER BY delivered_at, doc_id) AS valid_to
FROM starts
"""

PAYMENT_STATUS_CHANGES_SQL = f"""
WITH {_PAYMENT_ENTRIES},
per_doc AS (
  SELECT uuid, doc_id, delivered_at, success
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, uuid ORDER BY pos) AS rn FROM payment_entries)
  WHERE rn = 1
),
ordered AS (
  SELECT *, lag(success) OVER w AS prev, row_number() OVER w AS n,
         first_value(success) OVER (PARTITION BY uuid ORDER BY delivered_at, doc_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_success,
         last_value(success) OVER (PARTITION BY uuid ORDER BY delivered_at, doc_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_success
  FROM per_doc
  WINDOW w AS (PARTITION BY uuid ORDER BY delivered_at, doc_id)
)
SELECT uuid, CAST(count(*) AS BIGINT) AS n_docs, any_value(first_success) AS first_success,
       any_value(last_success) AS last_success,
       CAST(sum(CASE WHEN n > 1 AND success IS DISTINCT FROM prev THEN 1 ELSE 0 END) AS BIGINT) AS n_changes
FROM ordered GROUP BY uuid HAVING count(*) >= 2
"""

ORDER_TOTALS_SQL = f"""
WITH {_DEDUP_ORDERS}, {_DEDUP_GOODS}
SELECT o.id, o.good_title, g.price, o.amount, {_total('g.price', 'o.amount')} AS total_price
FROM dedup_orders o JOIN dedup_goods g ON o.good_title = g.name
"""

ORDERS_DATASET_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_STATE}, {_DEDUP_GOODS}, {_dataset(AS_OF_TEXT)}
SELECT * FROM dataset
"""

DROPPED_ORDERS_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_STATE}, {_DEDUP_GOODS}
SELECT id, uuid, reason FROM (
  SELECT o.id, o.uuid,
         CASE WHEN NOT EXISTS (SELECT 1 FROM payment_state p WHERE p.uuid = o.uuid) THEN 'no_payment'
              WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.email = o.email) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM dedup_goods g WHERE g.name = o.good_title) THEN 'unknown_good'
         END AS reason
  FROM dedup_orders o)
WHERE reason IS NOT NULL
"""

DUPLICATE_DATASET_KEYS_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_STATE}, {_DEDUP_GOODS}, {_dataset(AS_OF_TEXT)}
SELECT uuid, CAST(count(*) AS BIGINT) AS n_rows FROM dataset GROUP BY uuid HAVING count(*) > 1 OR uuid IS NULL
"""

SHARED_CUSTOMER_EMAILS_SQL = """
SELECT email, CAST(count(*) AS BIGINT) AS n_customers FROM customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""

SHARED_GOODS_TITLES_SQL = f"""
WITH {_DEDUP_GOODS}
SELECT name, CAST(count(*) AS BIGINT) AS n_goods FROM dedup_goods
WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

ORPHAN_PAYMENTS_SQL = f"""
WITH {_ACCEPTED_LINES}, {_PAYMENT_STATE}
SELECT uuid, success, doc_id FROM payment_state p
WHERE NOT EXISTS (SELECT 1 FROM accepted_lines l WHERE l.uuid = p.uuid)
"""

PAYMENT_LAG_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_ENTRIES}
SELECT o.id, o.uuid, o.delivered_at AS ordered_file_at,
       (SELECT min(e.delivered_at) FROM payment_entries e WHERE e.uuid = o.uuid) AS first_payment_at
FROM dedup_orders o
"""

ORDERS_LOAD_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_STATE}, {_DEDUP_GOODS}, {_dataset(AS_OF_TEXT)}
SELECT *, TIMESTAMP '{AS_OF_TEXT}' AS last_modified_at FROM dataset
WHERE NOT EXISTS (SELECT uuid FROM dataset GROUP BY uuid HAVING count(*) > 1 OR uuid IS NULL)
"""

SANITY_REPORT_SQL = f"""
WITH {_DEDUP_ORDERS}, {_PAYMENT_STATE}, {_DEDUP_GOODS},
counts AS (
  SELECT 'orders' AS input, count(*) AS n FROM dedup_orders
  UNION ALL SELECT 'transactions', count(*) FROM payment_state
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'goods', count(*) FROM dedup_goods
)
SELECT input, true AS present, CAST(n AS BIGINT) AS n_rows, n > 0 AS ok FROM counts
"""

KEY_UNIQUENESS_ROWS_SQL = f"""
WITH {_PAYMENT_ENTRIES}
SELECT 'orders' AS input, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_distinct FROM order_lines
UNION ALL SELECT 'transactions', count(*), count(DISTINCT uuid) FROM payment_entries
UNION ALL SELECT 'customers', count(*), count(DISTINCT id) FROM customers
UNION ALL SELECT 'goods', count(*), count(DISTINCT id) FROM goods
"""

ACCEPTED_ORDER_LINES_SQL = f"""
WITH {_ACCEPTED_LINES}
SELECT file_id, line_no, id, uuid, good_title, date, amount, username, email FROM accepted_lines
"""

REJECTED_ORDER_FILES_SQL = """
SELECT file_id, file_name, header, false AS ok,
       CASE WHEN len(string_split(header, ',')) <> 7 THEN 'count' ELSE 'names' END AS reason
FROM feed_files
WHERE header <> 'id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email'
"""


def _orders_until(name: str, bound: str) -> str:
    """First accepted line per id among files delivered before ``bound`` (a SQL predicate on f.delivered_at)."""
    return f"""
{name} AS (
  SELECT file_id, line_no, id, uuid, good_title, date, amount, username, email, delivered_at
  FROM (SELECT l.*, f.delivered_at,
               row_number() OVER (PARTITION BY l.id ORDER BY f.delivered_at, l.file_id, l.line_no) AS rn
        FROM order_lines l JOIN feed_files f ON l.file_id = f.file_id
        WHERE f.header = 'id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email' AND {bound})
  WHERE rn = 1
)"""


def _payments_until(name: str, bound: str) -> str:
    return f"""
{name} AS (
  SELECT uuid, success, doc_id
  FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY delivered_at DESC, doc_id DESC, pos) AS rn
        FROM payment_entries WHERE {bound})
  WHERE rn = 1
)"""


def _dataset_from(name: str, orders: str, payments: str, as_of_sql: str) -> str:
    return f"""
{name} AS (
  SELECT o.uuid, o.username AS name, {_age('c.birth_date', as_of_sql)} AS age, o.good_title, o.date,
         p.success AS payment_status, {_total('g.price', 'o.amount')} AS total_price, o.amount
  FROM {orders} o JOIN {payments} p ON o.uuid = p.uuid
  JOIN customers c ON o.email = c.email JOIN dedup_goods g ON o.good_title = g.name
)"""


_CUTOFF = "TIMESTAMP '2020-06-08 00:00:00'"
_AS_OF = f"TIMESTAMP '{AS_OF_TEXT}'"

TARGET_UPSERT_SQL = f"""
WITH {_PAYMENT_ENTRIES}, {_DEDUP_GOODS},
{_orders_until('early_orders', f'f.delivered_at < {_CUTOFF}')},
{_payments_until('early_payments', f'delivered_at < {_CUTOFF}')},
{_dataset_from('early_rows', 'early_orders', 'early_payments', _CUTOFF)},
{_orders_until('all_orders', 'true')},
{_payments_until('all_payments', 'true')},
{_dataset_from('all_rows', 'all_orders', 'all_payments', _AS_OF)},
target AS (SELECT * FROM early_rows WHERE uuid IN (SELECT uuid FROM early_rows GROUP BY uuid HAVING count(*) = 1)),
source AS (SELECT * FROM all_rows WHERE uuid IN (SELECT uuid FROM all_rows GROUP BY uuid HAVING count(*) = 1))
SELECT t.uuid, t.name, t.age, t.good_title, t.date, s.payment_status, t.total_price, t.amount,
       {_CUTOFF} AS last_modified_at
FROM target t JOIN source s ON t.uuid = s.uuid
UNION ALL
SELECT t.*, {_CUTOFF} FROM target t WHERE t.uuid NOT IN (SELECT uuid FROM source)
UNION ALL
SELECT s.*, {_AS_OF} FROM source s WHERE s.uuid NOT IN (SELECT uuid FROM target)
"""

# The target after applying every delivery in order, in closed form. A row of the compiled
# dataset (an order's first line with a matching customer and goods row) is present in the
# delivery at t once its file and its uuid's first payment are delivered by t, that is from
# ins = greatest(file time, first payment time). A uuid's row count can only grow from one
# delivery to the next, so the deliveries that pass the key check are a prefix: all deliveries
# before the first instant at which some uuid has a second present row. Each uuid of the last
# passing delivery entered at its row's ins, as of ins, and holds the status as of that last
# delivery.
FINAL_TARGET_SQL = f"""
WITH {_PAYMENT_ENTRIES}, {_DEDUP_GOODS}, {_DEDUP_ORDERS},
instants AS (SELECT delivered_at AS t FROM feed_files UNION SELECT delivered_at FROM payment_docs),
first_pay AS (SELECT uuid, min(delivered_at) AS paid_at FROM payment_entries GROUP BY uuid),
present AS (
  SELECT o.uuid, o.username AS name, c.birth_date, o.good_title, o.date, o.amount,
         {_total('g.price', 'o.amount')} AS total_price, greatest(o.delivered_at, p.paid_at) AS ins
  FROM dedup_orders o JOIN first_pay p ON o.uuid = p.uuid
  JOIN customers c ON o.email = c.email JOIN dedup_goods g ON o.good_title = g.name
),
second_rows AS (
  SELECT uuid, ins FROM (SELECT uuid, ins, row_number() OVER (PARTITION BY uuid ORDER BY ins) AS rn FROM present)
  WHERE rn = 2
),
last_ok AS (
  SELECT max(t) AS t FROM instants
  WHERE t < coalesce((SELECT min(ins) FROM second_rows), TIMESTAMP '9999-12-31 00:00:00')
),
status AS (
  SELECT uuid, success FROM (
    SELECT uuid, success, row_number() OVER (PARTITION BY uuid ORDER BY delivered_at DESC, doc_id DESC, pos) AS rn
    FROM payment_entries WHERE delivered_at <= (SELECT t FROM last_ok))
  WHERE rn = 1
)
SELECT r.uuid, r.name, {_age('r.birth_date', 'r.ins')} AS age, r.good_title, r.date,
       s.success AS payment_status, r.total_price, r.amount, r.ins AS last_modified_at
FROM present r JOIN status s ON r.uuid = s.uuid
WHERE r.ins <= (SELECT t FROM last_ok)
"""
