"""DuckDB reference SQL for the service-request queries, over the landed tables as views."""

SERVICE_COUNTS_SQL = "SELECT service_name, CAST(count(*) AS BIGINT) AS n FROM service_orders GROUP BY service_name"

# Ties at the tenth place may be filled by any tied group; this statement and the Spark job both
# break them by name, nulls last, so the two agree row for row.
TOP_SERVICES_SQL = f"""
SELECT service_name, n FROM ({SERVICE_COUNTS_SQL})
ORDER BY n DESC, service_name ASC NULLS LAST LIMIT 10
"""

SERVICE_BULLETIN_SQL = """
WITH requests AS (
  SELECT DISTINCT request_id, date_trunc('month', requested_at)::DATE AS month, service_name, district, status FROM service_orders
)
SELECT month, 'service_district' AS level, service_name, district, count(*) AS n_requests,
       count(*) FILTER (status = 'отклонена') AS n_refused FROM requests GROUP BY month, service_name, district
UNION ALL SELECT month, 'service', service_name, NULL, count(*), count(*) FILTER (status = 'отклонена')
FROM requests GROUP BY month, service_name
UNION ALL SELECT month, 'district', NULL, district, count(*), count(*) FILTER (status = 'отклонена')
FROM requests GROUP BY month, district
UNION ALL SELECT month, 'month', NULL, NULL, count(*), count(*) FILTER (status = 'отклонена') FROM requests GROUP BY month
"""
