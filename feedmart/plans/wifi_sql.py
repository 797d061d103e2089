"""DuckDB reference SQL for the Wi-Fi queries, over the landed tables as views."""

_POINTS = """
selected AS (
  SELECT dataset_id, caption FROM wifi_catalog WHERE category_id = 121 AND contains(lower(caption), 'wi-fi')
),
points AS (
  SELECT r.global_id, r.dataset_id,
         coalesce(json_type(r.cells) = 'OBJECT' AND json_type(r.cells, '$.Location') IS NOT NULL, false) AS has_location,
         CASE WHEN json_type(r.cells) = 'OBJECT' AND json_type(r.cells, '$.Location') = 'VARCHAR'
              THEN json_extract_string(r.cells, '$.Location') END AS location,
         CASE WHEN json_type(r.cells) = 'OBJECT' AND json_type(r.cells, '$.NumberOfAccessPoints') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(r.cells, '$.NumberOfAccessPoints') AS INTEGER) END AS access_points
  FROM wifi_rows r WHERE r.dataset_id IN (SELECT dataset_id FROM selected)
),
counted AS (
  SELECT dataset_id, global_id, string_split(location, ',')[2] AS street, CAST(access_points AS BIGINT) AS points
  FROM points WHERE location IS NOT NULL AND contains(location, ',') AND access_points > 0
)"""

WIFI_DATASET_SELECTION_SQL = f"WITH {_POINTS} SELECT * FROM selected"

WIFI_POINTS_SCAN_SQL = f"WITH {_POINTS} SELECT * FROM points"

STREET_POINTS_SQL = f"WITH {_POINTS} SELECT street, CAST(sum(points) AS BIGINT) AS points FROM counted GROUP BY street"

TOP_WIFI_STREETS_SQL = f"""
WITH {_POINTS},
firsts AS (
  SELECT street, dataset_id, global_id,
         row_number() OVER (PARTITION BY street ORDER BY dataset_id, global_id) AS rn FROM counted
),
totals AS (
  SELECT c.street, CAST(sum(c.points) AS BIGINT) AS points, any_value(f.dataset_id) AS ds, any_value(f.global_id) AS gid
  FROM counted c JOIN firsts f ON c.street = f.street AND f.rn = 1 GROUP BY c.street
)
SELECT street, points, CAST(row_number() OVER (ORDER BY points DESC, ds, gid) AS INTEGER) AS rank
FROM totals ORDER BY points DESC, ds, gid LIMIT 5
"""
