"""DuckDB reference SQL for the regional-statistics queries, over the landed tables as views."""

_IS_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"


def _value(series: str) -> str:
    """The values of one series as a list, element by element: v when it is an integer."""
    return (f"list_transform(CASE WHEN json_type(entry, '$.{series}') = 'ARRAY' THEN json_extract(entry, '$.{series}[*]') END, "
            f"lambda el: CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.v') AS BIGINT) END)")


_ENTRIES = f"""
valid_docs AS (
  SELECT doc_id, fetched_at, body,
         json_type(body, '$.stat_struct.dates') = 'ARRAY' AS dates_ok,
         json_type(body, '$.stat_struct.data') = 'OBJECT' AS data_ok
  FROM stat_docs WHERE {_IS_OBJECT}
),
raw_entries AS (
  SELECT doc_id, region_id, entry, row_number() OVER (PARTITION BY doc_id, region_id ORDER BY pos) AS occurrence
  FROM (SELECT doc_id, unnest(range(len(k))) AS pos, unnest(k) AS region_id, unnest(v) AS entry
        FROM (SELECT doc_id, json_keys(data) AS k, json_extract(data, '$.*') AS v
              FROM (SELECT doc_id, json_extract(body, '$.stat_struct.data') AS data
                    FROM valid_docs WHERE coalesce(data_ok, false))))
),
entries AS (
  SELECT doc_id, region_id, entry,
         json_extract_string(entry, '$.info.name') AS name,
         CASE WHEN json_type(entry, '$.info.population') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(entry, '$.info.population') AS BIGINT) END AS population,
         coalesce(json_type(entry, '$.info.population') <> 'NULL', false) AS population_given,
         json_type(entry, '$.deaths') IS NOT NULL AS has_deaths,
         coalesce(json_type(entry, '$.cases') <> 'NULL', false) AS cases_given,
         coalesce(json_type(entry, '$.cured') <> 'NULL', false) AS cured_given,
         {_value('cases')} AS cases, {_value('cured')} AS cured, {_value('deaths')} AS deaths
  FROM raw_entries WHERE occurrence = 1
),
problems AS (
  SELECT doc_id, NULL::VARCHAR AS region_id, 'stat_struct.dates' AS field FROM valid_docs WHERE NOT coalesce(dates_ok, false)
  UNION ALL
  SELECT doc_id, NULL, 'stat_struct.data' FROM valid_docs WHERE NOT coalesce(data_ok, false)
  UNION ALL
  SELECT e.doc_id, e.region_id, f.field
  FROM entries e JOIN valid_docs d ON e.doc_id = d.doc_id AND coalesce(d.dates_ok, false)
  CROSS JOIN (VALUES ('info.name'), ('info.population'), ('cases'), ('cured'), ('deaths')) f(field)
  WHERE NOT coalesce(e.population > 25000000, false)
    AND CASE f.field
          WHEN 'info.name' THEN e.name IS NULL
          WHEN 'info.population' THEN NOT e.population_given
          WHEN 'cases' THEN NOT e.cases_given OR len(e.cases) = 0
          WHEN 'cured' THEN NOT e.cured_given OR len(e.cured) = 0
          WHEN 'deaths' THEN NOT e.has_deaths
        END
),
usable AS (
  SELECT doc_id, fetched_at, body FROM valid_docs
  WHERE doc_id NOT IN (SELECT doc_id FROM problems)
),
series AS (
  SELECT u.doc_id, u.fetched_at, d.i, d.date, e.name AS region, e.cases, e.cured, e.deaths
  FROM usable u
  JOIN entries e ON e.doc_id = u.doc_id AND e.population <= 25000000,
  LATERAL (SELECT unnest(range(len(ds))) AS i, unnest(ds) AS date
           FROM (SELECT json_extract_string(u.body, '$.stat_struct.dates[*]') AS ds)) d
),
series_rows AS (
  SELECT doc_id, fetched_at, date, cases[i + 1] AS infected, cured[i + 1] AS recovered,
         CASE WHEN coalesce(len(deaths), 0) > 0 THEN deaths[i + 1]
              WHEN i < len(cases) THEN 0 END AS dead,
         region
  FROM series
)"""

REGION_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT e.doc_id, e.region_id, e.name, e.population,
       CASE WHEN d.dates_ok THEN CAST(json_array_length(d.body, '$.stat_struct.dates') AS INTEGER) END AS n_dates,
       CAST(len(e.cases) AS INTEGER) AS n_cases, CAST(len(e.cured) AS INTEGER) AS n_cured,
       CAST(len(e.deaths) AS INTEGER) AS n_deaths, e.population <= 25000000 AS kept
FROM entries e JOIN valid_docs d ON e.doc_id = d.doc_id
"""

REQUIRED_FIELDS_SQL = f"WITH {_ENTRIES} SELECT doc_id, region_id, field FROM problems"

REGIONAL_SERIES_SQL = f"""
WITH {_ENTRIES},
newest AS (SELECT doc_id FROM usable ORDER BY fetched_at DESC, doc_id DESC LIMIT 1)
SELECT date, infected, recovered, dead, region FROM series_rows WHERE doc_id IN (SELECT doc_id FROM newest)
ORDER BY date
"""

SERIES_ALL_FETCHES_SQL = f"WITH {_ENTRIES} SELECT doc_id, date, infected, recovered, dead, region FROM series_rows"

SERIES_SNAPSHOTS_SQL = f"""
WITH {_ENTRIES},
daily AS (
  SELECT doc_id, CAST(fetched_at AS DATE) AS snapshot_date,
         row_number() OVER (PARTITION BY CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM usable
)
SELECT d.snapshot_date, s.date, s.infected, s.recovered, s.dead, s.region
FROM series_rows s JOIN daily d ON s.doc_id = d.doc_id AND d.rn = 1
"""

MALFORMED_DOCUMENTS_SQL = """
SELECT 'payment_docs' AS source, doc_id, delivered_at AS received_at FROM payment_docs
WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'stat_docs', doc_id, fetched_at FROM stat_docs
WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
"""
