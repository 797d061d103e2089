"""feedmart: Spark jobs that turn messy order, payment, statistics and open-data feeds into clean tables.

Sub-packages:

- ``sources``   readers for landed feeds (order CSV files, keyed and nested JSON documents, JDBC tables)
- ``functions`` column expressions (ages, half-even rounding, address tokens, strict JSON checks)
- ``operators`` reusable table operators (keep-first dedup, partial upsert, quality reports, top-k)
- ``sinks``     staged tables, CSV extracts and dated snapshots
- ``plans``     the business jobs built from the pieces above
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

from feedmart.session import build_session, work_area

__all__ = ["build_session", "work_area"]
