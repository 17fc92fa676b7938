"""Reference SQL (DuckDB dialect) for comparing a landed batch with the stored tables and tracing what it brought."""

from __future__ import annotations

from filingflow.schemas import BASIC_COLUMNS, SERVICE_COLUMNS
from filingflow.sources.pages_sql import CHOSEN_CTE, DECODE_BASIC_RECORDS_SQL, DECODE_SERVICE_RECORDS_SQL


def _drift(table: str, columns: list[str], decoded: str) -> str:
    names = ", ".join(columns)
    return f"""
SELECT '{table}' AS table_name, column_name, SUM(s) FILTER (value IS NULL) / any_value(n_s) AS stored_null_share,
       SUM(b) FILTER (value IS NULL) / any_value(n_b) AS batch_null_share, SUM(gap) / (2.0 * any_value(n_s) * any_value(n_b)) AS distance,
       CASE WHEN SUM(gap) > 0 THEN first(value ORDER BY gap DESC, value ASC NULLS LAST) END AS shifted_value
FROM (SELECT *, abs(s * n_b - b * n_s) AS gap FROM (
  SELECT column_name, value, SUM(old)::HUGEINT AS s, SUM(1 - old)::HUGEINT AS b,
         SUM(SUM(old)) OVER (PARTITION BY column_name) AS n_s, SUM(SUM(1 - old)) OVER (PARTITION BY column_name) AS n_b
  FROM (SELECT {names}, 1 AS old FROM {table} UNION ALL SELECT {names}, 0 FROM ({decoded}))
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ({names}))
  GROUP BY column_name, value))
GROUP BY column_name"""


_ROWS = " UNION ALL ".join([_drift("raw_basic", BASIC_COLUMNS, DECODE_BASIC_RECORDS_SQL), _drift("raw_services", SERVICE_COLUMNS, DECODE_SERVICE_RECORDS_SQL)])

# Distance of the two distributions of exact values, per column of both raw tables.
BATCH_DRIFT_SQL = f"""
SELECT table_name, column_name, COALESCE(stored_null_share, 0)::DOUBLE AS stored_null_share,
       COALESCE(batch_null_share, 0)::DOUBLE AS batch_null_share, distance::DOUBLE AS distance, shifted_value
FROM ({_ROWS})"""

# The raw applications after the year-replacing load, each with its record, staged and joined to the first response that holds it.
APPLICATION_LINEAGE_SQL = f"""WITH {CHOSEN_CTE},
batch AS (
  SELECT application_number, trim(funding_year)::INTEGER AS funding_year, form_version, last_modified_datetime, fetch_id, row_id
  FROM ({DECODE_BASIC_RECORDS_SQL}) WHERE trim(funding_year) <> '' AND trim(funding_year)::INTEGER >= 2024),
loaded AS (
  SELECT application_number, funding_year::INTEGER AS funding_year, form_version, last_modified_datetime, NULL AS fetch_id, NULL AS row_id
  FROM raw_basic WHERE funding_year IS NULL OR funding_year::INTEGER NOT IN (SELECT funding_year FROM batch)
  UNION ALL SELECT * FROM batch),
staged AS (
  SELECT * FROM loaded QUALIFY ROW_NUMBER() OVER (
    PARTITION BY application_number
    ORDER BY CASE form_version WHEN 'Current' THEN 1 WHEN 'Original' THEN 2 ELSE 3 END, last_modified_datetime DESC NULLS LAST,
             funding_year DESC NULLS LAST, fetch_id DESC NULLS LAST, row_id DESC NULLS LAST) = 1),
held AS (
  SELECT o.fetch_id, o.row_id, o.page_id, o.requested_at FROM occ o JOIN chosen c USING (page_id) WHERE o.resource = 'basic_info'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY o.fetch_id, o.row_id ORDER BY c.page_offset) = 1)
SELECT application_number, funding_year, CASE WHEN row_id IS NULL THEN 'stored' ELSE 'fetched' END AS origin,
       fetch_id, row_id, page_id, requested_at
FROM staged LEFT JOIN held USING (fetch_id, row_id)"""
