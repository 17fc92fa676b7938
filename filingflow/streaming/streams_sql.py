"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs, over ``api_pages``."""

from __future__ import annotations

from filingflow.functions.ratios import rounded_pct_sql
from filingflow.plans.loads_sql import UPSERT_BASIC_VERSIONS_SQL
from filingflow.sources.pages_sql import CHOSEN_CTE

STREAM_INGEST_PAGES_SQL = f"""WITH {CHOSEN_CTE}
SELECT resource, fetch_id, row_id, json_extract_string(rec, '$.application_number') AS application_number,
       json_extract_string(rec, '$.funding_year') AS funding_year,
       json_extract_string(rec, '$.form_version') AS form_version, rec::VARCHAR AS record_json
FROM recs"""

STREAM_YEAR_RECORD_COUNTS_SQL = f"""WITH {CHOSEN_CTE},
d AS (SELECT resource, json_extract_string(rec, '$.funding_year') AS funding_year,
             json_extract_string(rec, '$.application_number') AS application_number FROM recs)
SELECT resource, funding_year, COUNT(*)::BIGINT AS records, COUNT(DISTINCT application_number)::BIGINT AS applications
FROM d GROUP BY 1, 2"""

_GOOD_DATA = "http_status = 200 AND json_valid(body) AND select_clause IS NULL"
_N = "(CASE WHEN NOT json_valid(body) THEN NULL WHEN ltrim(body) LIKE '[%' THEN json_array_length(body) ELSE 1 END)"

STREAM_FETCH_THROUGHPUT_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, resource,
       COUNT(*)::BIGINT AS attempts,
       COUNT(*) FILTER (WHERE {_GOOD_DATA})::BIGINT AS good_pages,
       COALESCE(SUM({_N}) FILTER (WHERE {_GOOD_DATA}), 0)::BIGINT AS records
FROM api_pages GROUP BY 1, 2"""

STREAM_ERROR_RATE_WINDOWS_SQL = f"""
WITH w AS (SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, COUNT(*)::BIGINT AS attempts,
                  COUNT(*) FILTER (WHERE http_status <> 200 OR NOT COALESCE(json_valid(body), false))::BIGINT AS failed,
                  COUNT(*) FILTER (WHERE http_status = 429)::BIGINT AS throttled
           FROM api_pages GROUP BY 1)
SELECT window_start, attempts, failed, throttled, {rounded_pct_sql('failed', 'attempts')} AS failed_pct FROM w"""

STREAM_UPSERT_BASIC_SQL = UPSERT_BASIC_VERSIONS_SQL

STREAM_LATE_AMENDMENT_ALERTS_SQL = """
WITH g AS (SELECT * FROM api_pages WHERE http_status = 200 AND json_valid(body) AND select_clause IS NULL
                                     AND resource = 'basic_info'),
f AS (SELECT g2.fetch_id, json_extract_string(o2.rec, '$.":id"') AS row_id,
             min(o2.requested_at) AS first_seen,
             any_value(json_extract_string(o2.rec, '$.application_number')) AS application_number,
             any_value(json_extract_string(o2.rec, '$.funding_year')) AS funding_year
      FROM g g2, LATERAL (SELECT g2.requested_at, unnest(CASE WHEN NOT json_valid(g2.body) THEN []
                                    WHEN ltrim(g2.body) LIKE '[%'
                                    THEN json_transform(g2.body, '["JSON"]') ELSE [g2.body::JSON] END) AS rec) o2
      WHERE json_extract_string(o2.rec, '$.form_version') = 'Current'
      GROUP BY 1, 2)
SELECT fetch_id, row_id, application_number, funding_year, first_seen FROM f
WHERE TRY_CAST(funding_year AS INTEGER) IS NOT NULL
  AND first_seen >= make_timestamp(TRY_CAST(funding_year AS INTEGER) - 1, 7, 1, 0, 0, 0)"""
