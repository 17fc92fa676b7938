"""Reference SQL (DuckDB dialect) for the landed-page queries, over the view ``api_pages``."""

from __future__ import annotations

from filingflow.schemas import BASIC_COLUMNS, BASIC_EXTRA_COLUMNS, SERVICE_COLUMNS

# Good response per request: status 200, valid JSON, highest run then attempt.
CHOSEN_CTE = """
good AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
             PARTITION BY fetch_id, resource, select_clause, page_offset
             ORDER BY run_no DESC NULLS LAST, attempt DESC NULLS LAST, page_id DESC) AS __rn
    FROM api_pages WHERE http_status = 200 AND json_valid(body)) WHERE __rn = 1),
chosen AS (SELECT * FROM good WHERE select_clause IS NULL),
occ AS (
  SELECT c.resource, c.fetch_id, c.page_id, c.requested_at, r.rec,
         json_extract_string(r.rec, '$.":id"') AS row_id
  FROM chosen c,
       LATERAL (SELECT unnest(CASE WHEN NOT json_valid(c.body) THEN []
                                   WHEN ltrim(c.body) LIKE '[%'
                                   THEN json_transform(c.body, '["JSON"]')
                                   ELSE [c.body::JSON] END) AS rec) r),
recs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY resource, fetch_id, row_id
                                              ORDER BY page_id) AS __r FROM occ) WHERE __r = 1)
"""


def _decode_sql(resource: str, columns: list[str]) -> str:
    cols = ", ".join(f"json_extract_string(rec, '$.\"{c}\"') AS {c}" for c in columns)
    return (f"WITH {CHOSEN_CTE} SELECT fetch_id, row_id, {cols} FROM recs "
            f"WHERE resource = '{resource}'")


PAGE_RESPONSES_SQL = f"""WITH {CHOSEN_CTE}
SELECT fetch_id, resource, page_offset, run_no, attempt, page_id,
       (CASE WHEN NOT json_valid(body) THEN NULL WHEN ltrim(body) LIKE '[%' THEN json_array_length(body)
             ELSE 1 END)::INTEGER AS record_count
FROM chosen"""

DECODE_BASIC_RECORDS_SQL = _decode_sql("basic_info", BASIC_COLUMNS + BASIC_EXTRA_COLUMNS)
DECODE_SERVICE_RECORDS_SQL = _decode_sql("services_requested", SERVICE_COLUMNS)

_BASIC_LIST = ", ".join(f"'{c}'" for c in BASIC_COLUMNS)
_SERVICE_LIST = ", ".join(f"'{c}'" for c in SERVICE_COLUMNS)

DISCOVER_RECORD_KEYS_SQL = f"""WITH {CHOSEN_CTE},
k AS (SELECT resource, unnest(json_keys(rec)) AS key_name FROM recs)
SELECT resource, key_name, COUNT(*)::BIGINT AS records_with_key,
       CASE WHEN resource = 'basic_info' THEN key_name IN ({_BASIC_LIST})
            WHEN resource = 'services_requested' THEN key_name IN ({_SERVICE_LIST})
            ELSE false END AS in_raw_table
FROM k GROUP BY resource, key_name"""

SOURCE_COUNT_CHECK_SQL = f"""WITH {CHOSEN_CTE},
cnt AS (SELECT fetch_id, resource, CAST(json_extract_string(body, '$.count') AS BIGINT) AS server_count
        FROM good WHERE select_clause = 'count(*)'),
per AS (SELECT fetch_id, resource, COUNT(DISTINCT row_id)::BIGINT AS d, COUNT(*)::BIGINT AS o
        FROM occ GROUP BY 1, 2)
SELECT c.fetch_id, c.resource, c.server_count, COALESCE(p.d, 0) AS decoded_records,
       COALESCE(p.o, 0) AS record_occurrences, c.server_count = COALESCE(p.d, 0) AS matches
FROM cnt c LEFT JOIN per p ON c.fetch_id = p.fetch_id AND c.resource = p.resource"""

FETCH_COMPLETENESS_SQL = f"""WITH {CHOSEN_CTE},
p AS (SELECT fetch_id, resource, page_offset, page_limit, run_no,
             CASE WHEN NOT json_valid(body) THEN NULL WHEN ltrim(body) LIKE '[%'
                  THEN json_array_length(body) ELSE 1 END AS n,
             lead(page_offset) OVER (PARTITION BY fetch_id, resource ORDER BY page_offset) AS nxt
      FROM chosen),
g AS (SELECT fetch_id, resource, COUNT(*)::BIGINT AS pages, max(page_offset) AS max_offset,
             min(page_offset) AS min_offset,
             min(CASE WHEN (nxt IS NOT NULL AND nxt - page_offset > page_limit)
                        OR (nxt IS NULL AND n = page_limit) THEN page_offset END) AS gap_after,
             COUNT(DISTINCT run_no)::INTEGER AS runs,
             arg_max(n < page_limit, page_offset) AS last_short
      FROM p GROUP BY 1, 2)
SELECT a.fetch_id, a.resource, COALESCE(pages, 0)::BIGINT AS pages, max_offset, gap_after, COALESCE(runs, 0)::INTEGER AS runs,
       COALESCE(min_offset = 0 AND gap_after IS NULL AND last_short, false) AS complete
FROM (SELECT DISTINCT fetch_id, resource FROM api_pages WHERE select_clause IS NULL) a
LEFT JOIN g ON g.fetch_id IS NOT DISTINCT FROM a.fetch_id AND g.resource IS NOT DISTINCT FROM a.resource"""

RETRY_AUDIT_SQL = """
SELECT fetch_id, run_no, resource, select_clause, page_offset,
       COUNT(*)::INTEGER AS attempts,
       COUNT(*) FILTER (WHERE http_status = 429)::INTEGER AS throttled,
       COUNT(*) FILTER (WHERE http_status IN (500, 502, 503, 504))::INTEGER AS server_errors,
       COUNT(*) FILTER (WHERE http_status = 200 AND NOT COALESCE(json_valid(body), false))::INTEGER AS bad_json,
       COALESCE(bool_or(http_status = 200 AND COALESCE(json_valid(body), false)), false) AS succeeded,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM api_pages GROUP BY ALL"""

HIGH_WATER_MARKS_SQL = f"""WITH {CHOSEN_CTE}
SELECT fetch_id, resource, max(row_id) AS last_row_id, COUNT(DISTINCT row_id)::BIGINT AS records,
       max(requested_at) AS last_requested_at FROM occ GROUP BY 1, 2"""

_DECODED_CTE = f"""{CHOSEN_CTE},
dec AS (SELECT resource, fetch_id, row_id, json_extract_string(rec, '$.application_number') AS application_number,
               json_extract_string(rec, '$.funding_year') AS funding_year FROM recs)"""

APPLY_YEAR_FLOOR_SQL = f"""WITH {_DECODED_CTE}
SELECT resource, fetch_id, row_id, funding_year FROM dec
WHERE NULLIF(trim(funding_year), '') IS NOT NULL AND CAST(trim(funding_year) AS INTEGER) >= 2024"""

QUARANTINE_BAD_RECORDS_SQL = f"""WITH {_DECODED_CTE},
t AS (SELECT resource, fetch_id, row_id,
             CASE WHEN NULLIF(trim(application_number), '') IS NULL THEN 'missing_application_number'
                  WHEN NULLIF(trim(funding_year), '') IS NULL THEN 'missing_year'
                  WHEN TRY_CAST(trim(funding_year) AS INTEGER) IS NULL THEN 'bad_year'
                  WHEN TRY_CAST(trim(funding_year) AS INTEGER) < 2024 THEN 'below_floor' END AS reason
      FROM dec)
SELECT * FROM t WHERE reason IS NOT NULL"""

BATCH_YEARS_SQL = f"""WITH {_DECODED_CTE}
SELECT resource, CAST(trim(funding_year) AS INTEGER) AS funding_year, COUNT(*)::BIGINT AS records
FROM dec WHERE NULLIF(trim(funding_year), '') IS NOT NULL AND CAST(trim(funding_year) AS INTEGER) >= 2024
GROUP BY 1, 2"""

