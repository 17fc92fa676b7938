"""Reference SQL (DuckDB dialect) for loads over ``raw_basic``, ``raw_services`` and ``api_pages``."""

from __future__ import annotations

from filingflow.schemas import BASIC_COLUMNS, BASIC_EXTRA_COLUMNS, SERVICE_COLUMNS
from filingflow.sources.pages_sql import CHOSEN_CTE

_LOAD_COLS = BASIC_COLUMNS + BASIC_EXTRA_COLUMNS


def _records_cte(resource: str, columns: list[str], name: str) -> str:
    cols = ", ".join(f"json_extract_string(rec, '$.\"{c}\"') AS {c}" for c in columns)
    return f"{name} AS (SELECT fetch_id, row_id, {cols} FROM recs WHERE resource = '{resource}')"


_FLOOR = "NULLIF(trim(funding_year), '') IS NOT NULL AND CAST(trim(funding_year) AS INTEGER) >= 2024"
_BATCH_CTE = f"""{CHOSEN_CTE},
{_records_cte('basic_info', _LOAD_COLS, 'bdec')},
{_records_cte('services_requested', SERVICE_COLUMNS, 'sdec')},
bb AS (SELECT * FROM bdec WHERE {_FLOOR}),
sb AS (SELECT * FROM sdec WHERE {_FLOOR}),
byears AS (SELECT DISTINCT CAST(trim(funding_year) AS INTEGER) AS y FROM bb),
syears AS (SELECT DISTINCT CAST(trim(funding_year) AS INTEGER) AS y FROM sb)"""

_B = ", ".join(_LOAD_COLS)
_B_STORED = ", ".join(c if c in BASIC_COLUMNS else f"NULL::VARCHAR AS {c}" for c in _LOAD_COLS)
_S = ", ".join(SERVICE_COLUMNS)

# First load: every floored application record, the API's extra keys included.
LOAD_INITIAL_RAW_SQL = f"WITH {_BATCH_CTE} SELECT {_B} FROM bb"

# Stored applications outside the batch's years, plus the batch.
LOAD_BASIC_REPLACE_YEARS_SQL = f"""WITH {_BATCH_CTE}
SELECT {_B_STORED} FROM raw_basic
WHERE funding_year IS NULL OR TRY_CAST(trim(funding_year) AS INTEGER) IS NULL
   OR TRY_CAST(trim(funding_year) AS INTEGER) NOT IN (SELECT y FROM byears)
UNION ALL SELECT {_B} FROM bb"""

LOAD_SERVICES_REPLACE_YEARS_SQL = f"""WITH {_BATCH_CTE}
SELECT {_S} FROM raw_services
WHERE funding_year IS NULL OR TRY_CAST(trim(funding_year) AS INTEGER) IS NULL
   OR TRY_CAST(trim(funding_year) AS INTEGER) NOT IN (SELECT y FROM syears)
UNION ALL SELECT {_S} FROM sb"""

_UPSERT_OK = "application_number <> '' AND funding_year <> ''"

# Stored versions not delivered again, plus the newest delivered record per version key.
UPSERT_BASIC_VERSIONS_SQL = f"""WITH {_BATCH_CTE},
ub AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY application_number, funding_year, form_version ORDER BY row_id DESC, fetch_id DESC) AS __k
        FROM bdec WHERE {_UPSERT_OK}) WHERE __k = 1)
SELECT {_B_STORED} FROM raw_basic r WHERE NOT EXISTS (
  SELECT 1 FROM ub WHERE ub.application_number IS NOT DISTINCT FROM r.application_number
    AND ub.funding_year IS NOT DISTINCT FROM r.funding_year
    AND ub.form_version IS NOT DISTINCT FROM r.form_version)
UNION ALL SELECT {_B} FROM ub"""

UPSERT_SERVICE_VERSIONS_SQL = f"""WITH {_BATCH_CTE},
us AS (SELECT * FROM sdec WHERE {_UPSERT_OK})
SELECT {_S} FROM raw_services r WHERE NOT EXISTS (
  SELECT 1 FROM us WHERE us.application_number IS NOT DISTINCT FROM r.application_number
    AND us.funding_year IS NOT DISTINCT FROM r.funding_year
    AND us.form_version IS NOT DISTINCT FROM r.form_version)
UNION ALL SELECT {_S} FROM us"""

LOAD_AUDIT_SQL = f"""WITH {_BATCH_CTE},
nb AS ({LOAD_BASIC_REPLACE_YEARS_SQL.split(_BATCH_CTE, 1)[1].strip()}),
ns AS ({LOAD_SERVICES_REPLACE_YEARS_SQL.split(_BATCH_CTE, 1)[1].strip()}),
b0 AS (SELECT funding_year, COUNT(*) AS n FROM raw_basic GROUP BY 1),
b1 AS (SELECT funding_year, COUNT(*) AS n FROM nb GROUP BY 1),
s0 AS (SELECT funding_year, COUNT(*) AS n FROM raw_services GROUP BY 1),
s1 AS (SELECT funding_year, COUNT(*) AS n FROM ns GROUP BY 1)
SELECT 'raw_basic' AS table_name, COALESCE(b0.funding_year, b1.funding_year) AS funding_year,
       COALESCE(b0.n, 0)::BIGINT AS rows_before, COALESCE(b1.n, 0)::BIGINT AS rows_after,
       COALESCE(TRY_CAST(trim(COALESCE(b0.funding_year, b1.funding_year)) AS INTEGER) IN (SELECT y FROM byears), false) AS replaced
FROM b0 FULL JOIN b1 ON b0.funding_year IS NOT DISTINCT FROM b1.funding_year
UNION ALL
SELECT 'raw_services', COALESCE(s0.funding_year, s1.funding_year),
       COALESCE(s0.n, 0)::BIGINT, COALESCE(s1.n, 0)::BIGINT,
       COALESCE(TRY_CAST(trim(COALESCE(s0.funding_year, s1.funding_year)) AS INTEGER) IN (SELECT y FROM syears), false)
FROM s0 FULL JOIN s1 ON s0.funding_year IS NOT DISTINCT FROM s1.funding_year"""
