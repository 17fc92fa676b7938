"""Reference SQL (DuckDB dialect) for the analyses."""

from __future__ import annotations

from filingflow.functions.ratios import rounded_pct_sql
from filingflow.plans.models_sql import with_layers
from filingflow.schemas import BASIC_COLUMNS, SERVICE_COLUMNS

_B = ", ".join(BASIC_COLUMNS)
_S = ", ".join(SERVICE_COLUMNS)

ORPHAN_LINES_SQL = with_layers(f"""
SELECT s.*, CASE WHEN s.application_number IS NULL OR s.funding_year IS NULL THEN 'missing_key'
                 WHEN EXISTS (SELECT 1 FROM stg_basic b WHERE b.application_number = s.application_number)
                 THEN 'other_year' ELSE 'unknown_application' END AS reason
FROM stg_services s WHERE NOT EXISTS (
  SELECT 1 FROM stg_basic b WHERE b.application_number = s.application_number
                              AND b.funding_year = s.funding_year)""")

CHILDLESS_APPLICATIONS_SQL = with_layers("""
SELECT application_number, funding_year, form_version, billed_entity_name, billed_entity_state
FROM stg_basic b WHERE NOT EXISTS (
  SELECT 1 FROM stg_services s WHERE b.application_number = s.application_number
                                 AND b.funding_year = s.funding_year)""")

VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {_B} FROM raw_basic WHERE application_number IS NOT NULL)
SELECT application_number, funding_year, form_version, last_modified_datetime,
       ROW_NUMBER() OVER w::INTEGER AS version_seq, lead(last_modified_datetime) OVER w AS valid_to,
       ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY application_number, funding_year) AS is_latest,
       (COUNT(*) OVER (PARTITION BY application_number, funding_year))::INTEGER AS versions
FROM r WINDOW w AS (PARTITION BY application_number, funding_year
                    ORDER BY last_modified_datetime ASC NULLS LAST, form_version ASC NULLS FIRST)"""

_FIELDS = ["ben", "billed_entity_name", "billed_entity_state", "contact_email", "rfp_identifier",
           "number_of_eligible_entities"]
_FIELD_ORDER = ", ".join(f"{f} ASC NULLS FIRST" for f in _FIELDS)

AMENDMENT_FIELD_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY application_number, funding_year, form_version
                               ORDER BY last_modified_datetime DESC NULLS LAST, {_FIELD_ORDER}) AS rn
  FROM raw_basic WHERE application_number IS NOT NULL AND funding_year IS NOT NULL
                   AND form_version IN ('Original', 'Current')) WHERE rn = 1),
p AS (SELECT o.*, {", ".join(f"c.{f} AS c_{f}" for f in _FIELDS)}
      FROM v o JOIN v c ON o.application_number = c.application_number
       AND o.funding_year = c.funding_year AND o.form_version = 'Original' AND c.form_version = 'Current')
{" UNION ALL ".join(f"SELECT '{f}' AS field_name, COUNT(*)::BIGINT AS pairs, COUNT(*) FILTER (WHERE {f} IS DISTINCT FROM c_{f})::BIGINT AS changed FROM p" for f in _FIELDS)}"""

VERSION_PATTERN_COUNTS_SQL = """
WITH v AS (SELECT application_number, funding_year, form_version, COUNT(*) AS n
           FROM raw_basic GROUP BY ALL),
p AS (SELECT application_number, funding_year,
             array_to_string(list_sort(list(COALESCE(form_version, '<null>'))), '|') AS pattern,
             max(n) >= 2 AS has_repeats FROM v GROUP BY 1, 2)
SELECT funding_year, pattern, has_repeats, COUNT(*)::BIGINT AS pairs FROM p GROUP BY ALL"""

_CONTENT = [c for c in SERVICE_COLUMNS if c not in ("application_number", "funding_year", "form_version")]

LINE_CHANGES_ON_AMENDMENT_SQL = f"""
WITH c AS (SELECT application_number, funding_year, {", ".join(_CONTENT)},
                  COUNT(*) FILTER (WHERE form_version = 'Original') AS o,
                  COUNT(*) FILTER (WHERE form_version = 'Current') AS c
           FROM raw_services WHERE application_number IS NOT NULL AND funding_year IS NOT NULL
             AND form_version IN ('Original', 'Current') GROUP BY ALL),
p AS (SELECT application_number, funding_year, SUM(o)::BIGINT AS original_lines,
             SUM(c)::BIGINT AS current_lines, SUM(greatest(c - o, 0))::BIGINT AS added,
             SUM(greatest(o - c, 0))::BIGINT AS removed, SUM(least(o, c))::BIGINT AS kept
      FROM c GROUP BY 1, 2)
SELECT * FROM p WHERE original_lines > 0 AND current_lines > 0"""

LATE_AMENDMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT {_B} FROM raw_basic),
c AS (SELECT application_number, funding_year, last_modified_datetime,
             TRY_CAST(last_modified_datetime AS TIMESTAMP) AS ts,
             make_timestamp(TRY_CAST(funding_year AS INTEGER) - 1, 7, 1, 0, 0, 0) AS st
      FROM r WHERE form_version = 'Current' AND TRY_CAST(funding_year AS INTEGER) IS NOT NULL)
SELECT application_number, funding_year, last_modified_datetime,
       floor((epoch_us(ts) - epoch_us(st)) / 86400000000)::INTEGER AS days_late
FROM c WHERE ts IS NOT NULL AND ts >= st"""

ENTITY_DIRECTORY_SQL = with_layers("""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ben ORDER BY last_modified_datetime DESC NULLS LAST,
                                     funding_year DESC NULLS LAST, application_number DESC NULLS LAST) AS rn,
              COUNT(*) OVER (PARTITION BY ben) AS applications,
              min(funding_year) OVER (PARTITION BY ben) AS first_year,
              max(funding_year) OVER (PARTITION BY ben) AS last_year
        FROM stg_basic WHERE ben IS NOT NULL)
SELECT ben, billed_entity_name, billed_entity_state, billed_entity_city, contact_email, applicant_type,
       application_number AS last_application_number, last_modified_datetime,
       applications::BIGINT AS applications, first_year, last_year FROM r WHERE rn = 1""")

ENTITY_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {_B} FROM raw_basic WHERE ben IS NOT NULL AND last_modified_datetime IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER w AS rn,
             lag(billed_entity_name) OVER w AS pn, lag(billed_entity_state) OVER w AS ps
      FROM r WINDOW w AS (PARTITION BY ben ORDER BY last_modified_datetime, application_number ASC NULLS FIRST,
                                                   form_version ASC NULLS FIRST, billed_entity_name ASC NULLS FIRST,
                                                   billed_entity_state ASC NULLS FIRST)),
s AS (SELECT * FROM o WHERE rn = 1 OR billed_entity_name IS DISTINCT FROM pn
                            OR billed_entity_state IS DISTINCT FROM ps)
SELECT ben, billed_entity_name, billed_entity_state, last_modified_datetime AS valid_from,
       lead(last_modified_datetime) OVER w2 AS valid_to, lead(last_modified_datetime) OVER w2 IS NULL AS is_current
FROM s WINDOW w2 AS (PARTITION BY ben ORDER BY rn)"""

ENTITY_YEAR_ACTIVITY_SQL = with_layers("""
, p AS (SELECT b.ben, l.funding_year, COUNT(*)::BIGINT AS applications, SUM(l.line_items)::BIGINT AS line_items
        FROM lines_per_application l JOIN stg_basic b
          ON l.application_number IS NOT DISTINCT FROM b.application_number
        WHERE b.ben IS NOT NULL AND l.funding_year IS NOT NULL GROUP BY 1, 2)
SELECT a.ben, a.funding_year, a.applications, a.line_items, b.line_items AS prev_line_items
FROM p a LEFT JOIN p b ON a.ben = b.ben AND b.funding_year = a.funding_year - 1""")

SHARED_RFP_IDENTIFIERS_SQL = with_layers("""
, g AS (SELECT funding_year, rfp_identifier, COUNT(DISTINCT application_number)::BIGINT AS applications,
               COUNT(DISTINCT ben)::BIGINT AS entities, COUNT(DISTINCT billed_entity_state)::BIGINT AS states
        FROM stg_basic WHERE rfp_identifier IS NOT NULL AND funding_year IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE applications >= 2""")

STATE_YEAR_COUNTS_SQL = with_layers("""
SELECT b.billed_entity_state, l.funding_year, COUNT(*)::BIGINT AS applications,
       SUM(l.line_items)::BIGINT AS line_items
FROM lines_per_application l JOIN stg_basic b
  ON l.application_number IS NOT DISTINCT FROM b.application_number
GROUP BY 1, 2""")

SERVICE_TYPE_SHARE_BY_STATE_SQL = with_layers(f"""
, t AS (SELECT billed_entity_state, service_type, COUNT(*)::BIGINT AS lines FROM mart
        WHERE funding_year = (SELECT y FROM latest) AND service_type IS NOT NULL GROUP BY 1, 2)
SELECT billed_entity_state, service_type, lines,
       {rounded_pct_sql('lines', 'SUM(lines) OVER (PARTITION BY billed_entity_state)')} AS share_pct
FROM t""")

YOY_VOLUME_TREND_SQL = with_layers(f"""
, y AS (SELECT funding_year, COUNT(*)::BIGINT AS applications, SUM(line_items)::BIGINT AS line_items
        FROM lines_per_application WHERE funding_year IS NOT NULL GROUP BY 1)
SELECT a.funding_year, a.applications, a.line_items, b.applications AS prev_applications,
       b.line_items AS prev_line_items,
       {rounded_pct_sql('a.applications - b.applications', 'b.applications')} AS applications_change_pct
FROM y a LEFT JOIN y b ON b.funding_year = a.funding_year - 1""")

CATEGORY_MIX_BY_APPLICANT_TYPE_SQL = with_layers(f"""
, c AS (SELECT applicant_type, funding_year,
               COUNT(*) FILTER (WHERE service_category = 'Category 1')::BIGINT AS c1,
               COUNT(*) FILTER (WHERE service_category = 'Category 2')::BIGINT AS c2
        FROM mart WHERE service_category IN ('Category 1', 'Category 2') GROUP BY 1, 2)
SELECT applicant_type, funding_year, c1 AS category_one_count, c2 AS category_two_count,
       {rounded_pct_sql('c1', 'c1 + c2')} AS category_one_pct FROM c""")

TOP_APPLICATIONS_BY_LINES_SQL = with_layers(f"""
, l AS (SELECT l.*, b.billed_entity_name,
               SUM(l.line_items) OVER (PARTITION BY l.funding_year) AS total,
               ROW_NUMBER() OVER (PARTITION BY l.funding_year
                                  ORDER BY l.line_items DESC, l.application_number ASC) AS rank
        FROM lines_per_application l JOIN stg_basic b USING (application_number)
        WHERE l.funding_year IS NOT NULL)
SELECT funding_year, rank::INTEGER AS rank, application_number, billed_entity_name, line_items,
       {rounded_pct_sql('line_items', 'total')} AS share_pct
FROM l WHERE rank <= 10""")

MONTHLY_FILINGS_SQL = with_layers("""
SELECT funding_year, CASE WHEN length(created_datetime) >= 7 THEN left(created_datetime, 7) END AS created_month,
       COUNT(*)::BIGINT AS applications, COUNT(certified_datetime)::BIGINT AS certified
FROM stg_basic GROUP BY 1, 2""")

CERTIFICATION_LAG_SQL = with_layers("""
, l AS (SELECT funding_year, (epoch_us(TRY_CAST(certified_datetime AS TIMESTAMP))
                              - epoch_us(TRY_CAST(created_datetime AS TIMESTAMP))) / 86400000000.0 AS d
        FROM stg_basic)
SELECT funding_year, COUNT(*)::BIGINT AS applications, avg(d) AS mean_days, min(d) AS min_days,
       quantile_cont(d, 0.5) AS median_days, max(d) AS max_days
FROM l WHERE d IS NOT NULL GROUP BY 1""")

_DEC = "'^-?[0-9]+(\\.[0-9]+)?$'"

GEO_GRID_COUNTS_SQL = with_layers(f"""
, g AS (SELECT funding_year, ben, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
        FROM stg_basic WHERE regexp_full_match(latitude, {_DEC}) AND regexp_full_match(longitude, {_DEC}))
SELECT funding_year, floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon,
       COUNT(*)::BIGINT AS applications, COUNT(DISTINCT ben)::BIGINT AS entities
FROM g WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY 1, 2, 3""")

LINE_COUNT_OUTLIERS_SQL = with_layers("""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY funding_year ORDER BY line_items) AS rk,
               COUNT(*) OVER (PARTITION BY funding_year) AS n
        FROM lines_per_application WHERE funding_year IS NOT NULL),
p AS (SELECT funding_year, min(line_items) AS year_p99 FROM r WHERE rk * 100 >= n * 99 GROUP BY 1)
SELECT l.application_number, l.funding_year, l.line_items, p.year_p99
FROM lines_per_application l JOIN p USING (funding_year) WHERE l.line_items > p.year_p99""")

RAW_DUPLICATE_ROWS_SQL = f"""
WITH b AS (SELECT application_number, funding_year, form_version, COUNT(*) AS c FROM raw_basic GROUP BY {_B}),
s AS (SELECT application_number, funding_year, form_version, COUNT(*) AS c FROM raw_services GROUP BY {_S})
SELECT 'raw_basic' AS table_name, application_number, funding_year, form_version,
       SUM(c)::BIGINT AS rows, (SUM(c) - COUNT(*))::BIGINT AS surplus_rows
FROM b GROUP BY 2, 3, 4 HAVING max(c) > 1
UNION ALL
SELECT 'raw_services', application_number, funding_year, form_version, SUM(c)::BIGINT, (SUM(c) - COUNT(*))::BIGINT
FROM s GROUP BY 2, 3, 4 HAVING max(c) > 1"""


def _profile(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS rows, "
            f"(COUNT(*) - COUNT({c}))::BIGINT AS nulls, "
            f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\pZ]*'))::BIGINT AS blanks, "
            f"COUNT(DISTINCT {c})::BIGINT AS distinct_values, max(length({c}))::INTEGER AS max_length "
            f"FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile("raw_basic", BASIC_COLUMNS) + " UNION ALL " + _profile("raw_services", SERVICE_COLUMNS)

_DIGITS = "'[0-9]+'"
DOMAIN_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT 'raw_basic' AS t, 'form_version' AS c, form_version AS value FROM raw_basic
   WHERE form_version NOT IN ('Original', 'Current')
  UNION ALL SELECT 'raw_basic', 'funding_year', funding_year FROM raw_basic
   WHERE NOT regexp_full_match(funding_year, '[0-9]{{4}}')
  UNION ALL SELECT 'raw_services', 'funding_year', funding_year FROM raw_services
   WHERE NOT regexp_full_match(funding_year, '[0-9]{{4}}')
  UNION ALL SELECT 'raw_services', 'service_category', service_category FROM raw_services
   WHERE service_category NOT IN ('Category 1', 'Category 2')
  UNION ALL SELECT 'raw_services', 'quantity', quantity FROM raw_services
   WHERE NOT (regexp_full_match(quantity, {_DIGITS}) AND regexp_matches(quantity, '[1-9]'))
  UNION ALL SELECT 'raw_basic', 'number_of_eligible_entities', number_of_eligible_entities FROM raw_basic
   WHERE NOT regexp_full_match(number_of_eligible_entities, {_DIGITS})
  UNION ALL SELECT 'raw_basic', 'latitude', latitude FROM raw_basic
   WHERE NOT (regexp_full_match(latitude, {_DEC}) AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90
              AND TRY_CAST(latitude AS DOUBLE) <> 0))
SELECT t AS table_name, c AS column_name, value, COUNT(*)::BIGINT AS rows FROM v
WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

_CANON = "lower(regexp_replace(nfc_normalize({v}), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))"

TEXT_VARIANT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS column_name, canonical, COUNT(DISTINCT v)::INTEGER AS variants,
               COUNT(*)::BIGINT AS rows
        FROM (SELECT {c} AS v, {_CANON.format(v=c)} AS canonical FROM {t} WHERE {c} IS NOT NULL)
        GROUP BY canonical HAVING COUNT(DISTINCT v) >= 2"""
    for t, c in (("raw_basic", "billed_entity_state"), ("raw_basic", "billed_entity_name"),
                 ("raw_services", "manufacturer")))

MANUFACTURER_COUNTS_SQL = with_layers(f"""
, m AS (SELECT funding_year, application_number, {_CANON.format(v='manufacturer')} AS maker
        FROM mart WHERE manufacturer IS NOT NULL)
SELECT funding_year, maker, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT application_number)::BIGINT AS applications
FROM m WHERE maker <> '' GROUP BY 1, 2""")
