"""Reference SQL (DuckDB dialect) for what vendors can bid for, over the raw tables."""

from __future__ import annotations

from filingflow.plans.models_sql import with_layers

_TRIM = "regexp_replace({v}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"

# Items of each application's own version, summed at four levels of detail.
REQUESTED_QUANTITIES_SQL = with_layers(f"""
, items AS (
  SELECT b.funding_year, s.unit, s.service_type, s.function,
         NULLIF(lower({_TRIM.format(v='nfc_normalize(s.manufacturer)')}), '') AS maker,
         regexp_extract({_TRIM.format(v='s.quantity')}, '^[0-9]{{1,18}}$') AS digits
  FROM stg_basic b JOIN stg_services s
    ON b.application_number = s.application_number AND b.funding_year = s.funding_year
   AND b.form_version IS NOT DISTINCT FROM s.form_version)
SELECT funding_year, unit, (3 - GROUPING(service_type) - GROUPING(function) - GROUPING(maker))::INTEGER AS level,
       service_type, function, maker, COUNT(*)::BIGINT AS line_items,
       COALESCE(SUM(TRY_CAST(digits AS DECIMAL(18, 0))), 0)::DECIMAL(38, 0) AS quantity,
       COUNT_IF(COALESCE(digits, '') = '')::BIGINT AS unquantified
FROM items GROUP BY GROUPING SETS (
  (funding_year, unit), (funding_year, unit, service_type), (funding_year, unit, service_type, function),
  (funding_year, unit, service_type, function, maker))""")
