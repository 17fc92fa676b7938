"""Analyses against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from filingflow import jobs
from filingflow.plans import analyses
from filingflow.plans import analyses_sql as q
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from tests.rows import basic_rows

CASES = {
    "orphan_lines": (jobs.orphan_lines, q.ORPHAN_LINES_SQL),
    "childless_applications": (jobs.childless_applications, q.CHILDLESS_APPLICATIONS_SQL),
    "version_history": (jobs.version_history, q.VERSION_HISTORY_SQL),
    "amendment_field_changes": (jobs.amendment_field_changes, q.AMENDMENT_FIELD_CHANGES_SQL),
    "version_pattern_counts": (jobs.version_pattern_counts, q.VERSION_PATTERN_COUNTS_SQL),
    "line_changes_on_amendment": (jobs.line_changes_on_amendment, q.LINE_CHANGES_ON_AMENDMENT_SQL),
    "late_amendments": (jobs.late_amendments, q.LATE_AMENDMENTS_SQL),
    "entity_directory": (jobs.entity_directory, q.ENTITY_DIRECTORY_SQL),
    "entity_history": (jobs.entity_history, q.ENTITY_HISTORY_SQL),
    "entity_year_activity": (jobs.entity_year_activity, q.ENTITY_YEAR_ACTIVITY_SQL),
    "shared_rfp_identifiers": (jobs.shared_rfp_identifiers, q.SHARED_RFP_IDENTIFIERS_SQL),
    "state_year_counts": (jobs.state_year_counts, q.STATE_YEAR_COUNTS_SQL),
    "service_type_share_by_state": (jobs.service_type_share_by_state, q.SERVICE_TYPE_SHARE_BY_STATE_SQL),
    "yoy_volume_trend": (jobs.yoy_volume_trend, q.YOY_VOLUME_TREND_SQL),
    "category_mix_by_applicant_type": (jobs.category_mix_by_applicant_type,
                                       q.CATEGORY_MIX_BY_APPLICANT_TYPE_SQL),
    "manufacturer_counts": (jobs.manufacturer_counts, q.MANUFACTURER_COUNTS_SQL),
    "top_applications_by_lines": (jobs.top_applications_by_lines, q.TOP_APPLICATIONS_BY_LINES_SQL),
    "monthly_filings": (jobs.monthly_filings, q.MONTHLY_FILINGS_SQL),
    "certification_lag": (jobs.certification_lag, q.CERTIFICATION_LAG_SQL),
    "geo_grid_counts": (jobs.geo_grid_counts, q.GEO_GRID_COUNTS_SQL),
    "line_count_outliers": (jobs.line_count_outliers, q.LINE_COUNT_OUTLIERS_SQL),
    "raw_duplicate_rows": (jobs.raw_duplicate_rows, q.RAW_DUPLICATE_ROWS_SQL),
    "column_profile": (jobs.column_profile, q.COLUMN_PROFILE_SQL),
    "domain_violations": (jobs.domain_violations, q.DOMAIN_VIOLATIONS_SQL),
    "text_variant_audit": (jobs.text_variant_audit, q.TEXT_VARIANT_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    base = data_dir(folder)
    fn, sql = CASES[name]
    assert_same_bag(spark_rows(fn(spark, base)), duck_rows(duck(base), sql), name)


def test_field_changes_without_amendments_are_zero(spark):
    rows = basic_rows(spark, [("1", "2024", "Original", "Ash", "CA")])
    got = sorted(tuple(r) for r in analyses.amendment_field_changes(rows).collect())
    assert got == sorted((f, 0, 0) for f in analyses.AMENDMENT_FIELDS)


def test_timestamps_with_a_zone_or_without_a_date_are_skipped(spark):
    times = ["2024-01-01T00:00:00.000", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00+05:00", "2024"]
    rows = basic_rows(spark, [(str(i), "2024", "Current", "Ash", "CA", t) for i, t in enumerate(times)])
    assert [r["application_number"] for r in analyses.late_amendments(rows).collect()] == ["0"]
