"""Landed API pages: chosen responses, decoding and fetch audits against reference SQL."""

from __future__ import annotations

import json

import pytest

from filingflow import jobs
from filingflow.sources import pages_sql
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck

CASES = {
    "page_responses": (jobs.page_responses, pages_sql.PAGE_RESPONSES_SQL),
    "decode_basic_records": (jobs.decode_basic_records, pages_sql.DECODE_BASIC_RECORDS_SQL),
    "decode_service_records": (jobs.decode_service_records, pages_sql.DECODE_SERVICE_RECORDS_SQL),
    "discover_record_keys": (jobs.discover_record_keys, pages_sql.DISCOVER_RECORD_KEYS_SQL),
    "source_count_check": (jobs.source_count_check, pages_sql.SOURCE_COUNT_CHECK_SQL),
    "fetch_completeness": (jobs.fetch_completeness, pages_sql.FETCH_COMPLETENESS_SQL),
    "retry_audit": (jobs.retry_audit, pages_sql.RETRY_AUDIT_SQL),
    "high_water_marks": (jobs.high_water_marks, pages_sql.HIGH_WATER_MARKS_SQL),
    "apply_year_floor": (jobs.apply_year_floor, pages_sql.APPLY_YEAR_FLOOR_SQL),
    "quarantine_bad_records": (jobs.quarantine_bad_records, pages_sql.QUARANTINE_BAD_RECORDS_SQL),
    "batch_years": (jobs.batch_years, pages_sql.BATCH_YEARS_SQL),
}


def _parse_json_columns(rows, columns, json_cols):
    idx = [columns.index(c) for c in json_cols if c in columns]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    base = data_dir(folder)
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = _parse_json_columns(spark_rows(df), df.columns, ["location"])
    want = _parse_json_columns(duck_rows(duck(base), sql), df.columns, ["location"])
    assert_same_bag(got, want, name)
