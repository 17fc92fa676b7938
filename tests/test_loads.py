"""Loads into year-partitioned raw tables: results against reference SQL, and file-level laws."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from filingflow import jobs
from filingflow.plans import loads_sql
from filingflow.schemas import SERVICE_COLUMNS
from filingflow.sources.tables import new_run_dir, read_partitioned_text
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck

CASES = {
    "load_initial_raw": (jobs.load_initial_raw, loads_sql.LOAD_INITIAL_RAW_SQL),
    "load_basic_replace_years": (jobs.load_basic_replace_years, loads_sql.LOAD_BASIC_REPLACE_YEARS_SQL),
    "load_services_replace_years": (jobs.load_services_replace_years,
                                    loads_sql.LOAD_SERVICES_REPLACE_YEARS_SQL),
    "upsert_basic_versions": (jobs.upsert_basic_versions, loads_sql.UPSERT_BASIC_VERSIONS_SQL),
    "upsert_service_versions": (jobs.upsert_service_versions, loads_sql.UPSERT_SERVICE_VERSIONS_SQL),
    "load_audit": (jobs.load_audit, loads_sql.LOAD_AUDIT_SQL),
}


def _canon(rows, columns):
    i = columns.index("location") if "location" in columns else None
    out = []
    for r in rows:
        r = list(r)
        if i is not None and r[i] is not None:
            r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    base = data_dir(folder)
    fn, sql = CASES[name]
    df = fn(spark, base)
    assert_same_bag(_canon(spark_rows(df), df.columns),
                    _canon(duck_rows(duck(base), sql), df.columns), name)


def _rows(spark, data):
    return spark.createDataFrame(data, "application_number string, funding_year string, "
                                       "service_category string")


def test_never_written_table_reads_empty_with_columns(spark):
    path = new_run_dir(spark, "never") + "/absent"
    df = read_partitioned_text(spark, path, SERVICE_COLUMNS)
    assert df.columns == SERVICE_COLUMNS and df.count() == 0


def test_history_tables_accumulate_runs(spark):
    from filingflow.sources.tables import append_history, history_path
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    first = append_history(spark, df, "test_history", "at")
    second = append_history(spark, df, "test_history", "at")
    assert first.collect() == second.collect() == [("a", 1)]
    assert spark.read.parquet(history_path(spark, "test_history")).count() >= 2
