"""Stored layers: full and incremental rebuilds, the gated refresh, and all reports in one run."""

from __future__ import annotations

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from filingflow import jobs
from filingflow.plans import layers, loads_sql, refresh
from filingflow.plans.quality import QualityGateFailed
from filingflow.schemas import BASIC_LOAD_COLUMNS
from filingflow.sources.tables import OPEN_FILES, write_partitioned
from tests.conftest import data_dir, duck


def _duck_after_load(base):
    """DuckDB with the raw tables replaced by their reloaded contents."""
    con = duck(base)
    con.execute(f"CREATE TABLE nb AS {loads_sql.LOAD_BASIC_REPLACE_YEARS_SQL}")
    con.execute(f"CREATE TABLE ns AS {loads_sql.LOAD_SERVICES_REPLACE_YEARS_SQL}")
    con.execute("DROP VIEW raw_basic")
    con.execute("DROP VIEW raw_services")
    cols = ", ".join(c for c in BASIC_LOAD_COLUMNS if c not in ("location", "consortium_member_count"))
    con.execute(f"CREATE VIEW raw_basic AS SELECT {cols} FROM nb")
    con.execute("CREATE VIEW raw_services AS SELECT * FROM ns")
    return con


def test_run_all_reports_matches_single_reports(spark):
    base = data_dir("sf0.01")
    rows = jobs.run_all_reports(spark, base).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r["report"], []).append((r["position"], json.loads(r["row_json"])))
    assert set(by_report) == set(layers.REPORTS)
    for name in layers.REPORTS:
        single = getattr(jobs, name)(spark, base)
        want = [tuple(x.asDict().values()) for x in single.collect()]
        got = [tuple(d.values()) for _, d in sorted(by_report[name], key=lambda t: t[0])]
        assert got == want, name


def test_partitions_are_written_without_sorting_first(spark, tmp_path):
    """With files kept open for every partition, a task's memory doesn't grow with its rows."""
    before = spark.conf.get(OPEN_FILES)

    @F.udf("string")
    def open_files(_):
        return TaskContext.get().getLocalProperty(OPEN_FILES)

    rows = spark.range(0, 1000, 1, 2).select(F.when(F.col("id") % 8 > 0, F.col("id") % 8).cast("int").alias("funding_year"), "id", open_files("id").alias("files"))
    write_partitioned(rows, str(tmp_path / "table"))
    back = spark.read.parquet(str(tmp_path / "table"))
    assert back.agg(F.count("*"), F.sum("id"), F.count_distinct("funding_year"), F.min(F.col("files").cast("int"))).first()[:3] == (1000, 499500, 7)
    assert back.where("cast(files as int) < 8 or files is null").isEmpty() and spark.conf.get(OPEN_FILES) == before
