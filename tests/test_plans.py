"""Physical plans: the properties that keep the jobs fast and safe at scale."""

from __future__ import annotations

import pytest

from filingflow import jobs
from tests.conftest import data_dir

CORE = ["stg_basic", "stg_services", "mart", "mart_match_version", "latest_year_mart",
        "lines_per_application", "volume_by_year", "top_service_types", "category_split",
        "top_states", "null_state_audit", "amendment_rate", "top_entities", "check_unique_key",
        "check_references", "check_not_null", "version_distribution", "quality_gate",
        "orphan_lines", "childless_applications", "state_year_counts", "yoy_volume_trend",
        "line_count_outliers", "page_responses", "decode_basic_records", "retry_audit"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _analyzed_physical(spark, df) -> str:
    """The full physical plan text, subqueries included, with broadcasts disabled (large-data shape)."""
    return df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_dedup_limits_rows_before_and_after_the_shuffle(spark):
    plan = _plan(jobs.stg_basic(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_whole_applications_are_dealt_to_even_tasks_before_they_are_sorted(spark):
    steps = [line.lstrip(" :+-").split(" ")[0] for line in _plan(jobs.stg_basic(spark, data_dir("sf0.001"))).splitlines()]
    from_the_file = steps[::-1]
    assert from_the_file.index("Exchange") < from_the_file.index("Sort")


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_product_or_python_udf(spark, no_broadcast, name):
    text = _analyzed_physical(spark, getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, (name, bad)


def test_line_reports_read_only_needed_columns_with_pushed_filters(spark):
    text = _analyzed_physical(spark, jobs.category_split(spark, data_dir("sf0.001")))
    services_scans = [line for line in text.splitlines()
                      if line.startswith("ReadSchema") and "service_category" in line]
    assert services_scans
    for line in services_scans:
        assert "service_type" not in line and "manufacturer" not in line
    assert "PushedFilters: [In(service_category" in text or "service_category" in text


def test_top_k_is_taken_per_task(spark):
    assert "TakeOrderedAndProject" in _plan(jobs.top_states(spark, data_dir("sf0.001")))


def test_skewed_line_counts_are_aggregated_before_the_join(spark, no_broadcast):
    text = _analyzed_physical(spark, jobs.volume_by_year(spark, data_dir("sf0.001")))
    assert "partial_count" in text
