"""A small hand-checked fixture and edge cases, with their expected results written out."""

from __future__ import annotations

import pytest

from filingflow.plans import models, quality, reports
from tests.rows import basic_rows as _basic
from tests.rows import line_rows as _lines


# Made-up applications and line items covering amendments, missing states and names,
# orphan lines, a number filed in two years and a year below the floor.
APPLICATIONS = [
    ("A1", "2025", "Original", "Alder", "CA"), ("A1", "2025", "Current", "Alder", "NV"),
    ("A2", "2025", "Original", "Birch", "NY"), ("A3", "2025", "Current", "Cedar", None),
    ("A4", "2025", "Draft", "Dogwood", "NY"), ("A5", "2024", "Original", "Alder", "CA"),
    ("A5", "2024", "Current", "Alder", "CA"), ("A6", "2024", "Original", None, "TX"),
    ("A7", "2024", "Original", "Elm", "TX"), ("A7", "2025", "Current", "Elm", "TX"),
    ("A8", "2025", None, None, "NY"), ("A9", "2023", "Original", "Fir", "WA"),
    ("A10", None, "Original", "Gum", "WA"),
]
LINES = [
    ("A1", "2025", "Original", "Category 1", "Internet"), ("A1", "2025", "Current", "Category 1", "Internet"),
    ("A1", "2025", "Current", "Category 2", "Connections"), ("A2", "2025", "Original", "Category 2", "Connections"),
    ("A2", "2025", "Original", "Category 2", "Connections"), ("A2", "2025", "Original", "Category 2", None),
    ("A3", "2025", "Current", None, "Maintenance"), ("A5", "2024", "Original", "Category 1", "Internet"),
    ("A6", "2024", "Original", "Category 2", "Maintenance"), ("A6", "2024", "Original", "Category 2", "Connections"),
    ("A7", "2024", "Original", "Category 1", "Internet"), ("A8", "2025", None, "Category 2", "Connections"),
    ("Z9", "2025", "Original", "Category 1", "Internet"),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_later_modification_wins_between_two_current_rows(spark):
    stg = models.stg_basic(_basic(spark, [("A", "2025", "Current", "Old", "CA", "2025-01-01T00:00:00.000"),
                                          ("A", "2025", "Current", "New", "CA", "2025-02-01T00:00:00.000")]))
    assert [r["billed_entity_name"] for r in stg.collect()] == ["New"]


def test_null_keys_collapse_and_fail_not_null_check(spark):
    stg = models.stg_basic(_basic(spark, [(None, "2025", "Original", "X", "CA"),
                                          (None, "2024", "Original", "Y", "CA")]))
    assert stg.count() == 1
    assert rows(quality.check_not_null(stg)) == [("critical_nulls", 1, 0, "FAIL")]


def test_uniqueness_check_counts_keys(spark):
    df = spark.createDataFrame([("K",), ("K",), ("K",), ("L",)], "application_number string")
    assert rows(quality.check_unique_key(df)) == [("stg_basic_pk_uniqueness", 1, "FAIL")]


def test_empty_tables(spark):
    stg_b = models.stg_basic(_basic(spark, []))
    stg_s = models.stg_services(_lines(spark, []))
    assert rows(quality.check_unique_key(stg_b))[0][1:] == (0, "PASS")
    assert rows(quality.check_references(stg_b, stg_s))[0][1:] == (0, "PASS")
    assert rows(quality.check_not_null(stg_b))[0][1:] == (None, None, "FAIL")
    assert rows(reports.null_state_audit(stg_b)) == [(0, None, None)]


def test_latest_year_without_lines(spark):
    stg_b = models.stg_basic(_basic(spark, [("A", "2026", "Original", "Ash", "CA"),
                                            ("B", "2025", "Original", "Bay", "CA")]))
    stg_s = models.stg_services(_lines(spark, [("B", "2025", "Original", "Category 1", "Internet")]))
    assert rows(reports.top_service_types(stg_b, stg_s)) == []
    assert rows(reports.top_entities(stg_b, stg_s)) == [("Ash", "CA", 0)]


def test_rounding_of_exact_halves(spark):
    apps = [(f"N{i}", "2025", "Original", "E", "CA") for i in range(200)]
    lines = [(f"N{i}", "2025", "Original", "Category 1", "T") for i in range(200)] + [
        ("N0", "2025", "Original", "Category 1", "T")]
    out = rows(reports.volume_by_year(models.stg_basic(_basic(spark, apps)),
                                      models.stg_services(_lines(spark, lines))))
    assert out == [(2025, 200, 1.01)]


def test_malformed_year_fails_staging(spark):
    with pytest.raises(Exception, match="not an integer"):
        models.stg_basic(_basic(spark, [("A", "FY24", "Original", "X", "CA")])).collect()
