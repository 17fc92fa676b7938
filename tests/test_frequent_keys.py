"""Joins and merges in which one key or year has very many rows. All rows are made up."""

from __future__ import annotations

import pytest

from filingflow.operators import joins
from filingflow.plans import analyses, layers, models
from filingflow.sources.tables import new_run_dir
from tests.rows import basic_rows, line_rows

YEAR = "2025"


@pytest.fixture()
def tables(spark, monkeypatch):
    """Applications and line items; three keys, NULL among them, have more rows than may meet in one task."""
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 3)
    basic = basic_rows(spark, [(n, YEAR, "Original", "A", "TX") for n in ("1", "2", "3", "4")])
    numbers = ["1"] * 5 + ["2"] * 2 + ["3"] + ["9"] * 6 + [None] * 4 + ["8"]
    return basic, line_rows(spark, [(n, YEAR, "Original", "Category 1", "Cable") for n in numbers])


def _counts(df, *columns):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*columns).count().collect()}


def _exchanged_by(df, column):
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "hashpartitioning" in line and column in line]


def test_lines_of_a_frequent_number_are_attached(tables):
    mart = models.mart(models.stg_basic(tables[0]), models.stg_services(tables[1]))
    assert _counts(mart, "application_number", "service_type") == {("1", "Cable"): 5, ("2", "Cable"): 2, ("3", "Cable"): 1, ("4", None): 1}


def test_layers_hold_the_lines_of_a_frequent_number(spark, tables):
    rows = layers.materialize_layers(spark, *tables, layers.LayerPaths(new_run_dir(spark, "layers"))).collect()
    assert {r["layer"]: r["rows"] for r in rows} == {"stg_basic": 4, "stg_services": 19, "mart": 9}


def test_orphans_of_a_frequent_number_keep_their_reason(tables):
    orphans = analyses.orphan_lines(models.stg_basic(tables[0]), models.stg_services(tables[1]))
    assert _counts(orphans, "application_number", "reason") == {("9", "unknown_application"): 6, ("8", "unknown_application"): 1, (None, "missing_key"): 4}
