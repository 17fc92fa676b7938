"""Estimates against brute-force exact answers, within their stated error bounds."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filingflow import jobs
from filingflow.operators.sketches import heavy_hitters
from filingflow.plans import analyses, models
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    base = data_dir(folder)
    stg = jobs.stg_basic(spark, base)
    exact = {r[0]: (r[1], r[2]) for r in stg.where(F.col("funding_year").isNotNull()).groupBy(
        "funding_year").agg(F.count_distinct("ben"), F.count_distinct("application_number")).collect()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_entities_by_year(spark, base).collect()}
    assert set(got) == set(exact)
    for y, (e, a) in exact.items():
        assert abs(got[y][0] - e) <= 0.05 * e and abs(got[y][1] - a) <= 0.05 * a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    lpa = analyses.application_lines(models.stg_basic(jobs.read_raw_basic(spark, base)),
                                     models.stg_services(jobs.read_raw_services(spark, base)))
    values = {}
    for r in lpa.where(F.col("funding_year").isNotNull()).collect():
        values.setdefault(r["funding_year"], []).append(r["line_items"])
    for row in jobs.approx_line_quantiles(spark, base).collect():
        v = sorted(values[row["funding_year"]])
        n = len(v)
        assert row["applications"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (q, got)


def _canon(v):
    return unicodedata.normalize("NFC", v).strip().lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    base = data_dir(folder)
    vals = [r[0] for r in jobs.read_raw_services(spark, base).select("manufacturer").collect()
            if r[0] is not None]
    n = len(vals)
    exact = Counter(c for c in map(_canon, vals) if c)
    got = {r["maker"]: r["est_lines"] for r in jobs.approx_top_manufacturers(spark, base).collect()}
    for maker, c in exact.items():
        if c >= 0.01 * n:
            assert maker in got
        if c < 0.005 * n:
            assert maker not in got
    for maker, est in got.items():
        assert abs(est - exact[maker]) <= 0.001 * n


def test_heavy_hitters_with_one_dominant_value_and_few_counters(spark):
    # Made-up values: one item holds a third of the rows, the rest are spread out.
    rows = [("hot",)] * 3000 + [(f"v{i % 500}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "m string").repartition(7)
    got = {r["item"]: r["est"] for r in heavy_hitters(df, "m", 0.05, 50).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9000 / 51 <= got["hot"] <= 3000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_states_estimate(spark, folder):
    base = data_dir(folder)
    stg = jobs.stg_basic(spark, base).where(F.col("billed_entity_state").isNotNull())
    exact = {r[0]: r[1] for r in stg.groupBy("billed_entity_state").agg(
        F.count_distinct("application_number")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_states(spark, base).collect()}
    assert len(got) <= 10
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for s, c in exact.items():
        if c > 1.1 * tenth:
            assert s in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.05 * exact[s]
