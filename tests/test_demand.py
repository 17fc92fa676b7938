"""Bidding calendar, recipients, clean applications and the risk backtest, against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from filingflow import jobs
from filingflow.plans import backtest, demand_sql, standard
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck


def test_clean_applications(spark):
    values = {
        "billed_entity_name": [(" Cafe\u0301 \t\n of  Art ", "Caf\u00e9 of Art"), (" \t", None), (None, None)],
        "billed_entity_state": [(" tx ", "TX"), ("Texas", None), ("T1", None)],
        "billed_entity_zip": [("1234", "01234"), (" 501-1234", "00501"), ("123456", None)],
        "latitude": [("12.5", None), ("NaN", None), ("0", 0.0)],
        "longitude": [("181", None), ("1", None), ("-7.25", -7.25)],
        "created_datetime": [("2024-02-29T01:02:03.004", dt.datetime(2024, 2, 29, 1, 2, 3, 4000)), ("2024-02-30T00:00:00", None), ("2024-02-01T00:00:00Z", None)],
        "certified_datetime": [("2024-02-01", None), ("", None), (None, None)], "last_modified_datetime": [(None, None)] * 3,
        "number_of_eligible_entities": [(" 12 ", 12), ("1.5", None), ("", None)],
    }
    rows = [(str(i), 2024, *[v[i][0] for v in values.values()]) for i in range(3)]
    table = spark.createDataFrame(rows, "application_number string, funding_year int, " + ", ".join(f"{c} string" for c in values))
    found = {r[0]: tuple(r)[2:] for r in standard.standardised_applications(table).collect()}
    assert found == {str(i): tuple(v[i][1] for v in values.values()) for i in range(3)}


def test_ranking_quality_counts_ties_half(spark):
    pick, rows = random.Random(2), []
    for year, share in ((2021, 0.3), (2022, 0.0), (2023, 1.0), (2024, 0.5)):
        rows += [(year, f"{i:03d}", pick.randint(0, 9) / 10, int(pick.random() < share)) for i in range(73)]
    found = {r["funding_year"]: r for r in backtest.ranking_quality(spark.createDataFrame(rows, "funding_year int, application_number string, score double, amended int")).collect()}
    years = defaultdict(list)
    for year, number, score, amended in rows:
        years[year].append((-score, number, amended))
    for year, all_ in years.items():
        hits, rest = [-s for s, _, a in all_ if a], [-s for s, _, a in all_ if not a]
        auc = sum((h > r) + (h == r) / 2 for h in hits for r in rest) / (len(hits) * len(rest)) if hits and rest else None
        top = sorted(all_)[:8]
        lift = sum(a for *_, a in top) / 8 / (len(hits) / 73) if hits else None
        assert (found[year]["applications"], found[year]["amended"]) == (73, len(hits))
        assert found[year]["auc"] == (auc if auc is None else pytest.approx(auc)) and found[year]["lift_top_decile"] == (lift if lift is None else pytest.approx(lift))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requested_quantities_match_reference(spark, folder):
    base = data_dir(folder)
    found = spark_rows(jobs.requested_quantities(spark, base))
    assert_same_bag(found, duck_rows(duck(base), demand_sql.REQUESTED_QUANTITIES_SQL), "requested_quantities")
