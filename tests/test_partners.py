"""Nearest applicants for the same service, against distances between all pairs. All applicants are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from filingflow import jobs
from filingflow.plans import models, partners
from filingflow.sources.tables import read_raw_basic, read_raw_services

ASKED = "funding_year int, service_type string, ben string, latitude double, longitude double"


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def _same_as_all_pairs(rows, found, k=5):
    groups, got = defaultdict(dict), defaultdict(list)
    for year, kind, ben, *at in rows:
        groups[year, kind][ben] = at
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["funding_year"], r["service_type"], r["ben"]].append((r["rank"], r["partner_ben"], r["distance_km"]))
    want = {}
    for (year, kind), members in groups.items():
        for ben, at in members.items():
            others = sorted((round(_km(at, there), 3), other) for other, there in members.items() if other != ben)[:k]
            if others:
                want[year, kind, ben] = [(n, other, km) for n, (km, other) in enumerate(others, 1)]
    assert got == want


def test_nearest_in_dense_and_empty_areas_over_the_poles_and_the_date_line(spark):
    pick, rows = random.Random(5), []
    for i in range(500):
        town = [(40.0, -75.0, 0.01), (65.0, 179.999, 0.01), (89.9, 10.0, 0.5), (-20.0, -180.0, 3.0), (0.0, 0.0, 80.0)][min(i % 7, 4)]
        lat, lon = (town[n] + pick.uniform(-1, 1) * town[2] for n in (0, 1))
        rows.append((2024, "Cable", f"b{i}", max(-90.0, min(90.0, round(lat, 5))), round((lon + 180) % 360 - 180, 5)))
    rows += [(2024, "Cable", f"same{i}", 40.0, -75.0) for i in range(40)]  # one building
    rows += [(2025, "Cable", f"b{i}", 10.0 * i, 5.0) for i in range(4)] + [(2024, "Fibre", "alone", 1.0, 1.0)]
    _same_as_all_pairs(rows, partners.nearest_partners(spark.createDataFrame(rows, ASKED)).collect())
    assert partners.nearest_partners(spark.createDataFrame([], ASKED)).count() == 0


def test_places_are_searched_in_pieces_and_few_are_sent_to_others(spark):
    pick = random.Random(7)
    rows = [(2024, "Cable", f"b{i}", round(pick.uniform(30, 45), 4), round(pick.uniform(-120, -80), 4)) for i in range(900)]
    rows += [(2024, "Cable", f"same{i}", *rows[i // 20][3:]) for i in range(100)]  # five buildings
    asked = spark.createDataFrame(rows, ASKED)
    _same_as_all_pairs(rows, partners.nearest_partners(asked, size=30).collect())
    many = spark.range(20_000).selectExpr("2024 as funding_year", "'Cable' as service_type", "string(id) as ben", "30 + 15 * rand(1) as latitude", "-120 + 40 * rand(2) as longitude")
    assert partners.searches_elsewhere(partners.searched_places(many, 5)).count() < 20_000


def test_job_on_given_tables(spark, sf0001):
    layers = models.stg_basic(read_raw_basic(spark, sf0001)), models.stg_services(read_raw_services(spark, sf0001))
    asked = [tuple(r) for r in partners.requests_by_applicant(*layers).collect()]
    assert asked and len({r[:3] for r in asked}) == len(asked)
    _same_as_all_pairs(asked, jobs.joint_purchase_partners(spark, sf0001).collect())
