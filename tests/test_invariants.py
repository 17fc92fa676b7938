"""Laws of the models on generated inputs: dedup and mart against brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filingflow.plans import models
from filingflow.schemas import BASIC_COLUMNS, SERVICE_COLUMNS

NUMS = st.sampled_from(["1", "2", "3", None])
YEARS = st.sampled_from(["2024", "2025", None])
VERSIONS = st.sampled_from(["Original", "Current", "current", None])
STAMPS = st.sampled_from(["2025-01-01T00:00:00.000", "2025-02-01T00:00:00.000", None])
NAMES = st.sampled_from(["a", "b", None])

APP = st.tuples(NUMS, YEARS, VERSIONS, STAMPS, NAMES)
LINE = st.tuples(NUMS, YEARS, VERSIONS, NAMES)


def _basic_df(spark, rows, parts):
    data = []
    for n, y, v, ts, name in rows:
        d = dict.fromkeys(BASIC_COLUMNS)
        d.update(application_number=n, funding_year=y, form_version=v, last_modified_datetime=ts,
                 billed_entity_name=name)
        data.append(tuple(d[c] for c in BASIC_COLUMNS))
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in BASIC_COLUMNS))
    return df.repartition(parts)


def _lines_df(spark, rows):
    data = []
    for n, y, v, t in rows:
        d = dict.fromkeys(SERVICE_COLUMNS)
        d.update(application_number=n, funding_year=y, form_version=v, service_type=t)
        data.append(tuple(d[c] for c in SERVICE_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SERVICE_COLUMNS))


def _rank(v):
    return 1 if v == "Current" else 2 if v == "Original" else 3


def _brute_stg(rows):
    """Preferred row per number: smallest rank, then latest stamp, then latest year."""
    best = {}
    for r in rows:
        cur = best.get(r[0])
        if cur is None or _cmp_key(r) < _cmp_key(cur):
            best[r[0]] = r
    return best


def _cmp_key(r):
    _, y, v, ts, name = r
    ts_key = (1,) if ts is None else (0, tuple(-b for b in ts.encode()))
    year_key = (1,) if y is None else (0, -int(y))
    rest = tuple((0, "") if x is None else (1, x) for x in (name, y, ts, v))
    return (_rank(v), ts_key, year_key, rest)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(APP, max_size=12), parts=st.integers(1, 5))
def test_dedup_is_partition_independent_idempotent_and_picks_the_preferred_row(spark, rows, parts):
    got = models.stg_basic(_basic_df(spark, rows, parts))
    one = sorted(map(tuple, got.collect()), key=str)
    other = sorted(map(tuple, models.stg_basic(_basic_df(spark, rows, 1)).collect()), key=str)
    assert one == other
    keys = [r[0] for r in one]
    assert len(keys) == len(set(keys)) == len({r[0] for r in rows})
    want = _brute_stg(rows)
    by_num = {r["application_number"]: r for r in got.collect()}
    for n, r in want.items():
        g = by_num[n]
        assert (g["form_version"], g["last_modified_datetime"]) == (r[2], r[3])
        assert g["funding_year"] == (None if r[1] is None else int(r[1]))
    again = models.stg_basic(got.withColumn("funding_year", got["funding_year"].cast("string")))
    assert sorted(map(tuple, again.collect()), key=str) == one


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(apps=st.lists(APP, max_size=10), lines=st.lists(LINE, max_size=14))
def test_mart_rows_are_matched_lines_plus_childless_applications(spark, apps, lines):
    stg_b = models.stg_basic(_basic_df(spark, apps, 2))
    stg_s = models.stg_services(_lines_df(spark, lines))
    for match in (False, True):
        mart = models.mart(stg_b, stg_s, match_version=match).collect()
        staged = [(r["application_number"], r["funding_year"], r["form_version"]) for r in stg_b.collect()]
        typed = [(n, None if y is None else int(y), v, t) for n, y, v, t in lines]
        matched = Counter()
        childless = 0
        for n, y, v in staged:
            hits = [t for ln, ly, lv, t in typed if n is not None and y is not None and ln == n
                    and ly == y and (not match or lv == v)]
            matched[(n, y)] += len(hits)
            childless += not hits
        assert len(mart) == sum(matched.values()) + childless
