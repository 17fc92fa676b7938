"""Connected components against a brute-force union-find."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filingflow import jobs
from filingflow.operators.components import connected_components
from tests.conftest import data_dir


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_chain_and_star(spark):
    # A long chain (many rounds without pointer jumping), a star, and an isolated node.
    chain = [(f"c{i:03d}", f"k{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"k{i}") for i in range(60)]
    star = [(f"s{i:03d}", "hub") for i in range(200)]
    nodes = sorted({n for n, _ in chain + star} | {"zz"})
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(chain + star, "node string, key string")).collect()}
    assert all(got[f"c{i:03d}"] == "c000" for i in range(61))
    assert all(got[f"s{i:03d}"] == "s000" for i in range(200))
    assert got["zz"] == "zz"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, folder):
    base = data_dir(folder)
    stg = jobs.stg_basic(spark, base).where(F.col("application_number").isNotNull()).collect()
    nodes = [r["application_number"] for r in stg]
    by_key = {}
    for r in stg:
        keys = []
        if r["ben"] is not None:
            keys.append("b" + r["ben"])
        for c in ("contact_email", "authorized_person_email"):
            if r[c] is not None:
                keys.append("m" + r[c].strip(" ").lower())
        for k in keys:
            by_key.setdefault(k, []).append(r["application_number"])
    pairs = [(v[0], x) for v in by_key.values() for x in v[1:]]
    comp = _union_find(nodes, pairs)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = sorted((n, comp[n], size[comp[n]]) for n in nodes)
    got = sorted(tuple(r) for r in jobs.shared_contact_clusters(spark, base).collect())
    assert got == want
