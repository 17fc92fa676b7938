"""Exact k-th values per group against sorting, with one group holding most rows."""

from __future__ import annotations

import random

from filingflow.operators.quantiles import kth_values


def test_kth_values_match_sorting(spark):
    rnd = random.Random(11)
    # Made-up values: a dominant group, a NULL group, negatives and repeats.
    rows = [("hot", rnd.randint(-5_000_000, 90_000_000)) for _ in range(3000)]
    rows += [(None, rnd.randint(0, 1000)) for _ in range(40)] + [("small", v) for v in (7, 7, 3, 9)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    targets = [(g, k) for g, vs in groups.items() for k in (1, (len(vs) + 1) // 2, len(vs))]
    tdf = spark.createDataFrame(targets, "g string, k long")
    got = {(r["g"], r["k"]): r["v"] for r in kth_values(df, ["g"], "v", tdf, [1_000_000, 1_000, 1]).collect()}
    for g, k in targets:
        assert got[(g, k)] == sorted(groups[g])[k - 1], (g, k)
