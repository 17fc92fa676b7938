"""Neighbours and positions within ordered groups, against a brute-force walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from filingflow.operators.sequences import with_neighbours


def _brute(rows):
    by_group = {}
    for g, t, v in rows:
        by_group.setdefault(g, []).append((t, v))
    out = {}
    for g, items in by_group.items():
        items.sort(key=lambda x: x[0])
        for i, (t, v) in enumerate(items):
            prev = items[i - 1][1] if i else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            out[(g, t)] = (prev, nxt, i + 1, len(items))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_groups_spanning_many_partitions(spark, partitions):
    rnd = random.Random(5)
    # Made-up rows: one group holds most of them, a NULL group and a few small ones.
    rows = [("hot", t, f"v{rnd.randint(0, 3)}") for t in range(400)]
    rows += [(None, t, f"n{t}") for t in range(5)] + [(f"g{i}", t, "x") for i in range(6) for t in range(3)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, t int, v string")
    got = with_neighbours(df, ["g"], [F.col("t").asc()], ["v"], partitions=partitions, positions=True)
    want = _brute(rows)
    res = got.collect()
    assert len(res) == len(rows)
    for r in res:
        assert (r["prev_v"], r["next_v"], r["position"], r["group_rows"]) == want[(r["g"], r["t"])]


def test_neighbours_across_partition_seams_of_a_large_table(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("g"), F.col("id").alias("t"), F.repeat(F.lit("x"), 20).alias("extra"))
    found = with_neighbours(rows, ["g"], [F.col("t")], ["t"], partitions=8)
    wrong = found.where("not (prev_t <=> if(t = 0, null, t - 1)) or not (next_t <=> if(t = 199999, null, t + 1))")
    assert wrong.count() == 0
