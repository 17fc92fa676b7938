"""Exact order statistics per group without gathering a group in one task.

``kth_values`` finds, for each requested (group, rank), the value holding that
rank in ascending order. It narrows a value range with histograms whose bucket
width shrinks level by level (for example a day, then a second, then a
microsecond): each level is one distributed aggregate over the rows still in
range, producing at most ``buckets per level`` rows per target. No level
collects the values of a group, so a group holding a third of all rows costs
the same as any other. Values meet the ranges by a broadcast, as long as the
targets are few, so they are not shuffled by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.operators.joins import broadcast_if_small
from filingflow.sources.tables import shared_dir


def kth_values(df: DataFrame, groups: Sequence[str], value: str, targets: DataFrame,
               widths: Sequence[int]) -> DataFrame:
    """Value of rank ``k`` (1-based, ascending) per target row.

    ``df`` holds ``groups`` and an integral ``value`` column (NULLs ignored).
    ``targets`` holds ``groups`` and ``k``. ``widths`` are decreasing bucket
    widths ending in 1. Returns ``groups``, ``k`` and ``value``.
    """
    groups = list(groups)
    shared_dir(df.sparkSession)
    vals = df.select(*groups, F.col(value).cast("long").alias("__v")).where(F.col("__v").isNotNull())
    # State per target: the value range [lo, hi) still holding rank k, and the
    # number of the group's values below lo.
    state = targets.select(*groups, "k", F.lit(None).cast("long").alias("lo"),
                           F.lit(None).cast("long").alias("hi"), F.lit(0).cast("long").alias("below")).checkpoint()
    for width in widths:
        ranges = state.select(*[F.col(g).alias(f"__r_{g}") for g in groups], "lo", "hi").distinct()
        cand = vals.join(broadcast_if_small(ranges), [vals[g].eqNullSafe(ranges[f"__r_{g}"]) for g in groups], "inner").where(
            (F.col("lo").isNull() | (F.col("__v") >= F.col("lo")))
            & (F.col("hi").isNull() | (F.col("__v") < F.col("hi"))))
        hist = (cand.groupBy(*groups, "lo", "hi",
                             F.floor(F.col("__v") / F.lit(width)).cast("long").alias("b"))
                    .agg(F.count(F.lit(1)).alias("n")))
        w = Window.partitionBy(*groups, "lo", "hi").orderBy("b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("cum", F.sum("n").over(w))
        s = state.alias("s")
        h = hist.alias("h")
        cond = [F.col(f"s.{g}").eqNullSafe(F.col(f"h.{g}")) for g in groups] + [
            F.col("s.lo").eqNullSafe(F.col("h.lo")), F.col("s.hi").eqNullSafe(F.col("h.hi")),
            (F.col("s.below") + F.col("h.cum")) >= F.col("s.k"),
            (F.col("s.below") + F.col("h.cum") - F.col("h.n")) < F.col("s.k")]
        state = s.join(h, cond, "inner").select(
            *[F.col(f"s.{g}").alias(g) for g in groups], F.col("s.k").alias("k"),
            (F.col("h.b") * F.lit(width)).alias("lo"), ((F.col("h.b") + 1) * F.lit(width)).alias("hi"),
            (F.col("s.below") + F.col("h.cum") - F.col("h.n")).alias("below"))
        state = state.checkpoint(eager=True)
    return state.select(*groups, "k", F.col("lo").alias(value))
