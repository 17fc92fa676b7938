"""Neighbours and positions within ordered groups, balanced however large a group is.

A window partitioned by a group key runs each group in one task, so a group
holding a third of the rows would hold a third of the work. Here the rows are
instead range-partitioned on the group *and* order columns, which spreads a
large group over many partitions of similar size. Windows then run within
each range partition, and the seams between partitions are stitched from the
first and last row of every partition: at most two rows per partition, a size
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.sources.tables import shared_dir

PID = "__pid"


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def with_neighbours(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    carry: Sequence[str], partitions: int | None = None,
                    positions: bool = False) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``, and ``has_prev``/``has_next``.

    ``order`` must order rows fully within a group wherever the carried values
    differ. With ``positions``, also add ``position`` (1-based within the
    group, ties numbered consecutively) and ``group_rows``.
    """
    group, carry = list(group), list(carry)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Stored once: the boundaries come from a sample, so rows and seams must share one partitioning.
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *keys).withColumn(PID, F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(PID).orderBy(*keys)
    fields = list(dict.fromkeys(group + carry))
    local = ranged.select(
        "*",
        *[F.lag(c).over(w).alias(f"__lp_{c}") for c in fields],
        *[F.lead(c).over(w).alias(f"__ln_{c}") for c in fields],
        F.row_number().over(w).alias("__lrn"),
        F.count(F.lit(1)).over(Window.partitionBy(PID)).alias("__lcnt"))
    # Seams: the first and last row of each range partition.
    firsts = local.where(F.col("__lrn") == 1).select(
        F.col(PID).alias("__fp"), F.lit(True).alias("__f_present"),
        *[F.col(c).alias(f"__f_{c}") for c in fields])
    lasts = local.where(F.col("__lrn") == F.col("__lcnt")).select(
        F.col(PID).alias("__lp"), F.lit(True).alias("__l_present"),
        *[F.col(c).alias(f"__l_{c}") for c in fields])
    seams = firsts.join(lasts, firsts["__fp"] == lasts["__lp"], "full").select(
        F.coalesce("__fp", "__lp").alias(PID), *firsts.columns[1:], *lasts.columns[1:])
    sw = Window.orderBy(PID)
    seams = seams.select(
        PID,
        F.coalesce(F.lag("__l_present").over(sw), F.lit(False)).alias("__bp_present"),
        F.coalesce(F.lead("__f_present").over(sw), F.lit(False)).alias("__bn_present"),
        *[F.lag(f"__l_{c}").over(sw).alias(f"__bp_{c}") for c in fields],
        *[F.lead(f"__f_{c}").over(sw).alias(f"__bn_{c}") for c in fields])
    j = local.join(F.broadcast(seams), PID, "left")
    first_here, last_here = F.col("__lrn") == 1, F.col("__lrn") == F.col("__lcnt")
    prev_same = F.when(first_here, F.coalesce(F.col("__bp_present"), F.lit(False))
                       & _same(group, "", "__bp_")).otherwise(_same(group, "", "__lp_"))
    next_same = F.when(last_here, F.coalesce(F.col("__bn_present"), F.lit(False))
                       & _same(group, "", "__bn_")).otherwise(_same(group, "", "__ln_"))
    out = j.select(
        "*",
        *[F.when(prev_same, F.when(first_here, F.col(f"__bp_{c}")).otherwise(F.col(f"__lp_{c}")))
          .alias(f"prev_{c}") for c in carry],
        *[F.when(next_same, F.when(last_here, F.col(f"__bn_{c}")).otherwise(F.col(f"__ln_{c}")))
          .alias(f"next_{c}") for c in carry],
        prev_same.alias("has_prev"), next_same.alias("has_next"))
    if positions:
        out = _add_positions(out, group, keys)
    drop = [c for c in out.columns if c.startswith("__") and c not in df.columns]
    return out.drop(*drop)


def _add_positions(rows: DataFrame, group: list[str], keys: list[Column]) -> DataFrame:
    """Position within the group across range partitions, and the group's size."""
    wl = Window.partitionBy(PID, *group).orderBy(*keys)
    rows = rows.withColumn("__gpos", F.row_number().over(wl))
    # Rows of the group in earlier partitions: only groups crossing a seam
    # have any, so the per-(partition, group) counts needed are at most two
    # per partition.
    per_part = (rows.where((F.col("__lrn") == 1) | (F.col("__lrn") == F.col("__lcnt")))
                    .select(PID, *group).distinct())
    counts = (rows.join(F.broadcast(per_part), [rows[PID] == per_part[PID]]
                        + [rows[g].eqNullSafe(per_part[g]) for g in group], "left_semi")
                  .groupBy(PID, *group).agg(F.count(F.lit(1)).alias("__n")))
    cw = Window.partitionBy(*group).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PID, *group, F.coalesce(F.sum("__n").over(cw), F.lit(0)).alias("__off"))
    o = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in [PID] + group], "__off")
    cond = [rows[PID] == o[f"__o_{PID}"]] + [rows[g].eqNullSafe(o[f"__o_{g}"]) for g in group]
    rows = rows.join(F.broadcast(o), cond, "left")
    totals = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("group_rows"))
    t = totals.select(*[F.col(g).alias(f"__t_{g}") for g in group], "group_rows")
    rows = rows.join(t, [rows[g].eqNullSafe(t[f"__t_{g}"]) for g in group], "inner")
    return rows.withColumn("position", (F.col("__gpos") + F.coalesce("__off", F.lit(0))).cast("int"))
