"""Global row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.sources.tables import shared_dir


def ranked(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add each row's place (from 0) in the order of ``order``, gapless over the table.

    Rows are sorted in range partitions and stored once by a checkpoint, so the
    ranges are drawn a single time. A partition's first place is the number of
    rows before it: one number per partition. End ``order`` with a unique column, or
    rows with equal keys share one partition.
    """
    shared_dir(rows.sparkSession)
    stored = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = stored.withColumn("__at", F.monotonically_increasing_id())
    part = F.shiftright("__at", 33).alias("__part")
    sizes = placed.groupBy(part).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select(F.col("__part").alias("__of"), before.alias("__first"))
    return (placed.join(F.broadcast(firsts), F.shiftright("__at", 33) == F.col("__of"))
            .withColumn(name, F.col("__first") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("__at", "__of", "__first"))
