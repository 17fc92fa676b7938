"""Shares of a total, with the total computed once as a scalar subquery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.ratios import rounded_pct


def with_share_of_total(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * count / sum of all counts, rounded half up to 2 places.

    The total is an uncorrelated scalar subquery (one partial aggregate, one
    row), so no single task ever holds all the groups, unlike an empty
    ``Window.partitionBy()``.
    """
    total = df.agg(F.sum(count_col)).scalar()
    # Bound to a column first: the rounding formula reads its denominator
    # several times, and a projected subquery is evaluated once.
    return (df.withColumn("__total", total)
              .withColumn(name, rounded_pct(F.col(count_col), F.col("__total")))
              .drop("__total"))


def with_share_within(df: DataFrame, groups: Sequence[str], count_col: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * count / the count's sum within ``groups``."""
    total = F.sum(count_col).over(Window.partitionBy(*groups))
    return (df.withColumn("__total", total)
              .withColumn(name, rounded_pct(F.col(count_col), F.col("__total")))
              .drop("__total"))
