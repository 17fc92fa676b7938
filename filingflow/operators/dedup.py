"""Keep the preferred row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], wide: bool = False) -> DataFrame:
    """One row per distinct key (NULL one value): the first row in ``order``.

    Written as ``row_number() = 1`` so Catalyst plans a ``WindowGroupLimit``
    on both sides of the shuffle: each map task already keeps a single row per
    key, so a key that holds a third of the table sends one row per task across
    the network, not a third of the table.

    A map task sorts all its rows for that. ``wide`` rows, read straight from files, are first dealt to
    tasks of even size, since what a task reads from a file may be too large to sort in memory.
    They are dealt by a hash of the key: dealt by the key itself, a frequent key would stay in one task.
    """
    if wide:
        df = df.withColumn("__deal", F.xxhash64(*keys)).hint("rebalance", "__deal").drop("__deal")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))
