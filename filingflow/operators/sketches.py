"""Fixed-memory summaries: heavy hitters by mergeable Misra-Gries counters.

Each partition summarises its values into at most ``k`` counters; the
summaries are then merged (counts added, the (k+1)-th largest subtracted,
non-positive counters dropped). A counter underestimates its value's count by
at most N / (k + 1) for N input rows, and the merge keeps that bound, so
``k`` fixes both memory and error independently of the data size or skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, count long, total long"


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    out = counts - cut
    return out[out > 0]


def partition_summaries(df: DataFrame, col: str, k: int,
                        normalize: Callable[[str], str | None] | None = None) -> DataFrame:
    """Per partition: Misra-Gries counters of ``col`` (after ``normalize``) and the row total.

    A row with an empty item carries only the partition's total count.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vals = pdf[col].dropna()
            total += len(vals)
            if vals.empty:
                continue
            vc = vals.value_counts()
            if normalize is not None:
                keys = pd.Series(vc.index.map(normalize), index=vc.index)
                vc = vc.groupby(keys.values).sum()
                vc = vc[vc.index.map(lambda x: x is not None and x != "")]
            counts = counts.add(vc, fill_value=0).astype("int64")
            counts = _reduce(counts, k)
        rows = pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"),
                             "total": 0})
        yield pd.concat([rows, pd.DataFrame({"item": [""], "count": [0], "total": [total]})])

    return df.select(col).mapInPandas(summarise, SUMMARY_SCHEMA)


def merge_summaries(summaries: DataFrame, k: int) -> DataFrame:
    """Merge partition summaries into one of at most ``k`` counters plus the global total.

    The summaries hold at most ``k`` rows per partition; adding them per item
    and cutting at the (k+1)-th largest sum are both bounded by that size.
    """
    total = summaries.agg(F.sum("total")).scalar()
    summed = (summaries.where(F.col("item") != "").groupBy("item")
                       .agg(F.sum("count").alias("count")))
    largest = summed.orderBy(F.col("count").desc()).limit(k + 1)
    cut = largest.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))).scalar()
    return (summed.select("item", (F.col("count") - cut).alias("count"))
                  .where(F.col("count") > 0).withColumn("total", total))


def heavy_hitters(df: DataFrame, col: str, share: float, k: int,
                  normalize: Callable[[str], str | None] | None = None) -> DataFrame:
    """Items whose Misra-Gries estimate reaches ``share`` of all non-NULL rows: (item, est)."""
    merged = merge_summaries(partition_summaries(df, col, k, normalize), k)
    return (merged.where(F.col("count") >= F.col("total") * F.lit(share))
                  .select("item", F.col("count").alias("est")))
