"""Cheap estimates at scale: distinct counts, quantiles and heavy hitters in fixed memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.text import python_canonical
from filingflow.operators.sketches import heavy_hitters
from filingflow.operators.topk import top_k
from filingflow.plans.analyses import application_lines

# Relative standard deviation of the HyperLogLog++ distinct counts: a 5% error
# bound is five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters: underestimate at most N / 2001 < 0.0005 N.
HEAVY_HITTER_COUNTERS = 2_000
# Report threshold, between the share that must be reported (1%) and the
# share that must not (0.5%), allowing for the counters' underestimate.
HEAVY_HITTER_SHARE = 0.0075


def approx_distinct_entities_by_year(stg_b: DataFrame) -> DataFrame:
    """Per year, estimated distinct billed entities and applications (HyperLogLog++)."""
    rows = stg_b.where(F.col("funding_year").isNotNull())
    return rows.groupBy("funding_year").agg(
        F.approx_count_distinct("ben", DISTINCT_RSD).alias("est_entities"),
        F.approx_count_distinct("application_number", DISTINCT_RSD).alias("est_applications"))


def approx_line_quantiles(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Per year, median, 90th and 99th percentile of line items per application (sketched)."""
    lpa = application_lines(stg_b, stg_s).where(F.col("funding_year").isNotNull())
    agg = lpa.groupBy("funding_year").agg(
        F.count(F.lit(1)).alias("applications"),
        F.percentile_approx("line_items", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("funding_year", "applications", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_top_manufacturers(raw_s: DataFrame) -> DataFrame:
    """Heavy-hitter manufacturers (spellings merged) by line items, without an exact group-by."""
    hh = heavy_hitters(raw_s, "manufacturer", HEAVY_HITTER_SHARE, HEAVY_HITTER_COUNTERS,
                       normalize=python_canonical)
    return hh.select(F.col("item").alias("maker"), F.col("est").alias("est_lines"))


def approx_top_states(stg_b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most applications, by a fixed-memory distinct count per state."""
    per_state = (stg_b.where(F.col("billed_entity_state").isNotNull())
                      .groupBy("billed_entity_state")
                      .agg(F.approx_count_distinct("application_number", DISTINCT_RSD)
                           .alias("est_applications")))
    return top_k(per_state, [F.col("est_applications").desc(), F.col("billed_entity_state").asc()], k)
