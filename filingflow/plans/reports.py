"""The seven report tables.

Every report reads the staged layers (or, for the amendment rate, the raw
applications) and returns a small ordered DataFrame. Mart-based reports
pre-aggregate line items per (number, year) before joining them to
applications: the answer is the same as aggregating the row-level mart, but a
single application holding a tenth of all line items becomes one row per map
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.ratios import rounded_pct, rounded_ratio
from filingflow.operators.shares import with_share_of_total
from filingflow.operators.topk import top_k
from filingflow.plans.models import CURRENT, ORIGINAL, latest_year, lines_per_application
from filingflow.schemas import APPLICATION_YEAR_KEY

CATEGORY_ONE = "Category 1"
CATEGORY_TWO = "Category 2"


def volume_by_year(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Per funding year: distinct applications and mean line items per application.

    ``stg_basic`` holds one row per application number, so the distinct count
    of non-NULL numbers in a year is a plain non-NULL count.
    """
    lpa = lines_per_application(stg_b, stg_s)
    agg = lpa.groupBy("funding_year").agg(
        F.count("application_number").alias("unique_applications"),
        F.sum("line_items").alias("__lines"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return (agg.select("funding_year", "unique_applications",
                       rounded_ratio("__lines", "__rows").alias("avg_line_items_per_application"))
               .orderBy(F.col("funding_year").desc_nulls_last()))


def _latest_year_lines(stg_b: DataFrame, stg_s: DataFrame, by: list[str],
                       where=None) -> DataFrame:
    """Line counts of the latest year per (number, year, *by), matched to applications."""
    y = latest_year(stg_b)
    lines = stg_s.where(F.col("funding_year") == y)
    if where is not None:
        lines = lines.where(where)
    counts = lines.groupBy(*APPLICATION_YEAR_KEY, *by).agg(F.count(F.lit(1)).alias("n"))
    apps = stg_b.where(F.col("funding_year") == y).select(*APPLICATION_YEAR_KEY)
    return counts.join(apps, APPLICATION_YEAR_KEY, "left_semi")


def top_service_types(stg_b: DataFrame, stg_s: DataFrame, k: int = 10) -> DataFrame:
    """Latest year: the ``k`` most requested service types and their share of all typed lines."""
    per_key = _latest_year_lines(stg_b, stg_s, ["service_type"], F.col("service_type").isNotNull())
    per_type = per_key.groupBy("service_type").agg(F.sum("n").alias("request_count"))
    shared = with_share_of_total(per_type, "request_count", "percentage")
    return top_k(shared, [F.col("request_count").desc(), F.col("service_type").asc()], k)


def category_split(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Per funding year: mart lines in exactly 'Category 1' and 'Category 2', counts and shares."""
    lines = stg_s.where(F.col("service_category").isin(CATEGORY_ONE, CATEGORY_TWO))
    per_key = lines.groupBy(*APPLICATION_YEAR_KEY).agg(
        F.count_if(F.col("service_category") == CATEGORY_ONE).alias("c1"),
        F.count_if(F.col("service_category") == CATEGORY_TWO).alias("c2"),
    )
    matched = per_key.join(stg_b.select(*APPLICATION_YEAR_KEY), APPLICATION_YEAR_KEY, "left_semi")
    per_year = matched.groupBy("funding_year").agg(
        F.sum("c1").alias("category_one_count"), F.sum("c2").alias("category_two_count"))
    total = F.col("category_one_count") + F.col("category_two_count")
    return (per_year.select(
                "funding_year", "category_one_count", "category_two_count",
                rounded_pct("category_one_count", total).alias("category_one_pct"),
                rounded_pct("category_two_count", total).alias("category_two_pct"))
            .orderBy(F.col("funding_year").desc_nulls_last()))


def top_states(stg_b: DataFrame, k: int = 10) -> DataFrame:
    """All years: the ``k`` states (exact text) with the most staged applications."""
    per_state = (stg_b.where(F.col("billed_entity_state").isNotNull())
                      .groupBy("billed_entity_state")
                      .agg(F.count("application_number").alias("application_count")))
    return top_k(per_state, [F.col("application_count").desc(),
                             F.col("billed_entity_state").asc()], k)


def null_state_audit(stg_b: DataFrame) -> DataFrame:
    """Staged applications without a state; ``percentage`` is 100.0 or NULL, as first reported."""
    agg = stg_b.agg(F.count_if(F.col("billed_entity_state").isNull()).alias("n"),
                    F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.col("n").alias("applications_with_null_state"),
        F.when(F.col("n") > 0, F.lit(100.0)).otherwise(F.lit(None).cast("double")).alias("percentage"),
        rounded_pct("n", "rows").alias("pct_of_all"),
    )


def amendment_rate(raw_b: DataFrame) -> DataFrame:
    """Per funding year (text): share of (number, year) pairs with both an Original and a Current row."""
    pairs = raw_b.groupBy("application_number", "funding_year").agg(
        F.max(F.col("form_version") == ORIGINAL).alias("has_o"),
        F.max(F.col("form_version") == CURRENT).alias("has_c"),
    )
    per_year = pairs.groupBy("funding_year").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.coalesce(F.col("has_o") & F.col("has_c"), F.lit(False))).alias("amended_applications"),
    )
    return (per_year.select("funding_year", "total_applications", "amended_applications",
                            rounded_pct("amended_applications", "total_applications")
                            .alias("amendment_rate_pct"))
                    .orderBy(F.col("funding_year").desc_nulls_last()))


def top_entities(stg_b: DataFrame, stg_s: DataFrame, k: int = 10) -> DataFrame:
    """Latest year: the ``k`` billed entities (name, state) with the most typed line items.

    Applications with no typed lines still count, with 0.
    """
    y = latest_year(stg_b)
    typed = (stg_s.where((F.col("funding_year") == y) & F.col("service_type").isNotNull())
                  .groupBy(*APPLICATION_YEAR_KEY).agg(F.count(F.lit(1)).alias("n")))
    apps = (stg_b.where((F.col("funding_year") == y) & F.col("billed_entity_name").isNotNull())
                 .select(*APPLICATION_YEAR_KEY, "billed_entity_name", "billed_entity_state"))
    per_entity = (apps.join(typed, APPLICATION_YEAR_KEY, "left")
                      .groupBy("billed_entity_name", "billed_entity_state")
                      .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_line_items")))
    return top_k(per_entity, [F.col("total_line_items").desc(), F.col("billed_entity_name").asc(),
                              F.col("billed_entity_state").asc_nulls_last()], k)
