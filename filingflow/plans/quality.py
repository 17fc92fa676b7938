"""Data-quality checks and the gate that decides whether reports may be published.

Each pass/fail check is one distributed aggregate returning one row. The gate
evaluates all three, even after a failure, and only its three verdict rows
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.shares import with_share_of_total
from filingflow.schemas import APPLICATION_YEAR_KEY

# Verdicts and the names under which each check reports.
PASS, FAIL = "PASS", "FAIL"
UNIQUE_KEY_CHECK = "stg_basic_pk_uniqueness"
REFERENCES_CHECK = "referential_integrity"
NOT_NULL_CHECK = "critical_nulls"
DISTRIBUTION_CHECK = "form_version_distribution"


class QualityGateFailed(RuntimeError):
    """Raised when a refresh's quality gate fails; carries the verdict rows."""

    def __init__(self, rows):
        super().__init__("quality gate failed: " + ", ".join(
            f"{r['check_name']}={r['violations']}" for r in rows if r["status"] != PASS))
        self.rows = rows


def _status(c):
    return F.when(c == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


def check_unique_key(stg_b: DataFrame) -> DataFrame:
    """Application numbers (NULL one value) that occur on more than one staged row."""
    dupes = stg_b.groupBy("application_number").count().where(F.col("count") > 1)
    agg = dupes.agg(F.count(F.lit(1)).alias("duplicate_count"))
    return agg.select(F.lit(UNIQUE_KEY_CHECK).alias("check_name"), "duplicate_count",
                      _status(F.col("duplicate_count")).alias("status"))


def check_references(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Staged line items without a staged application of equal number and year.

    Lines are counted per key first; the anti join then sees one row per key.
    Lines with a NULL key never match, so they count as orphans.
    """
    per_key = stg_s.groupBy(*APPLICATION_YEAR_KEY).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(stg_b.select(*APPLICATION_YEAR_KEY), APPLICATION_YEAR_KEY, "left_anti")
    agg = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphaned_services_count"))
    return agg.select(F.lit(REFERENCES_CHECK).alias("check_name"), "orphaned_services_count",
                      _status(F.col("orphaned_services_count")).alias("status"))


def check_not_null(stg_b: DataFrame) -> DataFrame:
    """NULL application numbers and years among staged rows; both NULL on an empty input."""
    agg = stg_b.agg(
        F.sum(F.when(F.col("application_number").isNull(), 1).otherwise(0)).cast("long")
        .alias("null_application_numbers"),
        F.sum(F.when(F.col("funding_year").isNull(), 1).otherwise(0)).cast("long")
        .alias("null_funding_years"),
    )
    ok = (F.col("null_application_numbers") == 0) & (F.col("null_funding_years") == 0)
    return agg.select(F.lit(NOT_NULL_CHECK).alias("check_name"), "null_application_numbers",
                      "null_funding_years",
                      F.when(F.coalesce(ok, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))
                      .alias("status"))


def version_distribution(raw_b: DataFrame) -> DataFrame:
    """Raw application rows per exact ``form_version`` (NULL its own row), with shares."""
    counts = raw_b.groupBy("form_version").agg(F.count(F.lit(1)).alias("count"))
    shared = with_share_of_total(counts, "count", "percentage")
    return (shared.select(F.lit(DISTRIBUTION_CHECK).alias("check_name"), "form_version",
                          "count", "percentage")
                  .orderBy(F.col("count").desc(), F.col("form_version").asc_nulls_last()))


def quality_gate(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """The three pass/fail checks as (check_name, violations, status)."""
    u = check_unique_key(stg_b).select("check_name", F.col("duplicate_count").alias("violations"),
                                       "status")
    r = check_references(stg_b, stg_s).select(
        "check_name", F.col("orphaned_services_count").alias("violations"), "status")
    n = check_not_null(stg_b).select(
        "check_name", (F.col("null_application_numbers") + F.col("null_funding_years"))
        .alias("violations"), "status")
    return u.unionByName(r).unionByName(n)


def gate_passed(verdict_rows) -> bool:
    """True when no collected verdict row has status FAIL."""
    return all(r["status"] != FAIL for r in verdict_rows)
