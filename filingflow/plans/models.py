"""Staged layers and the mart.

* ``stg_basic``: one row per application number, its preferred version.
* ``stg_services``: every line item of every version, year typed.
* ``mart``: every line item attached to its staged application, plus one
  NULL-padded row per application without line items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.casts import year_int
from filingflow.operators.dedup import keep_first_per_key
from filingflow.operators.joins import attach_children, count_children
from filingflow.schemas import (
    APPLICATION_YEAR_KEY, BASIC_COLUMNS, MART_APPLICATION_COLUMNS, MART_LINE_COLUMNS,
    REPORT_COLUMNS, SERVICE_COLUMNS,
)

# Preference order of form versions: exact, case-sensitive text.
CURRENT = "Current"
ORIGINAL = "Original"


def version_rank(c: str = "form_version") -> Column:
    """1 for exactly 'Current', 2 for exactly 'Original', 3 for anything else or NULL."""
    return (F.when(F.col(c) == CURRENT, 1)
             .when(F.col(c) == ORIGINAL, 2)
             .otherwise(3))


def stg_basic(raw_basic: DataFrame, columns: list[str] = BASIC_COLUMNS) -> DataFrame:
    """One row per application number (NULL one value): ``columns`` of its preferred version.

    Preference: the lowest version rank, then the latest
    ``last_modified_datetime`` (NULL last), then the latest funding year (NULL
    last). Any further tie is broken by the report columns and then by all others,
    so the result does not depend on partitioning or on the order rows arrive in,
    and every job sees the same version. Unless other columns are asked for,
    only the report columns are read, sorted and shuffled. Years are *not* filtered first: a number filed in two years
    survives once. Every row's year is cast strictly, so malformed text fails
    the job even on a row that loses.
    """
    others = [] if set(columns) <= set(REPORT_COLUMNS) else [c for c in BASIC_COLUMNS if c not in REPORT_COLUMNS]
    rest = [c for c in REPORT_COLUMNS if c != "application_number"] + others
    read = dict.fromkeys(["application_number", *rest, "last_modified_datetime"])
    ranked = raw_basic.select(*read).withColumn("__year", year_int("funding_year"))
    order = [version_rank().asc(), F.col("last_modified_datetime").desc_nulls_last(),
             F.col("__year").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    best = keep_first_per_key(ranked, ["application_number"], order, wide=bool(others))
    return best.select(*[F.col("__year").alias(c) if c == "funding_year" else F.col(c)
                         for c in columns])


def stg_services(raw_services: DataFrame) -> DataFrame:
    """Every raw line item, repeats kept, with the funding year typed strictly."""
    return raw_services.select(*[year_int(c).alias(c) if c == "funding_year" else F.col(c)
                                 for c in SERVICE_COLUMNS])


def mart(stg_b: DataFrame, stg_s: DataFrame, match_version: bool = False) -> DataFrame:
    """Line items attached to staged applications on (number, year).

    Lines of every version match unless ``match_version`` is set, in which case
    a line must also carry the application's own ``form_version`` (NULL equal
    to NULL). The mart's ``form_version`` is always the application's.
    """
    return attach_children(
        stg_b, stg_s, APPLICATION_YEAR_KEY, MART_APPLICATION_COLUMNS, MART_LINE_COLUMNS,
        null_safe=("form_version",) if match_version else (),
    )


def latest_year(stg_b: DataFrame) -> Column:
    """The greatest non-NULL funding year among staged applications, as a scalar subquery."""
    return stg_b.agg(F.max("funding_year")).scalar()


def latest_year_mart(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Mart rows of the latest staged funding year (none when there is no year)."""
    y = latest_year(stg_b)
    return mart(stg_b.where(F.col("funding_year") == y),
                stg_s.where(F.col("funding_year") == y))


def lines_per_application(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Line items per staged application (0 when none).

    Lines are counted per (number, year) before the join, so the join sees one
    row per key on each side however skewed the line items are.
    """
    counts = count_children(stg_s, APPLICATION_YEAR_KEY, "line_items")
    return (stg_b.select("application_number", "funding_year")
                 .join(counts, APPLICATION_YEAR_KEY, "left")
                 .select("application_number", "funding_year",
                         F.coalesce("line_items", F.lit(0).cast("long")).alias("line_items")))
