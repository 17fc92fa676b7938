"""Builders of small raw tables for tests."""

from __future__ import annotations

from filingflow.schemas import BASIC_COLUMNS, SERVICE_COLUMNS


def basic_rows(spark, rows):
    """Application rows from (number, year, version, name, state[, last_modified]) tuples."""
    out = []
    for r in rows:
        d = dict.fromkeys(BASIC_COLUMNS)
        d.update(application_number=r[0], funding_year=r[1], form_version=r[2],
                 billed_entity_name=r[3], billed_entity_state=r[4])
        if len(r) > 5:
            d["last_modified_datetime"] = r[5]
        out.append(tuple(d[c] for c in BASIC_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in BASIC_COLUMNS))


def line_rows(spark, rows):
    """Line items from (number, year, version, category, type) tuples."""
    out = []
    for r in rows:
        d = dict.fromkeys(SERVICE_COLUMNS)
        d.update(application_number=r[0], funding_year=r[1], form_version=r[2],
                 service_category=r[3], service_type=r[4])
        out.append(tuple(d[c] for c in SERVICE_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in SERVICE_COLUMNS))
