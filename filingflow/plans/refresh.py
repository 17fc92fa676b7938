"""The gated refresh: load, rebuild, check, and publish reports only when every check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.plans import intake, layers, loads
from filingflow.plans.quality import QualityGateFailed
from filingflow.schemas import BASIC_LOAD_COLUMNS, BASIC_RESOURCE, SERVICE_COLUMNS, SERVICES_RESOURCE
from filingflow.sources import pages as api


def refresh(spark: SparkSession, landed_pages: DataFrame, raw_basic_path: str,
            raw_services_path: str, layer_root: str, report_root: str,
            floor: int | None = intake.DEFAULT_FLOOR, raise_on_failure: bool = True
            ) -> layers.RefreshOutcome:
    """:func:`refresh_records` with the records of landed pages."""
    return refresh_records(
        spark, api.decode_records(landed_pages, BASIC_RESOURCE), api.decode_records(landed_pages, SERVICES_RESOURCE),
        raw_basic_path, raw_services_path, layer_root, report_root, floor, raise_on_failure)


def refresh_records(spark: SparkSession, basic: DataFrame, services: DataFrame, raw_basic_path: str,
                    raw_services_path: str, layer_root: str, report_root: str,
                    floor: int | None = intake.DEFAULT_FLOOR, raise_on_failure: bool = True
                    ) -> layers.RefreshOutcome:
    """Run the whole refresh in the order the layers depend on each other.

    1. Replace the batch's years in both raw tables (year floor applied).
    2. Rebuild the three layers in full from the new raw tables.
    3. Evaluate the three checks on the stored layers.
    4. Publish the seven reports, all at once, only when no check fails.

    Layers are replaced before the checks, so a failed gate withholds only
    the reports. On failure :class:`QualityGateFailed` is raised (carrying the
    outcome) unless ``raise_on_failure`` is false.
    """
    raw_b = loads.replace_years(spark, raw_basic_path, intake.year_floor_filter(basic, floor), BASIC_LOAD_COLUMNS)
    raw_s = loads.replace_years(spark, raw_services_path, intake.year_floor_filter(services, floor), SERVICE_COLUMNS)
    return rebuild_and_publish(spark, raw_b, raw_s, layer_root, report_root, raise_on_failure)


def refresh_increment(spark: SparkSession, basic: DataFrame, services: DataFrame, raw_basic_path: str,
                      raw_services_path: str, layer_root: str, report_root: str) -> layers.RefreshOutcome:
    """Merge new records into both raw tables by version, whatever their year; then as :func:`refresh_records`.

    Applying the same records again changes nothing.
    """
    raw_b = loads.upsert_versions(spark, raw_basic_path, loads.with_version_key(basic), BASIC_LOAD_COLUMNS, one_per_key=True)
    raw_s = loads.upsert_versions(spark, raw_services_path, loads.with_version_key(services), SERVICE_COLUMNS, one_per_key=False)
    return rebuild_and_publish(spark, raw_b, raw_s, layer_root, report_root)


def records_per_year(batches: list[DataFrame]) -> DataFrame:
    """Records of all batches per integer funding year, as ``new_records``."""
    out = None
    for batch in batches:
        years = batch.select(F.trim("funding_year").try_cast("int").alias("funding_year"))
        out = years if out is None else out.unionByName(years)
    return out.where("funding_year is not null").groupBy("funding_year").agg(F.count("*").alias("new_records"))


def rebuild_and_publish(spark: SparkSession, raw_b: DataFrame, raw_s: DataFrame, layer_root: str,
                        report_root: str, raise_on_failure: bool = True) -> layers.RefreshOutcome:
    """Steps 2 to 4 of :func:`refresh_records`."""
    paths = layers.LayerPaths(layer_root)
    counts = layers.materialize_layers(spark, raw_b, raw_s, paths)
    verdict, passed = layers.run_gate(spark, paths)
    outcome = layers.RefreshOutcome(verdict, passed,
                                    layer_rows={r["layer"]: r["rows"] for r in counts.collect()})
    if passed:
        outcome.report_root = layers.publish_reports(spark, paths, raw_b, report_root)
    elif raise_on_failure:
        err = QualityGateFailed([r.asDict() for r in verdict.collect()])
        err.outcome = outcome
        raise err
    return outcome
