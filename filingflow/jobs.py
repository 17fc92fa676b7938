"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``raw_basic.parquet``, ``raw_services.parquet`` and
``api_pages.parquet``. Every job reads whole tables and returns a DataFrame.
Nothing is collected unless a job must decide something (the quality gate).
Jobs that store results, or that read ``stg_basic`` in several branches, write
under the session's shared folder (``spark.checkpoint.dir``), in a fresh
folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.plans import (
    analyses, backtest, changes, demand, drift, estimates, intake, layers, learned, lineage, loads, models, partners, quality, reports,
    snapshots, standard,
)
from filingflow.plans import refresh as refresh_plan
from filingflow.schemas import (
    BASIC_COLUMNS, BASIC_LOAD_COLUMNS, BASIC_RESOURCE, RAW_BASIC_SCHEMA, RAW_SERVICES_SCHEMA, REPORT_COLUMNS,
    SERVICE_COLUMNS, SERVICES_RESOURCE,
)
from filingflow.sources import incremental, paged_api, recorded
from filingflow.sources import pages as api
from filingflow.sources.tables import (
    append_history, history_path, new_run_dir, read_api_pages, read_raw_basic, read_raw_services, read_table, stored,
)


def _layers(spark: SparkSession, base_dir: str):
    """Lazy staged layers, for jobs that read ``stg_basic`` once."""
    return _applications(spark, base_dir), models.stg_services(read_raw_services(spark, base_dir))


def _applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged applications with the columns that reports read."""
    return models.stg_basic(read_raw_basic(spark, base_dir), REPORT_COLUMNS)


def _stored_layers(spark: SparkSession, base_dir: str):
    """Staged layers with ``stg_basic`` written once to the shared folder and read back.

    For jobs that read ``stg_basic`` in several branches (joins, subqueries), so
    that the dedup runs once. It is partitioned by year, so the latest-year
    reports read one partition. ``stg_services`` is a projection without a
    shuffle and stays lazy.
    """
    path = new_run_dir(spark, "stg_basic")
    stg_b, stg_s = _layers(spark, base_dir)
    stg_b.write.mode("overwrite").partitionBy("funding_year").parquet(path)
    return spark.read.schema(stg_b.schema).parquet(path).select(*stg_b.columns), stg_s


# Staged layers and the mart -------------------------------------------------

def stg_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per application number: its preferred version, year typed."""
    return models.stg_basic(read_raw_basic(spark, base_dir))


def stg_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line item of every version, year typed."""
    return models.stg_services(read_raw_services(spark, base_dir))


def mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items attached to staged applications, childless applications kept."""
    return models.mart(*_stored_layers(spark, base_dir))


def mart_match_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart with only lines of each application's own preferred version."""
    return models.mart(*_stored_layers(spark, base_dir), match_version=True)


def latest_year_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart rows of the latest staged funding year."""
    return models.latest_year_mart(*_stored_layers(spark, base_dir))


def lines_per_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items per staged application, zero included."""
    return models.lines_per_application(*_layers(spark, base_dir))


# Reports --------------------------------------------------------------------

def volume_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications and mean line items per application, per funding year."""
    return reports.volume_by_year(*_layers(spark, base_dir))


def top_service_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest year's ten most requested service types with their share."""
    return reports.top_service_types(*_stored_layers(spark, base_dir))


def category_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category 1 versus Category 2 line items per funding year."""
    return reports.category_split(*_layers(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten states with the most staged applications over all years."""
    return reports.top_states(_applications(spark, base_dir))


def null_state_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged applications without a billed-entity state."""
    return reports.null_state_audit(_applications(spark, base_dir))


def amendment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw (number, year) pairs amended from Original to Current, per year."""
    return reports.amendment_rate(read_raw_basic(spark, base_dir))


def top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest year's ten billed entities with the most typed line items."""
    return reports.top_entities(*_stored_layers(spark, base_dir))


# Checks ---------------------------------------------------------------------

def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated application numbers among staged applications."""
    return quality.check_unique_key(_applications(spark, base_dir))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged line items without a staged application of the same number and year."""
    return quality.check_references(*_layers(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged applications without a number or a year."""
    return quality.check_not_null(_applications(spark, base_dir))


def version_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw application rows per form_version value."""
    return quality.version_distribution(read_raw_basic(spark, base_dir))


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three pass/fail checks together."""
    return quality.quality_gate(*_stored_layers(spark, base_dir))


# Landed API pages -----------------------------------------------------------



class MissingPageError(RuntimeError):
    """A requested data page has no good response, so its records would be lost."""


def land_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Land the chosen good response of every data request once, then read it back.

    Fails when some data request has no good response: decoding the rest would
    silently replace a year with partial data.
    """
    missing = api.missing_responses(pages).limit(5).collect()
    if missing:
        raise MissingPageError(f"data requests without a good response: {missing}")
    api.chosen_data_pages(pages).write.mode("overwrite").partitionBy("resource").parquet(path)
    return spark.read.schema(api.LANDED_SCHEMA).parquet(path)


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return land_pages(spark, read_api_pages(spark, base_dir), new_run_dir(spark, "landed_pages"))


def page_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The response used for every requested data page, failed and truncated attempts skipped."""
    return api.page_responses(read_api_pages(spark, base_dir))


def decode_basic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text row per distinct application record, every field the API sent kept."""
    return api.decode_records(_landed(spark, base_dir), BASIC_RESOURCE)


def decode_service_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text row per distinct line-item record."""
    return api.decode_records(_landed(spark, base_dir), SERVICES_RESOURCE)


def discover_record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field name the API sent per resource, with how many records carry it."""
    return api.discover_record_keys(api.chosen_data_pages(read_api_pages(spark, base_dir)))


def source_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server-reported record counts against decoded records."""
    pages = read_api_pages(spark, base_dir)
    return api.source_count_check(pages, api.chosen_data_pages(pages))


def fetch_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each fetch's good pages cover its whole result."""
    return api.fetch_completeness(read_api_pages(spark, base_dir))


def retry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """HTTP retries per request and whether it finally succeeded."""
    return api.retry_audit(read_api_pages(spark, base_dir))


def _decoded(spark: SparkSession, base_dir: str, landed: DataFrame | None = None):
    """Decoded records of both resources, from pages landed once (partitioned by resource)."""
    landed = landed if landed is not None else _landed(spark, base_dir)
    return (api.decode_records(landed, BASIC_RESOURCE),
            api.decode_records(landed, SERVICES_RESOURCE))


def apply_year_floor(spark: SparkSession, base_dir: str, floor: int | None = intake.DEFAULT_FLOOR) -> DataFrame:
    """Decoded records of both resources at or above the year floor."""
    basic, services = _decoded(spark, base_dir)
    out = None
    for resource, recs in ((BASIC_RESOURCE, basic), (SERVICES_RESOURCE, services)):
        kept = intake.year_floor_filter(recs, floor).select(
            F.lit(resource).alias("resource"), "fetch_id", "row_id", "funding_year")
        out = kept if out is None else out.unionByName(kept)
    return out


def quarantine_bad_records(spark: SparkSession, base_dir: str,
                           floor: int | None = intake.DEFAULT_FLOOR) -> DataFrame:
    """Load the landed records that can be loaded; write the others aside with the first rule they fail."""
    basic, services = _decoded(spark, base_dir)
    root = new_run_dir(spark, "quarantine")
    rejected = None
    for resource, recs, table, columns in ((BASIC_RESOURCE, basic, "raw_basic", BASIC_LOAD_COLUMNS),
                                           (SERVICES_RESOURCE, services, "raw_services", SERVICE_COLUMNS)):
        bad = loads.load_accepted(spark, recs, f"{root}/{table}", columns, floor)
        bad = bad.select(F.lit(resource).alias("resource"), "fetch_id", "row_id", "reason")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/rejected")


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest row id loaded per fetch and resource; appended to the marks table for the next run.

    Fails when a page is missing: a mark past its records would keep every later fetch from them.
    """
    marks = api.high_water_marks(_landed(spark, base_dir))
    return append_history(spark, marks, "high_water_marks", "stored_at")


def batch_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funding years a landed batch will replace, per resource."""
    basic, services = _decoded(spark, base_dir)
    out = None
    for resource, recs in ((BASIC_RESOURCE, basic), (SERVICES_RESOURCE, services)):
        ys = intake.batch_years(intake.year_floor_filter(recs)).select(
            F.lit(resource).alias("resource"), "funding_year", "records")
        out = ys if out is None else out.unionByName(ys)
    return out


# Loads ----------------------------------------------------------------------



def _floored_batches(spark: SparkSession, base_dir: str):
    basic, services = _decoded(spark, base_dir, _landed(spark, base_dir))
    return intake.year_floor_filter(basic), intake.year_floor_filter(services)


def load_initial_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load: create the raw application table from the landed batch."""
    basic, _ = _floored_batches(spark, base_dir)
    return loads.store_table(spark, basic, new_run_dir(spark, "raw_basic"), BASIC_LOAD_COLUMNS)


def _stored_basic(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """The given raw applications as a year-partitioned table in a fresh folder."""
    path = new_run_dir(spark, "raw_basic")
    return path, loads.store_table(spark, read_raw_basic(spark, base_dir), path, BASIC_LOAD_COLUMNS)


def _stored_services(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """The given raw line items as a year-partitioned table in a fresh folder."""
    path = new_run_dir(spark, "raw_services")
    return path, loads.store_table(spark, read_raw_services(spark, base_dir), path, SERVICE_COLUMNS)


def load_basic_replace_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw applications, replacing exactly the batch's funding years."""
    b_path, _ = _stored_basic(spark, base_dir)
    basic, _ = _floored_batches(spark, base_dir)
    return loads.replace_years(spark, b_path, basic, BASIC_LOAD_COLUMNS)


def application_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each application staged after the year-replacing load, with the API response that delivered it; stored as a table."""
    path = new_run_dir(spark, "raw_basic_with_origin")
    loads.store_table(spark, read_raw_basic(spark, base_dir), path, lineage.READ)
    landed = _landed(spark, base_dir)
    batch = intake.year_floor_filter(api.decode_records(landed, BASIC_RESOURCE))
    loaded = loads.replace_years(spark, path, batch, lineage.READ)
    return stored(lineage.application_lineage(loaded, landed), "application_lineage")


def batch_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the landed batch's values differ from the stored tables', per column."""
    basic, services = (stored(batch, "landed_batch") for batch in _decoded(spark, base_dir))
    found = [drift.column_drift(*t).select(F.lit(name).alias("table_name"), "*") for name, t in (
        ("raw_basic", (read_raw_basic(spark, base_dir), basic, BASIC_COLUMNS)),
        ("raw_services", (read_raw_services(spark, base_dir), services, SERVICE_COLUMNS)))]
    return found[0].unionByName(found[1])


def load_services_replace_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload raw line items, replacing exactly the batch's funding years."""
    s_path, _ = _stored_services(spark, base_dir)
    _, services = _floored_batches(spark, base_dir)
    return loads.replace_years(spark, s_path, services, SERVICE_COLUMNS)


def upsert_basic_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed application versions into the raw table by version key."""
    b_path, _ = _stored_basic(spark, base_dir)
    basic, _ = _decoded(spark, base_dir)
    return loads.upsert_versions(spark, b_path, loads.with_version_key(basic), BASIC_LOAD_COLUMNS,
                                 one_per_key=True)


def upsert_service_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored line items of every application version the fetch delivered."""
    s_path, _ = _stored_services(spark, base_dir)
    _, services = _decoded(spark, base_dir)
    return loads.upsert_versions(spark, s_path, loads.with_version_key(services), SERVICE_COLUMNS,
                                 one_per_key=False)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per table and year before and after the year-replacing reload; appended to an audit table."""
    (b_path, b_before), (s_path, s_before) = _stored_basic(spark, base_dir), _stored_services(spark, base_dir)
    before = {"raw_basic": loads.rows_per_year(b_before).checkpoint(),
              "raw_services": loads.rows_per_year(s_before).checkpoint()}
    basic, services = (batch.checkpoint() for batch in _floored_batches(spark, base_dir))
    b_after = loads.replace_years(spark, b_path, basic, BASIC_LOAD_COLUMNS)
    s_after = loads.replace_years(spark, s_path, services, SERVICE_COLUMNS)
    audit = loads.load_audit(
        before, {"raw_basic": loads.rows_per_year(b_after), "raw_services": loads.rows_per_year(s_after)},
        {"raw_basic": intake.batch_years(basic), "raw_services": intake.batch_years(services)})
    return append_history(spark, audit, "load_audit", "audited_at")


# Reading the API ------------------------------------------------------------

#: The fetch that earlier loads came from, and the one that brings the tables up to date.
FIRST_FETCH, LATEST_FETCH = 1, 2
RESOURCES = (BASIC_RESOURCE, SERVICES_RESOURCE)


def _scan(spark: SparkSession, base_dir: str, resources: tuple[str, ...] = RESOURCES, runs: tuple[int, ...] | None = None,
          **options) -> DataFrame:
    """Records of every recorded API, read through the paged source: its source, run and resource, and ``record_json``."""
    responses = read_table(spark, base_dir, "api_recorded")
    apis = [a for a in recorded.recorded_apis(responses) if runs is None or a[1] in runs]
    return recorded.read_all(spark, recorded.store_responses(responses), apis, resources, **options)


def source_paged_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of both resources, read in full through the paged API with its retries."""
    return recorded.with_fields(_scan(spark, base_dir), ["source_id", "run_no"])


def source_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, year and version of every application record; the API sends only these fields, page after page.

    The records have no id. Equal ones are kept as often as they are sent.
    """
    found = _scan(spark, base_dir, (BASIC_RESOURCE,), select=",".join(recorded.FIELDS))
    return recorded.with_fields(found, ["source_id", "run_no"]).select("source_id", "run_no", *recorded.FIELDS)


def _new_records(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Records that the API gained since the first fetch, fetched from each resource's mark on into ``root``."""
    responses = read_table(spark, base_dir, "api_recorded")
    answers = recorded.store_responses(responses)
    apis = recorded.recorded_apis(responses)
    loaded = recorded.with_fields(recorded.read_all(spark, answers, [a for a in apis if a[1] == FIRST_FETCH], RESOURCES), ["source_id"])
    marks = {recorded.series_name(*r[:2]): r[2] for r in loaded.groupBy("source_id", "resource").agg(F.max("row_id")).collect()}
    latest = [a for a in apis if a[1] == LATEST_FETCH]

    def read(after: dict[str, str], pages: int) -> DataFrame:
        return recorded.with_fields(recorded.read_all(spark, answers, latest, RESOURCES, after, max_pages=pages), ["source_id"])

    asked = [recorded.series_name(source_id, resource) for source_id, _, _ in latest for resource in RESOURCES]
    return incremental.fetch_each_after(spark, read, {name: marks.get(name) for name in asked}, F.concat_ws("/", "source_id", "resource"), root)


def _store_marks(spark: SparkSession, records: DataFrame) -> None:
    """Append the marks that the records reach to the marks table, for the next fetch."""
    marks = records.groupBy("source_id", "resource").agg(F.max("row_id").alias("mark"))
    append_history(spark, marks, "api_marks", "stored_at")


def incremental_api_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the records that the API gained since the greatest id already loaded; the new marks are stored."""
    new = _new_records(spark, base_dir, new_run_dir(spark, "incremental-fetch"))
    _store_marks(spark, new)
    return new


def source_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records added, edited in place or withdrawn between the first fetch and the latest."""
    records = stored(source_paged_scan(spark, base_dir), "api-records")
    before, after = (records.where(F.col("run_no") == run) for run in (FIRST_FETCH, LATEST_FETCH))
    return changes.record_changes(before, after, ["source_id", "resource", "row_id"])


def snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded state of each API in one stored history, unchanged records once."""
    path = new_run_dir(spark, "snapshots") + "/history"
    records = stored(source_paged_scan(spark, base_dir), "api-records")
    apis = recorded.recorded_apis(read_table(spark, base_dir, "api_recorded"))
    for run_no in sorted({run for _, run, _ in apis}):
        snapshots.add_snapshot(spark, path, records.where(F.col("run_no") == run_no), [source for source, run, _ in apis if run == run_no], run_no)
    return snapshots.record_history(spark, path)


def _clean_tables(spark: SparkSession, base_dir: str, root: str) -> tuple[str, str]:
    """The clean pair of raw tables, stored by year in a fresh folder."""
    for name, schema, columns in (("clean_basic", RAW_BASIC_SCHEMA, BASIC_LOAD_COLUMNS), ("clean_services", RAW_SERVICES_SCHEMA, SERVICE_COLUMNS)):
        loads.store_table(spark, read_table(spark, base_dir, name, schema), f"{root}/{name}", columns)
    return f"{root}/clean_basic", f"{root}/clean_services"


def _api_batches(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of each resource with all columns of its raw table."""
    return tuple(paged_api.decode_api_records(records.where(F.col("resource") == resource), columns)
                 for resource, columns in ((BASIC_RESOURCE, BASIC_LOAD_COLUMNS), (SERVICES_RESOURCE, SERVICE_COLUMNS)))


def refresh_reports_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole refresh, from the API to published reports; every row of the reports.

    Raises :class:`filingflow.plans.quality.QualityGateFailed` and publishes nothing if a check fails.
    """
    root = new_run_dir(spark, "api-refresh")
    tables = _clean_tables(spark, base_dir, root)
    records = stored(_scan(spark, base_dir, runs=(LATEST_FETCH,)), "api-records")
    refresh_plan.refresh_records(spark, *_api_batches(records), *tables, root + "/layers", root + "/reports")
    return layers.published_reports(spark, root + "/reports").select("report", "row_json")


def incremental_refresh_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring tables, layers and reports up to date from only the API's new records; rows per year afterwards.

    The marks for the next fetch are stored last. A refresh that stops or fails its checks leaves the old ones, so
    the same records are fetched and applied again.
    """
    root = new_run_dir(spark, "incremental-refresh")
    tables = _clean_tables(spark, base_dir, root)
    records = _new_records(spark, base_dir, root + "/fetch")
    batches = _api_batches(records)
    refresh_plan.refresh_increment(spark, *batches, *tables, root + "/layers", root + "/reports")
    _store_marks(spark, records)
    paths = layers.LayerPaths(root + "/layers")
    lines = models.lines_per_application(layers.read_layer(spark, paths, "stg_basic"), layers.read_layer(spark, paths, "stg_services"))
    years = lines.groupBy("funding_year").agg(F.count("*").alias("applications"), F.sum("line_items").alias("line_items"))
    return (years.join(refresh_plan.records_per_year(list(batches)), "funding_year", "left")
            .select("funding_year", "applications", "line_items", F.coalesce("new_records", F.lit(0)).cast("bigint").alias("new_records")))


# Analyses -------------------------------------------------------------------

def open_bidding_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications open to vendors' bids on each calendar day."""
    return demand.open_bidding_calendar(models.stg_basic(read_raw_basic(spark, base_dir), demand.CALENDAR_COLUMNS))


def recipient_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schools and libraries that the requested services are for, from the line items' lists of entity numbers."""
    return demand.recipient_entities(*_layers(spark, base_dir))


def requested_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantities requested per year and unit, with subtotals by service type, function and manufacturer."""
    return demand.requested_quantities(*_layers(spark, base_dir))


def service_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kinds of equipment and service that applications often request together."""
    return demand.service_bundles(*_layers(spark, base_dir))


def joint_purchase_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every applicant and service type, the five nearest others asking for the same that year."""
    return partners.nearest_partners(partners.requests_by_applicant(*_layers(spark, base_dir)))


def standardised_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged applications with clean, typed names, states, ZIP codes, coordinates and times."""
    return standard.standardised_applications(models.stg_basic(read_raw_basic(spark, base_dir), standard.READ))


def amendment_risk_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, how well amendment risk learned from earlier years ranks that year's applications."""
    basic, services = (read_table(spark, base_dir, *t) for t in (("clean_basic", RAW_BASIC_SCHEMA), ("clean_services", RAW_SERVICES_SCHEMA)))
    return backtest.ranking_quality(stored(backtest.held_out_scores(basic, services), "held-out-scores"))


def orphan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items matching no staged application, with the reason."""
    return analyses.orphan_lines(*_layers(spark, base_dir))


def childless_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged applications without line items in their year."""
    return analyses.childless_applications(*_layers(spark, base_dir))


def version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence and validity range of each stored application version."""
    return analyses.version_history(read_raw_basic(spark, base_dir))


def amendment_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often amendments change key fields."""
    return analyses.amendment_field_changes(read_raw_basic(spark, base_dir))


def version_pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of versions per raw (number, year) pair."""
    return analyses.version_pattern_counts(read_raw_basic(spark, base_dir))


def line_changes_on_amendment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items added and removed between Original and Current."""
    return analyses.line_changes_on_amendment(read_raw_services(spark, base_dir))


def late_amendments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions modified after their funding year began."""
    return analyses.late_amendments(read_raw_basic(spark, base_dir))


def entity_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest record per billed entity number; the directory table (kept across runs) is overwritten."""
    d = analyses.entity_directory(stg_basic(spark, base_dir))
    path = history_path(spark, "entity_directory")
    d.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def entity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity ranges of each billed entity's name and state."""
    return analyses.entity_history(read_raw_basic(spark, base_dir))


def entity_year_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications and line items per entity and year, with the year before."""
    return analyses.entity_year_activity(*_stored_layers(spark, base_dir))


def shared_rfp_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFP identifiers cited by several applications in a year."""
    return analyses.shared_rfp_identifiers(_applications(spark, base_dir))


def state_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications and line items per state and year."""
    return analyses.state_year_counts(*_layers(spark, base_dir))


def service_type_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest year: service-type shares within each state."""
    return analyses.service_type_share_by_state(*_stored_layers(spark, base_dir))


def yoy_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change in applications and line items."""
    return analyses.yoy_volume_trend(*_stored_layers(spark, base_dir))


def category_mix_by_applicant_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category split per applicant type and year."""
    return analyses.category_mix_by_applicant_type(*_layers(spark, base_dir))


def manufacturer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items per manufacturer (spellings merged) and year."""
    return analyses.manufacturer_counts(*_stored_layers(spark, base_dir))


def top_applications_by_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, the ten applications with the most line items."""
    return analyses.top_applications_by_lines(*_stored_layers(spark, base_dir))


def monthly_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications per creation month and year."""
    return analyses.monthly_filings(_applications(spark, base_dir))


def certification_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from creation to certification per year."""
    return analyses.certification_lag(_applications(spark, base_dir))


def geo_grid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications per one-degree grid cell and year."""
    return analyses.geo_grid_counts(_applications(spark, base_dir))


def line_count_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications above their year's 99th percentile of line items."""
    return analyses.line_count_outliers(*_stored_layers(spark, base_dir))


def raw_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated raw rows per version group."""
    return analyses.raw_duplicate_rows(read_raw_basic(spark, base_dir), read_raw_services(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every raw column; appended to a history table with the run time."""
    prof = analyses.column_profile(read_raw_basic(spark, base_dir), read_raw_services(spark, base_dir))
    return append_history(spark, prof, "column_profile", "profiled_at")


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw values outside the domains the reports assume."""
    return analyses.domain_violations(read_raw_basic(spark, base_dir), read_raw_services(spark, base_dir))


def text_variant_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and codes written in several variants."""
    return analyses.text_variant_audit(read_raw_basic(spark, base_dir), read_raw_services(spark, base_dir))


# Stored layers and the gated refresh ---------------------------------------

def materialize_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store the three layers in full; rows per layer."""
    paths = layers.LayerPaths(new_run_dir(spark, "layers"))
    return layers.materialize_layers(spark, read_raw_basic(spark, base_dir),
                                     read_raw_services(spark, base_dir), paths)


def run_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven reports from freshly stored layers, written and returned as (report, position, row_json)."""
    root = new_run_dir(spark, "reporting")
    paths = layers.LayerPaths(root + "/layers")
    raw_b = read_raw_basic(spark, base_dir)
    layers.materialize_layers(spark, raw_b, read_raw_services(spark, base_dir), paths)
    return layers.write_reports(spark, paths, raw_b, root + "/reports")


def refresh_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gated refresh over stored copies of the raw tables and the landed pages.

    Returns the three verdict rows with ``gate_passed``. When the gate fails no
    report is written; :func:`filingflow.plans.refresh.refresh` raises in that
    case, and this job returns the verdict it carries.
    """
    root = new_run_dir(spark, "refresh")
    (b_path, _), (s_path, _) = _stored_basic(spark, base_dir), _stored_services(spark, base_dir)
    landed = land_pages(spark, read_api_pages(spark, base_dir), root + "/landed_pages")
    try:
        outcome = refresh_plan.refresh(spark, landed, b_path, s_path, root + "/layers",
                                       root + "/reports")
    except quality.QualityGateFailed as failed:
        outcome = failed.outcome
    return outcome.verdict


def incremental_mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-replacing load followed by an incremental rebuild of the stored layers."""
    root = new_run_dir(spark, "incremental")
    (b_path, b_old), (s_path, s_old) = _stored_basic(spark, base_dir), _stored_services(spark, base_dir)
    paths = layers.LayerPaths(root + "/layers")
    layers.materialize_layers(spark, b_old, s_old, paths)
    b_old = b_old.select("application_number", "funding_year").checkpoint()
    basic, services = _floored_batches(spark, base_dir)
    basic = basic.checkpoint(eager=True)
    services = services.checkpoint(eager=True)
    b_new = loads.replace_years(spark, b_path, basic, BASIC_LOAD_COLUMNS)
    s_new = loads.replace_years(spark, s_path, services, SERVICE_COLUMNS)
    by = intake.batch_years(basic).select(F.col("funding_year").alias("__y"))
    sy = intake.batch_years(services).select(F.col("funding_year").alias("__y"))
    return layers.incremental_refresh(spark, paths, b_old, b_new, s_new, by, sy)


# Estimates ------------------------------------------------------------------

def approx_distinct_entities_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct entities and applications per year."""
    return estimates.approx_distinct_entities_by_year(_applications(spark, base_dir))


def approx_line_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated quantiles of line items per application, per year."""
    return estimates.approx_line_quantiles(*_stored_layers(spark, base_dir))


def approx_top_manufacturers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter manufacturers by line items."""
    return estimates.approx_top_manufacturers(read_raw_services(spark, base_dir))


def approx_top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated top ten states by applications."""
    return estimates.approx_top_states(_applications(spark, base_dir))


def shared_contact_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications grouped into organisations through shared entity numbers and e-mails."""
    return analyses.shared_contact_clusters(stg_basic(spark, base_dir))


# Learned and statistical jobs -------------------------------------------------

def amendment_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk that each latest-year application will be amended, learned from earlier years."""
    return learned.amendment_risk_model(read_raw_basic(spark, base_dir), read_raw_services(spark, base_dir))


def service_category_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or malformed service categories filled from line text."""
    return learned.service_category_fill(read_raw_services(spark, base_dir))


def application_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's applications and line items per state from the yearly trend."""
    return learned.application_volume_forecast(*_stored_layers(spark, base_dir))


def anomalous_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with unusual line-item mixes, quantities or amendments."""
    stg_b, stg_s = _stored_layers(spark, base_dir)
    return learned.anomalous_applications(stg_b, stg_s, read_raw_basic(spark, base_dir))
