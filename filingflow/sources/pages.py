"""Landed responses of the paged API: choosing responses and decoding records.

``api_pages`` holds one row per HTTP attempt. A *request* is
(fetch_id, resource, select_clause, page_offset). Its *good response* is an
attempt with status 200 and a body that parses as JSON; when several are
good, the one of the highest run, then the highest attempt, is used. A data
request (``select_clause`` NULL) returns a JSON array of records, or a bare
object standing for one record.

Everything here is page-level metadata plus one JSON decode per chosen page,
done in the JVM with ``from_json``; records never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingflow.functions.json import is_valid_json
from filingflow.operators.dedup import keep_first_per_key
from filingflow.operators.sequences import with_neighbours
from filingflow.schemas import (
    API_PAGES_SCHEMA, BASIC_COLUMNS, BASIC_EXTRA_COLUMNS, BASIC_RESOURCE, ROW_ID_FIELD, SERVICE_COLUMNS,
    SERVICES_RESOURCE,
)

REQUEST_KEY = ["fetch_id", "resource", "select_clause", "page_offset"]
COUNT_SELECT = "count(*)"
THROTTLED = 429
SERVER_ERRORS = (500, 502, 503, 504)

# Record columns decoded per resource.
RESOURCE_COLUMNS = {
    BASIC_RESOURCE: BASIC_COLUMNS + BASIC_EXTRA_COLUMNS,
    SERVICES_RESOURCE: SERVICE_COLUMNS,
}
RAW_COLUMNS = {BASIC_RESOURCE: BASIC_COLUMNS, SERVICES_RESOURCE: SERVICE_COLUMNS}


def is_good() -> Column:
    """Status 200 with a body that is valid JSON."""
    return (F.col("http_status") == 200) & is_valid_json("body")


def good_responses(pages: DataFrame) -> DataFrame:
    """One good response per request (data and count requests alike)."""
    good = pages.where(is_good())
    return keep_first_per_key(good, REQUEST_KEY, [
        F.col("run_no").desc_nulls_last(), F.col("attempt").desc_nulls_last(),
        F.col("page_id").desc_nulls_last()])


def body_records(body: Column) -> Column:
    """The records of a data body as ``array<map<string,string>>``.

    Nested values are kept as JSON text, other scalars as their text, JSON
    null as NULL (the key is kept). Bodies reaching here are valid JSON, so
    ``FAILFAST`` only fires on a body of the wrong shape, which then fails the
    job instead of silently turning records into NULLs.
    """
    strict = {"mode": "FAILFAST"}
    return (F.when(F.ltrim(body).startswith("["), F.from_json(body, "array<map<string,string>>", strict))
             .otherwise(F.array(F.from_json(body, "map<string,string>", strict))))


def record_count(body: Column) -> Column:
    return (F.when(F.ltrim(body).startswith("["), F.json_array_length(body))
             .otherwise(F.lit(1))).cast("int")


def page_responses(pages: DataFrame) -> DataFrame:
    """The response used for every data request that has a good one, with its record count."""
    chosen = good_responses(pages.where(F.col("select_clause").isNull()))
    return chosen.select("fetch_id", "resource", "page_offset", "run_no", "attempt", "page_id",
                         record_count(F.col("body")).alias("record_count"))


def missing_responses(pages: DataFrame) -> DataFrame:
    """Data requests with no good response at all."""
    data = pages.where(F.col("select_clause").isNull())
    asked = data.select(*REQUEST_KEY).distinct()
    answered = data.where(is_good()).select(*REQUEST_KEY).distinct()
    cond = [asked[k].eqNullSafe(answered[k]) for k in REQUEST_KEY]
    return asked.join(answered, cond, "left_anti")


LANDED_COLUMNS = ["page_id", "fetch_id", "run_no", "resource", "page_offset", "page_limit", "attempt",
                  "requested_at", "body"]
LANDED_SCHEMA = T.StructType([f for f in API_PAGES_SCHEMA.fields if f.name in LANDED_COLUMNS])


def chosen_data_pages(pages: DataFrame) -> DataFrame:
    """Good responses of data requests, body included, ready to land."""
    return good_responses(pages.where(F.col("select_clause").isNull())).select(*LANDED_COLUMNS)


def record_occurrences(landed: DataFrame) -> DataFrame:
    """Every record of every landed page, repeats across pages kept.

    Columns: resource, fetch_id, page_id, requested_at, row_id, rec (the record map).
    """
    return (landed.select("resource", "fetch_id", "page_id", "requested_at",
                          F.explode(body_records(F.col("body"))).alias("rec"))
                  .withColumn("row_id", F.col("rec")[ROW_ID_FIELD]))


def distinct_records(landed: DataFrame, resource: str | None = None) -> DataFrame:
    """One occurrence per (resource, fetch_id, row_id): the copy on the latest page.

    Copies on several pages should be identical; taking the latest page's copy
    makes the choice deterministic, so a recomputed partition after a lost
    executor picks the same record.
    """
    occ = record_occurrences(landed)
    if resource is not None:
        occ = occ.where(F.col("resource") == resource)
    latest = F.max_by(F.struct("page_id", "requested_at", "rec"), "page_id")
    return (occ.groupBy("resource", "fetch_id", "row_id").agg(latest.alias("x"))
               .select("resource", "fetch_id", "x.page_id", "x.requested_at", "row_id", "x.rec"))


def decode_records(landed: DataFrame, resource: str) -> DataFrame:
    """Typed rows of one resource: fetch_id, row_id, then its record columns as text."""
    recs = distinct_records(landed, resource)
    cols = RESOURCE_COLUMNS[resource]
    return recs.select("fetch_id", "row_id", *[F.col("rec")[c].alias(c) for c in cols])


def discover_record_keys(landed: DataFrame) -> DataFrame:
    """Every top-level key per resource, with the number of distinct records carrying it."""
    recs = distinct_records(landed)
    keys = recs.select("resource", F.explode(F.map_keys("rec")).alias("key_name"))
    counted = keys.groupBy("resource", "key_name").agg(F.count(F.lit(1)).alias("records_with_key"))
    in_raw = (F.when(F.col("resource") == BASIC_RESOURCE, F.col("key_name").isin(BASIC_COLUMNS))
               .when(F.col("resource") == SERVICES_RESOURCE, F.col("key_name").isin(SERVICE_COLUMNS))
               .otherwise(F.lit(False)))
    return counted.select("resource", "key_name", "records_with_key", in_raw.alias("in_raw_table"))


def source_count_check(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Server-reported record counts against decoded distinct records, per fetch and resource."""
    counts = good_responses(pages.where(F.col("select_clause") == COUNT_SELECT)).select(
        "fetch_id", "resource",
        F.get_json_object("body", "$.count").cast("long").alias("server_count"))
    occ = record_occurrences(landed)
    per = occ.groupBy("fetch_id", "resource").agg(
        F.count_distinct("row_id").alias("decoded_records"),
        F.count(F.lit(1)).alias("record_occurrences"))
    joined = counts.join(per, ["fetch_id", "resource"], "left")
    dec = F.coalesce("decoded_records", F.lit(0).cast("long"))
    return joined.select("fetch_id", "resource", "server_count", dec.alias("decoded_records"),
                         F.coalesce("record_occurrences", F.lit(0).cast("long")).alias("record_occurrences"),
                         (F.col("server_count") == dec).alias("matches"))


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Whether each fetch's good data pages cover its whole result.

    ``gap_after`` is the first offset after which a page is missing: the next
    good offset is more than a page further on, or the page is full and none
    follows. The window runs over page metadata only, one row per page. A fetch
    without any good page has 0 pages and isn't complete.
    """
    asked = pages.where(F.col("select_clause").isNull()).select("fetch_id", "resource").distinct()
    chosen = good_responses(pages.where(F.col("select_clause").isNull())).select(
        "fetch_id", "resource", "page_offset", "page_limit", "run_no",
        record_count(F.col("body")).alias("n"))
    marked = with_neighbours(chosen, ["fetch_id", "resource"], [F.col("page_offset").asc()],
                             ["page_offset"]).withColumnRenamed("next_page_offset", "next_offset")
    gap = (F.when(F.col("next_offset").isNotNull(),
                  (F.col("next_offset") - F.col("page_offset")) > F.col("page_limit"))
            .otherwise(F.col("n") == F.col("page_limit")))
    agg = marked.groupBy("fetch_id", "resource").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_offset").alias("max_offset"),
        F.min("page_offset").alias("min_offset"),
        F.min(F.when(gap, F.col("page_offset"))).alias("gap_after"),
        F.count_distinct("run_no").cast("int").alias("runs"),
        F.max_by(F.struct(F.col("n"), F.col("page_limit")), F.col("page_offset")).alias("last"),
    )
    complete = ((F.col("min_offset") == 0) & F.col("gap_after").isNull()
                & (F.col("last.n") < F.col("last.page_limit")))
    cond = [asked[k].eqNullSafe(agg[k]) for k in ("fetch_id", "resource")]
    return asked.join(agg, cond, "left").select(
        asked["fetch_id"], asked["resource"], F.coalesce("pages", F.lit(0)).cast("long").alias("pages"), "max_offset", "gap_after",
        F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce(complete, F.lit(False)).alias("complete"))


def retry_audit(pages: DataFrame) -> DataFrame:
    """Attempts, failures and the outcome of every request of every run."""
    good = is_good()
    return pages.groupBy("fetch_id", "run_no", "resource", "select_clause", "page_offset").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("http_status") == THROTTLED).cast("int").alias("throttled"),
        F.count_if(F.col("http_status").isin(*SERVER_ERRORS)).cast("int").alias("server_errors"),
        F.count_if((F.col("http_status") == 200) & ~is_valid_json("body")).cast("int").alias("bad_json"),
        F.coalesce(F.bool_or(good), F.lit(False)).alias("succeeded"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def high_water_marks(landed: DataFrame) -> DataFrame:
    """Greatest row id loaded per fetch and resource, where the next incremental fetch resumes."""
    occ = record_occurrences(landed)
    return occ.groupBy("fetch_id", "resource").agg(
        F.max("row_id").alias("last_row_id"),
        F.count_distinct("row_id").alias("records"),
        F.max("requested_at").alias("last_requested_at"))
