"""Analyses of applications, versions, entities and line items.

Conventions shared by every function here:

* Inputs are the raw tables or the staged layers from :mod:`filingflow.plans.models`.
* Line items are aggregated per (number, year) *before* they meet
  applications, so the join never sees more than one row per key and map
  task, however skewed the line items are.
* Ratios are exact integer ratios rounded half up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.ratios import rounded_pct
from filingflow.functions.text import canonical_text, trim_ws
from filingflow.operators.dedup import keep_first_per_key
from filingflow.operators.joins import count_children, distinct_keys, join_many
from filingflow.operators.quantiles import kth_values
from filingflow.operators.sequences import with_neighbours
from filingflow.operators.shares import with_share_within
from filingflow.operators.topk import top_k_per_group
from filingflow.plans.models import CURRENT, ORIGINAL, latest_year
from filingflow.plans.reports import CATEGORY_ONE, CATEGORY_TWO
from filingflow.schemas import APPLICATION_YEAR_KEY, BASIC_COLUMNS, SERVICE_COLUMNS

KEY = APPLICATION_YEAR_KEY


def application_lines(stg_b: DataFrame, stg_s: DataFrame, extra: list[str] = ()) -> DataFrame:
    """``lines_per_application`` with further application columns carried along."""
    counts = count_children(stg_s, KEY, "line_items")
    return (stg_b.select(*KEY, *extra).join(counts, KEY, "left")
                 .withColumn("line_items", F.coalesce("line_items", F.lit(0).cast("long"))))


# Orphans and childless applications ----------------------------------------

def orphan_lines(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Staged line items with no staged application of equal number and year, with a reason.

    ``stg_basic`` holds one row per number, so one left join on the number
    alone tells both whether the line matches and, if not, whether the number
    is staged under another year.
    """
    apps = stg_b.select(F.col("application_number").alias("__an"),
                        F.col("funding_year").alias("__ay"))
    j = join_many(stg_s, apps, [("application_number", "__an")], [stg_s["application_number"] == apps["__an"]], "left",
                  [*[stg_s[c] for c in SERVICE_COLUMNS], apps["__an"], apps["__ay"]])
    matched = F.coalesce(F.col("__ay") == F.col("funding_year"), F.lit(False))
    reason = (F.when(F.col("application_number").isNull() | F.col("funding_year").isNull(),
                     F.lit("missing_key"))
               .when(F.col("__an").isNotNull(), F.lit("other_year"))
               .otherwise(F.lit("unknown_application")))
    return j.where(~matched).select(*SERVICE_COLUMNS, reason.alias("reason"))


def childless_applications(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Staged applications with no line item of the same number and year."""
    keys = distinct_keys(stg_s, KEY)
    return (stg_b.join(keys, KEY, "left_anti")
                 .select("application_number", "funding_year", "form_version",
                         "billed_entity_name", "billed_entity_state"))


# Versions ---------------------------------------------------------------------

def version_history(raw_b: DataFrame) -> DataFrame:
    """Sequence number and validity range of each stored version of each (number, year).

    Positions and next versions come from :func:`with_neighbours`, so an
    application with an unusually long history is spread over many tasks.
    """
    rows = (raw_b.where(F.col("application_number").isNotNull()).select(*BASIC_COLUMNS).distinct()
                 .select("application_number", "funding_year", "form_version", "last_modified_datetime"))
    seq = with_neighbours(rows, ["application_number", "funding_year"],
                          [F.col("last_modified_datetime").asc_nulls_last(),
                           F.col("form_version").asc_nulls_first()],
                          ["last_modified_datetime"], positions=True)
    return seq.select("application_number", "funding_year", "form_version", "last_modified_datetime",
                      F.col("position").alias("version_seq"),
                      F.col("next_last_modified_datetime").alias("valid_to"),
                      (F.col("position") == F.col("group_rows")).alias("is_latest"),
                      F.col("group_rows").cast("int").alias("versions"))


AMENDMENT_FIELDS = ["ben", "billed_entity_name", "billed_entity_state", "contact_email",
                    "rfp_identifier", "number_of_eligible_entities"]


def amendment_field_changes(raw_b: DataFrame) -> DataFrame:
    """How often an amendment changes each key field between Original and Current; 0 of 0 without pairs."""
    rows = raw_b.where(F.col("application_number").isNotNull() & F.col("funding_year").isNotNull()
                       & F.col("form_version").isin(ORIGINAL, CURRENT))
    order = [F.col("last_modified_datetime").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in AMENDMENT_FIELDS]
    latest = keep_first_per_key(rows, [*KEY, "form_version"], order).select(
        *KEY, "form_version", *AMENDMENT_FIELDS)
    o = latest.where(F.col("form_version") == ORIGINAL).select(
        *KEY, *[F.col(c).alias(f"o_{c}") for c in AMENDMENT_FIELDS])
    c = latest.where(F.col("form_version") == CURRENT).select(
        *KEY, *[F.col(c).alias(f"c_{c}") for c in AMENDMENT_FIELDS])
    pairs = o.join(c, KEY, "inner")
    counts = pairs.agg(F.count(F.lit(1)).alias("pairs"), *[
        F.count_if(~F.col(f"o_{f}").eqNullSafe(F.col(f"c_{f}"))).alias(f) for f in AMENDMENT_FIELDS])
    per_field = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("changed"))
                          for f in AMENDMENT_FIELDS])
    return counts.select("pairs", F.explode(per_field).alias("x")).select("x.field_name", "pairs", "x.changed")


def version_pattern_counts(raw_b: DataFrame) -> DataFrame:
    """Which combinations of versions each raw (number, year) pair has, and how often."""
    per_version = raw_b.groupBy(*KEY, "form_version").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_version.groupBy(*KEY).agg(
        F.array_join(F.array_sort(F.collect_list(F.coalesce("form_version", F.lit("<null>")))),
                     "|").alias("pattern"),
        (F.max("n") >= 2).alias("has_repeats"))
    return per_pair.groupBy("funding_year", "pattern", "has_repeats").agg(
        F.count(F.lit(1)).alias("pairs"))


def line_changes_on_amendment(raw_s: DataFrame) -> DataFrame:
    """Line items added, removed and kept between the Original and Current version of a pair.

    Lines compare by content (the nine other columns) as multisets: counts of
    each content per version are aggregated first, then compared.
    """
    content = [c for c in SERVICE_COLUMNS if c not in ("application_number", "funding_year",
                                                       "form_version")]
    lines = raw_s.where(F.col("application_number").isNotNull() & F.col("funding_year").isNotNull()
                        & F.col("form_version").isin(ORIGINAL, CURRENT))
    per_content = lines.groupBy(*KEY, *content).agg(
        F.count_if(F.col("form_version") == ORIGINAL).alias("o"),
        F.count_if(F.col("form_version") == CURRENT).alias("c"))
    per_pair = per_content.groupBy(*KEY).agg(
        F.sum("o").alias("original_lines"), F.sum("c").alias("current_lines"),
        F.sum(F.greatest(F.col("c") - F.col("o"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("o") - F.col("c"), F.lit(0))).alias("removed"),
        F.sum(F.least("o", "c")).alias("kept"))
    return per_pair.where((F.col("original_lines") > 0) & (F.col("current_lines") > 0))


#: An ISO-8601 date, with or without a time of day, and no zone.
LOCAL_TIMESTAMP = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?)?\s*$"


def _local_ts(c: str) -> Column:
    """ISO-8601 local timestamp text as TIMESTAMP_NTZ, NULL when it does not parse or names a zone."""
    return F.when(F.col(c).rlike(LOCAL_TIMESTAMP), F.col(c).try_cast("timestamp_ntz"))


def late_amendments(raw_b: DataFrame) -> DataFrame:
    """Current versions modified after their funding year began (July 1 of the year before)."""
    rows = raw_b.select(*BASIC_COLUMNS).distinct()
    year = F.col("funding_year").try_cast("int")
    ts = _local_ts("last_modified_datetime")
    start = F.make_timestamp_ntz(year - 1, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    cur = rows.where((F.col("form_version") == CURRENT) & year.isNotNull() & ts.isNotNull())
    cur = cur.withColumn("__ts", ts).withColumn("__start", start)
    late = cur.where(F.col("__ts") >= F.col("__start"))
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("__start"), F.col("__ts"))
                   / F.lit(86_400_000_000)).cast("int")
    return late.select("application_number", "funding_year", "last_modified_datetime",
                       days.alias("days_late"))


# Entities -------------------------------------------------------------------

def entity_directory(stg_b: DataFrame) -> DataFrame:
    """One current record per billed entity number: its latest name, state and contact."""
    rows = stg_b.where(F.col("ben").isNotNull())
    pick = F.struct("last_modified_datetime", "funding_year", "application_number")
    latest = F.max_by(F.struct("billed_entity_name", "billed_entity_state", "billed_entity_city",
                               "contact_email", "applicant_type", "application_number",
                               "last_modified_datetime"), pick)
    agg = rows.groupBy("ben").agg(latest.alias("x"), F.count(F.lit(1)).alias("applications"),
                                  F.min("funding_year").alias("first_year"),
                                  F.max("funding_year").alias("last_year"))
    return agg.select("ben", "x.billed_entity_name", "x.billed_entity_state", "x.billed_entity_city",
                      "x.contact_email", "x.applicant_type",
                      F.col("x.application_number").alias("last_application_number"),
                      "x.last_modified_datetime", "applications", "first_year", "last_year")


def entity_history(raw_b: DataFrame) -> DataFrame:
    """Each billed entity's (name, state) over time as validity ranges, one per change.

    Rows equal in the six columns used cannot start a range of their own, so
    they are deduplicated on those columns alone (the scan reads only them).
    Neighbours come from :func:`with_neighbours`, which spreads an entity with
    a very long history over many tasks.
    """
    cols = ["ben", "last_modified_datetime", "application_number", "form_version",
            "billed_entity_name", "billed_entity_state"]
    rows = (raw_b.where(F.col("ben").isNotNull() & F.col("last_modified_datetime").isNotNull())
                 .select(*cols).distinct())
    order = [F.col("last_modified_datetime").asc(), F.col("application_number").asc_nulls_first(),
             F.col("form_version").asc_nulls_first(), F.col("billed_entity_name").asc_nulls_first(),
             F.col("billed_entity_state").asc_nulls_first()]
    marked = with_neighbours(rows, ["ben"], order, ["billed_entity_name", "billed_entity_state"])
    changed = ~F.col("has_prev") | ~(
        F.col("billed_entity_name").eqNullSafe(F.col("prev_billed_entity_name"))
        & F.col("billed_entity_state").eqNullSafe(F.col("prev_billed_entity_state")))
    starts = marked.where(changed).select(*cols)
    ranges = with_neighbours(starts, ["ben"], order, ["last_modified_datetime"])
    return ranges.select("ben", "billed_entity_name", "billed_entity_state",
                         F.col("last_modified_datetime").alias("valid_from"),
                         F.col("next_last_modified_datetime").alias("valid_to"),
                         (~F.col("has_next")).alias("is_current"))


def entity_year_activity(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Applications and line items per entity number and year, with the year before's lines."""
    lpa = application_lines(stg_b, stg_s, ["ben"]).where(
        F.col("ben").isNotNull() & F.col("funding_year").isNotNull())
    per = lpa.groupBy("ben", "funding_year").agg(F.count(F.lit(1)).alias("applications"),
                                                 F.sum("line_items").alias("line_items"))
    prev = per.select("ben", (F.col("funding_year") + 1).alias("funding_year"),
                      F.col("line_items").alias("prev_line_items"))
    return per.join(prev, ["ben", "funding_year"], "left").select(
        "ben", "funding_year", "applications", "line_items", "prev_line_items")


def shared_rfp_identifiers(stg_b: DataFrame) -> DataFrame:
    """Request-for-proposal identifiers cited by two or more applications in a year."""
    rows = stg_b.where(F.col("rfp_identifier").isNotNull() & F.col("funding_year").isNotNull())
    agg = rows.groupBy("funding_year", "rfp_identifier").agg(
        F.count("application_number").alias("applications"),
        F.count_distinct("ben").alias("entities"),
        F.count_distinct("billed_entity_state").alias("states"))
    return agg.where(F.col("applications") >= 2)


# Volumes by state, year and type -------------------------------------------

def state_year_counts(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Applications and their line items per billed-entity state and funding year."""
    lpa = application_lines(stg_b, stg_s, ["billed_entity_state"])
    return lpa.groupBy("billed_entity_state", "funding_year").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("line_items").alias("line_items"))


def service_type_share_by_state(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Latest year: each service type's share of its state's typed line items."""
    y = latest_year(stg_b)
    per_key = (stg_s.where((F.col("funding_year") == y) & F.col("service_type").isNotNull())
                    .groupBy(*KEY, "service_type").agg(F.count(F.lit(1)).alias("n")))
    apps = stg_b.where(F.col("funding_year") == y).select(*KEY, "billed_entity_state")
    per = (per_key.join(apps, KEY, "inner")
                  .groupBy("billed_entity_state", "service_type").agg(F.sum("n").alias("lines")))
    return with_share_within(per, ["billed_entity_state"], "lines", "share_pct")


def yoy_volume_trend(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Applications and line items per year with the change from the year before."""
    lpa = application_lines(stg_b, stg_s).where(F.col("funding_year").isNotNull())
    per = lpa.groupBy("funding_year").agg(F.count(F.lit(1)).alias("applications"),
                                          F.sum("line_items").alias("line_items"))
    prev = per.select((F.col("funding_year") + 1).alias("funding_year"),
                      F.col("applications").alias("prev_applications"),
                      F.col("line_items").alias("prev_line_items"))
    j = per.join(prev, "funding_year", "left")
    return j.select("funding_year", "applications", "line_items", "prev_applications",
                    "prev_line_items",
                    rounded_pct(F.col("applications") - F.col("prev_applications"),
                                F.col("prev_applications")).alias("applications_change_pct"))


def category_mix_by_applicant_type(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Per applicant type and year, Category 1 versus Category 2 line items."""
    per_key = (stg_s.where(F.col("service_category").isin(CATEGORY_ONE, CATEGORY_TWO))
                    .groupBy(*KEY).agg(
                        F.count_if(F.col("service_category") == CATEGORY_ONE).alias("c1"),
                        F.count_if(F.col("service_category") == CATEGORY_TWO).alias("c2")))
    j = per_key.join(stg_b.select(*KEY, "applicant_type"), KEY, "inner")
    agg = j.groupBy("applicant_type", "funding_year").agg(
        F.sum("c1").alias("category_one_count"), F.sum("c2").alias("category_two_count"))
    return agg.select("applicant_type", "funding_year", "category_one_count", "category_two_count",
                      rounded_pct("category_one_count",
                                  F.col("category_one_count") + F.col("category_two_count"))
                      .alias("category_one_pct"))


def manufacturer_counts(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Line items per manufacturer and year, spellings differing by case or space merged.

    Lines are first counted per (number, year, exact spelling); only those
    pre-aggregated rows reach the canonicalising UDF.
    """
    per_key = (stg_s.where(F.col("manufacturer").isNotNull())
                    .groupBy(*KEY, "manufacturer").agg(F.count(F.lit(1)).alias("n")))
    matched = per_key.join(stg_b.select(*KEY), KEY, "left_semi")
    spellings = matched.select("manufacturer").distinct()
    makers = spellings.select("manufacturer", canonical_text("manufacturer").alias("maker"))
    j = matched.join(makers, "manufacturer", "inner").where(F.col("maker") != "")
    return j.groupBy("funding_year", "maker").agg(
        F.sum("n").alias("lines"), F.count_distinct("application_number").alias("applications"))


def top_applications_by_lines(stg_b: DataFrame, stg_s: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` applications with the most line items and their share of the year."""
    lpa = application_lines(stg_b, stg_s, ["billed_entity_name"]).where(
        F.col("funding_year").isNotNull() & F.col("application_number").isNotNull())
    totals = lpa.groupBy("funding_year").agg(F.sum("line_items").alias("__total"))
    top = top_k_per_group(lpa, ["funding_year"], [F.col("line_items").desc(),
                                                   F.col("application_number").asc()], k)
    return top.join(totals, "funding_year", "inner").select(
        "funding_year", F.col("rank").cast("int").alias("rank"), "application_number",
        "billed_entity_name", "line_items", rounded_pct("line_items", "__total").alias("share_pct"))


# Dates and places -----------------------------------------------------------

def monthly_filings(stg_b: DataFrame) -> DataFrame:
    """Applications per creation month (first seven characters of created_datetime) and year."""
    month = F.when(F.length("created_datetime") >= 7, F.substring("created_datetime", 1, 7))
    return stg_b.groupBy("funding_year", month.alias("created_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count("certified_datetime").alias("certified"))


def certification_lag(stg_b: DataFrame) -> DataFrame:
    """Days from creation to certification per year: count, mean, min, exact median, max.

    The median is found with :func:`kth_values` (day, then second, then
    microsecond histograms), never by gathering a year's values in one task.
    """
    created, certified = _local_ts("created_datetime"), _local_ts("certified_datetime")
    rows = stg_b.select("funding_year", F.timestamp_diff("MICROSECOND", created, certified)
                        .alias("lag_us")).where(F.col("lag_us").isNotNull())
    day = 86_400_000_000
    per = rows.groupBy("funding_year").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("lag_us").alias("__sum"),
        F.min("lag_us").alias("__min"), F.max("lag_us").alias("__max"))
    per = per.checkpoint(eager=True)
    lo_k = ((F.col("applications") + 1) / 2).cast("long")
    hi_k = (F.col("applications") / 2).cast("long") + 1
    targets = (per.select("funding_year", F.explode(F.array_distinct(F.array(lo_k, hi_k))).alias("k")))
    kth = kth_values(rows, ["funding_year"], "lag_us", targets, [day, 1_000_000, 1])
    med = kth.groupBy("funding_year").agg(F.avg("lag_us").alias("__med"))
    j = per.join(med, per["funding_year"].eqNullSafe(med["funding_year"]), "left").select(
        per["funding_year"], "applications", "__sum", "__min", "__max", "__med")
    d = F.lit(float(day))
    return j.select("funding_year", "applications",
                    (F.col("__sum") / F.col("applications") / d).alias("mean_days"),
                    (F.col("__min") / d).alias("min_days"), (F.col("__med") / d).alias("median_days"),
                    (F.col("__max") / d).alias("max_days"))


DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def geo_grid_counts(stg_b: DataFrame) -> DataFrame:
    """Applications per one-degree latitude/longitude cell and year."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    ok = (F.col("latitude").rlike(DECIMAL_TEXT) & F.col("longitude").rlike(DECIMAL_TEXT))
    rows = stg_b.where(ok).withColumn("__lat", lat).withColumn("__lon", lon).where(
        F.col("__lat").between(-90, 90) & F.col("__lon").between(-180, 180)
        & ~((F.col("__lat") == 0) & (F.col("__lon") == 0)))
    return rows.groupBy("funding_year", F.floor("__lat").cast("int").alias("cell_lat"),
                        F.floor("__lon").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("applications"), F.count_distinct("ben").alias("entities"))


# Outliers -------------------------------------------------------------------

def line_count_outliers(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Applications with more line items than their year's 99th percentile (nearest rank).

    The percentile is read off a per-year histogram of line counts (one row per
    distinct count), so no year's applications are ever gathered in one task.
    """
    lpa = application_lines(stg_b, stg_s).where(F.col("funding_year").isNotNull())
    hist = lpa.groupBy("funding_year", "line_items").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("funding_year").orderBy("line_items").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy("funding_year")
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(wall))
    # Smallest v with at least 99% of the year's rows at or below it: 100 * cum >= 99 * total.
    p99 = (hist.where(F.col("cum") * 100 >= F.col("total") * 99)
               .groupBy("funding_year").agg(F.min("line_items").alias("year_p99")))
    return (lpa.join(p99, "funding_year", "inner")
               .where(F.col("line_items") > F.col("year_p99"))
               .select("application_number", "funding_year", "line_items", "year_p99"))


# Raw-table audits -----------------------------------------------------------

def raw_duplicate_rows(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Version groups in which some raw row occurs more than once, all columns equal."""
    out = None
    for name, df, cols in (("raw_basic", raw_b, BASIC_COLUMNS), ("raw_services", raw_s, SERVICE_COLUMNS)):
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
        per_group = per_row.groupBy("application_number", "funding_year", "form_version").agg(
            F.sum("c").alias("rows"), (F.sum("c") - F.count(F.lit(1))).alias("surplus_rows"),
            F.max("c").alias("__max"))
        part = per_group.where(F.col("__max") > 1).select(
            F.lit(name).alias("table_name"), "application_number", "funding_year", "form_version",
            "rows", "surplus_rows")
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every raw column.

    All columns are unpivoted into (column, value) pairs and counted per exact
    value once; the per-column figures then come from those counts.
    """
    out = None
    for name, df, cols in (("raw_basic", raw_b, BASIC_COLUMNS), ("raw_services", raw_s, SERVICE_COLUMNS)):
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).alias("value")) for c in cols]))
                         .alias("x")).select("x.*")
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(trim_ws("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).cast("int").alias("max_length"))
        # A table without rows still lists its columns.
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        full = names.join(per_col, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
            F.coalesce("nulls", F.lit(0).cast("long")).alias("nulls"),
            F.coalesce("blanks", F.lit(0).cast("long")).alias("blanks"),
            F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
            "max_length")
        out = full if out is None else out.unionByName(full)
    return out


QUANTITY_OK = r"\A[0-9]+\z"


def domain_violations(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Raw values outside the domains the reports assume, counted per exact value."""
    four_digits = r"\A[0-9]{4}\z"
    lat = F.col("latitude").cast("double")
    rules = [
        ("raw_basic", raw_b, "form_version", ~F.col("form_version").isin(ORIGINAL, CURRENT)),
        ("raw_basic", raw_b, "funding_year", ~F.col("funding_year").rlike(four_digits)),
        ("raw_services", raw_s, "funding_year", ~F.col("funding_year").rlike(four_digits)),
        ("raw_services", raw_s, "service_category",
         ~F.col("service_category").isin(CATEGORY_ONE, CATEGORY_TWO)),
        ("raw_services", raw_s, "quantity",
         ~(F.col("quantity").rlike(QUANTITY_OK) & F.col("quantity").rlike("[1-9]"))),
        ("raw_basic", raw_b, "number_of_eligible_entities",
         ~F.col("number_of_eligible_entities").rlike(QUANTITY_OK)),
        ("raw_basic", raw_b, "latitude",
         ~(F.col("latitude").rlike(DECIMAL_TEXT) & lat.between(-90, 90) & (lat != 0))),
    ]
    out = None
    for table, df, col, bad in rules:
        part = (df.where(F.col(col).isNotNull() & bad)
                  .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                          "value", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def text_variant_audit(raw_b: DataFrame, raw_s: DataFrame) -> DataFrame:
    """Names and codes written in several variants differing only by case, space or Unicode form."""
    out = None
    for label, df, col in (("raw_basic.billed_entity_state", raw_b, "billed_entity_state"),
                           ("raw_basic.billed_entity_name", raw_b, "billed_entity_name"),
                           ("raw_services.manufacturer", raw_s, "manufacturer")):
        per_value = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
                       .agg(F.count(F.lit(1)).alias("n")))
        canon = per_value.withColumn("canonical", canonical_text("value"))
        part = canon.groupBy("canonical").agg(F.count(F.lit(1)).cast("int").alias("variants"),
                                              F.sum("n").alias("rows"))
        part = part.where(F.col("variants") >= 2).select(
            F.lit(label).alias("column_name"), "canonical", "variants", "rows")
        out = part if out is None else out.unionByName(part)
    return out


# Clusters of one organisation ------------------------------------------------

def shared_contact_clusters(stg_b: DataFrame) -> DataFrame:
    """Applications of one organisation, linked through shared entity numbers or e-mails.

    Links: equal non-NULL ``ben`` (exact), or equal ``contact_email`` /
    ``authorized_person_email`` compared trimmed and lower-cased. A cluster is
    a connected component; its id is its least application number.
    """
    from filingflow.operators.components import connected_components
    apps = stg_b.where(F.col("application_number").isNotNull())
    nodes = apps.select(F.col("application_number").alias("node"))

    def mail(c):
        return F.lower(F.trim(F.col(c)))

    keys = F.array(
        F.when(F.col("ben").isNotNull(), F.concat(F.lit("ben:"), F.col("ben"))),
        F.when(F.col("contact_email").isNotNull(), F.concat(F.lit("mail:"), mail("contact_email"))),
        F.when(F.col("authorized_person_email").isNotNull(),
               F.concat(F.lit("mail:"), mail("authorized_person_email"))))
    edges = (apps.select(F.col("application_number").alias("node"), F.explode(keys).alias("key"))
                 .where(F.col("key").isNotNull()))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("application_number"),
                                                F.col("component").alias("cluster_id"), "cluster_size")
