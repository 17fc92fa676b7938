"""Stored layers: full rebuild, incremental rebuild, and the gated refresh.

Layers are stored as Parquet partitioned by the integer ``funding_year``. A full
rebuild replaces each layer entirely (static overwrite), so years absent from
the input disappear. An incremental rebuild after a year-replacing load
rewrites only the year partitions whose rows can have changed, and gives the
same stored rows as a full rebuild.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingflow.plans import models, quality, reports
from filingflow.sources.tables import path_exists, write_partitioned

LAYERS = ("stg_basic", "stg_services", "mart")


@dataclass
class LayerPaths:
    """Where the three layers live."""

    root: str

    def __getitem__(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"


def read_layer(spark: SparkSession, paths: LayerPaths, layer: str) -> DataFrame:
    """A stored layer with its columns in model order (the partition column moves last on disk)."""
    from filingflow.schemas import BASIC_COLUMNS, MART_COLUMNS, SERVICE_COLUMNS
    cols = {"stg_basic": BASIC_COLUMNS, "stg_services": SERVICE_COLUMNS, "mart": MART_COLUMNS}[layer]
    schema = T.StructType([T.StructField(c, T.IntegerType() if c == "funding_year" else T.StringType()) for c in cols])
    return spark.read.schema(schema).parquet(paths[layer]).select(*cols)


def _write_full(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, dynamic=False)


def layer_counts(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    rows = [(layer, read_layer(spark, paths, layer).count()) for layer in LAYERS]
    return spark.createDataFrame(rows, "layer string, rows bigint")


def materialize_layers(spark: SparkSession, raw_b: DataFrame, raw_s: DataFrame,
                       paths: LayerPaths) -> DataFrame:
    """Rebuild and store stg_basic, stg_services and the mart; one row per layer with its rows."""
    stg_b = models.stg_basic(raw_b)
    stg_s = models.stg_services(raw_s)
    _write_full(stg_b, paths["stg_basic"])
    _write_full(stg_s, paths["stg_services"])
    stored_b = read_layer(spark, paths, "stg_basic")
    stored_s = read_layer(spark, paths, "stg_services")
    _write_full(models.mart(stored_b, stored_s), paths["mart"])
    return layer_counts(spark, paths)


REPORTS = ("volume_by_year", "top_service_types", "category_split", "top_states",
           "null_state_audit", "amendment_rate", "top_entities")


def report_frames(stg_b: DataFrame, stg_s: DataFrame, raw_b: DataFrame) -> dict[str, DataFrame]:
    """The seven report tables from the stored layers (the amendment rate from raw applications)."""
    return {
        "volume_by_year": reports.volume_by_year(stg_b, stg_s),
        "top_service_types": reports.top_service_types(stg_b, stg_s),
        "category_split": reports.category_split(stg_b, stg_s),
        "top_states": reports.top_states(stg_b),
        "null_state_audit": reports.null_state_audit(stg_b),
        "amendment_rate": reports.amendment_rate(raw_b),
        "top_entities": reports.top_entities(stg_b, stg_s),
    }


def write_reports(spark: SparkSession, paths: LayerPaths, raw_b: DataFrame, out_root: str) -> DataFrame:
    """Write the seven reports from the stored layers; return them as (report, position, row_json)."""
    frames = report_frames(read_layer(spark, paths, "stg_basic"),
                           read_layer(spark, paths, "stg_services"), raw_b)
    for name, df in frames.items():
        # Reports are small (at most one row per year, state or type); the
        # position keeps each report's order when the rows are read back.
        ordered = df.withColumn("position", F.monotonically_increasing_id())
        path = f"{out_root.rstrip('/')}/{name}"
        ordered.coalesce(1).write.mode("overwrite").parquet(path)
    return read_reports(spark, out_root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the seven written reports as (report, position, row_json)."""
    out = None
    for name in REPORTS:
        back = spark.read.parquet(f"{root.rstrip('/')}/{name}")
        cols = [c for c in back.columns if c != "position"]
        part = back.select(F.lit(name).alias("report"),
                           F.row_number().over(Window.orderBy("position")).alias("position"),
                           F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


_EDITIONS = "folder string, published_at timestamp"


def publish_reports(spark: SparkSession, paths: LayerPaths, raw_b: DataFrame, root: str) -> str:
    """Write the seven reports as a new edition, then make it the current one in one step; return its folder.

    Readers of :func:`published_reports` see all reports of one refresh or none, also when
    a refresh stops half-way.
    """
    folder = f"edition-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{folder}"
    write_reports(spark, paths, raw_b, path)
    edition = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    edition.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/editions")
    return path


def published_reports(spark: SparkSession, root: str) -> DataFrame | None:
    """The reports of the latest edition as (report, position, row_json); None if none was published."""
    editions = f"{root.rstrip('/')}/editions"
    if not path_exists(spark, editions):
        return None
    latest = spark.read.schema(_EDITIONS).parquet(editions).orderBy(F.desc("published_at")).first()
    return read_reports(spark, f"{root.rstrip('/')}/{latest['folder']}")


@dataclass
class RefreshOutcome:
    """Result of a gated refresh."""

    verdict: DataFrame
    passed: bool
    report_root: str | None = None
    layer_rows: dict = field(default_factory=dict)


def run_gate(spark: SparkSession, paths: LayerPaths) -> tuple[DataFrame, bool]:
    """Evaluate all three checks on the stored layers; only the three verdict rows are collected."""
    verdict = quality.quality_gate(read_layer(spark, paths, "stg_basic"),
                                   read_layer(spark, paths, "stg_services"))
    rows = verdict.collect()
    passed = quality.gate_passed(rows)
    schema = T.StructType([T.StructField("check_name", T.StringType()),
                           T.StructField("violations", T.LongType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("gate_passed", T.BooleanType())])
    df = spark.createDataFrame([(r["check_name"], r["violations"], r["status"], passed) for r in rows],
                               schema)
    return df, passed


def affected_numbers(raw_b_old: DataFrame, raw_b_new: DataFrame, years: DataFrame) -> DataFrame:
    """Application numbers with a raw row, before or after the load, in a replaced year."""
    def in_years(df):
        return df.join(years, F.trim(df["funding_year"]).try_cast("int") == years["__y"], "left_semi")
    return (in_years(raw_b_old).select("application_number")
            .unionByName(in_years(raw_b_new).select("application_number")).distinct())


def _null_safe_in(df: DataFrame, col: str, values: DataFrame, vcol: str, keep: bool) -> DataFrame:
    return df.join(values, df[col].eqNullSafe(values[vcol]), "left_semi" if keep else "left_anti")


def incremental_refresh(spark: SparkSession, paths: LayerPaths, raw_b_old: DataFrame,
                        raw_b_new: DataFrame, raw_s_new: DataFrame, basic_years: DataFrame,
                        service_years: DataFrame) -> DataFrame:
    """Rewrite only the layer partitions a year-replacing load can have changed.

    ``raw_b_old`` must be the raw applications *before* the load (for example
    checkpointed); ``basic_years`` and ``service_years`` hold the integer
    batch years in column ``__y``. Since an application number resolves over
    all its years, the numbers with a row in a replaced year are re-resolved
    over all their years, and every year where such a number's staged row was
    or now is gets rewritten.
    Returns (layer, rows, rewritten_years).
    """
    old_b = read_layer(spark, paths, "stg_basic")
    nums = affected_numbers(raw_b_old, raw_b_new, basic_years).select(
        F.col("application_number").alias("__n")).checkpoint(eager=True)
    new_winners = models.stg_basic(_null_safe_in(raw_b_new, "application_number", nums, "__n", True))
    old_touched = _null_safe_in(old_b, "application_number", nums, "__n", True)
    years_b = (basic_years.select(F.col("__y").alias("y"))
               .unionByName(old_touched.select(F.col("funding_year").alias("y")))
               .unionByName(new_winners.select(F.col("funding_year").alias("y"))).distinct())
    kept_b = _null_safe_in(old_b, "application_number", nums, "__n", False)
    content_b = (_null_safe_in(kept_b, "funding_year", years_b, "y", True)
                 .unionByName(new_winners)).checkpoint(eager=True)
    rewritten_b = sorted_years(years_b)
    _rewrite(spark, paths, "stg_basic", content_b, rewritten_b)

    ys = service_years.select(F.col("__y").alias("y")).distinct()
    new_s = models.stg_services(raw_s_new)
    content_s = _null_safe_in(new_s, "funding_year", ys, "y", True).checkpoint(eager=True)
    rewritten_s = sorted_years(ys)
    _rewrite(spark, paths, "stg_services", content_s, rewritten_s)

    years_m = spark.createDataFrame([(y,) for y in sorted(set(rewritten_b) | set(rewritten_s),
                                                         key=lambda v: (v is None, v))], "y int")
    stg_b = _null_safe_in(read_layer(spark, paths, "stg_basic"), "funding_year", years_m, "y", True)
    stg_s = _null_safe_in(read_layer(spark, paths, "stg_services"), "funding_year", years_m, "y", True)
    content_m = models.mart(stg_b, stg_s).checkpoint(eager=True)
    rewritten_m = sorted(set(rewritten_b) | set(rewritten_s), key=lambda v: (v is None, v))
    _rewrite(spark, paths, "mart", content_m, rewritten_m)
    rows = [("stg_basic", read_layer(spark, paths, "stg_basic").count(), rewritten_b),
            ("stg_services", read_layer(spark, paths, "stg_services").count(), rewritten_s),
            ("mart", read_layer(spark, paths, "mart").count(), rewritten_m)]
    return spark.createDataFrame(rows, "layer string, rows bigint, rewritten_years array<int>")


def sorted_years(years: DataFrame) -> list:
    """The distinct years as a sorted list (NULL last); a handful of values per load."""
    vals = [r[0] for r in years.distinct().collect()]
    return sorted(vals, key=lambda v: (v is None, v))


def _rewrite(spark: SparkSession, paths: LayerPaths, layer: str, content: DataFrame, years: list) -> None:
    """Replace the partitions of ``years`` by ``content``; a year without rows left keeps one empty file."""
    write_partitioned(content, paths[layer], dynamic=True)
    present = {r[0] for r in content.select("funding_year").distinct().collect()}
    for year in set(years) - present:
        folder = f"{paths[layer]}/funding_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
        if path_exists(spark, folder):
            content.where(F.lit(False)).drop("funding_year").write.mode("overwrite").parquet(folder)
