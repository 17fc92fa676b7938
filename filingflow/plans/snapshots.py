"""Every fetched state of the API in one table, which holds a record again only when it has changed.

The table is a log. A snapshot adds one entry for each record that is new or has other content than before, and an entry
without content for each record that was withdrawn. Entries lie in a partition of their source and run and are written
in one commit, so a stored partition is never rewritten by a later snapshot, and a snapshot that failed or comes twice replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingflow.plans.changes import compare_records
from filingflow.sources.tables import path_exists

RECORD = ["source_id", "resource", "row_id"]
LOG = "resource string, row_id string, application_number string, record_json string, source_id bigint, run_no int"


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def add_snapshot(spark: SparkSession, path: str, records: DataFrame, sources: list[int], run_no: int) -> None:
    """Add the state that ``sources`` had in run ``run_no`` to the history at ``path``.

    ``records`` are all records of these sources in that run; a source without any has withdrawn them all. Snapshots are
    added in ascending order of runs. Adding one again changes nothing.
    """
    earlier = _log(spark, path).where(F.col("source_id").isin(sources) & (F.col("run_no") < run_no))
    state = earlier.groupBy(*RECORD).agg(F.max_by(F.struct("application_number", "record_json"), "run_no").alias("last")).select(*RECORD, "last.*")
    changed = compare_records(state.where("record_json is not null"), records, RECORD)
    (changed.select(*RECORD, "after.application_number", "after.record_json", F.lit(run_no).alias("run_no"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_id", "run_no").parquet(path))


def record_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per record and unbroken series of runs with the same content: its first run, and the run that ended it, if any."""
    runs = Window.partitionBy(*RECORD).orderBy("run_no")  # at most one entry a run
    return (_log(spark, path).withColumn("to_run", F.lead("run_no").over(runs)).where("record_json is not null")
            .select(*RECORD, F.col("run_no").alias("from_run"), "to_run", "application_number", "record_json"))


def state_at(history: DataFrame, run_no: int) -> DataFrame:
    """The records as they were in run ``run_no``, to run reports on."""
    return history.where((F.col("from_run") <= run_no) & (F.col("to_run").isNull() | (F.col("to_run") > run_no))).drop("from_run", "to_run")
