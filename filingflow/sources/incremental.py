"""Incremental fetches: only the records after the greatest id already loaded, resumable after a stop.

Record ids ascend in fetch order, so one id, the mark, says what has been loaded. A fetch
reads a bounded number of pages at a time. It stores their records, and then the mark
that they reach. A stopped fetch continues from the last stored mark. What a stop left half
written is written again in the same place, so nothing is lost or doubled.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.sources.tables import path_exists

#: Pages of a series that are read before progress is stored.
PAGES_AT_ONCE = 1000

_MARKS = "batch int, series string, mark string"


def stored_progress(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """How many batches a fetch in ``root`` has finished, and the mark that each series of records reached."""
    path = f"{root}/marks"
    if not path_exists(spark, path):
        return 0, {}
    last = spark.read.schema(_MARKS).parquet(path).groupBy("series").agg(F.max("batch").alias("batch"), F.max_by("mark", "batch").alias("mark")).collect()
    return max((r["batch"] + 1 for r in last), default=0), {r["series"]: r["mark"] for r in last}


def fetch_each_after(spark: SparkSession, read: Callable[[dict[str, str], int], DataFrame], marks: dict[str, str | None], series: Column,
                     root: str, pages_at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """All records of several series, each after its own mark; every record of a series whose mark is None.

    ``read(marks, pages)`` returns the records of the next pages of each series in ``marks``, with their ``row_id``; ``series`` names
    the series of a record. All series are read together, so many small ones take no more jobs than one. Records and progress are kept in
    ``root``, a folder for this one fetch; called again with it after a stop, the fetch continues.
    """
    number, reached = stored_progress(spark, root)
    marks = {name: reached.get(name) or mark or "" for name, mark in marks.items()}
    while True:
        batch = read(marks, pages_at_once)
        path = f"{root}/records/batch={number}"
        batch.write.mode("overwrite").parquet(path)
        found = spark.read.schema(batch.schema).parquet(path).groupBy(series.alias("series")).agg(F.max("row_id").alias("mark")).collect()
        marks = {r["series"]: r["mark"] for r in found}
        if not marks:
            return spark.read.schema(batch.schema).parquet(f"{root}/records").select(*batch.columns)
        # As one JSON literal, the marks need no Python worker to be written.
        progress = F.explode(F.from_json(F.lit(json.dumps(marks)), "map<string,string>")).alias("series", "mark")
        spark.range(0, 1, 1, 1).select(F.lit(number).alias("batch"), progress).write.mode("append").parquet(f"{root}/marks")
        number += 1


def fetch_after(spark: SparkSession, read: Callable[[str, int], DataFrame], mark: str | None, root: str,
                pages_at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """:func:`fetch_each_after` for one series, with ``read(mark, pages)``."""
    return fetch_each_after(spark, lambda marks, pages: read(marks["all"], pages), {"all": mark}, F.lit("all"), root, pages_at_once)
