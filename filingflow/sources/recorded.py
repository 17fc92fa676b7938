"""Recorded answers of the paged API, served to the ``paged_api`` source without a network.

Answers are first stored in the shared folder, one sub-folder for the pages of up to 10,000 records. The
transport then runs wherever the source does, on Spark's driver and executors, and gives
every request its recorded attempts in order, failures included. So a read replays the
paging and the retries of the fetch that was recorded. A task that runs again starts with the first attempt.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.schemas import ROW_ID_FIELD
from filingflow.sources import paged_api
from filingflow.sources.tables import new_run_dir

EVERYTHING = "*"
FIELDS = ["application_number", "funding_year", "form_version"]


#: Offsets whose answers are stored and read together.
BLOCK = 10_000


def store_responses(responses: DataFrame) -> str:
    """Store recorded responses by request, and return their folder."""
    root = new_run_dir(responses.sparkSession, "recorded-responses")
    block = F.md5(F.format_string("%d-%d/%s?%s&%d", "source_id", "run_no", "resource", "select_clause", F.expr(f"page_offset div {BLOCK}")).cast("binary"))
    (responses.select("page_offset", "attempt", "http_status", "body", block.alias("block"))
     .repartition("block").write.mode("overwrite").partitionBy("block").parquet(root))
    return root


@lru_cache(maxsize=4)
def _answers(root: str, block: str) -> dict[int, list[dict]]:
    """Recorded attempts in order by offset; none for a block that was not recorded."""
    files, folder = fs.FileSystem.from_uri(root) if ":" in root else (fs.LocalFileSystem(), root)
    path = f"{folder}/block={block}"
    found = defaultdict(list)
    if files.get_file_info(path).type != fs.FileType.NotFound:
        rows = pq.read_table(path, filesystem=files, columns=["page_offset", "attempt", "http_status", "body"], partitioning=None).to_pylist()
        for row in sorted(rows, key=lambda r: r["attempt"]):
            found[row["page_offset"]].append(row)
    return dict(found)


def transport(root: str):
    """Answers requests from the responses stored in ``root``; a page that was not recorded holds no records."""
    asked: Counter = Counter()

    def answer(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
        api, name = url.rsplit("/", 2)[-2:]
        offset = int(params.get("$offset", 0))
        request = f"{api}/{name.removesuffix('.json')}?{params.get('$select', EVERYTHING)}&"
        attempts = _answers(root, hashlib.md5(f"{request}{offset // BLOCK}".encode()).hexdigest()).get(offset)
        if not attempts:
            return 200, "[]"
        found = attempts[min(asked[request, offset], len(attempts) - 1)]
        asked[request, offset] += 1
        return found["http_status"], found["body"]

    return answer


def no_wait(root: str):
    """Recorded failures need no waiting before the next attempt."""
    return lambda seconds: None


def recorded_apis(responses: DataFrame) -> list[tuple[int, int, int]]:
    """Source, run and page size of each recorded API; a few, whatever the number of records."""
    found = responses.groupBy("source_id", "run_no").agg(F.max("page_limit").alias("size")).orderBy("source_id", "run_no")
    return [tuple(r) for r in found.collect()]


def read_recorded(spark: SparkSession, root: str, source_id: int, run_no: int, size: int, resource: str, **options) -> DataFrame:
    """Records of one recorded API, read page by page through ``paged_api``; ``options`` are that source's."""
    paged_api.register(spark)
    here = f"{__name__}:"
    options = {"base_url": f"recorded/{source_id}-{run_no}", "resource": resource, "page_size": size, "transport": here + "transport",
               "sleep": here + "no_wait", "transport_config": root, "partitions": spark.sparkContext.defaultParallelism, **options}
    return spark.read.format("paged_api").options(**options).load()


def series_name(source_id: int, resource: str) -> str:
    return f"{source_id}/{resource}"


def read_all(spark: SparkSession, root: str, apis: list[tuple[int, int, int]], resources: tuple[str, ...],
             after: dict[str, str] | None = None, **options) -> DataFrame:
    """Records of all ``apis``, as :func:`recorded_apis` gives them, in one read: ``source_id``, ``run_no``, ``resource`` and ``record_json``.

    With ``after``, only the series that it names by :func:`series_name` are read, each after the id given for it.
    """
    each = [{"base_url": f"recorded/{source_id}-{run_no}", "resource": resource, "page_size": size, "after_id": (after or {}).get(series_name(source_id, resource), "")}
            for source_id, run_no, size in apis for resource in resources if after is None or series_name(source_id, resource) in after]
    found = read_recorded(spark, root, 0, 0, 0, "", apis=json.dumps(each), **options)
    place = [F.regexp_extract("base_url", r"(-?\d+)-(\d+)$", i) for i in (1, 2)]
    return found.select(place[0].cast("bigint").alias("source_id"), place[1].cast("int").alias("run_no"), "resource", "record_json")


def with_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the resource, ``row_id``, the fields that identify an application version, as sent, and the whole record as JSON."""
    kind = ", ".join(f"`{c}` string" for c in [ROW_ID_FIELD, *FIELDS])
    return (records.withColumn("__r", F.from_json("record_json", kind, {"mode": "FAILFAST"}))
            .select(*keep, "resource", F.col(f"__r.`{ROW_ID_FIELD}`").alias("row_id"), *[f"__r.{c}" for c in FIELDS], "record_json"))


