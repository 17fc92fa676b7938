"""A Spark data source over the paged JSON API, fetched in parallel on executors.

``spark.read.format("paged_api").option("resource", ...).load()`` returns one
row per record: ``resource``, ``page_offset`` and ``record_json`` (the record as
JSON text, decoded later in the JVM with ``from_json``).

Planning: with ``record_count`` (or a count request, ``select=count(*)``) the
pages are known up front and split into ``partitions`` contiguous ranges; the
last range reads on until a short page, in case records were added. Without a
count, partition ``i`` of ``n`` reads pages ``i, i + n, i + 2n, ...`` until one
comes back short. Each task fetches its pages itself, so the driver never holds
records.

Fetching: up to five attempts per page, waiting 1 s and doubling; status 429,
500, 502, 503, 504, transport errors and bodies that are not JSON are retried,
other HTTP errors fail at once, and running out of attempts fails the task.
With ``after_id`` only records of a greater ``:id`` are read. The API need not filter:
ids ascend, so the first page that holds such a record is found by bisection, wherever
withdrawn records have moved it. ``max_pages`` bounds how many pages from there are read.
Several APIs are read at once with ``apis``, a JSON list with the options of each, which come
before the common ones. Each row then also has the ``base_url`` it came from.
An API token, when needed, is read on the executor from the environment
variable named by ``token_env``, so it never appears in a plan.
"""

from __future__ import annotations

import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Paging and retry settings of the API: records per page, seconds per request,
# attempts per request, first wait in seconds (doubling), statuses worth a retry,
# and the header carrying an application token.
DEFAULT_PAGE_SIZE = 50_000
DEFAULT_TIMEOUT = 60
MAX_ATTEMPTS = 5
FIRST_WAIT = 1.0
RETRY_STATUS = (429, 500, 502, 503, 504)
TOKEN_HEADER = "X-App-Token"


class FetchError(RuntimeError):
    """A page could not be fetched."""


class TransportError(RuntimeError):
    """The transport failed before any HTTP status was received."""


def http_get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """Default transport: one HTTP GET, returning (status, body)."""
    full = url + "?" + urllib.parse.urlencode(params)
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError) as e:
        raise TransportError(str(e)) from e


def _load_callable(path: str | None, default):
    if not path:
        return default
    module, _, name = path.partition(":")
    # Only module-level callables named by the caller's own options are loaded.
    return getattr(importlib.import_module(module), name)


def fetch_json(transport, sleep, url: str, params: dict, headers: dict, timeout: float):
    """One request with retries; returns the decoded JSON body."""
    wait = FIRST_WAIT
    last = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport(url, params, headers, timeout)
        except TransportError as e:
            last = f"transport error: {e}"
        else:
            if status == 200:
                try:
                    return json.loads(body)
                except ValueError:
                    last = "body is not valid JSON"
            elif status in RETRY_STATUS:
                last = f"HTTP {status}"
            else:
                raise FetchError(f"HTTP {status} for {params}: {body[:200]}")
        if attempt < MAX_ATTEMPTS:
            sleep(wait)
            wait *= 2
    raise FetchError(f"gave up after {MAX_ATTEMPTS} attempts for {params}: {last}")


def page_records(payload) -> list:
    """Records of a page body: a JSON array, or a bare object standing for one record."""
    if isinstance(payload, list):
        return payload
    if isinstance(payload, dict):
        return [payload]
    raise FetchError(f"unexpected page body of type {type(payload).__name__}")


@dataclass
class PageRange(InputPartition):
    """Pages ``first, first + step, ...``; ``last`` is the final page, or None to read until short."""

    first: int
    step: int
    last: int | None


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.resource = options["resource"]
        self.base_url = options.get("base_url", "").rstrip("/")
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.partitions_wanted = max(1, int(options.get("partitions", 1)))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))
        self.select = options.get("select")
        self.after = options.get("after_id", "")
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None

    def _client(self):
        transport = _load_callable(self.options.get("transport"), http_get)
        sleep = _load_callable(self.options.get("sleep"), time.sleep)
        config = self.options.get("transport_config")
        if config is not None:
            # A configured transport or sleep is a factory taking the config text.
            transport = transport(config)
            if self.options.get("sleep"):
                sleep = sleep(config)
        headers = {}
        token_env = self.options.get("token_env")
        if token_env and os.environ.get(token_env):
            headers[TOKEN_HEADER] = os.environ[token_env]
        return transport, sleep, headers

    def _aggregates(self) -> bool:
        """Whether the selection computes one row, such as ``count(*)``, rather than naming fields."""
        return "(" in (self.select or "")

    def _url(self) -> str:
        return f"{self.base_url}/{self.resource}.json"

    def _record_count(self) -> int | None:
        if "record_count" in self.options:
            return int(self.options["record_count"])
        if self.options.get("count_first", "true").lower() != "true":
            return None
        transport, sleep, headers = self._client()
        body = fetch_json(transport, sleep, self._url(), {"$select": "count(*)"}, headers, self.timeout)
        recs = page_records(body)
        return int(next(iter(recs[0].values()))) if recs else 0

    def partitions(self):
        if self._aggregates():
            return [PageRange(0, 1, 0)]
        n = self.partitions_wanted
        count = self._record_count()
        if count is None:
            if self.after or self.max_pages:
                raise ValueError("after_id and max_pages need the record count")
            return [PageRange(i, n, None) for i in range(n)]
        pages = max(1, -(-count // self.page_size))
        start = self._first_page_after(pages) if self.after else 0
        stop = min(pages, start + self.max_pages) if self.max_pages else pages
        if start >= stop:
            return []
        per = -(-(stop - start) // min(n, stop - start))
        out = [PageRange(first, 1, min(stop, first + per) - 1) for first in range(start, stop, per)]
        if stop == pages:
            out[-1] = PageRange(out[-1].first, 1, None)
        return out

    def _page(self, client, page: int) -> list:
        transport, sleep, headers = client
        params = {"$limit": self.page_size, "$offset": page * self.page_size, "$order": ":id"}
        if self.select:
            params["$select"] = self.select
        return page_records(fetch_json(transport, sleep, self._url(), params, headers, self.timeout))

    def _first_page_after(self, pages: int) -> int:
        """The first page with a record after ``after_id``; ``pages`` if none has one."""
        client = self._client()
        low, high = 0, pages
        while low < high:
            middle = (low + high) // 2
            recs = self._page(client, middle)
            if recs and recs[-1][":id"] <= self.after:
                low = middle + 1
            else:
                high = middle
        return low

    def read(self, partition: PageRange | None):
        if partition is None:  # Spark's way to read a source without partitions
            return
        transport, sleep, headers = self._client()
        if self._aggregates():
            body = fetch_json(transport, sleep, self._url(), {"$select": self.select}, headers,
                              self.timeout)
            for rec in page_records(body):
                yield (self.resource, None, json.dumps(rec, ensure_ascii=False))
            return
        client = transport, sleep, headers
        page = partition.first
        while partition.last is None or page <= partition.last:
            recs = self._page(client, page)
            for rec in recs:
                if not self.after or rec[":id"] > self.after:
                    yield (self.resource, page * self.page_size, json.dumps(rec, ensure_ascii=False))
            if partition.last is None and len(recs) < self.page_size:
                return
            page += partition.step


@dataclass
class ApiPages(InputPartition):
    """Page ranges, each with the place of its API in the list."""

    ranges: list[tuple[int, PageRange]]


class ManyApisReader(DataSourceReader):
    """Several APIs as one source: their pages dealt to a number of tasks that doesn't grow with the APIs."""

    def __init__(self, options: dict):
        self.readers = [PagedApiReader({**options, **api}) for api in json.loads(options["apis"])]

    def partitions(self):
        ranges = [(i, r) for i, reader in enumerate(self.readers) for r in reader.partitions()]
        if not ranges:
            return []
        tasks = min(len(ranges), 4 * self.readers[0].partitions_wanted)
        return [ApiPages(ranges[i * len(ranges) // tasks : (i + 1) * len(ranges) // tasks]) for i in range(tasks)]

    def read(self, partition: ApiPages | None):
        for i, pages in partition.ranges if partition else ():
            for row in self.readers[i].read(pages):
                yield (*row, self.readers[i].base_url)


@dataclass
class IdRangePages(InputPartition):
    """Pages ``first..last`` (``last`` None: until a short page) of the records with
    ``after < :id <= upto``."""

    after: str
    upto: str
    first: int
    last: int | None


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


class PagedApiStreamReader(DataSourceStreamReader):
    """New records as they are added, resuming after the greatest ``:id`` already read.

    The offset is that greatest ``:id``. Each micro-batch reads the records
    with ``previous < :id <= newest``: a range bounded on both sides, so its
    page offsets do not move when further records arrive. The range is counted
    and split into page ranges over ``partitions`` tasks. Progress lives in the
    stream's checkpoint, so a restarted job continues after the last batch.
    """

    def __init__(self, options: dict):
        self.batch = PagedApiReader(options)
        self.start_after = options.get("start_after", "")

    def initialOffset(self) -> dict:
        return {"after_id": self.start_after}

    def latestOffset(self) -> dict:
        b = self.batch
        transport, sleep, headers = b._client()
        body = fetch_json(transport, sleep, b._url(), {"$order": ":id DESC", "$limit": 1},
                          headers, b.timeout)
        recs = page_records(body)
        return {"after_id": recs[0][":id"] if recs else self.start_after}

    def _where(self, after: str, upto: str) -> str:
        cond = f":id <= {_quote(upto)}"
        return f":id > {_quote(after)} AND {cond}" if after else cond

    def partitions(self, start: dict, end: dict):
        after, upto = start["after_id"], end["after_id"]
        if not upto or after == upto:
            return []
        b = self.batch
        transport, sleep, headers = b._client()
        body = fetch_json(transport, sleep, b._url(),
                          {"$select": "count(*)", "$where": self._where(after, upto)}, headers, b.timeout)
        count = int(next(iter(page_records(body)[0].values())))
        pages = max(1, -(-count // b.page_size))
        n = min(b.partitions_wanted, pages)
        per = -(-pages // n)
        parts = [IdRangePages(after, upto, i * per, min(pages, (i + 1) * per) - 1)
                 for i in range(n) if i * per < pages]
        parts[-1] = IdRangePages(after, upto, parts[-1].first, None)
        return parts

    def read(self, partition: IdRangePages):
        b = self.batch
        transport, sleep, headers = b._client()
        page = partition.first
        while partition.last is None or page <= partition.last:
            offset = page * b.page_size
            params = {"$where": self._where(partition.after, partition.upto), "$order": ":id",
                      "$limit": b.page_size, "$offset": offset}
            recs = page_records(fetch_json(transport, sleep, b._url(), params, headers, b.timeout))
            for rec in recs:
                yield (b.resource, offset, json.dumps(rec, ensure_ascii=False))
            if partition.last is None and len(recs) < b.page_size:
                return
            page += 1

    def commit(self, end: dict) -> None:
        pass


class PagedApiDataSource(DataSource):
    """``format("paged_api")``: records of one API resource, one row per record.

    Read as a batch (``spark.read``) it returns the whole resource; read as a
    stream (``spark.readStream``) it returns records added since the last
    batch, in ``:id`` order.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "resource string, page_offset bigint, record_json string" + (", base_url string" if "apis" in self.options else "")

    def reader(self, schema):
        return (ManyApisReader if "apis" in self.options else PagedApiReader)(self.options)

    def streamReader(self, schema):
        return PagedApiStreamReader(self.options)


def register(spark) -> None:
    """Make ``format("paged_api")`` available in this session."""
    spark.dataSource.register(PagedApiDataSource)


def decode_api_records(records, columns: list[str]):
    """Records read by the source as text columns; missing keys NULL, nested values as JSON text."""
    from pyspark.sql import functions as F
    kind = ", ".join(f"`{c}` string" for c in dict.fromkeys([":id", *columns]))
    # As a generator, the JSON is parsed once per record. As a column, it would be parsed again for each field.
    fields = records.select(F.inline(F.array(F.from_json("record_json", kind, {"mode": "FAILFAST"}))))
    return fields.select(F.col("`:id`").alias("row_id"), *columns)
