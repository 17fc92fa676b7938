"""The paged API data source against a file-backed fake API."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from filingflow.schemas import SERVICE_COLUMNS
from filingflow.sources import paged_api


def _fake(records, script=None):
    root = tempfile.mkdtemp(prefix="fake-api-")
    with open(os.path.join(root, "services_requested.json"), "w") as f:
        json.dump(records, f)
    if script:
        with open(os.path.join(root, "script.json"), "w") as f:
            json.dump(script, f)
    return root


def _records(n):
    # Made-up line-item records.
    return [{":id": f"row-{i:04d}", "application_number": str(100 + i), "funding_year": "2025"}
            for i in range(n)]


def _read(spark, root, partitions=3, **extra):
    paged_api.register(spark)
    r = (spark.read.format("paged_api").option("resource", "services_requested")
         .option("page_size", 2).option("partitions", partitions)
         .option("transport", "tests.fake_api:transport").option("sleep", "tests.fake_api:record_sleep")
         .option("transport_config", root))
    for k, v in extra.items():
        r = r.option(k, v)
    return r.load()


@pytest.mark.parametrize("n", [0, 3, 4, 9])
@pytest.mark.parametrize("count_first", ["true", "false"])
def test_every_record_exactly_once(spark, n, count_first):
    root = _fake(_records(n))
    rows = _read(spark, root, count_first=count_first).collect()
    ids = sorted(json.loads(r["record_json"])[":id"] for r in rows)
    assert ids == [f"row-{i:04d}" for i in range(n)]


def test_retries_then_succeeds_with_doubling_waits(spark):
    root = _fake(_records(3), {"0": [429, 503, "bad"]})
    rows = _read(spark, root, partitions=1, count_first="false").collect()
    assert len(rows) == 3
    with open(os.path.join(root, "sleeps.log")) as f:
        assert [float(x) for x in f.read().split()] == [1.0, 2.0, 4.0]


def test_client_error_fails_at_once(spark):
    root = _fake(_records(3), {"0": [404]})
    with pytest.raises(Exception, match="HTTP 404"):
        _read(spark, root, partitions=1, count_first="false").collect()
    assert not os.path.exists(os.path.join(root, "sleeps.log"))


def test_gives_up_after_five_attempts(spark):
    root = _fake(_records(3), {"0": [500, 500, 500, "down", 500]})
    with pytest.raises(Exception, match="gave up after 5 attempts"):
        _read(spark, root, partitions=1, count_first="false").collect()
    with open(os.path.join(root, "sleeps.log")) as f:
        assert [float(x) for x in f.read().split()] == [1.0, 2.0, 4.0, 8.0]


def test_token_comes_from_the_environment(monkeypatch):
    # Made-up token for the test.
    monkeypatch.setenv("FAKE_API_TOKEN", "test-token-123")
    reader = paged_api.PagedApiReader({"resource": "r", "token_env": "FAKE_API_TOKEN"})
    _, _, headers = reader._client()
    assert headers == {"X-App-Token": "test-token-123"}
    assert "test-token-123" not in json.dumps(reader.options)


def test_select_forwards_projection(spark):
    root = _fake(_records(5))
    rows = _read(spark, root, select="count(*)").collect()
    assert [json.loads(r["record_json"]) for r in rows] == [{"count": "5"}]


def test_a_selection_of_fields_is_read_page_by_page(spark):
    root = _fake(_records(25))
    rows = _read(spark, root, select="application_number", page_size=10).collect()
    assert len(rows) == 25
    with open(os.path.join(root, "calls.log")) as log:
        params = [json.loads(line)["params"] for line in log]
    assert {p["$offset"] for p in params if p.get("$select") == "application_number"} == {0, 10, 20}


def test_decoding_missing_extra_and_nested_keys(spark):
    # Made-up records: a missing key, an extra key, a nested value.
    recs = [{":id": "a", "application_number": "1", "location": {"type": "Point"}},
            {":id": "b", "funding_year": "2024", "quantity": None}]
    root = _fake(recs)
    df = paged_api.decode_api_records(_read(spark, root, partitions=1), SERVICE_COLUMNS + ["location"])
    got = {r["row_id"]: r for r in df.collect()}
    assert got["a"]["funding_year"] is None and got["b"]["application_number"] is None
    assert json.loads(got["a"]["location"]) == {"type": "Point"}
    assert got["b"]["quantity"] is None


def test_stream_reads_only_new_records_across_restarts(spark):
    from filingflow.sources.tables import new_run_dir
    root = _fake(_records(5))
    out, ckpt = new_run_dir(spark, "api-stream"), new_run_dir(spark, "api-stream-ckpt")
    paged_api.register(spark)

    def run():
        stream = (spark.readStream.format("paged_api").option("resource", "services_requested")
                  .option("page_size", 2).option("partitions", 2)
                  .option("transport", "tests.fake_api:transport").option("transport_config", root)
                  .load())
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    # Made-up new records arrive after the first run.
    with open(os.path.join(root, "services_requested.json"), "w") as f:
        json.dump(_records(9), f)
    run()
    ids = sorted(json.loads(r["record_json"])[":id"] for r in spark.read.parquet(out).collect())
    assert ids == [f"row-{i:04d}" for i in range(9)]


def test_each_record_is_parsed_once_for_all_its_columns(spark):
    # A made-up record.
    records = spark.createDataFrame([('{":id": "row-1", "number": 7, "place": {"x": "1"}, "state": null}',)], "record_json string")
    found = paged_api.decode_api_records(records, ["number", "place", "state", "year"])
    assert [tuple(r) for r in found.collect()] == [("row-1", "7", '{"x":"1"}', None, None)]
    chosen = found.where("number > 5 and year is null")
    assert chosen.count() == 1
    assert chosen._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
