"""Reading the paged API from recorded answers: full scans, increments, comparisons and refreshes. All records are made up."""

from __future__ import annotations

import json
import os

import pytest

from filingflow import jobs
from filingflow.plans import changes, layers, quality, refresh
from filingflow.schemas import BASIC_LOAD_COLUMNS, SERVICE_COLUMNS
from filingflow.sources import incremental, recorded
from filingflow.sources.tables import new_run_dir
from tests.rows import basic_rows, line_rows

RESPONSE = "response_id long, source_id long, run_no int, resource string, select_clause string, page_offset long, page_limit int, attempt int, http_status int, body string"


def _responses(records, run=1, resource="basic_info", size=3, failures=None):
    """Recorded answers over ``records``, with failed attempts (status, body) before the good one of some offsets."""
    out = [(7, run, resource, "count(*)", 0, size, 1, 200, json.dumps([{"count": str(len(records))}]))]
    for offset in range(0, len(records) + 1, size):
        tries = [*(failures or {}).get(offset, []), (200, json.dumps(records[offset : offset + size]))]
        out += [(7, run, resource, "*", offset, size, n, status, body) for n, (status, body) in enumerate(tries, 1)]
    return out


def _record(i, **more):
    return {":id": f"row-{i:03d}", "application_number": str(i), "funding_year": "2025", "form_version": "Original", **more}


def _table(spark, responses):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(responses)], RESPONSE)


def _folder(spark, responses):
    root = new_run_dir(spark, "made-up-answers")
    _table(spark, responses).write.parquet(f"{root}/api_recorded.parquet")
    return root


def test_scan_replays_failures_and_reads_every_record_once(spark):
    failures = {0: [(503, "busy")], 3: [(429, "<html>"), (200, '[{"a": ')]}
    folder = _folder(spark, _responses([_record(i, place={"b": i}) for i in range(8)], failures=failures) + _responses([], 1, "services_requested"))
    rows = jobs.source_paged_scan(spark, folder).collect()
    assert sorted(r["row_id"] for r in rows) == [f"row-{i:03d}" for i in range(8)]
    assert all(json.loads(r["record_json"])["place"] == {"b": int(r["application_number"])} for r in rows)


def test_scan_reads_all_apis_as_one_source(spark):
    scan = jobs.source_paged_scan(spark, _folder(spark, [r for run in (1, 2, 3) for r in _responses([_record(run)], run)]))
    assert scan._jdf.queryExecution().executedPlan().toString().count("BatchScan") == 1
    assert sorted((r["source_id"], r["run_no"], r["row_id"]) for r in scan.collect()) == [(7, run, f"row-00{run}") for run in (1, 2, 3)]


@pytest.mark.parametrize("failures", [[(404, "no")], [(503, "busy")] * 5])
def test_scan_fails_without_a_good_answer(spark, failures):
    folder = _folder(spark, [r for r in _responses([_record(1)], failures={0: failures}) if r[6] <= 5])
    with pytest.raises(Exception, match="HTTP 404|gave up after 5"):
        jobs.source_paged_scan(spark, folder).collect()


def test_recorded_tables_hold_as_many_records_as_the_api_reports(spark, sf001):
    counts = {}
    for r in spark.read.parquet(f"{sf001}/api_recorded.parquet").where("select_clause = 'count(*)' and http_status = 200").collect():
        counts[r["run_no"], r["resource"]] = int(json.loads(r["body"])[0]["count"])
    scanned = jobs.source_paged_scan(spark, sf001).cache()
    assert {(r["run_no"], r["resource"]): r["count"] for r in scanned.groupBy("run_no", "resource").count().collect()} == counts
    chosen = jobs.source_select(spark, sf001)
    want = scanned.where("resource = 'basic_info'").select(chosen.columns)
    assert chosen.exceptAll(want).count() == want.exceptAll(chosen).count() == 0
    # the increment is what has a greater id than all before, and nothing else
    marks = {r["resource"]: r["mark"] for r in scanned.where("run_no = 1").groupBy("resource").agg({"row_id": "max"}).toDF("resource", "mark").collect()}
    new = {(r["resource"], r["row_id"]) for r in jobs.incremental_api_fetch(spark, sf001).collect()}
    assert new == {(r["resource"], r["row_id"]) for r in scanned.where("run_no = 2").collect() if r["row_id"] > marks[r["resource"]]}


def _reader(spark, records, seen=None, stop_at=None):
    root = recorded.store_responses(_table(spark, _responses(records)))

    def read(mark, pages):
        if seen is not None:
            seen.append(mark)
            if len(seen) == stop_at:
                raise RuntimeError("stopped")
        return recorded.with_fields(recorded.read_recorded(spark, root, 7, 1, 3, "basic_info", after_id=mark, max_pages=pages), [])

    return read


def test_increment_misses_nothing_when_records_were_withdrawn_and_resumes_after_a_stop(spark):
    records = [_record(i) for i in range(30) if i not in (2, 3, 4, 5, 11)]  # up to 15 was loaded before
    want = [f"row-{i:03d}" for i in range(16, 30)]
    root, seen = new_run_dir(spark, "fetch"), []
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.fetch_after(spark, _reader(spark, records, seen, 3), "row-015", root, 1)
    again = incremental.fetch_after(spark, _reader(spark, records, seen), "row-015", root, 1)
    assert sorted(r["row_id"] for r in again.collect()) == want
    assert seen[3] == seen[2] > "row-015"  # went on from its own progress
    assert incremental.fetch_after(spark, _reader(spark, records), "row-029", new_run_dir(spark, "fetch")).count() == 0
    assert incremental.fetch_after(spark, _reader(spark, records), None, new_run_dir(spark, "fetch")).count() == len(records)
    assert incremental.fetch_after(spark, _reader(spark, []), None, new_run_dir(spark, "fetch")).count() == 0


def test_increments_of_all_apis_are_read_together(spark, monkeypatch):
    reads, read = [], recorded.read_recorded
    monkeypatch.setattr(recorded, "read_recorded", lambda *a, **b: reads.append(a) or read(*a, **b))
    answers = [(source, *r[1:]) for source in range(4) for run in (1, 2) for r in _responses([_record(i) for i in range(2 * run + source)], run)]
    new = jobs.incremental_api_fetch(spark, _folder(spark, answers)).collect()
    assert sorted((r["source_id"], r["row_id"]) for r in new) == [(source, f"row-00{source + i}") for source in range(4) for i in (2, 3)]
    assert len(reads) == 3  # what was loaded before, what is new, and that nothing follows


def test_changes_compare_parsed_values(spark):
    before = {"a": '{"application_number":"1","x":{"p":1,"q":[1,2]},"gone":"v"}', "b": '{"application_number":"2","y":"1"}', "c": '{"application_number":"3"}', "e": '{"z":null,"application_number":"5"}'}
    after = {"a": '{"gone":null,"x":{"q":[1,2],"p":1},"application_number":"1"}', "b": '{"application_number":"2","y":1,"Z":" "}', "d": '{"application_number":"4"}', "e": '{"application_number":"5"}'}

    def table(rows):
        return spark.createDataFrame([(k, json.loads(v)["application_number"], v) for k, v in rows.items()], "row_id string, application_number string, record_json string")

    want = {("a", "1", "changed", ("gone",)), ("b", "2", "changed", ("Z", "y")), ("c", "3", "removed", None), ("d", "4", "added", None)}
    swapped = {(k, n, {"added": "removed", "removed": "added"}.get(c, c), f) for k, n, c, f in want}
    for one, two, expected in ((before, after, want), (after, before, swapped)):
        found = changes.record_changes(table(one), table(two), ["row_id"]).collect()
        assert {(*r[:3], tuple(r[3]) if r[3] is not None else None) for r in found} == expected


def test_reports_are_published_together_and_only_when_the_checks_pass(spark, sf001):
    rows = jobs.refresh_reports_published(spark, sf001).collect()
    assert {r["report"] for r in rows} == set(layers.REPORTS)
    root = new_run_dir(spark, "failed-refresh")
    basic = basic_rows(spark, [("1", "2025", "Original", "A", "TX")])
    orphan = line_rows(spark, [("9", "2025", "Original", "Category 1", "Cable")])
    with pytest.raises(quality.QualityGateFailed):
        refresh.refresh_records(spark, basic, orphan, root + "/b", root + "/s", root + "/layers", root + "/reports")
    assert layers.published_reports(spark, root + "/reports") is None and not os.path.exists(root + "/reports")


def test_incremental_refresh_equals_a_rebuild_and_can_be_repeated(spark, sf001):
    found = {r["funding_year"]: r for r in jobs.incremental_refresh_end_to_end(spark, sf001).collect()}
    new = jobs.incremental_api_fetch(spark, sf001).groupBy("funding_year").count().collect()
    assert {y: r["new_records"] for y, r in found.items() if r["new_records"]} == {int(r["funding_year"]): r["count"] for r in new if (r["funding_year"] or "").strip().isdigit()}
    root = new_run_dir(spark, "repeated")
    tables = jobs._clean_tables(spark, sf001, root)
    batches = jobs._api_batches(jobs._new_records(spark, sf001, root + "/fetch"))
    for _ in range(2):
        refresh.refresh_increment(spark, *batches, *tables, root + "/layers", root + "/reports")
        staged = layers.read_layer(spark, layers.LayerPaths(root + "/layers"), "stg_basic").groupBy("funding_year").count().collect()
        assert {r["funding_year"]: r["count"] for r in staged} == {y: r["applications"] for y, r in found.items()}


def test_columns_of_loaded_records():
    assert set(recorded.FIELDS) <= set(BASIC_LOAD_COLUMNS) & set(SERVICE_COLUMNS)
