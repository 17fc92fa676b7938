"""Landed pages: response choice, gaps and completeness on small made-up fetches."""

from __future__ import annotations

import datetime as dt
import json

from filingflow.schemas import API_PAGES_SCHEMA
from filingflow.sources import pages as api


def _page(pid, fetch, run, resource, offset, attempt, status, body, select=None, limit=2):
    return (pid, fetch, run, resource, select, offset, None if select else limit, attempt,
            dt.datetime(2026, 6, 1, 12, 0, pid), status, body)


def _recs(*ids):
    # Made-up records: only a row id and an application number.
    return json.dumps([{":id": i, "application_number": i.upper()} for i in ids])


def _pages(spark):
    rows = [
        # Fetch 1: complete; page 2 first truncated, then good; last page short.
        _page(1, 1, 1, "basic_info", 0, 1, 200, _recs("a", "b")),
        _page(2, 1, 1, "basic_info", 2, 1, 200, '[{":id": "c"'),
        _page(3, 1, 1, "basic_info", 2, 2, 200, _recs("c", "d")),
        _page(4, 1, 1, "basic_info", 4, 1, 200, _recs("e")),
        # Fetch 2: a gap (offset 2 missing), and the last page is full.
        _page(5, 2, 1, "basic_info", 0, 1, 200, _recs("a", "b")),
        _page(6, 2, 1, "basic_info", 4, 1, 200, _recs("e", "f")),
        # Fetch 3: stopped and resumed; run 2 fetched offset 2 again with other records.
        _page(7, 3, 1, "services_requested", 0, 1, 200, _recs("s1", "s2")),
        _page(8, 3, 1, "services_requested", 2, 1, 200, _recs("s3", "s4")),
        _page(9, 3, 2, "services_requested", 2, 1, 200, _recs("s3", "s5")),
        _page(10, 3, 2, "services_requested", 4, 1, 429, "{}"),
        _page(11, 3, 2, "services_requested", 4, 2, 200, "[]"),
        # A bare object body is one record.
        _page(12, 4, 1, "basic_info", 0, 1, 200, json.dumps({":id": "z", "application_number": "Z"})),
        # Fetch 5: no attempt succeeded.
        _page(13, 5, 1, "basic_info", 0, 1, 503, "busy"),
        _page(14, 5, 1, "basic_info", 0, 2, 429, "{}"),
    ]
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)


def test_chosen_responses_and_record_counts(spark):
    got = {(r["fetch_id"], r["page_offset"]): (r["page_id"], r["record_count"])
           for r in api.page_responses(_pages(spark)).collect()}
    assert got[(1, 2)] == (3, 2)
    assert got[(3, 2)] == (9, 2)
    assert got[(3, 4)] == (11, 0)
    assert got[(4, 0)] == (12, 1)


def test_completeness_gaps_and_runs(spark):
    got = {r["fetch_id"]: r for r in api.fetch_completeness(_pages(spark)).collect()}
    assert (got[1]["pages"], got[1]["gap_after"], got[1]["complete"], got[1]["runs"]) == (3, None, True, 1)
    assert got[2]["gap_after"] == 0 and not got[2]["complete"]
    assert got[3]["runs"] == 2 and got[3]["complete"] and got[3]["max_offset"] == 4
    assert tuple(got[5]) == (5, "basic_info", 0, None, None, 0, False)


def test_decoding_uses_the_rerun_page(spark):
    pages = _pages(spark)
    ids = {r["row_id"] for r in api.decode_records(api.chosen_data_pages(pages), "services_requested").collect()}
    assert ids == {"s1", "s2", "s3", "s5"}
    basic = {r["row_id"]: r["application_number"]
             for r in api.decode_records(api.chosen_data_pages(pages), "basic_info").collect()}
    assert basic["z"] == "Z" and basic["c"] == "C"


def test_retry_audit_counts(spark):
    got = {(r["fetch_id"], r["run_no"], r["page_offset"]): r for r in api.retry_audit(_pages(spark)).collect()}
    r = got[(3, 2, 4)]
    assert (r["attempts"], r["throttled"], r["succeeded"]) == (2, 1, True)
    r = got[(1, 1, 2)]
    assert (r["attempts"], r["bad_json"], r["succeeded"]) == (2, 1, True)
