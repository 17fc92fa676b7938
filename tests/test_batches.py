"""Snapshots, drift and lineage of what the API delivers. All records are made up."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from filingflow import jobs
from filingflow.plans import batches_sql, drift, snapshots
from filingflow.sources.tables import new_run_dir
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck

RECORDS = "source_id long, resource string, row_id string, application_number string, record_json string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.batch_drift, batches_sql.BATCH_DRIFT_SQL), (jobs.application_lineage, batches_sql.APPLICATION_LINEAGE_SQL)])
def test_matches_reference(spark, job, sql, folder):
    base = data_dir(folder)
    assert_same_bag(spark_rows(job(spark, base)), duck_rows(duck(base), sql), job.__name__)


def _table(spark, state, source=1):
    return spark.createDataFrame([(source, "basic_info", k, k, v) for k, v in state.items()], RECORDS)


def test_history_gives_back_every_state_and_stores_unchanged_records_once(spark):
    pick, path = random.Random(3), new_run_dir(spark, "snapshots") + "/history"
    states = {}
    for run in (1, 2, 5, 6):  # records come, change, go and come back; equal ones are sent with their keys in another order
        values = {f"r{i:02d}": pick.randint(0, 1) for i in range(40) if pick.random() < 0.7}
        states[run] = {k: json.dumps({"a": v, "b": None} if run % 2 else {"b": None, "a": v}) for k, v in values.items()}
    states[7] = {}
    want, open_ = set(), {}
    for run, state in states.items():
        parsed = {k: json.loads(v)["a"] for k, v in state.items()}
        for k in [k for k, (_, v) in open_.items() if parsed.get(k) != v]:
            want.add((k, open_.pop(k)[0], run))
        open_ |= {k: (run, v) for k, v in parsed.items() if k not in open_}
    want |= {(k, since, None) for k, (since, _) in open_.items()}

    for run, state in states.items():
        snapshots.add_snapshot(spark, path, _table(spark, state), [1], run)
    snapshots.add_snapshot(spark, path, _table(spark, {"x": "{}"}, 2), [2], 5)  # another source, with a single snapshot
    history = snapshots.record_history(spark, path)
    first = Counter(map(tuple, history.collect()))
    assert {(r["row_id"], r["from_run"], r["to_run"]) for r in history.where("source_id = 1").collect()} == want
    assert [tuple(r)[:5] for r in history.where("source_id = 2").collect()] == [(2, "basic_info", "x", 5, None)]
    assert all(r["record_json"] == states[r["from_run"]][r["row_id"]] for r in history.where("source_id = 1").collect())
    for run, state in states.items():
        found = {r["row_id"]: json.loads(r["record_json"]) for r in snapshots.state_at(history.where("source_id = 1"), run).collect()}
        assert found == {k: json.loads(v) for k, v in state.items()}
    for run in (7, 2):  # again, the latest and an earlier one
        snapshots.add_snapshot(spark, path, _table(spark, states[run]), [1], run)
    assert Counter(map(tuple, snapshots.record_history(spark, path).collect())) == first


def test_recorded_states_can_be_read_back(spark, sf0001):
    history, scanned = jobs.snapshot_history(spark, sf0001).cache(), jobs.source_paged_scan(spark, sf0001).cache()
    for run in (1, 2):
        found = {(r["resource"], r["row_id"]): json.loads(r["record_json"]) for r in snapshots.state_at(history, run).collect()}
        assert found == {(r["resource"], r["row_id"]): json.loads(r["record_json"]) for r in scanned.where(f"run_no = {run}").collect()}
    assert history.count() < scanned.count()


def test_drift_of_equal_disjoint_and_missing_values(spark):
    stored = spark.createDataFrame([("a", "x", None), ("a", "y", None), ("b", "y", ""), ("b", None, "")], "same string, other string, gone string")
    batch = spark.createDataFrame([("b", "p", "1"), ("a", "q", "2")], stored.schema)
    found = {r["column_name"]: tuple(r)[1:] for r in drift.column_drift(stored, batch, stored.columns).collect()}
    # of equal differences the least value is named, and NULL last
    assert found == {"same": (0.0, 0.0, 0.0, None), "other": (0.25, 0.0, 1.0, "p"), "gone": (0.5, 0.0, 1.0, "")}
    empty = {r["column_name"]: tuple(r)[1:] for r in drift.column_drift(stored, batch.limit(0), stored.columns).collect()}
    assert empty == {"same": (0.0, None, None, None), "other": (0.25, None, None, None), "gone": (0.5, None, None, None)}
    assert drift.column_drift(stored.limit(0), batch.limit(0), stored.columns).count() == 3
