"""The command line runs jobs over a folder of tables."""

from __future__ import annotations

from filingflow.__main__ import main
from filingflow.sources.tables import new_run_dir
from tests.conftest import data_dir


def test_refresh_exit_status_reports_the_gate(spark):
    root = new_run_dir(spark, "cli-refresh")
    assert main(["refresh", "--tables", data_dir("sf0.001"), "--root", root]) == 1
