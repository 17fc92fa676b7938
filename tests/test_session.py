"""Shipping the package to executors."""

from __future__ import annotations

import zipfile

from filingflow.session import ship_package


def test_ship_package_zips_every_module(spark):
    path = ship_package(spark)
    names = zipfile.ZipFile(path).namelist()
    assert "filingflow/jobs.py" in names and "filingflow/sources/paged_api.py" in names
