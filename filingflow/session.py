"""Making the package available on executors.

Pandas UDFs, the ``paged_api`` data source and the streaming state functions
run in Python workers on executors, which must be able to import
``filingflow``. When it is not installed there, :func:`ship_package` zips it
into the shared folder and adds it to the session with ``addPyFile``.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

from filingflow.sources.tables import new_run_dir


def ship_package(spark: SparkSession) -> str:
    """Zip this package, add it to ``spark`` for every executor, and return the zip's path."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_run_dir(spark, "package")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        raise RuntimeError("ship_package writes the zip through the local file system; "
                           "install the package on executors instead")
    path = os.path.join(local, "filingflow.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    return path
