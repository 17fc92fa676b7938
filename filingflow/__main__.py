"""Command line: run a job over a folder of tables, or the gated refresh.

    python -m filingflow list
    python -m filingflow run volume_by_year --tables /data/filings --out /data/out/volume_by_year
    python -m filingflow refresh --tables /data/filings --root /shared/refresh

``run`` writes the job's result as Parquet (or shows it without ``--out``).
``refresh`` stores the raw tables under ``--root``, runs the gated refresh and
exits with status 1 when a quality check fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from filingflow import jobs
    from filingflow.streaming import jobs as streaming_jobs
    out = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="filingflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding raw_basic, raw_services, api_pages")
    run.add_argument("--out", help="write the result here as Parquet")
    ref = sub.add_parser("refresh", help="run the gated refresh")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--root", required=True, help="shared folder for the stored tables and reports")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"filingflow-{args.command}").getOrCreate()
    if args.command == "run":
        df = jobs[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    from filingflow import jobs as job_module
    from filingflow.plans import loads, quality
    from filingflow.plans.refresh import refresh
    from filingflow.schemas import BASIC_LOAD_COLUMNS, SERVICE_COLUMNS
    root = args.root.rstrip("/")
    loads.store_table(spark, job_module.read_raw_basic(spark, args.tables), root + "/raw_basic",
                      BASIC_LOAD_COLUMNS)
    loads.store_table(spark, job_module.read_raw_services(spark, args.tables), root + "/raw_services",
                      SERVICE_COLUMNS)
    pages = job_module.land_pages(spark, job_module.read_api_pages(spark, args.tables), root + "/landed")
    try:
        outcome = refresh(spark, pages, root + "/raw_basic", root + "/raw_services", root + "/layers",
                          root + "/reports")
    except quality.QualityGateFailed as failed:
        failed.outcome.verdict.show(truncate=False)
        print(str(failed), file=sys.stderr)
        return 1
    outcome.verdict.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
