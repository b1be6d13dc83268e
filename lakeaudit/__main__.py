"""Command line: ``python -m lakeaudit <command> ...`` (or via spark-submit).

Commands:

* ``compare A B [--key K ...] [--sample N]`` - compare two tables, given as
  catalog names or Parquet paths: the metric report, the differing columns,
  then up to N example keys per kind of record difference.
* ``environments [LISTING] --audit PATH --report PATH [--left L --right R]`` -
  compare the two environments of a table listing, append the snapshot to
  the audit table and write the text report. Without a listing, L and R name
  two live catalogs.
* ``sync DICTIONARY_CSV TABLES COLUMNS --catalog-out PATH --log PATH`` -
  run the description sync for one environment's listings, writing a new
  catalog snapshot and appending to the job log.
* ``sync DICTIONARY_CSV --live [--catalog NAME] --log PATH`` - write the
  descriptions into the tables of a live catalog instead.
* ``job NAME ROOT [--out PATH]`` - run one of the lake-root jobs and show
  its result, or write it as Parquet to a new PATH.

Written tables go where the arguments say; working files go below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeaudit.session import build_session, new_work_dir


def _table(spark: SparkSession, name: str) -> DataFrame:
    if os.path.exists(name) or "://" in name:
        return spark.read.parquet(name)
    return spark.table(name)


def _show(df: DataFrame, title: str) -> None:
    print(f"\n{title} (a preview of 50 rows at most)")
    df.show(n=50, truncate=False)


def _compare(spark: SparkSession, args) -> None:
    from lakeaudit.operators.records import sample_differences
    from lakeaudit.plans.compare import compare_tables, default_key, stored_schema_diff
    a, b = _table(spark, args.table_a), _table(spark, args.table_b)
    keys = args.key or [k for k in [default_key(a, b)] if k]
    _show(compare_tables(spark, a, b, keys or None), f"{args.table_a} (A) against {args.table_b} (B)")
    _show(stored_schema_diff(spark, a, b), "Schema differences")
    if keys and args.sample:
        _show(sample_differences(a, b, keys, args.sample).orderBy("diff_type"), "Example keys")
    elif not keys:
        print("No shared column of equal type to compare records on; give --key.")


def _environments(spark: SparkSession, args) -> None:
    from lakeaudit.plans.environments import AUDIT_SCHEMA, compare_environments
    from lakeaudit.sources.catalog import session_table_listing
    from lakeaudit.sources.sinks import AppendOnlyTable
    audit = AppendOnlyTable(spark, args.audit, AUDIT_SCHEMA)
    if args.listing:
        listing = _table(spark, args.listing)
    else:
        left, right = (session_table_listing(spark, c, c) for c in (args.left, args.right))
        listing = left.union(right)
    snap = compare_environments(listing, audit, args.report,
                                datetime.now(timezone.utc), (args.left, args.right))
    _show(snap.groupBy("status").count(), "Tables by status")


def _sync(spark: SparkSession, args) -> None:
    from lakeaudit.plans import sync
    from lakeaudit.sources.dictionary import read_dictionary_csv
    from lakeaudit.sources.sinks import AppendOnlyTable
    work = new_work_dir(spark, "sync")
    dictionary, now = read_dictionary_csv(spark, args.dictionary), datetime.now(timezone.utc)
    log = AppendOnlyTable(spark, args.log, sync.JOB_LOG_SCHEMA)
    if args.live:
        run = sync.sync_live_catalog(spark, dictionary, work, now, log, args.catalog)
    elif args.tables and args.columns and args.catalog_out:
        run = sync.sync_descriptions(spark, dictionary, _table(spark, args.tables), _table(spark, args.columns),
                                     sync.CatalogSnapshotWriter(args.catalog_out), work, now, log)
    else:
        raise SystemExit("sync needs --live, or TABLES, COLUMNS and --catalog-out")
    _show(run.totals(), f"Run {run.run_id}")


def _job(spark: SparkSession, args) -> None:
    from lakeaudit.plans import lake_jobs
    fn = getattr(lake_jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown job {args.name!r}")
    result = fn(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result, args.name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeaudit", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("compare")
    c.add_argument("table_a")
    c.add_argument("table_b")
    c.add_argument("--key", action="append")
    c.add_argument("--sample", type=int, default=5)
    e = sub.add_parser("environments")
    e.add_argument("listing", nargs="?")
    e.add_argument("--audit", required=True)
    e.add_argument("--report", required=True)
    e.add_argument("--left", default="preprod")
    e.add_argument("--right", default="prod")
    s = sub.add_parser("sync")
    s.add_argument("dictionary")
    s.add_argument("tables", nargs="?")
    s.add_argument("columns", nargs="?")
    s.add_argument("--catalog-out")
    s.add_argument("--live", action="store_true")
    s.add_argument("--catalog")
    s.add_argument("--log", required=True)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("root")
    j.add_argument("--out")
    args = parser.parse_args(argv)
    spark = build_session("lakeaudit")
    {"compare": _compare, "environments": _environments, "sync": _sync, "job": _job}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
