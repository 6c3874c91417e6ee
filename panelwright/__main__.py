"""Command line: run one job over a tables folder and write its result as Parquet.

    python -m panelwright county_adm_3yr --tables s3://bucket/inputs --out s3://bucket/county_adm
    python -m panelwright write_reconciliation --tables s3://bucket/inputs --out s3://bucket/audit
    python -m panelwright --list

Jobs that write several tables, or stop on input they cannot load, write them under ``--out`` themselves.
The session is built with the library's defaults; on a cluster, run this
module with ``spark-submit`` so that master, memory and
``spark.checkpoint.dir`` come from the cluster configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from panelwright.plans import archives, audit, enrolment, maintenance, reconcile, release, reports, writers
from panelwright.session import build_session

JOB_MODULES = [enrolment, reports, reconcile, archives, maintenance, audit, release]


def jobs() -> dict:
    """Every public plan function taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            params = list(sig.parameters.values())
            # Jobs that also need an output folder write their own tables.
            needs_more = any(p.default is p.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and not needs_more and \
                    getattr(returns, "__name__", returns) == "DataFrame":
                found[name] = fn
    return found


def writing_jobs() -> dict:
    """Jobs taking (spark, tables_dir, out_dir), which write their own tables under ``out_dir``."""
    return {fn.__name__: fn for fn in (
        writers.write_enrolment_panel, writers.write_fiscal_capacity_panel, writers.write_county_adm_3yr,
        writers.write_reconciliation, archives.run_archive_ingest, audit.run_full_audit, release.publish_audit)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="partition columns")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted((registry | writing_jobs()).items()):
            doc = (fn.__doc__ or '').strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    spark = build_session()
    if args.job in writing_jobs():
        written = writing_jobs()[args.job](spark, args.tables, args.out)
        if isinstance(written, DataFrame):
            written.show(truncate=False)
        else:
            print(written)
        return
    result = registry[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.out)


if __name__ == "__main__":
    main()
