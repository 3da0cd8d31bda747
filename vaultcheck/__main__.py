"""Run one report from the command line.

    python -m vaultcheck JOB WAREHOUSE_DIR [--output PATH] [--format parquet|csv|show]
                                           [--master local[8]]

JOB is a report name such as ``recon_summary``, ``interval_gaps`` or
``warehouse_audit_run``; ``--list`` prints them all.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .jobs import catalog, discovery, integrity, reconcile, runs, sql_cases, streams, upkeep
from .session import build_session
from .sources.history import report_export


def available_jobs() -> dict:
    """Every public report function of the jobs modules, by name."""
    out = {}
    for module in (reconcile, integrity, catalog, runs, streams, upkeep, discovery, sql_cases):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "warehouse_dir"] and len(params) == 2:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaultcheck", description=jobs.__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("warehouse_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="show", choices=["show", "parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.format != "show" and not args.output:
        parser.error("--output is needed with --format parquet or csv")
    spark = build_session(args.master)
    df = table[args.job](spark, args.warehouse_dir)
    if args.format == "show":
        df.show(50, truncate=False)
    elif args.format == "parquet":
        df.write.mode("overwrite").parquet(args.output)
    else:
        report_export(df, args.output)


if __name__ == "__main__":
    main()
