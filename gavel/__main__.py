"""Run one report from the command line.

    python -m gavel <report> <input_dir> [--rows N] [--master local[*]]

``<report>`` is any function of ``gavel.plans.reports``, ``gavel.plans.streams``
or ``gavel.plans.rebuild``; the result's first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def available() -> dict:
    from gavel.plans import rebuild, reports, streams

    out = {}
    for module in (reports, streams, rebuild):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "input_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gavel", description="Run one auction attribution report.")
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("input_dir", nargs="?", help="folder of input Parquet tables")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    reports = available()
    if args.report == "list":
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.input_dir:
        parser.error(f"unknown report {args.report!r} or missing input_dir; try 'list'")
    from gavel.session import build_session

    spark = build_session(args.master)
    reports[args.report](spark, args.input_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
