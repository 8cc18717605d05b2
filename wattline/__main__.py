"""Run one job from the command line.

    python -m wattline <job> <folder> [--output PATH] [--master local[8]] [--show N]

``folder`` holds the stored tables (``meter_records.parquet`` and so on).  The
result is written as Parquet to ``--output`` when given, else its first rows
are printed.  ``python -m wattline --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from wattline.plans import cities, feed, learning, meters, publish, readings, records, streams
from wattline.session import build_session

MODULES = (readings, feed, records, meters, cities, publish, streams, learning)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wattline", description="Run a wattline job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
