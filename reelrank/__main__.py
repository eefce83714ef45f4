"""Run one job over a folder of raw tables and write its result.

    python -m reelrank genre_candidates --tables s3://bucket/raw --out s3://bucket/out/genre_candidates
    python -m reelrank --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from .plans import analytics, features, hybrid, ingest, pipelines, profiles, ranking, records, requests, streams, training, vectors

JOB_MODULES = (profiles, requests, features, analytics, hybrid, vectors, ranking, pipelines, streams, ingest, training, records)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "root") and returns in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--tables", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    from .session import new_session

    spark = new_session(f"reelrank-{args.job}")
    result = available[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
