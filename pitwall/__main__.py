"""Run one query from the command line (or through ``spark-submit``).

    python -m pitwall <query> <tables-folder> [--out <parquet-folder>] [--show N]

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (overwriting that folder). ``--list`` prints the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pitwall import queries


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pitwall", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.query:
        for name, fn in sorted(jobs.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.query not in jobs or not args.tables:
        parser.error("give a known query and the tables folder (see --list)")
    spark = SparkSession.builder.appName(f"pitwall-{args.query}").getOrCreate()
    df = jobs[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
