"""Command line: list the jobs, or run one over a folder of tables.

    python -m tessera list
    python -m tessera run ratings_by_genre --data /path/to/tables [--show 20] [--out /path/out.parquet]

Tables are read as ``<data>/<name>.parquet``. ``--out`` writes the result as Parquet;
``--show`` prints the first rows. Session settings come from ``spark-submit`` or
``spark-defaults.conf``; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tessera list'")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
