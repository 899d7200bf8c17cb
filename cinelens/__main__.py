"""Run one job and write its result as Parquet.

    python -m cinelens JOB DATA_DIR OUTPUT      (or through spark-submit)
    python -m cinelens --list

DATA_DIR holds the input tables as ``<table>.parquet``; OUTPUT must not exist.
The session comes from the environment (spark-submit or defaults); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from cinelens.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelens", description="Run a cinelens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"cinelens-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
