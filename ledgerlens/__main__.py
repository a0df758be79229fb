"""Command line: list the jobs, or run one over a data directory and write its result.

    python -m ledgerlens list
    python -m ledgerlens run inventory.top_demand --data /data/tables --out /data/out/top_demand

Under spark-submit the session comes from the submit configuration; jobs that write their own
files (ingest, upserts, streams, snapshots) need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import logging
import sys

from ledgerlens.jobs.catalog import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--state", help="for upserts and streams: the folder that a later run goes on from")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        width = max(len(name) for name in jobs)
        for name in sorted(jobs):
            summary = " ".join((jobs[name].__doc__ or "").split("\n\n")[0].split())
            print(f"{name:<{width}}  {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job}; see 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    logging.basicConfig()
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data, **({"state_dir": args.state} if args.state else {}))
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
