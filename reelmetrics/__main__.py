"""Command line: list jobs, run one, or load a warehouse.

    python -m reelmetrics list
    python -m reelmetrics run next_month_conversion --source /data/raw [--show 20] [--out /data/out/conv]
    python -m reelmetrics load --source /data/raw --warehouse /data/curated [--format csv]
"""

from __future__ import annotations

import argparse
import sys

from reelmetrics import jobs
from reelmetrics.session import build_session


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list runnable jobs")
    run = sub.add_parser("run", help="run one job over raw tables")
    run.add_argument("name", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding <table>.parquet raw tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result here as Parquet instead of printing")
    load = sub.add_parser("load", help="load the warehouse: curated tables, quarantine, report")
    load.add_argument("--source", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw tables")
    for p in (run, load):
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "load":
        from reelmetrics.plans.warehouse import load_warehouse

        load_warehouse(spark, args.source, args.warehouse, args.format).orderBy("table_name", "outcome").show(100, False)
        return 0
    df = getattr(jobs, f"{args.name}_job")(spark, args.source)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
