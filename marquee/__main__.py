"""Command line: run one job over a folder of landed tables.

    python -m marquee list
    python -m marquee run trending_tracker --data /path/to/landed [--show 20] [--out /path/out.parquet]
    python -m marquee refresh --data /path/to/landed --warehouse /path/to/warehouse [--start 2026-10-01 --end 2026-10-07]
    python -m marquee resume --data /path/to/landed --warehouse /path/to/warehouse
    python -m marquee land --data /path/to/landed --pages /path/to/new_pages.parquet --responses /path/to/new_responses.parquet
"""

from __future__ import annotations

import argparse
import datetime as dt

from marquee.jobs import JOBS
from marquee.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    refresh = sub.add_parser("refresh")
    resume = sub.add_parser("resume")
    for p in (refresh, resume):
        p.add_argument("--data", required=True)
        p.add_argument("--warehouse", required=True)
    refresh.add_argument("--start", type=dt.date.fromisoformat)
    refresh.add_argument("--end", type=dt.date.fromisoformat)
    land = sub.add_parser("land")
    for option in ("--data", "--pages", "--responses"):
        land.add_argument(option, required=True)
    for p in (run, refresh, resume, land):
        p.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "run":
        df = JOBS[args.job](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "land":
        from marquee.sources.dated_feed import TABLES, land_feed
        land_feed(*(spark.read.schema(schema).parquet(path) for schema, path in zip(TABLES.values(), (args.pages, args.responses))), args.data)
    else:
        from marquee.plans.refresh import daily_refresh, resume_refresh
        if args.command == "refresh":
            counts = daily_refresh(spark, args.data, args.warehouse, args.start, args.end)
        else:
            counts = resume_refresh(spark, args.data, args.warehouse)
        counts = counts.orderBy("snapshot_date", "table_name")
        counts.show(counts.count(), truncate=False)


if __name__ == "__main__":
    main()
