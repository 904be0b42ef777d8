"""Run one job from the command line.

    python -m feedcurator JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m feedcurator daily_batch_run FEED_DIR --date yyyy-MM-dd
    python -m feedcurator catch_up FEED_DIR

The last two load landed files: of one day, or of all days that are not finished. FEED_DIR
holds them under ``landing/<date>/``, and gets the stores beside them.

Without ``--out`` the first N rows are printed; with it the whole result is
written as Parquet to PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from feedcurator import jobs
from feedcurator.plans.catch_up import catch_up
from feedcurator.plans.daily import FeedPaths, daily_batch_run
from feedcurator.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "first_batch"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedcurator", description="Run one feedcurator job.")
    parser.add_argument("job", choices=[*job_names(), "daily_batch_run", "catch_up"])
    parser.add_argument("tables_dir", help="folder holding the stored tables as <name>.parquet, or the feed's own folder")
    parser.add_argument("--date", help="day to load with daily_batch_run")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.job == "daily_batch_run" and not args.date:
        parser.error("daily_batch_run needs --date")
    spark = build_session(args.master)
    if args.job == "daily_batch_run":
        result = daily_batch_run(spark, FeedPaths.under(args.tables_dir), args.date)
    elif args.job == "catch_up":
        result = catch_up(spark, FeedPaths.under(args.tables_dir)).status
    else:
        result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
