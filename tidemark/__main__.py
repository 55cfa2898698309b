"""Run one named job: ``python -m tidemark JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH. ``python -m tidemark --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.jobs import named_jobs


def main(argv: list[str] | None = None) -> int:
    jobs = named_jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a clickstream job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:30} {doc[0] if doc else ''}")
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    from tidemark.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
