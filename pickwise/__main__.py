"""Command line: list the jobs, or run one over a folder of tables and store its result.

    python -m pickwise list
    python -m pickwise run answer_pick_requests --tables /data/tables --out /data/answers
    spark-submit --py-files pickwise.zip pickwise/__main__.py run top_counters --tables ... --out ...

The result is written as Parquet into ``--out``, which must not exist yet. The session is
whatever ``SparkSession.builder.getOrCreate()`` gives (spark-submit's settings, or a local
one); set ``spark.checkpoint.dir`` there for jobs that keep files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pickwise.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pickwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs with a one-line description")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pickwise-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
