"""Run one corpus job: ``python -m tablewright.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablewright.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="tablewright.llm",
        epilog="\n".join(
            f"{name:22}{job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the job's input table")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
