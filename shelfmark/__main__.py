"""Run one job from the command line.

    spark-submit -m shelfmark JOB TABLES_DIR [--out PATH] [--format parquet|csv|json]
    python -m shelfmark JOB TABLES_DIR            # prints the first rows

The session comes from ``spark-submit`` (or a local one); jobs that write
keep their work under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfmark import jobs
from shelfmark.plans.output import CSV_OPTIONS


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="shelfmark", description="Run a catalog job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding books.parquet, volumes.parquet, ...")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfmark-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.options(**CSV_OPTIONS).csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
