"""Command line: run one job over stored tables and show its first rows.

    python -m tillroll JOB TABLES_DIR [--format csv|parquet] [--rows 20] [--output PATH]

``JOB`` is a function name in ``tillroll.jobs`` (for example bought_next,
high_value_customers, top_products_by_location).  The result's first rows
are printed; with ``--output`` the whole result is also written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll import jobs
from tillroll.sinks.writers import write_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a purchase analysis over stored tables.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder holding transactions, customers and products")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output", help="also write the whole result here as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    fn = catalog[args.job]
    accepted = inspect.signature(fn).parameters
    # Reports print their rows themselves.
    kwargs = {name: value for name, value in (("fmt", args.format), ("show_rows", args.rows)) if name in accepted}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        write_table(result, args.output, format="parquet")
    if "show_rows" not in accepted or args.job == "report_suite":
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
