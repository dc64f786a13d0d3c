"""Run one job from the command line and write its result as Parquet.

    python -m vitalis JOB TABLES OUTPUT [--show N]

JOB is the name of a job in ``vitalis.plans`` (for example ``yearly_means``
or ``regression_job``), TABLES the folder holding ``<table>.parquet`` for each
delivered table (for ``profile_csv`` and ``score_csv``: the CSV files),
OUTPUT the folder to write. The session comes from the
environment (``spark-submit`` or a local default); it must name a shared
``spark.checkpoint.dir`` for jobs that store intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import DataFrame, SparkSession

from vitalis.plans import csv_files, ingest, profiling, quality, regression

MODULES = (profiling, regression, quality, ingest, csv_files)


def jobs() -> dict:
    """Every job: public plan functions taking (spark, tables) or (spark, path) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(fn)
                params = list(signature.parameters)[:2]
                takes_input = params in (["spark", "base"], ["spark", "path"])
                if takes_input and signature.return_annotation in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m vitalis", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"vitalis {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
