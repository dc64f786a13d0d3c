"""Profiling and regression straight from delivered CSV files.

A CSV file with the usual headers (Year, Race, Sex, Average Life
Expectancy (Years), Age-adjusted Death Rate; any order, extra columns
ignored) is read as raw vital records, every field as text, and then goes
through the same cleaning, profiling report and regression pipeline as the
stored tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators import features as feat
from vitalis.plans.ingest import write_clean_records
from vitalis.plans.profiling import profiling_report
from vitalis.plans.regression import CATEGORIES, RegressionRun, regression_pipeline
from vitalis.session import new_output_path
from vitalis.sources.csv_text import REPORTED_FIELDS, csv_scan

log = logging.getLogger(__name__)


def read_vital_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as raw vital records: the reported fields as text under the table's column names.

    A header name a file lacks gives NULL. ``record_id`` is a hash of the
    fields, so identical lines share an id (and a side of the keyed split);
    file, area and arrival columns are NULL. Spark's CSV reader takes the
    column names from one header and reads every file by position, so all
    files under ``path`` must share one column layout; files whose layouts
    differ belong in a lines table read with
    :func:`vitalis.sources.csv_text.parse_delimited_lines`.
    """
    raw = csv_scan(spark, path)
    fields = []
    for header, name in REPORTED_FIELDS.items():
        value = F.col(f"`{header}`") if header in raw.columns else F.lit(None).cast("string")
        fields.append(value.alias(name))
    text = raw.select(*fields)
    names = list(REPORTED_FIELDS.values())
    return text.select(
        F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in names]).alias("record_id"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("area_code"),
        *REPORTED_FIELDS.values(),
        F.lit(None).cast("timestamp").alias("received_at"),
    )


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """The whole profiling run over CSV files: write the cleaned rows once, return the long report."""
    target = new_output_path(spark, "csv_clean")
    counts = write_clean_records(read_vital_csv(spark, path), target)
    log.info("cleaned CSV rows at %s: %s", target, counts)
    return profiling_report(spark, spark.read.parquet(target), counts)


def regress_csv(spark: SparkSession, path: str) -> RegressionRun:
    """The whole regression over CSV files: index, normalise, keyed split, fit, diagnose, score."""
    rows = feat.regression_rows(read_vital_csv(spark, path))
    return regression_pipeline(
        spark, rows, ["year", "death_rate"], list(CATEGORIES), "label", "record_id"
    )


def score_csv(spark: SparkSession, path: str) -> DataFrame:
    """The regression over CSV files; logs counts, model and training metrics, returns scored test rows."""
    run = regress_csv(spark, path)
    log.info("rows %s", run.counts.first().asDict())
    log.info("coefficients %s", [tuple(r) for r in run.coefficients.collect()])
    log.info("training metrics %s", run.metrics.first().asDict())
    return run.predictions
