"""Streaming sources: folders where delivered batches land as Parquet files.

Each delivery lands as one or more files in a landing folder; Spark's file
source picks up new files in arrival order and records in the query's
checkpoint which files it has consumed, so a restarted query never reads a
file twice or skips one. The schema is fixed up front, as a stream cannot
infer it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.sources.tables import CORRECTIONS_SCHEMA, CSV_LINES_SCHEMA, SUBMISSIONS_SCHEMA, VITAL_RECORDS_SCHEMA


def landing_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the files landing in ``path``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered vital records as they land."""
    return landing_stream(spark, path, VITAL_RECORDS_SCHEMA, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of delivered delimited files as they land."""
    return landing_stream(spark, path, CSV_LINES_SCHEMA, max_files_per_trigger)


def correction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cell corrections as they land."""
    return landing_stream(spark, path, CORRECTIONS_SCHEMA, max_files_per_trigger)


def submission_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Descriptions of delivered files as they land."""
    return landing_stream(spark, path, SUBMISSIONS_SCHEMA, max_files_per_trigger)
