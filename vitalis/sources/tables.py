"""Reading the delivered tables.

Each table is a Parquet dataset named after the table inside one base folder
(a local path, HDFS, or an object store URI). Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the delivered tables, used where a reader must not infer them
# (streaming sources always need one).
VITAL_RECORDS_SCHEMA = (
    "record_id bigint, file_id bigint, area_code string, year string, race string, "
    "sex string, life_expectancy string, death_rate string, received_at timestamp"
)
CSV_LINES_SCHEMA = "file_id bigint, line_no int, line string"
CORRECTIONS_SCHEMA = (
    "correction_id bigint, area_code string, year int, race string, sex string, "
    "life_expectancy double, death_rate double, corrected_at timestamp, reason string"
)
SUBMISSIONS_SCHEMA = (
    "file_id bigint, area_code string, file_name string, file_format string, revision int, "
    "received_at timestamp, declared_rows bigint, header string"
)
AREAS_SCHEMA = (
    "area_code string, area_name string, region string, population bigint, first_year int"
)
INBOX_FILES_SCHEMA = (
    "file_id bigint, area_code string, file_name string, revision int, "
    "received_at timestamp, checksum string"
)

SCHEMAS = {
    "vital_records": VITAL_RECORDS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "corrections": CORRECTIONS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "areas": AREAS_SCHEMA,
    "inbox_files": INBOX_FILES_SCHEMA,
    "inbox_lines": CSV_LINES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one delivered table as a batch DataFrame."""
    return spark.read.parquet(table_path(base, name))


def vital_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vital_records")


def csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "csv_lines")


def corrections(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corrections")


def submissions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "submissions")


def areas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "areas")


def inbox_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_files")


def inbox_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_lines")
