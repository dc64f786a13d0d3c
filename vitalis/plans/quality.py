"""Data quality and delivery queries: what arrived, how clean it is, and whether it adds up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions import is_number, is_whole_number, to_float
from vitalis.operators import quality
from vitalis.operators.clean import clean_vital_records
from vitalis.operators.joins import lookup_join
from vitalis.session import stored
from vitalis.sources.tables import areas, csv_lines, submissions, vital_records

# One hour in microseconds, and the delay after which a record counts as late.
HOUR_MICROS = 3_600_000_000
LATE_AFTER_HOURS = 24


def category_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw race and sex value with its row count."""
    return quality.category_inventory(vital_records(spark, base), ["race", "sex"])


def unparsable_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULL, unparsable and parsed values of the year and both measures."""
    return quality.parse_quality(
        vital_records(spark, base),
        {
            "year": is_whole_number("year"),
            "life_expectancy": is_number("life_expectancy"),
            "death_rate": is_number("death_rate"),
        },
    )


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, with their file and number of copies."""
    return quality.duplicate_report(vital_records(spark, base), "record_id", ["file_id"])


def approx_distinct_cells(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct (area, year, race, sex) cells in the raw records."""
    return quality.approx_distinct(
        vital_records(spark, base), ["area_code", "year", "race", "sex"], rsd=0.01
    )


def area_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per area: raw and clean rows, mean of both measures over clean rows, and registration.

    Rows are aggregated per area first (a partial aggregate, so a busy area
    costs nothing extra) and only the per-area rows meet the registry.
    """
    life = to_float("life_expectancy").cast("double")
    rate = F.when(life.isNotNull(), to_float("death_rate").cast("double"))
    per_area = vital_records(spark, base).groupBy("area_code").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(life).alias("clean_rows"),
        F.avg(life).alias("mean_life"),
        F.avg(rate).alias("mean_rate"),
    )
    return quality.registered_flag(per_area, areas(spark, base), "area_code")


def submission_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered file's declared row count against the rows received for it.

    Both sources are counted per file first, so every join is one row per file.
    """
    batch_rows = vital_records(spark, base).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("batch_rows")
    )
    text_rows = (
        csv_lines(spark, base)
        .filter((F.col("line_no") > 1) & (F.length("line") > 0))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("text_rows"))
    )
    files = submissions(spark, base).select("file_id", "file_format", "declared_rows")
    joined = files.join(batch_rows, "file_id", "left").join(text_rows, "file_id", "left")
    actual = (
        F.when(F.col("file_format") == "row_batch", F.coalesce("batch_rows", F.lit(0)))
        .when(F.col("file_format") == "delimited_text", F.coalesce("text_rows", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return joined.select(
        "file_id",
        "file_format",
        "declared_rows",
        actual.alias("actual_rows"),
        (actual - F.col("declared_rows")).alias("difference"),
        (actual == F.col("declared_rows")).alias("matches"),
    )


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per file, records that arrived more than a day after the file, and the longest delay in hours.

    Exact, without moving every record to its file: records are first counted
    per file and hour of arrival (a partial aggregate; on-time records of a
    file fall in a handful of hours). Each hour then lies wholly after the
    file's deadline (all its records are late), wholly before it (none are),
    or contains it; only the records of that one boundary hour per file are
    compared one by one, and those hours are few enough to be broadcast.
    Records whose file is not among the submissions are ignored.
    """
    hour = F.lit(HOUR_MICROS)
    files = submissions(spark, base).select(
        "file_id", F.unix_micros("received_at").alias("file_us")
    )
    us = F.unix_micros("received_at")
    rows = vital_records(spark, base).select(
        "file_id", us.alias("us"), ((us - F.pmod(us, hour)) / hour).cast("bigint").alias("hour")
    )
    buckets = rows.groupBy("file_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.max("us").alias("last_us")
    )
    deadline = F.col("file_us") + F.lit(LATE_AFTER_HOURS * HOUR_MICROS)
    start = F.col("hour") * hour
    timed = stored(
        lookup_join(buckets, files, ["file_id"], "inner").withColumn("deadline", deadline),
        "late_arrival_hours",
    )
    whole = timed.filter(start > F.col("deadline")).select("file_id", "file_us", "n", "last_us")
    boundary = timed.filter(
        (start <= F.col("deadline")) & (start + hour - F.lit(1) > F.col("deadline"))
    ).select("file_id", "hour", "file_us", "deadline")
    edge = (
        lookup_join(rows, boundary, ["file_id", "hour"], "inner")
        .filter(F.col("us") > F.col("deadline"))
        .groupBy("file_id", "file_us")
        .agg(F.count(F.lit(1)).alias("n"), F.max("us").alias("last_us"))
    )
    late = whole.unionByName(edge)
    return late.groupBy("file_id").agg(
        F.sum("n").alias("late_rows"),
        ((F.max("last_us") - F.max("file_us")) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
    )


def revision_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far resubmitted values move from the first delivery, per area and year.

    Clean records are tied to their file's revision (1 for a first delivery,
    2 or 3 for a resubmission). For every cell (area, year, race, sex) that
    has both a first delivery and a resubmission, the cell's mean values in
    its latest revision are compared with those of revision 1. Output per area
    and year: the cells compared, the mean and largest absolute change of life
    expectancy, and the mean absolute change of death rate (over cells with a
    rate in both). Records whose file is not among the submissions are skipped.
    """
    cell = ["area_code", "year", "race", "sex"]
    revisions = submissions(spark, base).select("file_id", "revision")
    rows = lookup_join(
        clean_vital_records(vital_records(spark, base)), revisions, ["file_id"], "inner"
    )
    per_revision = rows.groupBy(*cell, "revision").agg(
        F.avg(F.col("life_expectancy").cast("double")).alias("life"),
        F.avg(F.col("death_rate").cast("double")).alias("rate"),
    )
    first = F.col("revision") == 1
    per_cell = per_revision.groupBy(*cell).agg(
        F.max(F.when(first, F.col("life"))).alias("first_life"),
        F.max(F.when(first, F.col("rate"))).alias("first_rate"),
        F.count_if(first).alias("firsts"),
        F.max("revision").alias("latest"),
        F.max_by("life", "revision").alias("latest_life"),
        F.max_by("rate", "revision").alias("latest_rate"),
    )
    compared = per_cell.filter((F.col("firsts") > 0) & (F.col("latest") > 1))
    life_change = F.abs(F.col("latest_life") - F.col("first_life"))
    rate_change = F.abs(F.col("latest_rate") - F.col("first_rate"))
    return compared.groupBy("area_code", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(life_change).alias("mean_abs_life_change"),
        F.max(life_change).alias("max_abs_life_change"),
        F.avg(rate_change).alias("mean_abs_rate_change"),
    )


def area_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which years each area's clean records cover, against the registry's first reporting year.

    Per area code found in the records: the first and last year with a clean
    record, the number of distinct such years, the registry's first_year
    (NULL for an unregistered code), and whether the records start in that
    year. Records without a usable year are not counted. The records are
    reduced per area before they meet the registry, one row per area each side.
    """
    clean = clean_vital_records(vital_records(spark, base)).filter(F.col("year").isNotNull())
    per_area = clean.groupBy("area_code").agg(
        F.min("year").alias("first_reported"),
        F.max("year").alias("last_reported"),
        F.count_distinct("year").alias("years_reported"),
    )
    registry = areas(spark, base).select("area_code", "first_year")
    joined = per_area.join(registry, "area_code", "left")
    return joined.select(
        "area_code",
        "first_year",
        "first_reported",
        "last_reported",
        "years_reported",
        (F.col("first_reported") == F.col("first_year")).alias("starts_as_registered"),
    )
