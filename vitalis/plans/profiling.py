"""Profiling queries over the vital records.

Each function takes a session and the folder holding the delivered tables and
returns a lazy DataFrame. Clean rows are the records whose life expectancy is
a number; repeats are kept, because every statistic counts each delivered row.
Race and sex are compared exactly (case, spaces and Unicode form matter) and a
NULL category is a group of its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions import is_number
from vitalis.operators import chartdata, outliers, stats
from vitalis.operators.categories import united_spellings
from vitalis.operators.clean import clean_vital_records
from vitalis.operators.ordering import preview, sort_by_keys
from vitalis.plans.ingest import write_clean_records
from vitalis.session import new_output_path, stored
from vitalis.sources.tables import vital_records

log = logging.getLogger(__name__)

# Short names of the two measures, used in cut-off and summary column names.
MEASURES = {"life_expectancy": "life", "death_rate": "rate"}
# Sex values charted as bar series, and their column names.
SEX_SERIES = {"Both Sexes": "both_sexes", "Female": "female", "Male": "male"}
# The default outlier rule: unusually low values of both measures.
LOW_SIDES = {"life_expectancy": "low", "death_rate": "low"}
OUTLIER_COLUMNS = [
    "record_id",
    "area_code",
    "year",
    "race",
    "sex",
    "life_expectancy",
    "death_rate",
]


def clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed records with a usable life expectancy, repeats kept."""
    return clean_vital_records(vital_records(spark, base))


# --- counts and summaries -------------------------------------------------


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw records, records with a usable life expectancy, and the difference."""
    raw = vital_records(spark, base)
    return stats.row_counts(raw, is_number("life_expectancy"))


def describe_measures(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of both measures over clean rows."""
    return stats.describe(
        clean_rows(spark, base), {"life_expectancy": "life_expectancy", "death_rate": "death_rate"}
    )


def sigma_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Global means and sample deviations, and the cut-offs two deviations below the means."""
    return stats.sigma_bounds(clean_rows(spark, base), MEASURES, k=2.0, side="low")


# --- yearly trend -----------------------------------------------------------


def _yearly(spark: SparkSession, base: str) -> DataFrame:
    return stats.mean_by_period(
        clean_rows(spark, base), "year", {"death_rate": "mean_rate", "life_expectancy": "mean_life"}
    )


def yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean death rate and mean life expectancy per year, in year order (NULL year first)."""
    return _yearly(spark, base)


def yearly_mean_range(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest yearly mean of each measure."""
    return stats.period_mean_range(_yearly(spark, base), ["mean_rate", "mean_life"])


def first_years_preview(spark: SparkSession, base: str) -> DataFrame:
    """The thirty earliest years of the yearly trend table (a top-k, not a full sort)."""
    return preview(_yearly(spark, base), 30, order_by=["year"])


def yearly_line_series(spark: SparkSession, base: str) -> DataFrame:
    """Points of the two trend lines: series, x (year), y (yearly mean)."""
    return chartdata.line_series(
        _yearly(spark, base), "year", {"mean_rate": "death_rate", "mean_life": "life_expectancy"}
    )


def yearly_stats_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mean and sample deviation of both measures per race and sex pair."""
    life = F.col("life_expectancy").cast("double")
    rate = F.col("death_rate").cast("double")
    return clean_rows(spark, base).groupBy("year", "race", "sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(life).alias("mean_life"),
        F.stddev_samp(life).alias("sd_life"),
        F.avg(rate).alias("mean_rate"),
        F.stddev_samp(rate).alias("sd_rate"),
    )


# --- grouped means and deviations ------------------------------------------


def mean_life_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per race, decimal(3,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race"], "life_expectancy", "mean", "mean_life", precision=3
    )


def mean_life_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per sex, decimal(3,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["sex"], "life_expectancy", "mean", "mean_life", precision=3
    )


def mean_life_by_race_sex(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per race and sex, as a 32-bit float."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race", "sex"], "life_expectancy", "mean", "mean_life",
        as_float=True,
    )


def mean_rate_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Mean death rate per race, decimal(5,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race"], "death_rate", "mean", "mean_rate", precision=5
    )


def mean_rate_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Mean death rate per sex, decimal(5,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["sex"], "death_rate", "mean", "mean_rate", precision=5
    )


def mean_rate_by_race_sex(spark: SparkSession, base: str) -> DataFrame:
    """Mean death rate per race and sex, as a 32-bit float."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race", "sex"], "death_rate", "mean", "mean_rate",
        as_float=True,
    )


def std_life_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of life expectancy per race, decimal(3,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race"], "life_expectancy", "stddev", "std_life", precision=3
    )


def std_life_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of life expectancy per sex, decimal(3,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["sex"], "life_expectancy", "stddev", "std_life", precision=3
    )


def std_life_by_race_sex(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of life expectancy per race and sex, decimal(3,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race", "sex"], "life_expectancy", "stddev", "std_life",
        precision=3,
    )


def std_rate_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of death rate per race, decimal(4,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race"], "death_rate", "stddev", "std_rate", precision=4
    )


def std_rate_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of death rate per sex, decimal(4,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["sex"], "death_rate", "stddev", "std_rate", precision=4
    )


def std_rate_by_race_sex(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of death rate per race and sex, decimal(4,1)."""
    return stats.grouped_measure(
        clean_rows(spark, base), ["race", "sex"], "death_rate", "stddev", "std_rate",
        precision=4,
    )


def grouped_statistics(spark: SparkSession, base: str) -> DataFrame:
    """All twelve grouped statistics as one long table, from a single read of the input."""
    return stats.grouped_statistics(
        clean_rows(spark, base),
        {"race": ["race"], "sex": ["sex"], "race_sex": ["race", "sex"]},
        ["life_expectancy", "death_rate"],
    )


# --- chart matrices ---------------------------------------------------------


def life_bar_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy with race as category and sex as series."""
    return chartdata.bar_matrix(
        clean_rows(spark, base), "race", "sex", "life_expectancy", SEX_SERIES
    )


def rate_bar_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Mean death rate with race as category and sex as series."""
    return chartdata.bar_matrix(clean_rows(spark, base), "race", "sex", "death_rate", SEX_SERIES)


# --- outliers ---------------------------------------------------------------


def _low_outliers(spark: SparkSession, base: str) -> DataFrame:
    return outliers.sigma_outliers(clean_rows(spark, base), LOW_SIDES, k=2.0)


def _in_year_order(picked: DataFrame, name: str) -> DataFrame:
    # A global sort samples its input to choose ranges; storing the few picked
    # rows first keeps that sampling from scanning and parsing the raw table again.
    return sort_by_keys(stored(picked.select(*OUTLIER_COLUMNS), name), ["year"])


def low_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows two deviations below the global mean in either measure, in year order."""
    return _in_year_order(_low_outliers(spark, base), "low_outliers")


def high_rate_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with unusually low life expectancy or unusually high death rate, in year order."""
    sides = {"life_expectancy": "low", "death_rate": "high"}
    picked = outliers.sigma_outliers(clean_rows(spark, base), sides, k=2.0)
    return _in_year_order(picked, "high_rate_outliers")


def outlier_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of both measures over the outliers."""
    return stats.describe(
        _low_outliers(spark, base),
        {"life_expectancy": "life_expectancy", "death_rate": "death_rate"},
    )


def outlier_share_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Outlier rows per race and their percentage, largest first; a NULL race counts 0."""
    return outliers.pie_slices(_low_outliers(spark, base), ["race"])


def outlier_share_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Outlier rows per sex and their percentage, largest first; a NULL sex counts 0."""
    return outliers.pie_slices(_low_outliers(spark, base), ["sex"])


def outlier_share_by_race_sex(spark: SparkSession, base: str) -> DataFrame:
    """Outlier rows per race and sex pair and their percentage of all outliers, largest first."""
    return outliers.pie_slices(_low_outliers(spark, base), ["race", "sex"], count_nulls=True)


def outliers_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Outlier rows per year, with low life expectancy and low death rate hits apart."""
    return outliers.outliers_by_period(
        clean_rows(spark, base),
        "year",
        LOW_SIDES,
        {"life_expectancy": "low_life_rows", "death_rate": "low_rate_rows"},
        k=2.0,
    )


def group_sigma_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows whose life expectancy lies two deviations below their race and sex group's mean."""
    picked = outliers.group_sigma_outliers(
        clean_rows(spark, base), ["race", "sex"], "life_expectancy", k=2.0
    )
    return picked.select(
        "record_id", "race", "sex", "life_expectancy", "group_mean", "group_cutoff"
    )


# --- the whole profiling run ------------------------------------------------

# Columns of the profiling report, one statistic per row.
REPORT_COLUMNS = ["section", "grouping", "year", "race", "sex", "measure", "statistic", "value"]


def _report(df: DataFrame, section: str) -> DataFrame:
    out = df.withColumn("section", F.lit(section))
    for c, t in (("grouping", "string"), ("year", "int"), ("race", "string"), ("sex", "string"),
                 ("measure", "string")):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out.select(*REPORT_COLUMNS)


def profiling_report(
    spark: SparkSession,
    clean: DataFrame,
    counts: dict[str, int],
    k: float = 2.0,
    period: str = "year",
    dims: tuple[str, str] = ("race", "sex"),
    measures: tuple[str, ...] = tuple(MEASURES),
) -> DataFrame:
    """The profile of cleaned rows as one long table of statistics.

    Sections: ``counts`` (rows before and after cleaning), ``statistics``
    (count, mean, deviation, min and max of every measure overall, per period,
    per category and per category pair, from one grouping-sets pass),
    ``cutoffs`` (global low cut-offs ``k`` deviations below the means),
    ``outliers`` (the same statistics over the low outliers) and
    ``outlier_shares`` (outlier count and percentage per category). The
    per-period rows are the trend lines and the pair means are the bar charts.
    Columns are named after the vital records (year, race, sex) whatever the
    input columns are called.
    """
    first, second = dims
    keys = [period, first, second]
    measures = list(measures)
    count_rows = spark.createDataFrame(
        [(name, float(value)) for name, value in counts.items()], "statistic string, value double"
    )
    profile = stats.grouping_sets_profile(
        clean,
        {"all": [], "year": [period], "race": [first], "sex": [second], "race_sex": [first, second]},
        keys,
        measures,
    )
    profile = stored(profile, "profile_statistics")

    def overall(measure: str, statistic: str) -> F.Column:
        return (
            profile.filter(
                (F.col("grouping") == "all") & (F.col("measure") == measure)
                & (F.col("statistic") == statistic)
            )
            .select("value")
            .scalar()
        )

    cut = {m: overall(m, "mean") - F.lit(k) * overall(m, "stddev") for m in measures}
    cutoffs = spark.range(1).select(
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.lit("low_cutoff").alias("statistic"), cut[m].alias("value"))
            for m in measures
        ]))
    )
    hit = F.lit(False)
    for m in measures:
        hit = hit | F.coalesce(F.col(m) < cut[m], F.lit(False))
    flagged = clean.filter(hit)
    outlier_stats = stats.grouping_sets_profile(flagged, {"all": []}, keys, measures)
    shares = (
        flagged.groupingSets([[first], [second]], first, second)
        .agg(F.grouping_id(first, second).alias("__gid"), F.count(first).alias("c1"),
             F.count(second).alias("c2"))
        .select(
            F.when(F.col("__gid") == 1, "race").otherwise("sex").alias("grouping"),
            first,
            second,
            F.when(F.col("__gid") == 1, F.col("c1")).otherwise(F.col("c2")).alias("count"),
        )
    )
    shares = shares.withColumn("__total", F.sum("count").over(Window.partitionBy("grouping")))
    total = F.col("__total")
    shares = shares.select(
        "grouping", first, second,
        F.inline(F.array(
            F.struct(F.lit("count").alias("statistic"), F.col("count").cast("double").alias("value")),
            F.struct(
                F.lit("percent").alias("statistic"),
                (F.try_divide(F.col("count").cast("double"), total.cast("double")) * 100.0).alias("value"),
            ),
        )),
    )
    names = {period: "year", first: "race", second: "sex"}

    def report(df: DataFrame, section: str) -> DataFrame:
        return _report(df.withColumnsRenamed({c: n for c, n in names.items() if c in df.columns}), section)

    return (
        report(count_rows, "counts")
        .unionByName(report(profile, "statistics"))
        .unionByName(report(cutoffs, "cutoffs"))
        .unionByName(report(outlier_stats, "outliers"))
        .unionByName(report(shares, "outlier_shares"))
    )


def charts_from_report(report: DataFrame) -> dict[str, DataFrame]:
    """The chart tables, read off a stored profiling report (no pass over the rows).

    ``yearly_line_series``: (series, x, y) points of the two trend lines;
    ``life_bar_matrix`` and ``rate_bar_matrix``: mean per race (rows) and sex
    (columns). Means are rounded to 32-bit floats, as the chart queries give them.
    """
    means = report.filter((F.col("section") == "statistics") & (F.col("statistic") == "mean"))
    yearly = means.filter(F.col("grouping") == "year").select(
        F.col("measure").alias("series"),
        F.col("year").alias("x"),
        F.col("value").cast("float").alias("y"),
    )
    pairs = means.filter(F.col("grouping") == "race_sex")

    def bar(measure: str) -> DataFrame:
        cells = pairs.filter(F.col("measure") == measure)
        return cells.groupBy("race").agg(
            *[
                F.max(F.when(F.col("sex") == F.lit(value), F.col("value"))).cast("float").alias(name)
                for value, name in SEX_SERIES.items()
            ]
        )

    return {
        "yearly_line_series": yearly,
        "life_bar_matrix": bar("life_expectancy"),
        "rate_bar_matrix": bar("death_rate"),
    }


def profiling_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole profiling run; writes its tables to one new folder and returns the report.

    The cleaned table is written once (row counts observed on the way), the
    report is computed from it and stored, the chart tables are read off the
    report, and the low-outlier rows are picked from the cleaned table with
    the report's cut-offs. The raw records are read once; everything else
    reads compact stored data.
    """
    root = new_output_path(spark, "profiling_run")
    counts = write_clean_records(vital_records(spark, base), f"{root}/clean_records")
    clean = spark.read.parquet(f"{root}/clean_records")
    profiling_report(spark, clean, counts).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    for name, table in charts_from_report(report).items():
        table.write.parquet(f"{root}/{name}")
    cut = {
        m: report.filter((F.col("section") == "cutoffs") & (F.col("measure") == m))
        .select("value")
        .scalar()
        for m in LOW_SIDES
    }
    hit = F.lit(False)
    for m in LOW_SIDES:
        hit = hit | F.coalesce(F.col(m) < cut[m], F.lit(False))
    clean.filter(hit).select(*OUTLIER_COLUMNS).write.parquet(f"{root}/low_outliers")
    log.info("profiling run written to %s (counts %s)", root, counts)
    return report


def _sums_per_spelling(clean: DataFrame) -> DataFrame:
    """Rows, and sums and counts of both measures, per race and sex as spelled: few rows to fold further."""
    life, rate = F.col("life_expectancy").cast("double"), F.col("death_rate").cast("double")
    return clean.groupBy("race", "sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(life).alias("life"),
        F.count(life).alias("lives"),
        F.sum(rate).alias("rate"),
        F.count(rate).alias("rates"),
    )


def sex_code_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Rows and means per race and sex, with spelling variants united and F and M read as Female and Male."""
    return united_spellings(_sums_per_spelling(clean_rows(spark, base))).groupBy("race", "sex").agg(
        F.sum("rows").alias("rows"),
        F.try_divide(F.sum("life"), F.sum("lives")).alias("mean_life"),
        F.try_divide(F.sum("rate"), F.sum("rates")).alias("mean_rate"),
    )


def cleaned_category_means(spark: SparkSession, base: str) -> DataFrame:
    """Rows and means per race and sex after folding case, surrounding spaces and Unicode form.

    Spellings such as 'Rivière', 'rivière ' and a decomposed 'Rivière' are
    one group here: categories are compared trimmed, under Spark's
    case-insensitive Unicode collation (which also equates composed and
    decomposed accents). Each group is labelled with its most frequent raw
    spelling (ties: the smallest), and ``spellings`` counts the raw
    (race, sex) spellings folded into it. Other abbreviations ('F', 'M')
    stay separate.
    """
    raw = _sums_per_spelling(clean_rows(spark, base))
    folded = raw.withColumns(
        {
            "__race": F.collate(F.btrim("race"), "UNICODE_CI"),
            "__sex": F.collate(F.btrim("sex"), "UNICODE_CI"),
        }
    )
    same = ["__race", "__sex"]
    spelled = folded.withColumns(
        {c: F.struct(-F.sum("rows").over(Window.partitionBy(*same, c[2:-5])), F.col(c[2:-5])) for c in ("__race_rank", "__sex_rank")}
    )
    return spelled.groupBy(*same).agg(
        F.min_by("race", "__race_rank").alias("race"),
        F.min_by("sex", "__sex_rank").alias("sex"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.try_divide(F.sum("life"), F.sum("lives")).alias("mean_life"),
        F.try_divide(F.sum("rate"), F.sum("rates")).alias("mean_rate"),
    ).drop(*same)
