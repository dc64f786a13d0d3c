"""Trends that correct for who reported, sudden falls against nearby years, and turning points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.operators.categories import united_spellings
from vitalis.operators.clean import clean_vital_records
from vitalis.operators.segments import best_periods
from vitalis.sources.tables import areas, vital_records

# Years on either side that a year is compared with, and deviations that make a fall a shock.
NEARBY_YEARS = 5
SHOCK_SIGMAS = 2


def _dated_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean records with a usable year, both measures as doubles."""
    clean = clean_vital_records(vital_records(spark, base)).where("year IS NOT NULL")
    return clean.withColumns({c: F.col(c).cast("double") for c in ("life_expectancy", "death_rate")})


def population_weighted_trend(spark: SparkSession, base: str) -> DataFrame:
    """Yearly means of both measures per region and overall, each area weighted by its population.

    An area that sends many records counts no more than its residents do:
    records are averaged per area and year first, and only these averages meet
    the registry. Areas that are unregistered or have no population are left
    out. ``level`` is 'region' or 'all'; areas without a region are one region.
    """
    per_area = _dated_rows(spark, base).groupBy("area_code", "year").agg(
        F.avg("life_expectancy").alias("life"), F.avg("death_rate").alias("rate")
    )
    registry = areas(spark, base).where("population > 0").select(
        "area_code", "region", F.col("population").cast("double").alias("population")
    )

    def weighted(measure: str) -> Column:
        weights = F.sum(F.when(F.col(measure).isNotNull(), F.col("population")))
        return F.try_divide(F.sum(F.col(measure) * F.col("population")), weights)

    trend = per_area.join(registry, "area_code").groupingSets([["region", "year"], ["year"]], "region", "year").agg(
        F.when(F.grouping("region") == 0, "region").otherwise("all").alias("level"),
        F.count(F.lit(1)).alias("areas"),
        weighted("life").alias("mean_life"),
        weighted("rate").alias("mean_rate"),
    )
    return trend.select("level", "region", "year", "areas", "mean_life", "mean_rate")


def _yearly_lives(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per year, race and sex, with spelling variants united."""
    rows = _dated_rows(spark, base).where(~F.isnan("life_expectancy"))
    spelled = rows.groupBy("race", "sex", "year").agg(F.sum("life_expectancy").alias("life"), F.count(F.lit(1)).alias("rows"))
    return united_spellings(spelled).groupBy("race", "sex", "year").agg((F.sum("life") / F.sum("rows")).alias("mean_life"))


def mortality_shocks(spark: SparkSession, base: str) -> DataFrame:
    """Years in which a group's life expectancy fell far below the years around it, as in an epidemic.

    A group is a race and sex with spelling variants united. Each year's mean is
    compared with the plain mean of the group's other years at most five years
    away, which follows any long-term trend; years without such a year on both
    sides are not judged. A shock's shortfall exceeds the mean shortfall of the
    group's judged years by more than two sample deviations.
    """
    yearly = _yearly_lives(spark, base)

    # One row per group and year from here on.
    group = Window.partitionBy("race", "sex")
    by_year = group.orderBy(F.col("year").cast("long"))
    before, after = by_year.rangeBetween(-NEARBY_YEARS, -1), by_year.rangeBetween(1, NEARBY_YEARS)
    nearby = yearly.select(
        "*",
        *(f("mean_life").over(side).alias(name)
          for side, names in ((before, ("sum_before", "n_before")), (after, ("sum_after", "n_after")))
          for f, name in zip((F.sum, F.count), names)),
    )
    expected = (F.col("sum_before") + F.col("sum_after")) / (F.col("n_before") + F.col("n_after"))
    judged = nearby.where("n_before > 0 AND n_after > 0").withColumn("expected_life", expected)
    judged = judged.withColumn("shortfall", F.col("expected_life") - F.col("mean_life"))
    usual = F.avg("shortfall").over(group) + SHOCK_SIGMAS * F.stddev_samp("shortfall").over(group)
    shocks = judged.withColumn("usual", usual).where("shortfall > usual")
    return shocks.select("race", "sex", "year", "mean_life", "expected_life", "shortfall")


def _periods(yearly: pd.DataFrame) -> pd.DataFrame:
    """The periods of one group's yearly series, with the line of each."""
    yearly = yearly.sort_values("year")
    year, life = yearly["year"].to_numpy(), yearly["mean_life"].to_numpy()
    rows = []
    for first, last in best_periods(year.astype(float), life):
        here = slice(first, last + 1)
        centre = year[here].mean()
        slope, level = np.polyfit(year[here] - centre, life[here], 1)
        ends = (slope * (year[k] - centre) + level for k in (first, last))
        rows.append((yearly["race"].iloc[0], yearly["sex"].iloc[0], year[first], year[last], *ends))
    return pd.DataFrame(rows, columns=["race", "sex", "from_year", "to_year", "start_life", "end_life"])


def trend_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Periods of steady change in each group's life expectancy, so that turning points get a date.

    A group (race and sex, spelling variants united) has one value per year, so
    its series is short whatever the number of records. It is split where
    straight lines fit best, with a price for every further period.
    """
    schema = "race string, sex string, from_year int, to_year int, start_life double, end_life double"
    return _yearly_lives(spark, base).groupBy("race", "sex").applyInPandas(_periods, schema)
