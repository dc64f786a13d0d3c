"""Comparing areas that delivered different years and groups, and forecasting their life expectancy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators.categories import united_spellings
from vitalis.operators.clean import clean_vital_records
from vitalis.session import new_output_path, stored
from vitalis.sources.tables import areas, vital_records

# Years that a forecast reaches ahead, and years before them that its trend rests on.
AHEAD, TREND_YEARS = 10, 20
# Distinct years that a trend needs, and records by which an area's own level is drawn towards the common one.
LEAST_YEARS, COMMON_RECORDS = 5, 5


def _cells(spark: SparkSession, base: str) -> DataFrame:
    """Records (``n``) and their summed life expectancy per registered area, race, sex and year.

    Spelling variants are united. Records without a usable year, life expectancy,
    race or sex are left out. Everything later reads this table, which has at most
    a row per cell however many records there are.
    """
    rows = clean_vital_records(vital_records(spark, base)).where("year IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL")
    life = F.col("life_expectancy").cast("double")
    keys = ["area_code", "race", "sex", "year"]
    spelled = rows.where(~F.isnan("life_expectancy")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(life).alias("life"))
    registered = spelled.join(areas(spark, base).select("area_code"), "area_code", "left_semi")
    return stored(united_spellings(registered).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("life").alias("life")), "cells")


def _explained_by_areas(n_levels: int):
    """Sums over areas of what an area's own effect takes from the equations of the other effects."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_levels, n_levels + 1))
        for batch in batches:
            for levels, counts, life in zip(batch["levels"], batch["counts"], batch["life"]):
                counts = counts.astype(float)
                weight = counts.sum() / 2 + 1  # a record counts for its year and for its group
                total[np.ix_(levels, levels)] += np.outer(counts, counts) / weight
                total[levels, n_levels] += counts * life / weight
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    return summed


def area_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Plain and adjusted mean life expectancy per area, so that areas with other years and groups compare fairly.

    A record's life expectancy is read as the sum of an effect of its year, one
    of its race and sex, and one of its area. The effects fit by least squares,
    with the squared area effects added as a penalty, so areas with few records
    stay near the common level. Area effects are eliminated from the equations,
    which leaves one equation per year and group whatever the number of areas.
    """
    cells = _cells(spark, base)
    whole = cells.agg(F.sum("n").alias("n"), F.sum("life").alias("life")).first()
    mean = whole["life"] / whole["n"] if whole["n"] else 0.0
    cells = cells.withColumn("above", F.col("life") - F.col("n") * mean)

    # Years and groups of race and sex: their number doesn't grow with records or areas.
    by_level = cells.groupBy("year", "race", "sex").agg(F.sum("n").alias("n"), F.sum("above").alias("above")).toPandas()
    years = {year: i for i, year in enumerate(sorted(set(by_level["year"])))}
    groups = {group: len(years) + i for i, group in enumerate(sorted(set(zip(by_level["race"], by_level["sex"]))))}
    size = len(years) + len(groups)
    equations = np.zeros((size, size + 1))
    for year, race, sex, n, above in by_level.itertuples(index=False):
        own = [years[year], groups[race, sex]]
        equations[np.ix_(own, own)] += n
        equations[own, size] += above

    levels = spark.createDataFrame([(y, None, None, i) for y, i in years.items()] + [(None, *g, i) for g, i in groups.items()],
                                   "year int, race string, sex string, level int")
    of_year = levels.where("year IS NOT NULL").select("year", F.col("level").alias("year_level"))
    of_group = levels.where("year IS NULL").select("race", "sex", F.col("level").alias("group_level"))
    both = cells.join(of_year, "year").join(of_group, ["race", "sex"])
    counted = both.select("area_code", "n", F.explode(F.array("year_level", "group_level")).alias("level"))
    counted = counted.groupBy("area_code", "level").agg(F.sum("n").alias("n"))
    totals = cells.groupBy("area_code").agg(F.sum("n").alias("rows"), F.sum("life").alias("total"), F.sum("above").alias("life"))
    lists = counted.groupBy("area_code").agg(F.collect_list(F.struct("level", "n")).alias("of"))
    per_area = stored(lists.join(totals, "area_code").select(
        "area_code", "rows", "total", "life", F.col("of.level").alias("levels"), F.col("of.n").alias("counts")), "area-levels")
    taken = per_area.select("levels", "counts", "life").mapInPandas(_explained_by_areas(size), "i int, j int, value double")
    taken = taken.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    equations[taken["i"], taken["j"]] -= taken["value"]
    effects = np.linalg.lstsq(equations[:, :size], equations[:, size])[0].tolist() if size else []

    known = F.lit(effects).cast("array<double>")
    explained = F.aggregate(
        F.arrays_zip("levels", "counts"), F.lit(0.0), lambda total, x: total + F.get(known, x["levels"]) * x["counts"]
    )
    effect = (F.col("life") - explained) / (F.col("rows") + 1)
    return per_area.select("area_code", "rows", (F.col("total") / F.col("rows")).alias("mean_life"), (mean + effect).alias("adjusted_life"))


def _trend(yearly: DataFrame, *keys: str) -> DataFrame:
    """Level (``centre``, ``height``) and yearly ``slope`` of each key's last years; flat with too few of them."""
    last = yearly.groupBy(*keys).agg(F.max("year").alias("last"))
    recent = yearly.join(last, list(keys)).where(F.col("year") > F.col("last") - TREND_YEARS)
    slope = F.when(F.count_distinct("year") >= LEAST_YEARS, F.regr_slope("mean_life", F.col("year").cast("double")))
    return recent.groupBy(*keys).agg(
        F.avg("year").alias("centre"), F.avg("mean_life").alias("height"), F.coalesce(slope, F.lit(0.0)).alias("slope")
    )


def forecasts(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (area_code, race, sex, year) with the life expectancy that ``cells`` let expect.

    It is the trend of the race and sex over its last twenty years, plus how far the
    area's records lie from those of the same year, race and sex elsewhere. A
    race and sex without records gets the trend of all. NULL only without any cells.
    """
    mean = (F.sum("life") / F.sum("n")).alias("mean_life")
    yearly = cells.groupBy("race", "sex", "year").agg(mean)
    above = F.sum(F.col("life") - F.col("n") * F.col("mean_life")) / (F.sum("n") + COMMON_RECORDS)
    offsets = cells.join(yearly, ["race", "sex", "year"]).groupBy("area_code").agg(above.alias("offset"))
    trends = _trend(yearly, "race", "sex")
    overall = _trend(cells.groupBy("year").agg(mean).withColumn("all", F.lit(1)), "all").first()

    def reached(centre: Column, height: Column, slope: Column) -> Column:
        return height + slope * (F.col("year") - centre)

    line = ("centre", "height", "slope")
    common = reached(*(F.lit(overall[c] if overall else None).cast("double") for c in line))
    known = wanted.join(trends, ["race", "sex"], "left").join(offsets, "area_code", "left")
    expected = F.coalesce(reached(*map(F.col, line)), common) + F.coalesce("offset", F.lit(0.0))
    return known.select("area_code", "race", "sex", "year", expected.alias("forecast"))


def life_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Life expectancy per area, race and sex for ten years after the data ends, and for its last ten years as a proof.

    Forecasts of known years rest only on records from before those ten years.
    Beside the returned ``forecasts``, the run's folder holds ``errors``: the mean
    distance from the known values per year, and overall with a NULL year.
    """
    root = new_output_path(spark, "life_forecast")
    cells = _cells(spark, base)
    last = cells.agg(F.max("year")).first()[0] or 0
    series = cells.select("area_code", "race", "sex").distinct()

    def years(first: int, end: int) -> DataFrame:
        return series.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(end))))

    proof = forecasts(cells.where(F.col("year") <= last - AHEAD), years(last - AHEAD + 1, last))
    ahead = forecasts(cells, years(last + 1, last + AHEAD))
    known = cells.select("area_code", "race", "sex", "year", (F.col("life") / F.col("n")).alias("mean_life"))
    result = proof.union(ahead).join(known, ["area_code", "race", "sex", "year"], "left")
    result.select("area_code", "race", "sex", "year", "mean_life", "forecast").write.parquet(f"{root}/forecasts")
    result = spark.read.parquet(f"{root}/forecasts")
    error = F.avg(F.abs(F.col("forecast") - F.col("mean_life"))).alias("mean_error")
    result.where("mean_life IS NOT NULL").rollup("year").agg(F.count("forecast").alias("values"), error).write.parquet(f"{root}/errors")
    return result
