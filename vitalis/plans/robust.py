"""Outliers by medians, which the outliers themselves can't shift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.operators.categories import united_spellings
from vitalis.plans.profiling import clean_rows
from vitalis.session import stored

#: Factor that makes the median deviation of normal values their standard deviation.
NORMAL = 1.4826
#: Deviations below the median from which a value is unusually low.
SIGMAS = 2

MEASURES = {"life_expectancy": "life_cutoff", "death_rate": "rate_cutoff"}
GROUP = ["year", "sex", "measure"]


def weighted_medians(counted: DataFrame, keys: list[str], value: str, rows: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group, from a table of distinct values and how many rows have each.

    Groups are compared null-safe. The median of an even number of values is the
    mean of the middle two. A group costs as much as it has distinct values,
    however many rows there are.
    """
    group = Window.partitionBy(*keys)
    upto = F.sum(rows).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumns({"__upto": upto, "__all": F.sum(rows).over(group)})

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("__upto") >= rank, F.col(value)))

    middle = at(F.ceil(F.col("__all") / 2)) + at(F.floor(F.col("__all") / 2) + 1)
    return ranked.groupBy(*keys).agg((middle / 2).alias(name))


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join in which NULL keys are equal; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    on = reduce(Column.__and__, (left[k].eqNullSafe(renamed[f"__{k}"]) for k in keys))
    return left.join(renamed, on, how).drop(*(f"__{k}" for k in keys))


def median_cutoffs(counted: DataFrame) -> DataFrame:
    """Per year, sex and measure: the median less two deviations, these estimated by the median deviation."""
    medians = weighted_medians(counted, GROUP, "value", "rows", "median")
    deviations = _same(counted, medians, GROUP).withColumn("deviation", F.abs(F.col("value") - F.col("median")))
    spread = weighted_medians(deviations, GROUP, "deviation", "rows", "spread")
    return _same(medians, spread, GROUP).select(*GROUP, (F.col("median") - SIGMAS * NORMAL * F.col("spread")).alias("cutoff"))


def robust_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows whose life expectancy or death rate is unusually low for their year and sex.

    A low tail that would drag a mean and widen a deviation leaves medians where
    they are. Values are counted per year, spelling of the sex and value first;
    both medians come from these counts, and the rows meet only the cut-offs.
    """
    clean = clean_rows(spark, base)
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    counted = clean.select("year", "sex", F.inline(values)).groupBy("year", "sex", "measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    counted = stored(counted, "value-counts")

    spelled = counted.select("year", F.col("sex").alias("spelled"), "sex").distinct().withColumn("race", F.lit(None).cast("string"))
    spellings = stored(united_spellings(spelled).drop("race"), "sex-spellings")
    folded = counted.where("value IS NOT NULL AND NOT isnan(value)").withColumnRenamed("sex", "spelled")
    folded = _same(folded, spellings, ["year", "spelled"]).groupBy(*GROUP, "value").agg(F.sum("rows").alias("rows"))
    cutoffs = median_cutoffs(stored(folded, "folded-counts")).groupBy("year", "sex").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(name) for m, name in MEASURES.items())
    )
    bounds = stored(_same(spellings, cutoffs, ["year", "sex"], "left"), "median-cutoffs").withColumnRenamed("sex", "folded")

    rows = _same(clean.withColumnRenamed("sex", "spelled"), bounds, ["year", "spelled"])
    low = [~F.isnan(m) & (F.col(m).cast("double") < F.col(cutoff)) for m, cutoff in MEASURES.items()]
    return rows.where(low[0] | low[1]).select("record_id", "year", "race", F.col("folded").alias("sex"), *MEASURES, *MEASURES.values())
