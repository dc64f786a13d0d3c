"""Sigma outliers: rows far from the mean of their measure, and how they split by category.

Cut-offs over the whole table are one scalar subquery: Spark runs the one-row
aggregate (all measures at once) before the main query and feeds the values
into the filter, so no row is joined or broadcast and the plan stays lazy.
Per-group cut-offs are an aggregate joined back through the size-checked
lookup join. Shares divide by a total that is also a scalar
subquery, never by an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.operators.joins import lookup_join
from vitalis.operators.stats import describe
from vitalis.session import stored


def cutoffs(df: DataFrame, sides: Mapping[str, str], k: float = 2.0) -> dict[str, Column]:
    """The global cut-off of each measure, as fields of one scalar subquery.

    All cut-offs come from a single one-row aggregate, so the input is scanned
    once for all of them. ``sides`` maps each measure to "low" (mean - k sd)
    or "high" (mean + k sd), with sample (n - 1) deviations.
    """
    fields = []
    for c, side in sides.items():
        if side not in ("low", "high"):
            raise ValueError(f"side must be 'low' or 'high', not {side!r}")
        x = F.col(c).cast("double")
        mean, sd = F.avg(x), F.stddev_samp(x)
        fields.append((mean - F.lit(k) * sd if side == "low" else mean + F.lit(k) * sd).alias(c))
    row = df.agg(F.struct(*fields).alias("cuts")).scalar()
    return {c: row.getField(c) for c in sides}


def _beyond(value: Column, cut: Column, side: str) -> Column:
    test = value < cut if side == "low" else value > cut
    return F.coalesce(test, F.lit(False))


def outlier_flags(df: DataFrame, sides: Mapping[str, str], k: float = 2.0) -> DataFrame:
    """Add a boolean ``<col>_hit`` per measure: the value lies strictly beyond its global cut-off.

    ``sides`` maps each measure to "low" (below mean - k sd) or "high" (above
    mean + k sd). Deviations are sample (n - 1) deviations over the non-NULL
    values of ``df``. A NULL value or NULL cut-off is no hit; NaN compares
    above every number.
    """
    cut = cutoffs(df, sides, k)
    return df.withColumns(
        {f"{c}_hit": _beyond(F.col(c), cut[c], side) for c, side in sides.items()}
    )


def sigma_outliers(df: DataFrame, sides: Mapping[str, str], k: float = 2.0) -> DataFrame:
    """Rows where any measure lies beyond its global cut-off; the columns of ``df`` unchanged."""
    flagged = outlier_flags(df, sides, k)
    hit = F.lit(False)
    for c in sides:
        hit = hit | F.col(f"{c}_hit")
    return flagged.filter(hit).drop(*[f"{c}_hit" for c in sides])


def outlier_counts(df: DataFrame, keys: Sequence[str], count_nulls: bool = False) -> DataFrame:
    """Rows per category as ``count``.

    With one key and ``count_nulls`` false, the key itself is counted, so the
    NULL category is listed with count 0; otherwise every row counts.
    """
    counted = F.count(F.lit(1)) if count_nulls or len(keys) > 1 else F.count(keys[0])
    return df.groupBy(*keys).agg(counted.alias("count"))


def percent_of_total(df: DataFrame, count_col: str = "count", alias: str = "percent") -> DataFrame:
    """``count / sum(count) * 100`` as a 32-bit float; NULL when the total is 0."""
    total = df.agg(F.sum(count_col).alias("total")).scalar()
    share = F.try_divide(F.col(count_col).cast("double"), total.cast("double")) * F.lit(100.0)
    return df.withColumn(alias, share.cast("float"))


def sort_by_count(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Largest count first."""
    return df.orderBy(F.col(count_col).desc())


def pie_slices(
    outliers: DataFrame, keys: Sequence[str], count_nulls: bool = False
) -> DataFrame:
    """Outlier rows per category with their percentage of all counted outliers, largest first."""
    counted = outlier_counts(outliers, keys, count_nulls)
    return sort_by_count(percent_of_total(counted))


def outliers_by_period(
    df: DataFrame, period: str, sides: Mapping[str, str], names: Mapping[str, str], k: float = 2.0
) -> DataFrame:
    """Outlier rows per period, with the hits of each measure counted separately.

    ``names`` maps each measure to the output column counting its hits. A row
    beyond both cut-offs counts under both measures and once in ``outliers``.
    """
    flagged = outlier_flags(df, sides, k)
    any_hit = F.lit(False)
    for c in sides:
        any_hit = any_hit | F.col(f"{c}_hit")
    return (
        flagged.filter(any_hit)
        .groupBy(period)
        .agg(
            F.count(F.lit(1)).alias("outliers"),
            *[F.count_if(F.col(f"{c}_hit")).alias(names[c]) for c in sides],
        )
    )


def group_sigma_outliers(
    df: DataFrame, keys: Sequence[str], measure: str, k: float = 2.0
) -> DataFrame:
    """Rows whose measure lies more than ``k`` sample deviations below their own group's mean.

    Adds ``group_mean`` and ``group_cutoff``. The per-group statistics are a
    partial aggregate (hot groups cost nothing extra), stored in the shared
    folder so their size can be checked before they are joined back to the rows.
    """
    value = F.col(measure).cast("double")
    stats = df.groupBy(*keys).agg(
        F.avg(value).alias("group_mean"),
        (F.avg(value) - F.lit(k) * F.stddev_samp(value)).alias("group_cutoff"),
    )
    stats = stored(stats, "group_cutoffs")
    joined = lookup_join(df, stats, keys, "inner", null_safe=True)
    return joined.filter(F.coalesce(F.col(measure) < F.col("group_cutoff"), F.lit(False)))


def outlier_describe(df: DataFrame, sides: Mapping[str, str], k: float = 2.0) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each measure over the outlier rows."""
    return describe(sigma_outliers(df, sides, k), list(sides))
