"""Summary and grouped statistics.

Means and deviations are algebraic, so every aggregate here runs as a partial
aggregate inside each task before the shuffle: a hot key (one population
group holding a third of the rows) costs one partial row per task, not a
straggler. Results that hold several statistics are computed in a single
aggregate and reshaped afterwards, so the input is read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions import narrow_float, round_decimal


def row_counts(raw: DataFrame, keep: Column) -> DataFrame:
    """Rows before and after cleaning, in one pass: total_rows, clean_rows, dropped_rows.

    ``keep`` is the predicate a row must satisfy to survive cleaning.
    """
    counted = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("clean_rows"),
    )
    return counted.select(
        "total_rows",
        "clean_rows",
        (F.col("total_rows") - F.col("clean_rows")).alias("dropped_rows"),
    )


def _stat(stat: str, c: str) -> Column:
    if stat == "mean":
        return F.avg(F.col(c).cast("double"))
    if stat == "stddev":
        return F.stddev_samp(F.col(c).cast("double"))
    if stat == "count":
        return F.count(c)
    raise ValueError(f"unknown statistic {stat!r}")


def describe(df: DataFrame, cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Per measure: non-NULL count, mean, sample deviation, minimum and maximum.

    ``cols`` maps input columns to the measure names reported (a list reports
    the column names). One aggregate computes all measures; the result has one
    row per measure: measure, count, mean, stddev, min, max.
    """
    names = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    aggs = []
    for i, c in enumerate(names):
        aggs += [
            F.count(c).alias(f"n{i}"),
            _stat("mean", c).alias(f"mean{i}"),
            _stat("stddev", c).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, measure in enumerate(names.values())
    ]
    return wide.select(F.inline(F.array(*rows)))


def sigma_bounds(
    df: DataFrame, cols: Mapping[str, str], k: float = 2.0, side: str = "low"
) -> DataFrame:
    """Global mean and sample deviation of each measure and the cut-off ``k`` deviations away.

    ``cols`` maps each input column to a short name; the single output row holds
    ``mean_<name>``, ``sd_<name>`` and ``low_<name>`` (or ``high_<name>`` when
    ``side`` is "high"). A deviation over fewer than two values, and its
    cut-off, are NULL.
    """
    aggs = []
    for c, short in cols.items():
        aggs += [_stat("mean", c).alias(f"mean_{short}"), _stat("stddev", c).alias(f"sd_{short}")]
    row = df.agg(*aggs)
    out = []
    for short in cols.values():
        mean, sd = F.col(f"mean_{short}"), F.col(f"sd_{short}")
        cut = (mean - F.lit(k) * sd) if side == "low" else (mean + F.lit(k) * sd)
        out += [mean.alias(f"mean_{short}"), sd.alias(f"sd_{short}"), cut.alias(f"{side}_{short}")]
    return row.select(*out)


def mean_by_period(
    df: DataFrame, period: str, cols: Mapping[str, str], as_float: bool = True
) -> DataFrame:
    """Mean of each measure per period (year), in period order with NULL first.

    ``cols`` maps measures to output names. Means are taken in double and, by
    default, rounded to 32-bit floats.
    """
    aggs = [
        (narrow_float(_stat("mean", c)) if as_float else _stat("mean", c)).alias(out)
        for c, out in cols.items()
    ]
    return df.groupBy(period).agg(*aggs).orderBy(F.col(period).asc_nulls_first())


def period_mean_range(yearly: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lowest and highest of each per-period mean (``min_<col>``, ``max_<col>``); the periods are not kept."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return yearly.agg(*aggs)


def grouped_measure(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    stat: str,
    alias: str,
    precision: int | None = None,
    as_float: bool = False,
) -> DataFrame:
    """One statistic of one measure per group, sorted ascending by the keys, NULL first.

    ``stat`` is "mean" or "stddev" (sample, n - 1). With ``precision`` the value
    is rounded to one decimal as decimal(precision, 1), overflow giving NULL;
    with ``as_float`` it is rounded to a 32-bit float; otherwise it stays double.
    A NULL key is a group of its own.
    """
    value = _stat(stat, measure)
    if precision is not None:
        value = round_decimal(value, precision, 1)
    elif as_float:
        value = narrow_float(value)
    return (
        df.groupBy(*keys)
        .agg(value.alias(alias))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def grouped_statistics(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    measures: Sequence[str],
) -> DataFrame:
    """Count, mean and sample deviation of every measure under several groupings, in one pass.

    ``groupings`` maps a grouping name to its key columns (each a subset of the
    same key columns). One grouping-sets aggregate reads the input once; the
    output is long: grouping, the key columns (NULL where a key is not part of
    the grouping), measure, n, mean, stddev.
    """
    all_keys: list[str] = []
    for keys in groupings.values():
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    aggs = [F.grouping_id(*all_keys).alias("__gid")]
    for i, m in enumerate(measures):
        aggs += [
            F.count(m).alias(f"n{i}"),
            _stat("mean", m).alias(f"mean{i}"),
            _stat("stddev", m).alias(f"sd{i}"),
        ]
    sets = [list(keys) for keys in groupings.values()]
    wide = df.groupingSets(sets, *all_keys).agg(*aggs)

    def gid(keys: Sequence[str]) -> int:
        bits = 0
        for pos, k in enumerate(all_keys):
            if k not in keys:
                bits |= 1 << (len(all_keys) - 1 - pos)
        return bits

    name = F.lit(None).cast("string")
    for gname, keys in groupings.items():
        name = F.when(F.col("__gid") == gid(keys), F.lit(gname)).otherwise(name)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
        )
        for i, m in enumerate(measures)
    ]
    return wide.select(name.alias("grouping"), *all_keys, F.inline(F.array(*rows)))


# Statistics a profile reports for each measure.
PROFILE_STATISTICS = ("count", "mean", "stddev", "min", "max")


def grouping_sets_profile(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each measure under several groupings.

    One grouping-sets aggregate reads ``df`` once for all groupings. The result
    is long: grouping, the ``keys`` (NULL where not part of the grouping),
    measure, statistic, value (double).
    """
    aggs = [F.grouping_id(*keys).alias("__gid")]
    for i, m in enumerate(measures):
        x = F.col(m).cast("double")
        aggs += [
            F.count(m).cast("double").alias(f"count{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"stddev{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.groupingSets([list(g) for g in groupings.values()], *keys).agg(*aggs)
    name = F.lit(None).cast("string")
    for gname, gkeys in groupings.items():
        bits = sum(1 << (len(keys) - 1 - p) for p, k in enumerate(keys) if k not in gkeys)
        name = F.when(F.col("__gid") == bits, F.lit(gname)).otherwise(name)
    cells = [
        F.struct(
            F.lit(m).alias("measure"), F.lit(s).alias("statistic"), F.col(f"{s}{i}").alias("value")
        )
        for i, m in enumerate(measures)
        for s in PROFILE_STATISTICS
    ]
    return wide.select(name.alias("grouping"), *keys, F.inline(F.array(*cells)))
