"""Chart-ready tables: the exact points, bars and slices a chart would draw.

Charts themselves are left to the caller; these jobs return small aggregated
DataFrames (one row per year, category or slice) that any plotting tool can
read without touching the raw data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions import narrow_float


def line_series(yearly: DataFrame, period: str, series: Mapping[str, str]) -> DataFrame:
    """Long ``(series, x, y)`` points from a per-period table.

    ``series`` maps each value column of ``yearly`` to the name of its line.
    A missing mean stays NULL, never 0.
    """
    points = [
        F.struct(F.lit(name).alias("series"), F.col(period).alias("x"), F.col(c).alias("y"))
        for c, name in series.items()
    ]
    return yearly.select(F.inline(F.array(*points)))


def bar_matrix(
    df: DataFrame, category: str, series: str, value: str, columns: Mapping[str, str]
) -> DataFrame:
    """Mean of ``value`` per category (one row each) and series (one column each).

    ``columns`` maps the series values charted to their output column names.
    Rows with any other series value, NULL included, fill no cell, but their
    category still gets a row. Means are rounded to 32-bit floats; an empty
    cell is NULL.
    """
    cells = [
        narrow_float(
            F.avg(F.when(F.col(series) == F.lit(v), F.col(value).cast("double")))
        ).alias(out)
        for v, out in columns.items()
    ]
    return df.groupBy(category).agg(*cells)
