"""Sorting and previews.

A sort followed by a limit is planned by Spark as a top-k
(``TakeOrderedAndProject``): each task keeps only its best ``n`` rows, so a
preview of a huge table never sorts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the keys, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` ascending (NULL first) when given."""
    if order_by:
        df = sort_by_keys(df, order_by)
    return df.limit(n)
