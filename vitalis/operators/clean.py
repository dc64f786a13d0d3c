"""Cleaning: renaming, typing delivered text, and dropping unusable rows.

All operators are projections and filters, so they add no shuffle; Catalyst
collapses them into the scan's code-generated stage and pushes the NULL test
on the raw column into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions import is_number, narrow_float, read_float, round_decimal, to_float, to_int


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def cast_measures(df: DataFrame, cols: Iterable[str], dtype: str = "float") -> DataFrame:
    """Read text measures as numbers in place; text that is not a number becomes NULL."""
    if dtype not in ("float", "double"):
        raise ValueError("measures are read as float or double")

    def read(c: str) -> F.Column:
        value = to_float(c)
        return value if dtype == "float" else value.cast("double")

    return df.withColumns({c: read(c) for c in cols})


def cast_period(df: DataFrame, col: str) -> DataFrame:
    """Read a period (a year) as a whole number so it sorts numerically; else NULL."""
    return df.withColumn(col, to_int(col))


def narrow_floats(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Round double columns to 32-bit floats."""
    return df.withColumns({c: narrow_float(c) for c in cols})


def round_decimals(df: DataFrame, cols: Iterable[str], precision: int, scale: int = 1) -> DataFrame:
    """Round columns half away from zero as decimal(precision, scale); overflow gives NULL."""
    return df.withColumns({c: round_decimal(c, precision, scale) for c in cols})


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select(*cols)


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL. NaN is a value and stays."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def type_vital_records(raw: DataFrame) -> DataFrame:
    """Type every raw record: year as int, both measures as 32-bit floats.

    Text that is not a number becomes NULL. Record id, file, area, race, sex
    and arrival time are copied unchanged; case, spaces and Unicode form of
    the categories are not repaired.
    """
    return raw.select(
        "record_id",
        "file_id",
        "area_code",
        to_int("year").alias("year"),
        "race",
        "sex",
        to_float("life_expectancy").alias("life_expectancy"),
        to_float("death_rate").alias("death_rate"),
        "received_at",
    )


def clean_vital_records(raw: DataFrame) -> DataFrame:
    """The cleaned table all profiling reads: typed records with a usable life expectancy.

    Repeated deliveries are kept, as the profiling statistics count every row.
    The text test runs once, on the raw column, before typing; filtering the
    typed column instead would make the optimizer evaluate the parse twice.
    """
    usable = F.col("life_expectancy").isNotNull() & is_number("life_expectancy")
    return raw.filter(usable).select(
        "record_id",
        "file_id",
        "area_code",
        to_int("year").alias("year"),
        "race",
        "sex",
        read_float("life_expectancy").alias("life_expectancy"),
        to_float("death_rate").alias("death_rate"),
        "received_at",
    )
