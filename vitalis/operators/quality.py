"""Data quality: category variants, parse failures, repeated deliveries, validation, coverage.

All checks are single aggregates or projections over the raw rows. The one
check that needs another table (is the area registered?) first reduces the
rows to their distinct keys and finds the few keys the registry lacks; only
that small set meets the rows again, through the size-checked lookup join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.operators.joins import lookup_join
from vitalis.session import stored


def category_inventory(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every distinct raw value of each listed column with its row count, NULL included.

    Values are compared exactly. One aggregate counts all columns: column_name, value, rows.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def parse_quality(df: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """NULL, unparsable and parsed counts per column, in one pass.

    ``parsers`` maps each column to the predicate that a non-NULL value parses.
    Output: column_name, null_values, unparsable, parsed; the three add up to
    the row count.
    """
    aggs = []
    for i, (c, ok) in enumerate(parsers.items()):
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(~present).alias(f"null{i}"),
            F.count_if(present & ~F.coalesce(ok, F.lit(False))).alias(f"bad{i}"),
            F.count_if(present & F.coalesce(ok, F.lit(False))).alias(f"ok{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"null{i}").alias("null_values"),
            F.col(f"bad{i}").alias("unparsable"),
            F.col(f"ok{i}").alias("parsed"),
        )
        for i, c in enumerate(parsers)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def duplicate_report(df: DataFrame, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """Keys carried by more than one row, with the number of ``copies``.

    ``carry`` lists columns copied from the record (its copies agree on them).
    The count is a partial aggregate, so a key with millions of copies is cheap.
    """
    agg = [F.count(F.lit(1)).alias("copies")] + [F.min(c).alias(c) for c in carry]
    counted = df.groupBy(key).agg(*agg)
    return counted.filter(F.col("copies") > 1).select(key, *carry, "copies")


def registered_flag(
    df: DataFrame, registry: DataFrame, key: str, out: str = "registered"
) -> DataFrame:
    """Add ``out``: true when the row's ``key`` equals a key of ``registry``.

    Only the keys missing from the registry matter, and they are few: the
    distinct keys of ``df`` (a partial aggregate) are anti-joined with the
    registry, the missing ones are stored, and that small set is joined back
    to the rows through the size-checked lookup join. The rows of ``df``
    themselves are never shuffled to meet the registry. A NULL key is never
    registered.
    """
    keys = df.select(key).distinct()
    missing = keys.join(registry.select(key).distinct(), key, "left_anti").select(
        key, F.lit(True).alias("__missing")
    )
    missing = stored(missing, "unregistered_keys")
    joined = lookup_join(df, missing, [key], "left")
    flag = F.col(key).isNotNull() & F.col("__missing").isNull()
    return joined.withColumn(out, flag).drop("__missing")


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """The names of the failing checks, in order; each check is (name, failing condition)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct value combinations (NULL a value like any other), and the row count.

    A HyperLogLog++ sketch per task is merged across tasks, so memory stays
    fixed however many combinations exist. Each column enters with a NULL
    marker, so (NULL, 'a') and ('a', NULL) stay apart. The estimate is capped
    at the row count, which it can never truly exceed.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    counted = df.agg(
        F.approx_count_distinct(F.struct(*parts), rsd).alias("cells"),
        F.count(F.lit(1)).alias("exact_rows"),
    )
    return counted.select(F.least("cells", "exact_rows").alias("cells"), "exact_rows")
