"""Joining a large fact table to a keyed lookup table without hot-key stragglers.

A lookup table (file header positions, unregistered areas, per-group
statistics) has one row per key, but it grows with the data, so it is
broadcast only after its size has been checked (row count times estimated row
width). Above the limit the join shuffles; one key may then hold very many fact
rows (a busy area, a huge file, the ``All Groups`` population), so the fact
rows of a key with more than ``hot_rows`` of them are spread over as many parts
as that takes, and its single lookup row is copied once per part.

The part is a hash of the whole row, so a retried task assigns the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.session import stored

# Largest lookup table, in estimated bytes, that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Fact rows of one key that may stay in one partition.
DEFAULT_HOT_ROWS = 1_000_000

_SALT = "__salt"
_BUCKETS = "__buckets"


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    max_broadcast_rows: int | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    null_safe: bool = False,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``large`` to ``small``, whose ``on`` keys are unique.

    ``how`` is ``"left"`` or ``"inner"`` (the fact side is always kept on the
    left). With ``null_safe`` a NULL key matches a NULL key, as when NULL is a
    group of its own. ``small`` is broadcast when its row count times its
    estimated row width is at most ``max_broadcast_bytes`` (or, when given,
    its row count is at most ``max_broadcast_rows``). Counting ``small`` runs
    a job; callers pass a table read, a cheap aggregate, or a stored frame.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    if null_safe:
        return _null_safe_join(
            large, small, list(on), how, max_broadcast_rows, hot_rows, max_broadcast_bytes,
        )
    keys = list(on)
    rows = small.count()
    fits = (
        rows <= max_broadcast_rows
        if max_broadcast_rows is not None
        else rows * row_width(small) <= max_broadcast_bytes
    )
    if fits:
        return large.join(F.broadcast(small), keys, how)

    counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    buckets = F.ceil(F.col("__n") / F.lit(hot_rows)).cast("int")
    hot = stored(counts.filter(F.col("__n") > hot_rows).select(*keys, buckets.alias(_BUCKETS)), "hot_keys")
    hash_of_row = F.xxhash64(*(F.col(c) for c in large.columns))
    salted_large = large.join(hot, keys, "left").withColumn(
        _SALT, F.coalesce(F.pmod(hash_of_row, F.col(_BUCKETS)), F.lit(0))
    )
    salted_small = small.join(hot, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_BUCKETS) - 1, F.lit(0)).cast("long")))
    )
    return salted_large.join(salted_small.drop(_BUCKETS), keys + [_SALT], how).drop(_SALT, _BUCKETS)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row, from the column types (strings count 20 bytes, as Spark assumes)."""
    sizes = {
        "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4, "date": 4,
        "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 20,
    }
    return 8 + sum(sizes.get(f.dataType.simpleString(), 64) for f in df.schema.fields)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A stored table, sent to every task if it is small enough, so that the rows it is joined to needn't be shuffled."""
    return F.broadcast(table) if table.count() * row_width(table) <= DEFAULT_BROADCAST_BYTES else table


def _null_safe_join(
    large, small, keys, how, max_broadcast_rows, hot_rows, max_broadcast_bytes
):
    def encoded(df: DataFrame) -> DataFrame:
        cols = {}
        for i, k in enumerate(keys):
            cols[f"__nk{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
            cols[f"__nn{i}"] = F.col(k).isNull()
        return df.withColumns(cols)

    helper = [f"__nk{i}" for i in range(len(keys))] + [f"__nn{i}" for i in range(len(keys))]
    joined = lookup_join(
        encoded(large),
        encoded(small).drop(*keys),
        helper,
        how,
        max_broadcast_rows=max_broadcast_rows,
        hot_rows=hot_rows,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    return joined.drop(*helper)
