"""A reproducible shuffle of rows into shards, computable for any row number.

Rows are numbered in the order of a key. A Feistel network then permutes the
numbers: it splits a number into two digits and in each round shifts one digit
by a hash of the other, which can be undone, so no two numbers meet. The digits
span slightly more numbers than there are rows; a result outside the rows is
permuted again until it falls inside. Shard and slot are the remainder and
quotient of the permuted number.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.session import stored

ROUNDS = 6
#: Steps after which a number is certain to be inside: fewer than one in sqrt(rows) falls outside per step.
STEPS = 64


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place in ``0 .. rows - 1`` that a number of that range moves to."""
    high = isqrt(max(rows, 1) - 1) + 1
    low = -(-rows // high)

    def one_round(value: Column, k: Column) -> Column:
        left, right = F.floor(value / low).cast("long"), value % low
        shifted_left = F.pmod(left + F.pmod(F.xxhash64(right, k), F.lit(high)), F.lit(high))
        shifted_right = F.pmod(right + F.pmod(F.xxhash64(left, k), F.lit(low)), F.lit(low))
        return F.when(k % 2 == 0, shifted_left * low + right).otherwise(left * low + shifted_right)

    def network(value: Column) -> Column:
        keys = F.sequence(F.lit(seed * ROUNDS).cast("long"), F.lit(seed * ROUNDS + ROUNDS - 1).cast("long"))
        return F.aggregate(keys, value, one_round)

    steps = F.sequence(F.lit(1), F.lit(STEPS))
    return F.aggregate(steps, network(number), lambda at, _: F.when(at < rows, at).otherwise(network(at)))


def numbered(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """``row`` (the input row) and ``number``, its place in the order of the keys, from 0.

    Rows are sorted in ranges and numbered within each; the sizes of the ranges
    before, one figure each, give the rest. NULL keys come first.
    """
    kept = rows.select(F.struct("*").alias("row"), *(F.col(key).alias(f"key_{i}") for i, key in enumerate(order_by)))
    keys = [f"key_{i}" for i in range(len(order_by))]
    ranges = kept.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row", F.monotonically_increasing_id().alias("at"))
    placed = stored(ranges, "numbered").select("row", F.shiftright("at", 33).alias("range"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
    sizes = placed.groupBy("range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.join(F.broadcast(starts), "range").select("row", (F.col("before") + F.col("at")).alias("number"))


def shard_rows(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows over ``shards`` shards in shuffled order.

    Adds ``shard`` (from 0) and ``slot`` (place within the shard, without
    gaps), replacing columns of those names. Shard sizes differ by one row at
    most. The same rows, keys and seed always give the same shuffle; rows with
    equal keys may trade places. NULLs and repeated rows are rows like others,
    and an empty table stays empty.
    """
    placed = stored(numbered(rows, order_by), "numbered")
    place = permuted(F.col("number"), placed.count(), seed)
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    dealt = placed.select("row", place.alias("place"))
    return dealt.select(
        *(F.col("row")[c].alias(c) for c in others),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )
