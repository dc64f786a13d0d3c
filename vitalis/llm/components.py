"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.session import stored


def _large_stars(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node it knows."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.join(lowest, "node")
        .where("other > node")
        .select(F.col("other").alias("a"), F.least("lowest", "node").alias("b"))
        .distinct()
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = down.groupBy("node").agg(F.min("other").alias("b"))
    others = down.join(lowest, "node").where("other != b").select(F.col("other").alias("a"), "b")
    return lowest.select(F.col("node").alias("a"), "b").union(others).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node but the smallest.

    ``links`` has two columns of node ids, in either order; repeated links and
    links of a node to itself are allowed, links with a NULL are ignored. The
    number of passes grows with the logarithm of the longest chain, and each
    pass is stored, so a lost executor repeats one pass at most.
    """
    links = stored(links.toDF("a", "b").where("a != b"), "links")
    seen = None
    while (digest := _digest(links)) != seen:
        seen = digest
        links = stored(_small_stars(_large_stars(links)), "links")
    return links.toDF("node", "component")
