"""The cell table: the latest values of every (area, year, race, sex) cell.

Values reach a cell through writes: delivered records (at their arrival
time) and corrections (at their correction time). Each measure takes the
value of the latest write that carries one; at equal times a correction beats
a record, then the larger id wins. The merge is an aggregate of ``max_by``
over that order, which makes it associative and idempotent: merging the same
writes twice, in any batches, in any order, gives the same cells.

A stream relies on that: it writes the folded writes of each micro-batch to a
folder of their own, and a reader merges them.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL = ["area_code", "year", "race", "sex"]
MEASURES = ["life_expectancy", "death_rate"]
# Write kinds in order of precedence at equal times.
RECORD, CORRECTION = 0, 1

# Folded writes as stored, given explicitly so that an empty table reads as empty.
WRITES_SCHEMA = (
    "area_code string, year int, race string, sex string, "
    "life_expectancy double, life_expectancy_order decimal(38,0), "
    "death_rate double, death_rate_order decimal(38,0), updated_at timestamp"
)


def _order(ts: str, kind: int, id_col: str) -> F.Column:
    """Time, kind and id of a write as one number, which hash aggregates can keep the maximum of.

    Any 64-bit id moves the number by less than one kind does, and a kind by
    less than a microsecond does. A missing time or id comes before all others.
    """
    micros = F.coalesce(F.unix_micros(ts), F.lit(-(10**17))).cast("decimal(18,0)")
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).cast("decimal(19,0)")
    per_micro = F.lit(Decimal(4 * 10**19))
    return (micros * per_micro + F.lit(Decimal(kind * 2 * 10**19)) + number).cast("decimal(38,0)")


def writes(
    df: DataFrame, ts: str, kind: int, id_col: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Rows as cell writes: the cell, each measure with the order key of this write
    (NULL where the write carries no value for it), and the write time."""
    order = _order(ts, kind, id_col)
    cols = [F.col(c) for c in CELL]
    for m in measures:
        cols += [
            F.col(m).cast("double").alias(m),
            F.when(F.col(m).isNotNull(), order).alias(f"{m}_order"),
        ]
    return df.select(*cols, F.col(ts).alias("updated_at"))


def merge(writes_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fold writes (and stored cells, which have the same shape) into one row per cell."""
    aggs = []
    for m in measures:
        aggs += [
            F.max_by(m, f"{m}_order").alias(m),
            F.max(f"{m}_order").alias(f"{m}_order"),
        ]
    aggs.append(F.max("updated_at").alias("updated_at"))
    return writes_df.groupBy(*CELL).agg(*aggs)


def current_cells(cells: DataFrame) -> DataFrame:
    """The reported cell table: cells that hold a life expectancy, without order keys."""
    return cells.filter(F.col("life_expectancy").isNotNull()).select(
        *CELL, *MEASURES, "updated_at"
    )


def read_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """The reported cell table, merged from all folded writes stored under ``table_path``."""
    return current_cells(merge(spark.read.schema(WRITES_SCHEMA).parquet(table_path)))
