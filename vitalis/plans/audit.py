"""Looking back and repairing: what was known before a correction, and which area a mistyped code means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.operators import cells
from vitalis.plans.ingest import correction_writes, record_writes
from vitalis.sources.tables import areas, corrections, vital_records

#: What a typing error puts in place of a character, when errors are made up to test the registry.
TYPED_INSTEAD = "X"


def cells_as_of(spark: SparkSession, base: str) -> DataFrame:
    """What was known about each corrected cell just before its correction, from records and earlier corrections.

    Writes to corrected cells are first folded to one per cell and instant, in
    which a correction beats a record and then the larger id wins. A running
    look back over these instants then gives the values before each of them,
    so corrections of the same instant don't see each other. Output:
    correction_id, life_before, rate_before, known_since.
    """
    asked = corrections(spark, base)
    asked = asked.select("correction_id", *cells.CELL, F.col("corrected_at").alias("updated_at")).distinct()
    corrected = asked.select(*cells.CELL).distinct()
    written = record_writes(vital_records(spark, base)).join(corrected, cells.CELL, "left_semi")
    written = written.unionByName(correction_writes(corrections(spark, base)))
    instants = written.groupBy(*cells.CELL, "updated_at").agg(*(F.max_by(m, f"{m}_order").alias(m) for m in cells.MEASURES))

    earlier = Window.partitionBy(*cells.CELL).orderBy("updated_at").rowsBetween(Window.unboundedPreceding, -1)
    known = instants.select(
        *cells.CELL,
        "updated_at",
        F.last("life_expectancy", ignorenulls=True).over(earlier).alias("life_before"),
        F.last("death_rate", ignorenulls=True).over(earlier).alias("rate_before"),
        F.last("updated_at").over(earlier).alias("known_since"),
    )
    return asked.join(known, [*cells.CELL, "updated_at"]).select("correction_id", "life_before", "rate_before", "known_since")


def _without(code: str | Column, at: Column) -> Column:
    """The code without its character at ``at``, counted from 0."""
    code = F.col(code) if isinstance(code, str) else code
    return F.concat(F.substring(code, F.lit(1), at), F.substring(code, at + 2, F.char_length(code)))


def _places(code: str) -> Column:
    """The places of a code's characters; none for an empty code."""
    return F.filter(F.sequence(F.lit(0), F.char_length(code)), lambda at: at < F.char_length(code))


def _shortened(codes: DataFrame) -> DataFrame:
    """Every text that a code becomes when one character is left out, with the place of the character."""
    return codes.select("code", F.explode(_places("code")).alias("at")).withColumn("rest", _without("code", F.col("at")))


def one_error_apart(typed: DataFrame, registered: DataFrame) -> DataFrame:
    """Pairs (``typed``, ``area_code``) of codes that one missing, added or wrong character sets apart.

    Both sides have a column ``code``, and no code is on both. Codes meet where
    they agree once a character is left out, so nothing is compared with the
    whole registry: a wrong character leaves equal rests at the same place, a
    missing one makes the typed code the rest of a registered one, and an added
    one the other way round.
    """
    typed_rests, registered_rests = _shortened(typed), _shortened(registered)
    wrong = typed_rests.toDF("typed", "at", "rest").join(registered_rests.toDF("area_code", "at", "rest"), ["at", "rest"])
    missing = typed.toDF("typed").join(registered_rests.select(F.col("code").alias("area_code"), F.col("rest").alias("typed")), "typed")
    added = typed_rests.select(F.col("code").alias("typed"), F.col("rest").alias("area_code")).join(registered.toDF("area_code"), "area_code")
    pairs = [df.select("typed", "area_code") for df in (wrong, missing, added)]
    return pairs[0].union(pairs[1]).union(pairs[2]).distinct()


def area_code_repair(spark: SparkSession, base: str) -> DataFrame:
    """The registered area that each mistyped code means, when exactly one is a single typing error away.

    Codes to repair are those of the records that no area has. To show which
    errors the registry can't tell apart, every code with one character left out
    or replaced by X is looked up as well. Output: typed_code, area_code (NULL
    unless there is exactly one candidate), candidates, records.
    """
    registered = areas(spark, base).select(F.col("area_code").alias("code")).distinct()
    delivered = vital_records(spark, base).groupBy(F.col("area_code").alias("code")).agg(F.count(F.lit(1)).alias("records"))
    shortened = _shortened(registered)
    head, tail = F.substring("code", F.lit(1), F.col("at")), F.substring("code", F.col("at") + 2, F.char_length("code"))
    replaced = shortened.select(F.concat(head, F.lit(TYPED_INSTEAD), tail).alias("code"))
    made_up = shortened.select(F.col("rest").alias("code")).union(replaced).withColumn("records", F.lit(0).cast("long"))
    unknown = delivered.where("code IS NOT NULL").union(made_up).groupBy("code").agg(F.sum("records").alias("records"))
    unknown = unknown.join(registered, "code", "left_anti")

    found = one_error_apart(unknown.select("code"), registered).groupBy("typed").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("area_code").alias("only")
    )
    return unknown.join(found, F.col("code") == F.col("typed"), "left").select(
        F.col("code").alias("typed_code"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("area_code"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        "records",
    )
