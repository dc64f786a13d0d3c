"""Removal of boilerplate lines by a tree of line templates.

A line's path in the tree is its number of tokens and its leading tokens. Below
that, templates leave out two neighbouring tokens of every four, in turn, so
lines that differ in a variable field (a number, a full name, a date) still
share one. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.operators.joins import broadcast_if_small
from vitalis.session import intermediate_tables, stored

#: Leading tokens on a line's path, and the number of templates that leave out some of the others.
LEADING, TEMPLATES = 3, 4
#: Percent of a document's tokens that must stand outside shared lines, or it is a near copy of others.
OWN = 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _tokens(line: Column) -> Column:
    """Tokens between white space, with every number read as 0."""
    return F.filter(F.split(F.regexp_replace(line, "[0-9]+", "0"), r"[\s]+"), lambda token: token != "")


def _path(tokens: Column) -> Column:
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING))


def _templates(tokens: Column) -> Column:
    """Hashes of the line without two tokens of every four; any two neighbours are missing from one of them.

    A template that would leave nothing but the leading tokens is no proof and
    is left out, unless only one token follows these.
    """

    def without(k: int) -> Column:
        kept = F.filter(tokens, lambda _, i: (i < LEADING) | ((i + (TEMPLATES - k)) % TEMPLATES > 1))
        proof = (F.size(kept) > LEADING) | (F.size(tokens) <= LEADING + 1)
        return F.when(proof, F.xxhash64(F.size(tokens), F.lit(k), kept))

    return F.array_compact(F.array(*(without(k) for k in range(TEMPLATES))))


def _parsed_lines(text: Column, least_tokens: int) -> Column:
    """Per line of ``least_tokens`` or more its templates, and the paths of such lines before and after."""

    def lines(text: Column) -> Column:
        def described(paths: Column) -> Column:
            return F.transform(
                text.lines,
                lambda line, i: F.struct(
                    line.at.alias("at"),
                    F.size(line.tokens).alias("size"),
                    text.total.alias("total"),
                    _templates(line.tokens).alias("templates"),
                    F.get(paths, i - 1).alias("before"),
                    F.get(paths, i + 1).alias("after"),
                ),
            )

        return _with(F.transform(text.lines, lambda line: _path(line.tokens)), described)

    def long(parsed: Column) -> Column:
        total = F.aggregate(parsed, F.lit(0), lambda n, line: n + F.size(line.tokens))
        return F.struct(F.filter(parsed, lambda line: F.size(line.tokens) >= least_tokens).alias("lines"), total.alias("total"))

    parsed = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), _tokens(line).alias("tokens")))
    return _with(_with(parsed, long), lines)


def _surroundings(shared: DataFrame) -> DataFrame:
    """Templates of shared lines with the surroundings of the block of shared lines around them."""
    text = Window.partitionBy("id", "digest")
    block = Window.partitionBy("id", "digest", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        shared.withColumn("own", F.col("total") - F.sum("size").over(text))
        .where(100 * F.col("own") >= OWN * F.col("total"))
        .withColumn("block", F.col("nth") - F.row_number().over(text.orderBy("nth")))
        .withColumn("surroundings", F.xxhash64(F.first("before").over(block), F.lit("/"), F.last("after").over(block)))
    )
    return blocks.select(F.explode("templates").alias("template"), "surroundings")


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 5, least_tokens: int = 3
) -> DataFrame:
    """Drop the lines whose template recurs across documents.

    A template recurs if it stands in ``least`` different texts or more, and in
    as many different surroundings. Neighbouring lines that documents share are
    one block and have the surroundings of the block, so every line of a fixed
    header or footer goes. Near copies, which have little text of their own,
    don't count as surroundings, so copied documents stay. Lines of fewer than
    ``least_tokens`` tokens stay as well.

    Returns every input row with all its columns, the text without the dropped
    lines (a text may become empty; NULL stays NULL), and ``n_dropped_lines``,
    which replaces a column of that name. Rows that repeat an id lose the same
    lines; rows without an id lose none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    parsed = _parsed_lines(F.col("text"), least_tokens)
    with intermediate_tables(docs.sparkSession) as keep:
        lines = source.select("id", F.xxhash64("text").alias("digest"), F.posexplode(parsed).alias("nth", "line"))
        lines = stored(lines.select("id", "digest", "nth", "line.*"), "lines")

        keyed = lines.withColumn("template", F.explode("templates")).drop("templates")
        texts = keyed.select("template", "digest").distinct().groupBy("template").agg(F.count("*").alias("n"))
        common = stored(texts.where(F.col("n") >= least).select("template"), "common-templates")
        shared = keyed.join(broadcast_if_small(common), "template", "left_semi")
        shared = shared.groupBy("id", "digest", "nth").agg(
            *(F.first(c).alias(c) for c in ("at", "size", "total", "before", "after")), F.collect_set("template").alias("templates")
        )
        shared = stored(shared, "shared-lines")

        spread = _surroundings(shared).distinct().groupBy("template").agg(F.count("*").alias("different"))
        recurring = stored(spread.where(F.col("different") >= least).select("template"), "templates")
        found = shared.select("id", "at", F.explode("templates").alias("template")).join(recurring, "template", "left_semi")
        dropped = keep(found.groupBy("id").agg(F.collect_set("at").alias("at")), "dropped-lines")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.join(broadcast_if_small(dropped), "id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("at", i)), "\n")
    others = [c for c in docs.columns if c != "n_dropped_lines"]
    return found.select(
        *(F.when(F.col("at").isNull(), F.col("text")).otherwise(kept).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in others),
        F.when(F.col("at").isNull() | F.col("text").isNull(), 0).otherwise(F.size("at")).alias("n_dropped_lines"),
    )
