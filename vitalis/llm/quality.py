"""Quality rules: how far a document's make-up lies from that of its language.

Every document becomes two histograms, one of character classes and one of its
language's most common words. Their Jensen-Shannon distances from the sums over
all documents of a language tell prose from tables, shouting, markup and lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.llm.words import byte_classes, runs, words_of
from vitalis.session import stored

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Character classes: white space, a-z, A-Z, digits, marks of prose, other ASCII, other characters.
CLASSES = 7
#: A word is common if it makes up this share of a language's words.
COMMON_SHARE = 0.004
#: Words that a part's summary keeps per language; more than four times as many as can be common.
SUMMARY = 1000


@dataclass(frozen=True)
class Limits:
    """Largest accepted distances, and the fewest characters and words that are judged by them."""

    characters: float = 0.22
    words: float = 0.45
    least_characters: int = 100
    least_words: int = 50


def _character_classes() -> np.ndarray:
    classes = np.full(256, 5, dtype=np.int64)
    classes[[0x20, *range(0x09, 0x0E)]] = 0
    classes[97:123], classes[65:91], classes[48:58], classes[128:] = 1, 2, 3, 6
    classes[list(b".,;:'\"()-?!")] = 4
    classes[0x80:0xC0] = CLASSES  # later bytes of a character that is counted by its first
    return classes


def js_distance(one: np.ndarray, other: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms; 0 if one of them is empty."""
    if not one.sum() or not other.sum():
        return 0.0
    p, q = one / one.sum(), other / other.sum()
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> float:
        seen = x > 0
        return float((x[seen] * np.log2(x[seen] / middle[seen])).sum())

    return max(0.0, (divergence(p) + divergence(q)) / 2) ** 0.5


def repeated_words(words: np.ndarray) -> int:
    """Words inside a window of eight words that occurs more than once."""
    windows = runs(words, WINDOW)
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1) if len(windows) else windows
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _frequent(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up equal words and keep the most frequent, less the count of the first one left out.

    However often this is repeated, and merged over parts, a count falls short
    of the true one by at most one in ``SUMMARY`` of all words.
    """
    words, place = np.unique(words, return_inverse=True)
    counts = np.bincount(place, weights=counts).astype(np.int64)
    if len(words) > SUMMARY:
        counts = counts - np.partition(counts, -SUMMARY - 1)[-SUMMARY - 1]
    return words[counts > 0], counts[counts > 0]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words of each language in this part of the table; a NULL word carries the number of all."""
    classes, known, totals = byte_classes(), {}, {}
    for batch in batches:
        languages = np.array([language or "" for language in batch.column(1).to_pylist()], dtype=object)
        for first, words in words_of(batch.column(0), classes):
            sizes = np.diff(words.bounds)
            owner = np.repeat(languages[first : first + len(sizes)], sizes)
            for language in set(owner):
                own = words.hashes[owner == language]
                seen, counts = known.get(language, (own[:0], np.empty(0)))
                known[language] = _frequent(np.concatenate([seen, own]), np.concatenate([counts, np.ones(len(own))]))
                totals[language] = totals.get(language, 0) + len(own)
    for language, (words, counts) in known.items():
        columns = [
            pa.repeat(pa.scalar(language), len(words) + 1),
            pa.array([*words.view(np.int64).tolist(), None], pa.int64()),
            pa.array([*counts.tolist(), totals[language]], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])


def common_words(docs: DataFrame, text_col: str, lang_col: str) -> np.ndarray:
    """Sorted hashes of every word that is common in some language, and of few others."""
    labelled = docs.select(F.col(text_col), F.col(lang_col).cast("string"))
    sums = stored(labelled.mapInArrow(_summarise, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = sums.where("word IS NULL").select("lang", F.col("n").alias("total"))
    frequent = sums.join(totals, "lang").where(F.col("n") >= (COMMON_SHARE - 1 / SUMMARY) * F.col("total"))
    words = [row.word for row in frequent.where("word IS NOT NULL").select("word").distinct().collect()]
    return np.sort(np.array(words or [0], dtype=np.int64).view(np.uint64))


def measure(docs: DataFrame, common: np.ndarray, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts of every whole text: the base figures and both histograms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded, exact, kinds = byte_classes(), byte_classes(fold_case=False), _character_classes()
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        for batch in batches:
            rows = []
            pairs = zip(words_of(batch.column(1), folded), words_of(batch.column(1), exact))
            for (_, lower), (_, words) in pairs:
                places = np.searchsorted(common, lower.hashes)
                places[common[np.minimum(places, len(common) - 1)] != lower.hashes] = len(common)
                for t, (lo, hi) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    data = words.data[words.offsets[t] : words.offsets[t + 1]]
                    characters = np.bincount(kinds[data], minlength=CLASSES + 1)[:CLASSES]
                    rows.append(
                        (
                            hi - lo,
                            characters[1:].sum(),
                            symbol[data].sum(),
                            repeated_lines(data.tobytes().decode()) if 10 in data else 0,
                            repeated_words(words.hashes[lo:hi]),
                            characters,
                            np.bincount(places[lo:hi], minlength=len(common) + 1),
                        )
                    )
            if rows:
                *figures, characters, words = zip(*rows)
                columns = [pa.array(figure, pa.int64()) for figure in figures]
                lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (characters, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns, *lists], names=schema.names)

    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("lang", T.StringType()),
            *(T.StructField(figure, T.LongType()) for figure in figures),
            *(T.StructField(name, T.ArrayType(T.LongType())) for name in ("characters", "words")),
        ]
    )
    return docs.select(id_col, text_col, F.col(lang_col).cast("string")).mapInArrow(count, schema)


def _sums(measured: DataFrame, column: str) -> dict[str, np.ndarray]:
    """The summed histogram of each language."""
    parts = measured.select("lang", F.posexplode(column).alias("bin", "n")).groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    sums: dict[str, dict[int, int]] = {}
    for row in parts.collect():
        sums.setdefault(row.lang, {})[row.bin] = row.n
    return {lang: np.array([bins[k] for k in sorted(bins)], dtype=float) for lang, bins in sums.items()}


def judge_quality(
    docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``character_distance``,
    ``word_distance``, ``base_failed`` (under 20 words, or over 30 percent of
    them in repeated windows) and ``kept``. The distances are those to the
    language that fits best, so a missing or wrong label does no harm to a
    document; documents without a label form a language of their own in the
    sums. A text too short to be judged by a distance passes it. NULL reads as
    empty, which fails. Other columns are not read.
    """
    common = common_words(docs, text_col, lang_col)
    measured = stored(measure(docs, common, id_col, text_col, lang_col), "measures")
    characters, words = _sums(measured, "characters"), _sums(measured, "words")
    for lang, sums in words.items():  # only what is common in the whole language keeps a bin
        rare = sums[:-1] < COMMON_SHARE * max(sums.sum(), 1)
        words[lang] = (~rare, np.append(sums[:-1][~rare], sums[-1] + sums[:-1][rare].sum()))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, bins in zip(batch.column("characters"), batch.column("words")):
                own, bins = own.values.to_numpy(), bins.values.to_numpy()
                pairs = []
                for lang, (kept, sums) in words.items():
                    narrowed = np.append(bins[:-1][kept], bins[-1] + bins[:-1][~kept].sum())
                    pairs.append((js_distance(narrowed, sums), js_distance(own, characters[lang])))
                rows.append(min(pairs, key=sum))
            if rows:
                word, character = zip(*rows)
                kept = batch.select(names)
                columns = [*kept.columns, pa.array(character, pa.float64()), pa.array(word, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    names = [c for c in measured.columns if c not in ("lang", "characters", "words")]
    added = [T.StructField(c, T.DoubleType()) for c in ("character_distance", "word_distance")]
    schema = T.StructType([*(measured.schema[c] for c in names), *added])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("character_distance") > limits.characters) & (F.col("word_chars") >= limits.least_characters)
    odd = (F.col("word_distance") > limits.words) & (F.col("n_words") >= limits.least_words)
    judged = measured.mapInArrow(distances, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~(F.col("base_failed") | far | odd)).withColumnRenamed("id", id_col)
