"""Language of a text by cross-parsing against sample text of each language.

A suffix automaton of some labelled text knows every passage of it. Reading a
document with the automaton cuts it into the longest phrases that occur in that
text; the language whose sample needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.llm.words import chunks

#: Bound on the labelled text a language is learned from: documents, and characters of all of them.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 30_000
#: Letters with a symbol of their own, and symbols that all other letters share.
OWN_LETTERS, SHARED = 100, 8
#: Letters read in one go; phrases end at this length at the latest.
SEGMENT = 1024

UNDETERMINED = "und"


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every passage of ``symbols``."""
    steps: list[dict[int, int]] = [{}]
    longest, shorter, last = [0], [-1], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = shorter[at]
        if at >= 0:
            to = steps[at][symbol]
            if longest[to] == longest[at] + 1:
                shorter[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                longest.append(longest[at] + 1)
                shorter.append(shorter[to])
                shorter[to] = shorter[new] = copy
                while at >= 0 and steps[at].get(symbol) == to:
                    steps[at][symbol] = copy
                    at = shorter[at]
        last = new
    return steps


class LanguageModel:
    """The automata of all languages in one transition table.

    Symbol 0 is any run of non-letters, the last symbol ends a text. An entry
    holds four times the next position plus the phrases that end on the way.
    """

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        letters = Counter(c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha())
        own = sorted(letters, key=lambda c: (-letters[c], c))[:OWN_LETTERS]
        self.letters = np.array([ord(c) for c in own], dtype=np.int64)
        self.width = len(own) + SHARED + 2
        self.classes = self._classes()
        tables, self.roots, base = [], [], 0
        for language in self.languages:
            text = np.concatenate([[0], *(np.append(self.symbols(t), 0) for t in samples[language])])
            steps = automaton(text.tolist())
            self.roots.append(base)
            tables.append(self._table(steps, base))
            base += len(steps) * self.width
        self.table = np.concatenate(tables) if tables else np.zeros(0, dtype=np.int64)

    def _classes(self) -> np.ndarray:
        every = np.array([chr(c).isalpha() for c in range(0x110000)])
        classes = np.where(every, 1 + len(self.letters) + np.arange(0x110000) % SHARED, 0).astype(np.int16)
        classes[self.letters] = 1 + np.arange(len(self.letters))
        return classes

    def _table(self, steps: list[dict[int, int]], base: int) -> np.ndarray:
        fresh = np.full(self.width, base * 4 + 1, dtype=np.int64)  # an unknown symbol is a phrase by itself
        fresh[-1] = base * 4
        for symbol, to in steps[0].items():
            fresh[symbol] = (base + to * self.width) * 4
        table = np.tile(fresh + 1, (len(steps), 1))  # no step from here: a phrase ends and the symbol starts anew
        table[0] = fresh
        for at, known in enumerate(steps):
            for symbol, to in known.items():
                table[at, symbol] = (base + to * self.width) * 4
        return table.ravel()

    def symbols(self, text: str) -> np.ndarray:
        """The text as symbols, each run of non-letters as one."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        classes = self.classes[points]
        return classes[(classes > 0) | (np.append(1, classes[:-1]) > 0)] if len(classes) else classes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text (as symbols) needs in each language: one row per text."""
        pieces = [-(-len(text) // SEGMENT) for text in texts]
        total = sum(pieces)
        read = np.full((total, SEGMENT + 1), self.width - 1, dtype=np.int64)
        at = 0
        for text, n in zip(texts, pieces):
            if n:
                read[at : at + n - 1, :SEGMENT] = text[: (n - 1) * SEGMENT].reshape(-1, SEGMENT)
                rest = text[(n - 1) * SEGMENT :]
                read[at + n - 1, : len(rest)] = rest
                at += n
        read = np.ascontiguousarray(read.T)
        state = np.repeat(np.array(self.roots, dtype=np.int64)[:, None], total, axis=1)
        found = np.zeros_like(state)
        for symbols in read:
            entry = self.table[state + symbols]
            found += entry & 3
            state = entry >> 2
        sums = np.concatenate([np.zeros((len(self.roots), 1), dtype=np.int64), np.cumsum(found, axis=1)], axis=1)
        ends = np.cumsum(pieces)
        return (sums[:, ends] - sums[:, ends - pieces]).T

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, score, and phrases per letter of each text.

        The score is the share of phrases that the winner saves against the
        runner-up, or against single letters if only one language is known.
        """
        read = [self.symbols(text or "") for text in texts]
        lettered = [bool(symbols.any()) and bool(self.languages) for symbols in read]
        counts = self.phrases([symbols if known else symbols[:0] for symbols, known in zip(read, lettered)])
        out = []
        for symbols, known, row in zip(read, lettered, counts):
            if not known:
                out.append((UNDETERMINED, 0.0, 1.0))
                continue
            best = int(np.argmin(row))
            others = np.delete(row, best)
            second = int(others.min()) if len(others) else len(symbols)
            out.append((self.languages[best], max(0.0, 1 - int(row[best]) / max(second, 1)), int(row[best]) / len(symbols)))
        return out


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Learn from a bounded sample of labelled rows, picked by a hash of their id.

    Per language these are whole texts, ``sample_docs`` at most, with at most
    ``sample_chars`` characters together; texts over a tenth of that are passed over. Rows
    whose id, text or language is NULL are not used.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sized = rows.select("id", "lang", F.char_length("text").alias("size")).where(F.col("size").between(1, sample_chars // 10))
    picked = sized.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    picked = picked.withColumn("total", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("total") <= sample_chars)
    excerpts = rows.join(F.broadcast(picked.select("id", "lang", "size")), ["id", "lang"]).where(F.char_length("text") == F.col("size"))
    samples: dict[str, list[str]] = {}
    for row in sorted(excerpts.select("id", "lang", "text").collect()):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id column, ``lang_pred``, ``score`` (0 to 1) and ``phrases_per_letter``.

    The more phrases a text needs, the less it is like the language found; text
    in none of the learned languages needs many.

    A text that is NULL or has no letter, and every text when no language is
    known, is ``und`` with score 0 and one phrase per letter. Rows that repeat an id are
    read one by one. Equal phrase counts go to the first language
    in alphabetical order. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("phrases_per_letter", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([0, *(len(text or "") + SEGMENT for text in texts)])
            found = [x for first, last in chunks(sizes) for x in shared.value.predict(texts[first:last])]
            if found:
                languages, scores, phrases = zip(*found)
                columns = [batch.column(0), pa.array(languages), pa.array(scores, pa.float64()), pa.array(phrases, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(identify, schema)
