"""Fill-in-the-middle training texts: a document is cut in three and put in another order.

Cuts are counted in units (runs of letters, and single other characters). A
rolling hash divides each text into chunks by content, so passages that
documents share become the same chunks. The units of a chunk are found once;
a text's units are then added up from its chunks, of which only those that
hold a cut are looked at closely.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Characters that decide whether a chunk ends, as a power of two, and the mean characters of a chunk.
WINDOW_BITS, CHUNK = 4, 256
#: Characters hashed at once.
BLOCK = 1 << 20
#: Characters of chunks whose units a task remembers; beyond them it starts afresh.
REMEMBERED = 32 << 20

_FACTOR = 0x9E3779B1


@dataclass(frozen=True)
class Summary:
    """What a chunk adds to the units of a text: how many, and whether a letter stands at either end."""

    units: int
    letter_first: bool
    letter_last: bool


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end: after characters whose rolling hash with those before them is rare."""
    ends = []
    for at in range(0, len(text), BLOCK):
        begin = max(at - 2**WINDOW_BITS + 1, 0)
        codes = np.frombuffer(text[begin : at + BLOCK].encode("utf-32-le"), dtype=np.uint32)
        rolling, factor = (codes + np.uint32(1)) * np.uint32(_FACTOR), _FACTOR
        for k in range(WINDOW_BITS):
            rolling = rolling[: -(2**k)] * np.uint32(factor) + rolling[2**k :]
            factor = factor * factor % 2**32
        rolling ^= rolling >> np.uint32(15)
        rare = rolling * np.uint32(_FACTOR) >> np.uint32(16) < 65536 // CHUNK
        ends += (np.flatnonzero(rare) + begin + 2**WINDOW_BITS).tolist()
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


class Units:
    """Counts units and finds where they end, remembering the chunks it has seen by their content."""

    def __init__(self) -> None:
        self.seen: dict[str, Summary] = {}
        self.size = 0

    def summary(self, chunk: str) -> Summary:
        found = self.seen.get(chunk)
        if found is None:
            first, last = (c.isascii() and c.isalpha() for c in (chunk[0], chunk[-1]))
            found = Summary(len(UNIT.findall(chunk)), first, last)
            if self.size > REMEMBERED:
                self.seen, self.size = {}, 0
            self.seen[chunk] = found
            self.size += len(chunk)
        return found

    def counted(self, text: str) -> tuple[list[int], list[int]]:
        """The ends of the text's chunks, and the units that begin before each of them."""
        if not text:
            return [0], [0]
        ends, totals, total, begin, inside = chunk_ends(text), [], 0, 0, False
        for end in ends:
            chunk = self.summary(text[begin:end])
            total += chunk.units - (inside and chunk.letter_first)
            totals.append(total)
            begin, inside = end, chunk.letter_last
        return ends, totals


def end_of_unit(text: str, ends: list[int], totals: list[int], units: int) -> int:
    """The place in ``text`` after its first ``units`` units."""
    if not units:
        return 0
    if units == totals[-1]:
        return len(text)
    # The cut lies where the next unit begins.
    k = int(np.searchsorted(totals, units + 1))
    begin, before = (ends[k - 1], totals[k - 1]) if k else (0, 0)
    for match in UNIT.finditer(text, begin, ends[k]):
        goes_on = match.start() == begin > 0 and UNIT.match(text, begin - 1).end() > begin
        if not goes_on:
            before += 1
        if before > units:
            return match.start()
    raise AssertionError("a chunk holds fewer units than counted")


def arranged(prefix: str, middle: str, suffix: str, form: str) -> str:
    """The three parts of a document with their marks, the middle last."""
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def restored(output: str, form: str) -> str:
    """The document that an output was made from."""
    if form == "plain":
        return output
    inner = SUFFIX if form == "psm" else PREFIX
    first, _, rest = output[len(PREFIX) :].partition(inner)
    second, _, middle = rest.partition(MIDDLE)
    prefix, suffix = (first, second) if form == "psm" else (second, first)
    return prefix + middle + suffix


def _draws(doc_id: object, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def _transform(seed: int, plain_from: int, spm_below: int, names: list[str]):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ends, totals = units.counted(text)
                n = totals[-1]
                one, other, plain, spm = _draws(doc_id, seed)
                if not text or plain % 100 >= plain_from or any(mark in text for mark in MARKS):
                    rows.append((n, "plain", None, None, text))
                    continue
                form = "spm" if spm % 100 < spm_below else "psm"
                low, high = (end_of_unit(text, ends, totals, cut) for cut in sorted((one % (n + 1), other % (n + 1))))
                rows.append((n, form, low, high - low, arranged(text[:low], text[low:high], text[high:], form)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return transform


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, spm_percent: int = 20
) -> DataFrame:
    """Rearrange ``percent`` of the documents so that a model learns to fill in their middle.

    Two cuts are drawn from a hash of ``seed`` and the id. Returns one row per
    input row: the id, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (both NULL for plain documents) and ``output``. The form is
    ``psm`` (prefix, suffix, middle), for ``spm_percent`` of them ``spm``
    (suffix first), or ``plain`` (the text itself): for the other documents,
    empty texts, NULL (which reads as empty) and texts that hold a mark. Rows
    that repeat an id are cut by the same draws. A NULL id draws as an empty
    one. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema["id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("form", T.StringType()),
            T.StructField("prefix_chars", T.LongType()),
            T.StructField("middle_chars", T.LongType()),
            T.StructField("output", T.StringType()),
        ]
    )
    return docs.mapInArrow(_transform(seed, percent, spm_percent, schema.names), schema)
