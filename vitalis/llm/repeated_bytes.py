"""Removes every byte of a long string that also stands elsewhere in the corpus.

The texts are parsed by a rolling hash. The bytes with the lowest hash among
those that follow a place are its anchor, so equal strings have equal anchors
wherever they stand, and neighbouring places with the same anchor form a phrase.
Most phrases are settled by counting them: one with an anchor of its own has no
equal string elsewhere, and one that occurs again, with all that follows, is a
repeat throughout.

What is left are phrases that differ only in part. Their beginnings (up to the
anchor, the dictionary) and their continuations (from the anchor on, the parse)
are sorted separately. The two orders together give the order of all strings
of the corpus that start in such phrases, in which equal strings are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.llm.words import CHUNK_BYTES, chunks, span_hashes
from vitalis.session import intermediate_tables, stored

#: Bytes of the rolling hash.
TRIGGER = 8
#: Phrases sorted together in one task, and phrases of one anchor from which their strings are counted instead.
TOGETHER, MOST = 50_000, 20_000

PHRASE = "key binary, start int, stop int, anchor int, core long, whole long"


def places_per_anchor(length: int) -> int:
    """Places that look for an anchor together; the rest of a string that starts there follows the anchor."""
    return (length - TRIGGER + 1) * 3 // 4


def _stretches(offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Texts to parse together: the number of the first one and their offsets. Long texts come in overlapping parts."""
    for first, last in chunks(offsets):
        lo, hi = offsets[first], offsets[last]
        if last > first + 1 or hi - lo <= CHUNK_BYTES + length:
            yield first, offsets[first : last + 1]
            continue
        for at in range(lo, hi - length + 1, CHUNK_BYTES):
            yield first, np.array([at, min(at + CHUNK_BYTES + length - 1, hi)])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the texts that ``offsets`` mark in ``data``, as arrays.

    Text, first and last place, anchor (all relative to ``offsets[0]``), and
    hashes of the bytes that all strings of the phrase share and of all their bytes.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    span = places_per_anchor(length)
    inside = np.zeros(max(len(data) - length + 1, 0) + 1, dtype=np.int8)
    for lo, hi in zip(offsets[:-1], offsets[1:] - length):
        if hi >= lo:
            inside[lo] += 1
            inside[hi + 1] -= 1
    places = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(places):
        return (places,) * 6
    hashed = span_hashes(data)
    at = np.arange(len(data) - TRIGGER + 1, dtype=np.uint64)
    lowest = hashed(at.astype(np.int64), at.astype(np.int64) + TRIGGER) & np.uint64(0xFFFFFFFF00000000) | at
    width = 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    anchor = (lowest[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(places) != 1))))
    start, stop, anchor = places[begins], places[np.append(begins[1:], len(places)) - 1], anchor[begins]
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start, stop, anchor, hashed(anchor, anchor + length - span + 1), hashed(start, stop + length)


def _parse(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(data or b"", dtype=np.uint8)
            for first, borders in _stretches(offsets, length):
                text, start, stop, anchor, core, whole = phrases(data, borders, length)
                if not len(text):
                    continue
                begin = borders[0] - offsets[first + text]
                columns = [batch.column(0).take(pa.array(first + text))]
                columns += [pa.array((begin + x).astype(np.int32)) for x in (start, stop, anchor)]
                columns += [pa.array(x.view(np.int64)) for x in (core, whole)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "stop", "anchor", "core", "whole"])

    return parse


def _sorted_runs(texts: list[tuple], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of (group, bytes) pairs, and how many bytes each shares with the one before; -1 in a new group."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    padded = np.frombuffer(b"".join(texts[i][1].ljust(width, b"\0") for i in order), dtype=np.uint8).reshape(-1, width)
    sizes, groups = np.array([len(texts[i][1]) for i in order]), np.array([texts[i][0] for i in order])
    differ = np.hstack([padded[1:] != padded[:-1], np.ones((len(order) - 1, 1), dtype=bool)])
    shared = np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return np.array(order), np.concatenate(([-1], np.where(groups[1:] == groups[:-1], shared, -1)))


def repeated_places(cores: list[int], contents: list[bytes], leads: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which strings of these phrases occur more than once among them: a row per phrase, a column per place.

    ``leads`` is the number of bytes before the anchor, ``places`` the number of places.
    """
    n, span = len(contents), places_per_anchor(length)
    found = np.zeros((n, span), dtype=bool)
    if n < 2:
        return found
    beginnings = [(0, content[:lead][::-1]) for content, lead in zip(contents, leads)]
    continuations = [(core, content[lead:]) for core, content, lead in zip(cores, contents, leads)]
    (by_beginning, same_beginning), (by_continuation, same_continuation) = (
        _sorted_runs(beginnings, span),
        _sorted_runs(continuations, length),
    )
    beginning, continuation = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for before in range(span):
        # Strings that start this many bytes before their anchor, in order of both of their parts.
        beginning[by_beginning] = np.cumsum(same_beginning < before)
        continuation[by_continuation] = np.cumsum(same_continuation < length - before)
        here = np.flatnonzero((before <= leads) & (before > leads - places))
        order = here[np.lexsort((continuation[here], beginning[here]))]
        equal = (np.diff(beginning[order]) == 0) & (np.diff(continuation[order]) == 0)
        again = np.concatenate((order[1:][equal], order[:-1][equal]))
        found[again, leads[again] - before] = True
    return found


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        start, stop, anchor = (table[c].to_numpy() for c in ("start", "stop", "anchor"))
        found = repeated_places(table["core"].to_pylist(), table["content"].to_pylist(), anchor - start, stop - start + 1, length)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        columns = [table["key"].combine_chunks().take(pa.array(row)), pa.array((start[row] + first).astype(np.int32)), pa.array((start[row] + last).astype(np.int32))]
        return pa.Table.from_arrays(columns, names=["key", "start", "stop"])

    return compare


def _strings_found_again(phrases: DataFrame, length: int) -> DataFrame:
    """The same as a comparison in order, by counting every string: for phrases too many for one task."""
    strings = F.transform(F.sequence(F.lit(0), F.col("stop") - F.col("start")), lambda at: F.md5(F.substring("content", at + 1, F.lit(length))))
    single = stored(phrases.select("key", "start", F.posexplode(strings).alias("at", "string")), "strings")
    again = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    place = (F.col("start") + F.col("at")).alias("start")
    return single.join(again, "string").select("key", place, place.alias("stop"))


def _cut(length: int, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, kept, at, removed, runs = text.as_py(), [], 0, 0, 0
                for span in sorted((s["start"], s["stop"] + length) for s in spans.as_py() or ()):
                    if span[1] <= at:
                        continue
                    if span[0] > at or not runs:
                        kept.append(text[at : span[0]])
                        runs += 1
                    removed += span[1] - max(at, span[0])
                    at = span[1]
                kept.append(text[at:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.large_binary())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return cut


def _repeats(texts: DataFrame, length: int, most: int) -> DataFrame:
    """Places (``start`` to ``stop`` of the text ``key``) at which a string starts that also starts elsewhere."""
    parsed = texts.where(F.octet_length("text") >= length).select("key", "text").mapInArrow(_parse(length), PHRASE)
    cores = parsed.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("varies"))
    shared = stored(parsed.join(stored(cores.where("n > 1").select("core", "varies"), "cores"), "core"), "phrases")
    settled = shared.where("NOT varies")

    kinds = shared.where("varies").groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "stop", "anchor")).alias("first")
    )
    kinds = stored(kinds.select("core", "whole", "n", "first.*"), "phrase-kinds")
    again = shared.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")

    per_text = kinds.groupBy("key").agg(F.collect_list(F.struct("core", "start", "stop", "anchor")).alias("phrases"))
    content = F.transform("phrases", lambda p: p.withField("content", F.substring("text", p["start"] + 1, p["stop"] - p["start"] + length)))
    contents = texts.select("key", "text").join(per_text, "key").select("key", F.inline(content))
    contents = stored(contents.dropDuplicates(["key", "start"]), "phrase-contents")
    many = contents.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > most).select("core")
    groups = contents.count() // TOGETHER + 1
    few = contents.join(many, "core", "left_anti").withColumn("bucket", F.pmod(F.xxhash64("core"), F.lit(groups)))
    compared = few.groupBy("bucket").applyInArrow(_compare(length), "key binary, start int, stop int")
    counted = _strings_found_again(contents.join(many, "core", "left_semi"), length)

    spans = [df.select("key", "start", "stop") for df in (settled, again, compared, counted)]
    return spans[0].union(spans[1]).union(spans[2]).union(spans[3])


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, most: int = MOST
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings never cross documents; the other place may be in the same document,
    and overlap. All are judged on the input, so of two copies both go. Returns
    one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept_bytes`` (the rest, joined; a cut can lie inside a
    character). NULL reads as an empty text. Rows that repeat an id or a text are
    documents of their own. Other columns are not read. ``length`` is at least 16.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    with intermediate_tables(docs.sparkSession) as keep:
        found = _repeats(texts, length, most).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        found = keep(found, "repeated-places")
    schema = T.StructType(
        [
            T.StructField(id_col, texts.schema["id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("n_spans", T.LongType()),
            T.StructField("kept_bytes", T.BinaryType()),
        ]
    )
    return texts.join(found, "key", "left").select("id", "text", "spans").mapInArrow(_cut(length, schema.names), schema)
