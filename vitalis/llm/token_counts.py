"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitalis.llm.byte_bpe import byte_bpe


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of those reach into another section.

    Both arguments are ascending byte positions over the same text. A token
    that crosses a border counts for the section that holds most of its bytes,
    and for the earliest of several that hold equally many.
    """
    token_starts = np.concatenate(([0], token_ends)).astype(np.int64)[:-1]
    owner = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    crossing = np.flatnonzero(owner != last)
    for token in crossing:
        ends = np.minimum(section_ends[owner[token] : last[token] + 1], token_ends[token])
        owner[token] += int(np.argmax(np.diff(ends, prepend=token_starts[token])))
    n = len(section_ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_section_tokens(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Tokens of every line of every field, as parts of the whole document.

    The document is its fields joined by line feeds, encoded once. A section is
    one line of a field with the line feed that ends it. Returns the id column,
    ``field``, ``section`` (line number within the field, from 0), ``n_tokens``
    and ``n_crossing`` (tokens among them that reach into another section). The
    counts of a document add up to the length of its encoding. A NULL field
    reads as empty, and an empty field is one section; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file)
        for batch in batches:
            columns = batch.columns[1:]
            for row in range(len(batch)):
                texts = [column[row].as_py() or "" for column in columns]
                whole = "\n".join(texts)
                data = np.frombuffer(whole.encode(), dtype=np.uint8)
                ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
                ids = np.array(bpe.encode(whole), dtype=np.int64)
                tokens, crossing = attribute_tokens(np.cumsum(bpe.lengths[ids]), ends)
                lines = [text.count("\n") + 1 for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column(0)[row], len(ends)),
                        pa.array(np.repeat(np.array(fields, dtype=object), lines), pa.string()),
                        pa.array(np.concatenate([np.arange(n) for n in lines]), pa.int32()),
                        pa.array(tokens, pa.int64()),
                        pa.array(crossing, pa.int64()),
                    ],
                    names=schema.names,
                )

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("field", T.StringType()),
            T.StructField("section", T.IntegerType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_crossing", T.LongType()),
        ]
    )
    return docs.select(id_col, *fields).mapInArrow(_gathered(count), schema)


def _gathered(count):
    """Join the small batches of single documents into larger ones."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in count(batches):
            waiting.append(batch)
            rows += len(batch)
            if rows >= 10_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return gather
