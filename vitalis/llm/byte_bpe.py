"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved down to leaves, each leaf is encoded alone, and neighbours are
joined by encoding a window around their border anew. The window grows until it
starts and ends where a non-space character meets white space. The split
pattern always ends a match there, whatever stands further away, so the tokens
outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Where a text is cut before its parts are merged into tokens (the pattern published for this vocabulary).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a leaf, and of the first window tried on each side of a border.
LEAF, WINDOW = 512, 64


class ByteBpe:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self.lengths = np.array([len(token) for token in self._bytes])

    def encode(self, text: str, leaf: int = LEAF) -> list[int]:
        """Token ids of the text, without special tokens."""
        if len(text) <= leaf:
            return self._library.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text[:middle], self.encode(text[:middle], leaf), text[middle:], self.encode(text[middle:], leaf))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        reach = WINDOW
        while (start := _last_border(left, reach)) is None and reach < len(left):
            reach *= 2
        start = start or 0
        reach = WINDOW
        while (end := _first_border(right, reach)) is None and reach < len(right):
            reach *= 2
        end = len(right) if end is None else end
        before = len(left_ids) - self._count(reversed(left_ids), len(left[start:].encode()))
        after = self._count(right_ids, len(right[:end].encode()))
        return left_ids[:before] + self._library.encode_ordinary(left[start:] + right[:end]) + right_ids[after:]

    def _count(self, ids: Iterator[int] | list[int], size: int) -> int:
        """How many of the ids make up ``size`` bytes."""
        n = 0
        ids = iter(ids)
        while size > 0:
            size -= len(self._bytes[next(ids)])
            n += 1
        return n

    def decode(self, ids: list[int], leaf: int = LEAF) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= leaf:
            return self._library.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)


def _last_border(text: str, reach: int) -> int | None:
    """The last place within ``reach`` of the end where white space follows another character."""
    for at in range(len(text) - 1, max(0, len(text) - reach), -1):
        if text[at].isspace() and _solid(text[at - 1]):
            return at
    return None


def _first_border(text: str, reach: int) -> int | None:
    """The first such place within ``reach`` of the start."""
    for at in range(1, min(reach, len(text))):
        if text[at].isspace() and _solid(text[at - 1]):
            return at
    return None


def _solid(character: str) -> bool:
    return character.isalnum() or 32 < ord(character) < 127


@lru_cache(maxsize=4)
def byte_bpe(ranks_file: str) -> ByteBpe:
    """The encoder of a ranks file, built once per process."""
    return ByteBpe(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id column, ``ids`` (array of token ids),
    ``decoded`` (the bytes they stand for), ``n_tokens``, and the SHA-256 of
    the decimal ids joined by single spaces (``ids_sha256``) and of the decoded
    bytes (``decoded_sha256``). NULL reads as an empty text, which has no
    tokens. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids = [bpe.encode(text.as_py() or "") for text in batch.column(1)]
                decoded = [bpe.decode(row) for row in ids]
                digests = [hashlib.sha256(" ".join(map(str, row)).encode()).hexdigest() for row in ids]
                columns = [
                    batch.column(0),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(decoded, pa.binary()),
                    pa.array([len(row) for row in ids], pa.int64()),
                    pa.array(digests),
                    pa.array([hashlib.sha256(text).hexdigest() for text in decoded]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.BinaryType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )
    return docs.select(id_col, F.col(text_col)).mapInArrow(encode, schema)
