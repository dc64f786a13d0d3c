"""Token ids of a corpus in compact files.

Ids are replaced by their rank in the corpus, most frequent first, and each
rank takes one to four whole bytes. Two bits per rank say how many; four of
these make a control byte, and control bytes are kept apart from the data
bytes. A reader looks the layout of four ranks up by their control byte.

The files are Parquet, one row per document in ascending id order, so they are
written and read through Spark on any file system.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vitalis.session import new_output_path

#: Pieces, and words, whose ids a worker remembers (150 bytes each); beyond half of them, those not seen again are forgotten.
REMEMBERED = 1_500_000
#: Bytes of text that are encoded at once; a longer text is encoded alone.
SLICE = 16_000_000

_CODES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
#: For each control byte, which of the four bytes of each of its four ranks are stored.
_STORED = np.arange(4) <= _CODES[:, :, None]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[: len(ranks)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` stored."""
    ranks = np.zeros((n, 4), dtype=np.uint8)
    ranks[_STORED[np.frombuffer(control, dtype=np.uint8)].reshape(-1, 4)[:n]] = np.frombuffer(data, dtype=np.uint8)
    return ranks.reshape(-1).view("<u4")


class _Letters(dict):
    """How the tokenizer spells a letter inside a word, or None if the letter is no plain part of one."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, letter: str) -> str | None:
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str("a" + letter))
        self[letter] = words[0][0][1:] if len(words) == 1 else None
        return self[letter]


class _Remembered(dict):
    """Ids of texts that are computed when first asked for; the ones in use survive a clearing out."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self._older.get(text)
        self[text] = ids = self._compute(text) if ids is None else ids
        return ids

    def clear_out(self) -> None:
        if len(self) > REMEMBERED // 2:
            self._older = dict(self)
            self.clear()


class _Pieces:
    """Ids of the pieces of a text between white space.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its pieces one after another. Most pieces are one word and
    closing marks, which are encoded apart. Special tokens that stand in a text
    are found by the tokenizer itself.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._letters = _Letters(tokenizer)
        self._words = _Remembered(lambda word: array("I", [token.id for token in tokenizer.model.tokenize(word)]).tobytes())
        self._pieces = _Remembered(self._piece)

    def _piece(self, text: str) -> bytes:
        word = text.rstrip(punctuation)
        if word.isalpha() and (word.isascii() or is_normalized("NFC", word)):
            spelled = [word.lower()] if word.isascii() else [self._letters[c] for c in word]
            if None not in spelled:
                return self._words["".join(spelled)] + (self._pieces[text[len(word) :]] if len(word) < len(text) else b"")
        if any(special in text for special in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        normal = self._tokenizer.normalizer.normalize_str(text)
        return b"".join(self._words[word] for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many of them each text has. Every distinct piece is looked up once."""
        self._pieces.clear_out()
        self._words.clear_out()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        found = split.flatten().dictionary_encode()
        known = pa.array([self._pieces[piece] for piece in found.dictionary.to_pylist()], pa.large_binary())
        ids = known.take(found.indices)
        before = np.append(0, np.cumsum(pc.binary_length(ids), dtype=np.int64)) // 4
        starts = np.array(split.offsets)
        return np.frombuffer(ids.buffers()[2] or b"", dtype="<u4", count=before[-1]), np.diff(before[starts - starts[0]])


@lru_cache(maxsize=2)
def pieces(tokenizer_file: str) -> _Pieces:
    """The encoder of a tokenizer file, built once per process."""
    return _Pieces(Tokenizer.from_file(tokenizer_file))


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about ``SLICE`` bytes of text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0), dtype=np.int64)
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1), len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def _encode(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(tokenizer_file)
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, sizes = known.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            ends = np.append(0, np.cumsum(sizes + 1)) * ids.itemsize
            rows = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes + 1, pa.int64()), rows], names=["id", "n_tokens", "ids"])

    return encode


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids")):
        raw = ids.as_buffer()
        yield np.frombuffer(raw, dtype="<u4" if len(raw) == 4 * n else "<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in _ids(batch):
            more = np.bincount(ids, minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["token", "n"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, end it with ``end_id``, and write the corpus under ``path``.

    ``path/documents`` has a row per document in ascending id order: ``part``
    (its file's place in that order), ``id``, ``start`` (ids before it in the
    part), ``n_tokens``, ``control`` and ``data``. ``path/ranks`` maps ranks to
    token ids. NULL reads as an empty text, which has the end id alone. Rows
    that repeat an id stand next to each other. Other columns are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    encoded = T.StructType([T.StructField("id", kind), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    ids_path = new_output_path(spark, "token-ids")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_encode(tokenizer_file, end_id), encoded).write.option("compression", "zstd").parquet(ids_path)
    stored = spark.read.schema(encoded).parquet(ids_path)

    # One row per token of the vocabulary, however large the corpus.
    counts = stored.select("n_tokens", "ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    ranked = [row.token for row in counts.orderBy(F.desc("n"), "token").select("token").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    places = np.zeros(max(ranked, default=0) + 1, dtype=np.uint32)
    places[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(places)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [pack(shared.value[ids]) for ids in _ids(batch)]
            sizes = np.array(batch.column("n_tokens"), dtype=np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            columns = [
                pa.repeat(pa.scalar(part, pa.int32()), len(batch)),
                batch.column("id"),
                pa.array(starts, pa.int64()),
                batch.column("n_tokens"),
                pa.array([control for control, _ in packed], pa.binary()),
                pa.array([data for _, data in packed], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=_layout(kind).names)

    ordered = stored.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(code, _layout(kind)).write.option("compression", "zstd").parquet(f"{path}/documents")


def _layout(kind: T.DataType) -> T.StructType:
    fields = {"part": T.IntegerType(), "id": kind, "start": T.LongType(), "n_tokens": T.LongType()}
    return T.StructType([T.StructField(*f) for f in (fields | {"control": T.BinaryType(), "data": T.BinaryType()}).items()])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    written = spark.read.parquet(f"{path}/documents")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("token").collect()
    tokens = spark.sparkContext.broadcast(np.array([row.token for row in ranks], dtype="<u4"))
    kind = written.schema["id"].dataType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                stored = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
                rows = [tokens.value[unpack(*row)] for row in stored]
                columns = [batch.column(c) for c in ("part", "id", "start", "n_tokens")]
                ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows).view(np.int32)))
                sums = pa.array([zlib.crc32(row.tobytes()) for row in rows], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, ids, sums], names=schema.names)

    fields = [field for field in written.schema if field.name in ("part", "id", "start", "n_tokens")]
    schema = T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("ids_crc32", T.LongType())])
    sizes = written.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (
        written.mapInArrow(decode, schema)
        .join(F.broadcast(parts), "part")
        .select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids", "ids_crc32")
    )
