"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's algorithm in whole numbers, so every run
gives the same codes. A round rarely moves all entries. A part whose entry
stayed where it was keeps its exact distance and is compared with the moved
entries only; a part whose entry moved is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.session import discard, intermediate_tables, stored

#: Components beyond this, after scaling, count as this, so that squared distances fit 64 bits.
LARGEST = 2**26
#: Up to this, sums of squares are exact in double precision.
EXACT = 2**20
#: Parts compared with a codebook at once.
SLICE = 512


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point (rows) to every entry (columns)."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)).astype(np.int64)
    apart = points[:, None].astype(np.int64) - entries
    return (apart * apart).sum(axis=2)


def reassign(
    points: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> None:
    """Bring ``codes`` and ``distances`` of ``points`` up to date after the ``moved`` entries moved.

    Of equally near entries the one with the lower number is taken. A code of -1
    stands for a point that has none yet.
    """
    left = (codes < 0) | moved[codes]
    numbers = np.flatnonzero(moved)
    for at in range(0, len(points), SLICE):
        here = slice(at, at + SLICE)
        everything, rest = at + np.flatnonzero(left[here]), at + np.flatnonzero(~left[here])
        if len(everything):
            found = squared_distances(points[everything], entries)
            codes[everything] = found.argmin(axis=1)
            distances[everything] = found.min(axis=1)
        if len(rest) and len(numbers):
            found = squared_distances(points[rest], entries[numbers])
            nearest, least = numbers[found.argmin(axis=1)], found.min(axis=1)
            closer = (least < distances[rest]) | ((least == distances[rest]) & (nearest < codes[rest]))
            codes[rest[closer]], distances[rest[closer]] = nearest[closer], least[closer]


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def _assign(codebooks: np.ndarray, moved: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, vector, codes, distances = batch.columns
            points = _matrix(vector, len(batch)).reshape(len(batch), len(codebooks), -1)
            codes, distances = _matrix(codes, len(batch)).copy(), _matrix(distances, len(batch)).copy()
            for part, entries in enumerate(codebooks):
                reassign(points[:, part], codes[:, part], distances[:, part], entries, moved[part])
            columns = [row, vector, _lists(codes, pa.int32()), _lists(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return assign


def _sums(shape: tuple[int, int, int]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, dtype=np.int64), np.zeros(shape[:2], dtype=np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), len(batch)).reshape(len(batch), shape[0], shape[2]) if len(batch) else ()
            codes = _matrix(batch.column(1), len(batch)) if len(batch) else ()
            for part in range(shape[0] if len(batch) else 0):
                np.add.at(totals[part], codes[:, part], points[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=shape[1])
        part, entry = np.nonzero(counts)
        if len(part):
            columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(totals[part, entry], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

    return add_up


def _moved_entries(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry in the middle of the parts that have it, rounded down; entries without parts stay."""
    schema = "part long, entry long, n long, total array<long>"
    sums = rows.select("vector", "codes").mapInArrow(_sums(codebooks.shape), schema)
    total = F.array(*(F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])))
    codebooks = codebooks.copy()
    for part, entry, n, added in sums.groupBy("part", "entry").agg(F.sum("n"), total).collect():
        codebooks[part, entry] = np.array(added) // n
    return codebooks


def whole_numbers(vector: str, scale: int) -> F.Column:
    """The components of a vector times ``scale``, rounded down."""

    def scaled(x: F.Column) -> F.Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    return F.transform(vector, scaled)


def usable(vector: str) -> F.Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Learn one codebook per part of the vectors and give every vector its codes.

    Vectors are cut into ``parts`` equal pieces of whole numbers (``scale`` times
    the component, rounded down). The codebooks start as the vectors with the
    smallest ids, ``entries`` of them, and move for ``rounds`` rounds.

    Returns one row per usable vector with the id, the columns named in
    ``keep``, ``codes`` (entry numbers in part order) and ``error`` (squared
    distance to these entries), and the codebooks as an array (part, entry,
    component). Rows whose vector is NULL, empty or has a NULL, NaN or infinite
    component are left out. Repeated rows count as often as they stand there. A
    NULL id comes before all others. With fewer rows than entries, the codebooks
    are as short as the table. All vectors must have the same length, a multiple
    of ``parts``; other columns are not read.
    """
    spark = vectors.sparkSession
    row = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)))
    unset = F.array(*[F.lit(-1)] * parts)
    start = vectors.where(usable(vector_col)).select(
        row.alias("row"), whole_numbers(vector_col, scale).alias("vector"), unset.alias("codes"), unset.cast("array<long>").alias("distances")
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in start.schema])
    with intermediate_tables(spark) as store:
        rows = stored(start, "vectors")
        shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
        if shortest != longest or (longest or 0) % parts:
            raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} equal parts")
        first = [r.vector for r in rows.orderBy("row.id", "vector").select("vector").limit(entries).collect()]
        width = (longest or 0) // parts
        codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
        moved = np.ones(codebooks.shape[:2], dtype=bool)
        for _ in range(rounds if first else 0):
            assigned = stored(rows.mapInArrow(_assign(codebooks, moved), schema), "vectors")
            discard(rows)
            rows, before = assigned, codebooks
            codebooks = _moved_entries(rows, codebooks)
            moved = (codebooks != before).any(axis=2)
        final = rows.mapInArrow(_assign(codebooks, moved), schema)
        error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
        names = (F.col(f"row.kept_{i}").alias(c) for i, c in enumerate(keep))
        coded = store(final.select(F.col("row.id").alias(id_col), *names, "codes", error.alias("error")), "coded-vectors")
    return coded, codebooks
