"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles and 160 minimum hashes of that set.
Whole minima form band keys that bring similar texts together; only two bits of
each minimum are kept as a packed signature, from which the similarity of a
candidate pair is estimated by counting equal bits. Pairs that pass the
estimate are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.llm.components import connected_components
from vitalis.llm.words import byte_classes, mix, runs, words_of
from vitalis.session import intermediate_tables, stored

BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
#: Bits kept of each minimum, and how often two different minima agree in them by chance.
BITS = 2
CHANCE = 0.5**BITS
#: Standard deviations by which an estimate may fall short of the threshold.
MARGIN = 5

_RANDOM = np.random.default_rng(2010)
_FACTORS = _RANDOM.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer words is one shingle."""
    classes = byte_classes()
    for _, words in words_of(column, classes):
        joined = runs(words.hashes, shingle)
        for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
            if hi - lo >= shingle:
                yield np.unique(joined[lo : hi - shingle + 1])
            else:
                yield runs(words.hashes[lo:hi], hi - lo) if hi > lo else words.hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over one set, mixed so that its low bits are random."""
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(narrow), 512):
        np.minimum(lowest, (narrow[at : at + 512, None] * _FACTORS).min(axis=0), out=lowest)
    return mix(lowest.astype(np.uint64))


def _sketch(shingle: int):
    places = np.arange(0, 64, BITS, dtype=np.uint64)
    names = ["id", "n_shingles", "fingerprint", "signature", "bands"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, packed, bands = [], [], [], []
            for found in shingle_sets(batch.column(1), shingle):
                lowest = minima(found)
                sizes.append(len(found))
                prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                bits = (lowest & np.uint64(2**BITS - 1)).reshape(-1, len(places)) << places
                packed.append(np.bitwise_or.reduce(bits, axis=1).view(np.int64))
                keys = (lowest.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                bands.append(mix(keys ^ _BAND_SEEDS).view(np.int64))
            if sizes:
                columns = [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), _lists(packed), _lists(bands)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return sketch


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    width = len(rows[0])
    ends = pa.array(np.arange(0, width * len(rows) + 1, width), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows)))


def estimated_similarity(one: Column, other: Column) -> Column:
    """Similarity of two sets by their signatures: the share of equal minima, corrected for chance."""
    differing = F.lit(0)
    for k in range(MINIMA * BITS // 64):
        x = one[k].bitwiseXOR(other[k])
        low = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(low)
    return (1 - differing / MINIMA - CHANCE) / (1 - CHANCE)


def _confirm(shingle: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), shingle), shingle_sets(batch.column(3), shingle))
            linked = []
            for one, other in sets:
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            kept = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept)], names=["a", "b"])

    return confirm


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    kind = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    columns = both.select("a", "b", "text_a", "text_b")
    return stored(columns.mapInArrow(_confirm(shingle, percent), schema), "links")


def _near(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)``, each once, that look similar by their signatures."""
    signed = (
        pairs.distinct()
        .join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("signature_a")), "a")
        .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("signature_b")), "b")
    )
    return stored(signed.where(_looks_similar(percent)).select("a", "b"), "pairs")


def _looks_similar(percent: int) -> Column:
    """Whether the estimate is one that a pair at the threshold can plausibly get."""
    agree = percent / 100 * (1 - CHANCE) + CHANCE
    slack = MARGIN * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - CHANCE)
    return estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= percent / 100 - slack


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component, with their component."""
    placed = members.join(groups.toDF("id", "component"), "id", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "id")), "placed")
    ends = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(placed.join(ends.where("low != high").select("band"), "band", "left_semi"), "mixed-buckets")


def _set_lists(shingle: int):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.int64) for found in shingle_sets(batch.column(1), shingle)]
            column = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["id", "shingles"])

    return lists


def _across(rest: DataFrame, texts: DataFrame, signatures: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Every link between bucket members of different components.

    The join's own condition compares the signatures and then the full sets, so
    it puts out links only, however many members a bucket has. Full sets are
    compared in the first band that two members share, not again in later ones.
    """

    def sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
        return tuple(members.select([F.col(c).alias(f"{c}_{side}") for c in members.columns]) for side in "ab")

    signed = rest.join(signatures, "id").select("id", "band", "component", "signature", "bands")
    one, other = sides(signed)
    apart = (F.col("band_a") == F.col("band_b")) & (F.col("component_a") != F.col("component_b"))
    close = stored(one.join(other, apart & _looks_similar(percent), "left_semi"), "close").toDF(*signed.columns)

    kind = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = texts.join(close.select("id"), "id", "left_semi").mapInArrow(_set_lists(shingle), schema)
    one, other = sides(close.join(stored(sets, "sets"), "id"))
    bands_a, bands_b = F.col("bands_a"), F.col("bands_b")
    first_shared = F.coalesce(*(F.when(bands_a[k] == bands_b[k], bands_a[k]) for k in range(BANDS)))
    once = apart & (F.col("component_a") > F.col("component_b")) & (first_shared == F.col("band_a"))
    sizes = F.size("shingles_a"), F.size("shingles_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (100 * shared >= percent * (sum(sizes) - shared))
    links = one.join(other, once & _looks_similar(percent) & similar)
    return stored(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "links")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id that a chain of links reaches) and
    ``kept`` (it is that document). A text without words, or NULL, is linked
    with nothing, and so is a row without an id. Rows that repeat an id are one
    document. Other columns of ``docs`` are not read.

    Equal sets are folded to their smallest id first. Each band bucket then
    links its members to its smallest one, so a bucket of any size makes one
    pair per member. Buckets whose members are still in different components
    afterwards do the same with a member picked by hash, which differs from
    bucket to bucket. What is then still apart is compared member by member
    across the components of a bucket.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("fingerprint", T.BinaryType()),
            T.StructField("signature", T.ArrayType(T.LongType())),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    with intermediate_tables(docs.sparkSession) as keep:
        sketches = stored(docs.mapInArrow(_sketch(shingle), schema), "sketches")
        worded = sketches.where("n_shingles > 0 AND id IS NOT NULL")
        classes = stored(worded.groupBy("fingerprint").agg(F.min("id").alias("first")), "classes")
        firsts = worded.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

        banded = firsts.select("id", F.explode("bands").alias("band"))
        lowest = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("b != top")
        members = stored(banded.join(lowest.select("band", "b"), "band"), "buckets")
        named = stored(members.select("id").distinct(), "bucket-ids")
        signatures = stored(firsts.join(named, "id", "left_semi").select("id", "signature", "bands"), "signatures")
        texts = stored(docs.join(named, "id", "left_semi").dropDuplicates(["id"]), "bucket-texts")

        near = _near(members.where("id != b").select(F.col("id").alias("a"), "b"), signatures, percent)
        groups = connected_components(_links(near, texts, shingle, percent))

        rest = _mixed(members.select("id", "band"), groups)
        picked = rest.groupBy("band").agg(F.min_by("id", F.xxhash64("id", "band")).alias("b"))
        pairs = rest.join(picked, "band").join(groups.toDF("b", "component_b"), "b", "left")
        apart = pairs.where(F.col("component") != F.coalesce("component_b", "b")).select(F.col("id").alias("a"), "b")
        more = _links(_near(apart, signatures, percent), texts, shingle, percent)
        groups = connected_components(groups.union(more))

        rest = _mixed(rest.select("id", "band"), groups)
        groups = connected_components(groups.union(_across(rest, texts, signatures, shingle, percent)))

        result = (
            sketches.select("id", "n_shingles", "fingerprint")
            .join(classes, "fingerprint", "left")
            .join(groups.toDF("first", "component"), "first", "left")
            .select(
                F.col("id").alias(id_col),
                "n_shingles",
                F.coalesce("component", "first", "id").alias("component_id"),
            )
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
        )
        return keep(result, "near-duplicates")
