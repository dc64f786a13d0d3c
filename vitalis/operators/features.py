"""Feature preparation for the regression: category indexes, vectors and a keyed split.

The category dictionary is a distributed count per value; only the ordered
labels (one entry per distinct category) reach the driver, exactly what an
MLlib ``StringIndexerModel`` holds. Vectors are built by MLlib's
``VectorAssembler`` and ``Normalizer``, which are row-local projections. The
split hashes each row's key, so it does not depend on partitioning, order or
retries, and copies of a record always fall on the same side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Normalizer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions import is_decimal_literal, read_float


def regression_rows(raw: DataFrame) -> DataFrame:
    """Records usable for the regression: year, death rate and life expectancy are
    numbers other than NaN, and race and sex are present. Repeats are kept.

    Columns: record_id, year, death_rate, label (life expectancy), race, sex;
    the three numbers as 32-bit floats. The text tests run once per value, on
    the raw columns, before the values are read.
    """
    usable = F.col("race").isNotNull() & F.col("sex").isNotNull()
    for c in ("year", "death_rate", "life_expectancy"):
        usable = usable & is_decimal_literal(c)
    return raw.filter(usable).select(
        "record_id",
        read_float("year").alias("year"),
        read_float("death_rate").alias("death_rate"),
        read_float("life_expectancy").alias("label"),
        "race",
        "sex",
    )


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index of every category value, most frequent first, ties by ascending code point.

    One aggregate counts all listed columns at once. Output: column_name,
    value, idx (double, from 0 without gaps per column) and rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    counts = (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("double").alias("idx"),
        "rows",
    )


def index_categories(
    df: DataFrame, cols: Mapping[str, str], dictionary: DataFrame | None = None
) -> tuple[StringIndexerModel, DataFrame]:
    """Replace categories by their dictionary index; ``cols`` maps input to output columns.

    Returns the fitted MLlib model (reusable on other rows, such as new test
    rows) and the indexed rows, whose index columns are plain doubles. A
    category missing from the dictionary raises, as MLlib's default does.
    """
    if dictionary is None:
        dictionary = category_dictionary(df, list(cols))
    labels: dict[str, list[str]] = {c: [] for c in cols}
    for row in dictionary.orderBy("column_name", "idx").collect():
        labels[row["column_name"]].append(row["value"])
    model = StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in cols], inputCols=list(cols), outputCols=list(cols.values())
    )
    indexed = model.transform(df)
    # Plain double columns: the indexer's attribute metadata cannot be written to Parquet.
    return model, indexed.withColumns({c: F.col(c).alias(c, metadata={}) for c in cols.values()})


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def normalize_rows(
    df: DataFrame, col: str = "features", out: str = "norm_features", p: float = 2.0
) -> DataFrame:
    """Divide each row's vector by its own p-norm; a zero vector stays zero."""
    return Normalizer(inputCol=col, outputCol=out, p=p).transform(df)


def as_array(col: str) -> F.Column:
    """A vector column as array<double>."""
    return vector_to_array(F.col(col), "float64")


def split_threshold(train_share: float) -> str:
    """The 8-hex-digit threshold below which a hash prefix trains."""
    return format(int(train_share * 2**32), "08x")


def keyed_split(
    df: DataFrame, key: str, seed: int = 42, train_share: float = 0.7, out: str = "is_train"
) -> DataFrame:
    """Flag rows for training: the first 8 hex digits of md5('<seed>:<key>') sort below the share.

    The decision depends on the key alone, never on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn(out, F.substring(digest, 1, 8) < F.lit(split_threshold(train_share)))


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows in about the given proportions.

    With ``key`` the split hashes the key (reproducible under any partitioning);
    without one it is Spark's seeded random split, which depends on how the
    rows are partitioned.
    """
    share = weights[0] / (weights[0] + weights[1])
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    flagged = keyed_split(df, key, seed, share, "__train")
    return (
        flagged.filter(F.col("__train")).drop("__train"),
        flagged.filter(~F.col("__train")).drop("__train"),
    )


def split_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Total, training and test row counts of two split frames, in one aggregate."""
    tagged = train.select(F.lit(True).alias("is_train")).unionByName(
        test.select(F.lit(False).alias("is_train"))
    )
    return split_counts(tagged)


def split_counts(df: DataFrame, flag: str = "is_train") -> DataFrame:
    """Total, training and test rows in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(flag)).alias("train_rows"),
        F.count_if(~F.col(flag)).alias("test_rows"),
    )
