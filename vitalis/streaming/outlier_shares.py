"""Outlier share per race, kept exact while records stream in, with state bounded by value range.

Outliers lie below cut-offs (mean minus ``k`` sample deviations) that move as
rows arrive, so every earlier decision may need revising. Keeping every
distinct (race, life, rate) combination would make the state grow with the
rows. Instead, each micro-batch stores:

- counts and moments per (race, life band, rate band), where a band is a
  fixed-width range of values; their number is bounded by the range of the
  values, not by the number of rows;
- the clean rows themselves, once partitioned by life band and once by rate
  band, so that the rows of any one band can be read without scanning others.

On every trigger the band moments are merged into exact global means and
deviations (Chan's parallel formula), giving the cut-offs. A band lying
wholly below a cut-off is all outliers, a band lying wholly above both is
none, and only the bands next to a cut-off are judged row by row, reading just
their partitions. Bands are widened by one band on each side, so float
rounding at band edges never misplaces a row. Rows with a NaN value are always
judged row by row. Everything a batch writes goes to folders named after its
batch id, so replaying a batch after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalis.operators.clean import clean_vital_records

# Band widths: one year of life expectancy, ten deaths per 100,000.
LIFE_BAND = 1.0
RATE_BAND = 10.0

# Stored shapes, given explicitly so that empty folders read as empty tables.
ROW_SCHEMA = (
    "race string, life_expectancy float, death_rate float, batch bigint, life_band bigint, "
    "rate_band bigint"
)
BAND_SCHEMA = (
    "race string, life_band bigint, rate_band bigint, n bigint, n_life bigint, mean_life double, "
    "m2_life double, n_rate bigint, mean_rate double, m2_rate double, batch bigint"
)


def _band(c: str, width: float) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), F.floor(x / F.lit(width))).cast("bigint")


def banded_rows(records: DataFrame) -> DataFrame:
    """Clean rows reduced to race, life, rate and their bands.

    A row with a NaN value gets no life band, which sends it to the row-by-row
    path; a row without a death rate gets no rate band (its rate test fails).
    """
    clean = clean_vital_records(records).select("race", "life_expectancy", "death_rate")
    has_nan = F.isnan("life_expectancy") | F.coalesce(F.isnan("death_rate"), F.lit(False))
    return clean.select(
        "race",
        "life_expectancy",
        "death_rate",
        F.when(~has_nan, _band("life_expectancy", LIFE_BAND)).alias("life_band"),
        F.when(~has_nan, _band("death_rate", RATE_BAND)).alias("rate_band"),
    )


def band_moments(rows: DataFrame) -> DataFrame:
    """Per (race, life band, rate band): rows, and count, mean and M2 of each measure."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c, short in (("life_expectancy", "life"), ("death_rate", "rate")):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{short}"),
            F.avg(x).alias(f"mean_{short}"),
            (F.var_samp(x) * (F.count(x) - F.lit(1))).alias(f"m2_{short}"),
        ]
    return rows.groupBy("race", "life_band", "rate_band").agg(*aggs)


def _cutoff(bands: DataFrame, short: str, k: float) -> Column:
    """Mean minus ``k`` sample deviations, merged exactly from per-band moments."""
    n, mean, m2 = F.col(f"n_{short}"), F.col(f"mean_{short}"), F.col(f"m2_{short}")
    present = bands.filter(n > 0)
    total = present.agg(
        F.struct(
            F.sum(n).alias("n"), F.try_divide(F.sum(n * mean), F.sum(n)).alias("mean")
        ).alias("t")
    ).scalar()
    gap = mean - total.getField("mean")
    spread = present.agg(F.sum(F.coalesce(m2, F.lit(0.0)) + n * gap * gap)).scalar()
    sd = F.sqrt(F.try_divide(spread, total.getField("n") - F.lit(1)))
    return F.when(total.getField("n") > 1, total.getField("mean") - F.lit(k) * sd)


def _position(band: Column, width: float, cut: Column) -> tuple[Column, Column]:
    """(every row of the band is below the cut-off, every row is at or above it), with a one-band margin."""
    # In double, so the bands of extreme values (saturated at the bigint range) cannot overflow.
    edge = band.cast("double")
    below = F.coalesce((edge + F.lit(2.0)) * F.lit(width) <= cut, F.lit(False))
    above = F.coalesce((edge - F.lit(1.0)) * F.lit(width) >= cut, F.lit(False))
    return below, above


def shares(
    spark: SparkSession, bands: DataFrame, by_life: str, by_rate: str, k: float = 2.0
) -> DataFrame:
    """Outlier count and percentage per race from stored band moments and banded rows."""
    low_life, low_rate = _cutoff(bands, "life", k), _cutoff(bands, "rate", k)
    life_below, life_above = _position(F.col("life_band"), LIFE_BAND, low_life)
    rate_below, rate_above = _position(F.col("rate_band"), RATE_BAND, low_rate)
    no_rate = F.col("n_rate") == 0
    near_life = F.col("life_band").isNull() | (~life_below & ~life_above)
    near_rate = ~no_rate & F.col("rate_band").isNotNull() & ~rate_below & ~rate_above
    decided = bands.filter(~near_life & ~near_rate).filter(life_below | (~no_rate & rate_below))
    counted = decided.groupBy("race").agg(F.sum("n").alias("count"))

    hit = F.coalesce(F.col("life_expectancy") < low_life, F.lit(False)) | F.coalesce(
        F.col("death_rate") < low_rate, F.lit(False)
    )
    # At most three bands lie next to a cut-off (a band index within one band of
    # cut / width), so these key lists are tiny and prune the stored partitions.
    # Only a missing cut-off (fewer than two values) makes every band near, and
    # bands are bounded by the range of the values, never by the rows.
    life_keys = [r[0] for r in bands.filter(near_life).select("life_band").distinct().collect()]
    rate_keys = [
        r[0]
        for r in bands.filter(~near_life & near_rate).select("rate_band").distinct().collect()
    ]
    life_rows = spark.read.schema(ROW_SCHEMA).parquet(by_life).filter(_among("life_band", life_keys))
    rate_rows = (
        spark.read.schema(ROW_SCHEMA)
        .parquet(by_rate)
        .filter(_among("rate_band", rate_keys))
        .filter(F.col("life_band").isNotNull() & ~near_life_of_row(low_life))
    )
    exact = (
        life_rows.select("race", "life_expectancy", "death_rate")
        .unionByName(rate_rows.select("race", "life_expectancy", "death_rate"))
        .filter(hit)
        .groupBy("race")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_race = counted.unionByName(exact).groupBy("race").agg(
        F.sum(F.when(F.col("race").isNotNull(), F.col("count")).otherwise(F.lit(0))).alias("count")
    )
    total = per_race.agg(F.sum("count")).scalar()
    share = F.try_divide(F.col("count").cast("double"), total.cast("double")) * F.lit(100.0)
    return per_race.select(
        "race", F.col("count").cast("bigint").alias("count"), share.cast("float").alias("percent")
    )


def _among(c: str, keys: list) -> Column:
    values = [k for k in keys if k is not None]
    cond = F.col(c).isin(values) if values else F.lit(False)
    return cond | F.col(c).isNull() if None in keys else cond


def near_life_of_row(low_life: Column) -> Column:
    """For a stored row: its life band is one judged row by row on the life side."""
    below, above = _position(F.col("life_band"), LIFE_BAND, low_life)
    return ~below & ~above


def start_outlier_shares(
    records: DataFrame,
    output: str,
    work: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    k: float = 2.0,
) -> StreamingQuery:
    """Keep the outlier share per race current at ``output``, revising earlier decisions.

    ``work`` is the folder for the stored band moments and banded rows.
    """
    bands_path, by_life, by_rate = f"{work}/bands", f"{work}/by_life", f"{work}/by_rate"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = banded_rows(batch).persist()
        try:
            band_moments(rows).write.mode("overwrite").parquet(f"{bands_path}/batch={batch_id}")
            rows.write.mode("overwrite").partitionBy("life_band").parquet(f"{by_life}/batch={batch_id}")
            rows.write.mode("overwrite").partitionBy("rate_band").parquet(f"{by_rate}/batch={batch_id}")
        finally:
            rows.unpersist()
        bands = spark.read.schema(BAND_SCHEMA).parquet(bands_path)
        result = shares(spark, bands, by_life, by_rate, k)
        result.write.mode("overwrite").parquet(output)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
