"""Outlier shares from stored bands equal the direct computation, including NaN and missing rates."""

from __future__ import annotations

import random

import pytest

from vitalis.operators import outliers
from vitalis.operators.clean import clean_vital_records
from vitalis.sources.tables import VITAL_RECORDS_SCHEMA
from vitalis.streaming import outlier_shares as S


def _records(spark, values):
    rows = [
        (i, 1, "A", "2000", race, "F", life, rate, None)
        for i, (race, life, rate) in enumerate(values)
    ]
    return spark.createDataFrame(rows, VITAL_RECORDS_SCHEMA)


def _stored_shares(spark, records, scratch, batches=3):
    work = f"{scratch}/work"
    rows = S.banded_rows(records)
    parts = rows.randomSplit([1.0] * batches, seed=7)
    for b, part in enumerate(parts):
        S.band_moments(part).write.parquet(f"{work}/bands/batch={b}")
        part.write.partitionBy("life_band").parquet(f"{work}/by_life/batch={b}")
        part.write.partitionBy("rate_band").parquet(f"{work}/by_rate/batch={b}")
    bands = spark.read.schema(S.BAND_SCHEMA).parquet(f"{work}/bands")
    return {r["race"]: (r["count"], r["percent"]) for r in S.shares(spark, bands, f"{work}/by_life", f"{work}/by_rate").collect()}


def _direct(records):
    clean = clean_vital_records(records)
    low = outliers.sigma_outliers(clean, {"life_expectancy": "low", "death_rate": "low"})
    return {r["race"]: (r["count"], r["percent"]) for r in outliers.pie_slices(low, ["race"]).collect()}


@pytest.mark.parametrize("odd_values", ["none", "nan", "extreme"])
def test_band_shares_equal_direct(spark, scratch, odd_values):
    # Values made up for the test: a bulk, a low tail, edge values, missing rates and a NULL race.
    rng = random.Random(3)
    values = []
    for _ in range(3000):
        race = rng.choice(["A", "B", "C", None])
        life = f"{rng.gauss(72, 6):.1f}"
        rate = None if rng.random() < 0.05 else f"{rng.gauss(900, 150):.1f}"
        values.append((race, life, rate))
    values += [("A", f"{50 + i / 10:.1f}", "900.0") for i in range(-30, 30)]
    values += [("B", "72.0", f"{590 + i / 10:.1f}") for i in range(-100, 100)]
    values += [("C", "30.0", None), ("C", " 29.9 ", "n/a")]
    if odd_values == "nan":
        values += [("A", "70.0", "NaN"), ("B", "NaN", "800.0")]
    if odd_values == "extreme":
        values += [("A", "1e30", "800.0"), ("B", "70.0", "1e39"), ("C", "-1e39", "900.0")]
    records = _records(spark, values)
    assert _stored_shares(spark, records, scratch) == _direct(records)
