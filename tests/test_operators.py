"""Operators on small rows built here, including odd rows: edge cases the tables may not hold."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from vitalis.functions import is_number, is_whole_number, round_decimal, to_float, to_int
from vitalis.operators import cells, chartdata, features, outliers, quality, stats
from vitalis.operators.joins import lookup_join

# Values made up for the test, in the delivered CSV layout and headers.
GOLDEN_CSV = """Year,Race,Sex,Average Life Expectancy (Years),Age-adjusted Death Rate
2000,R1,F,80.0,900.0
2000,R1,M,74.0,1000.0
2000,R2,F,76.0,950.0
2000,R2,M,40.0,1100.0
2001,R1,F,81.0,100.0
2001,R1,M,75.0,1000.0
2001,R2,F,77.0,950.0
2001,R2,M,70.0,1050.0
2002,R1,F,82.0,900.0
2002,R1,M,76.0,
2002,R3,F,78.0,950.0
2002,R2,M,,1000.0
2003,R1,F,n/a,900.0
"""
HEADERS = {"Average Life Expectancy (Years)": "life", "Age-adjusted Death Rate": "rate"}


def test_number_rules(spark):
    texts = ["78", " 78.4 ", "-1.5e2", "NaN", ".5", "5.", "+3", "n/a", "74,4", "1,050.2", "-",
             "", None, "1.5f", "0x1p3", "Infinity", "nan", "1e"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select("t", is_number("t").alias("ok"), to_float("t").alias("v")).collect()}
    numbers = {"78": 78.0, " 78.4 ": 78.4, "-1.5e2": -150.0, ".5": 0.5, "5.": 5.0, "+3": 3.0}
    for t, v in numbers.items():
        assert got[t][0] and math.isclose(got[t][1], v, rel_tol=1e-6)
    assert got["NaN"][0] and math.isnan(got["NaN"][1])
    for t in ["n/a", "74,4", "1,050.2", "-", "", None, "1.5f", "0x1p3", "Infinity", "nan", "1e"]:
        assert got[t] == (False, None), t


def test_whole_number_rules(spark):
    texts = ["2005", " 2005 ", "+12", "-3", "2005.0", "2O05", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select("t", is_whole_number("t").alias("ok"), to_int("t").alias("v")).collect()}
    assert got["2005"] == (True, 2005) and got[" 2005 "] == (True, 2005)
    assert got["+12"] == (True, 12) and got["-3"] == (True, -3)
    for t in ["2005.0", "2O05", "", None]:
        assert got[t] == (False, None)


def test_rounding_to_decimal(spark):
    df = spark.createDataFrame([(99.96,), (0.25,), (-0.25,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_decimal("x", 3, 1)).collect()]
    assert got[0] is None and float(got[1]) == 0.3 and float(got[2]) == -0.3
    assert got[3] is None and got[4] is None


def test_outlier_edge_cases(spark):
    schema = "k string, a double, b double"
    empty = spark.createDataFrame([], schema)
    assert outliers.sigma_outliers(empty, {"a": "low"}).count() == 0
    bounds = stats.sigma_bounds(empty, {"a": "a"}).first()
    assert bounds["mean_a"] is None and bounds["low_a"] is None
    one = spark.createDataFrame([("x", 1.0, 1.0)], schema)
    assert stats.sigma_bounds(one, {"a": "a"}).first()["sd_a"] is None
    assert outliers.sigma_outliers(one, {"a": "low"}).count() == 0
    constant = spark.createDataFrame([("x", 5.0, 1.0)] * 4, schema)
    assert outliers.sigma_outliers(constant, {"a": "low"}).count() == 0
    # A NULL second measure does not hide a low first measure.
    rows = [("x", 10.0, 1.0)] * 20 + [("y", -100.0, None)]
    df = spark.createDataFrame(rows, schema)
    hit = outliers.sigma_outliers(df, {"a": "low", "b": "low"}).collect()
    assert [r["k"] for r in hit] == ["y"]
    # Shares of a NULL category count 0, and a zero total gives NULL percent.
    counted = outliers.pie_slices(spark.createDataFrame([(None, 1.0, 1.0)], schema), ["k"])
    assert [(r["k"], r["count"], r["percent"]) for r in counted.collect()] == [(None, 0, None)]


def test_lookup_join_salted_path_matches_plain_join(spark):
    # One hot key holds most rows; the lookup side is forced onto the shuffle path.
    large = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id"),
    )
    small = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 50, 2)], "key string, v int")
    got = lookup_join(large, small, ["key"], "left", max_broadcast_rows=0, hot_rows=2)
    want = large.join(small, "key", "left")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    inner = lookup_join(large, small, ["key"], "inner", max_broadcast_rows=0, hot_rows=2)
    assert inner.count() == large.join(small, "key").count()


def test_null_safe_lookup_join(spark):
    large = spark.createDataFrame([(None, 1), ("a", 2), (None, 3)], "k string, id int")
    small = spark.createDataFrame([(None, "null group"), ("a", "a group")], "k string, g string")
    for limit in (10, 0):
        got = sorted((r["id"], r["g"]) for r in lookup_join(large, small, ["k"], "inner", null_safe=True, max_broadcast_rows=limit).collect())
        assert got == [(1, "null group"), (2, "a group"), (3, "null group")]


def test_cell_merge_precedence(spark):
    ts = "string"
    recs = spark.createDataFrame(
        [
            ("A", 2000, "R", "F", 70.0, 900.0, "2020-01-01 00:00:00", 1),
            ("A", 2000, "R", "F", 71.0, None, "2021-01-01 00:00:00", 2),
            ("A", 2000, "R", "F", 72.0, 950.0, "2022-01-01 00:00:00", 3),
            ("B", None, None, "M", 60.0, 800.0, "2022-01-01 00:00:00", 4),
        ],
        f"area_code string, year int, race string, sex string, life_expectancy double, death_rate double, received_at {ts}, record_id long",
    )
    cors = spark.createDataFrame(
        [
            ("A", 2000, "R", "F", 80.0, None, "2022-01-01 00:00:00", 7),
            ("A", 2000, "R", "F", 81.0, None, "2022-01-01 00:00:00", 9),
            ("A", 2000, "R", "F", None, 990.0, "2019-01-01 00:00:00", 8),
            ("C", 2001, "R", "F", None, 500.0, "2023-01-01 00:00:00", 10),
        ],
        f"area_code string, year int, race string, sex string, life_expectancy double, death_rate double, corrected_at {ts}, correction_id long",
    )
    recs = recs.withColumn("received_at", F.col("received_at").cast("timestamp"))
    cors = cors.withColumn("corrected_at", F.col("corrected_at").cast("timestamp"))
    w = cells.writes(recs, "received_at", cells.RECORD, "record_id").unionByName(
        cells.writes(cors, "corrected_at", cells.CORRECTION, "correction_id")
    )
    got = {(r["area_code"], r["year"]): r for r in cells.current_cells(cells.merge(w)).collect()}
    # At equal times a correction beats a record and the larger id wins; an old write never wins.
    assert got[("A", 2000)]["life_expectancy"] == 81.0
    assert got[("A", 2000)]["death_rate"] == 950.0
    assert got[("B", None)]["life_expectancy"] == 60.0
    # A cell that never gets a life expectancy is left out.
    assert ("C", 2001) not in got


def test_row_normalisation_and_split(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0.0), (2, 3.0, 4.0, 0.0, 0.0)], "id long, a double, b double, c double, d double")
    v = features.normalize_rows(features.assemble_features(df, ["a", "b", "c", "d"]))
    got = {r["id"]: r["n"] for r in v.select("id", features.as_array("norm_features").alias("n")).collect()}
    assert got[1] == [0.0, 0.0, 0.0, 0.0]
    assert [round(x, 12) for x in got[2]] == [0.6, 0.8, 0.0, 0.0]
    assert features.split_threshold(0.7) == "b3333333"


def test_category_dictionary_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("b",), ("B",), ("é",)], "s string")
    got = {(r["value"]): (r["idx"], r["rows"]) for r in features.category_dictionary(df, ["s"]).collect()}
    assert got == {"B": (0.0, 2), "a": (1.0, 2), "b": (2.0, 2), "é": (3.0, 1)}


def test_inventory_parse_quality_and_duplicates(spark):
    df = spark.createDataFrame(
        [(1, "x", " 1 "), (1, "x", " 1 "), (2, None, "n/a"), (3, "X", None)], "id long, c string, v string"
    )
    inv = {(r["column_name"], r["value"]): r["rows"] for r in quality.category_inventory(df, ["c"]).collect()}
    assert inv == {("c", "x"): 2, ("c", None): 1, ("c", "X"): 1}
    pq = quality.parse_quality(df, {"v": is_number("v")}).first()
    assert (pq["null_values"], pq["unparsable"], pq["parsed"]) == (1, 1, 2)
    dup = quality.duplicate_report(df, "id").collect()
    assert [(r["id"], r["copies"]) for r in dup] == [(1, 2)]


def test_bar_matrix_keeps_categories_without_charted_series(spark):
    df = spark.createDataFrame([("R1", "Female", 1.0), ("R1", "Male", 3.0), ("R2", "other", 5.0), ("R3", "Male", None)], "race string, sex string, v double")
    got = {r["race"]: (r["female"], r["male"]) for r in chartdata.bar_matrix(df, "race", "sex", "v", {"Female": "female", "Male": "male"}).collect()}
    assert got == {"R1": (1.0, 3.0), "R2": (None, None), "R3": (None, None)}


def test_train_test_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "key")
    for key in ("key", None):
        train, test = features.train_test_split(df, (0.7, 0.3), 42, key)
        assert train.join(test, "key").count() == 0
        sizes = features.split_sizes(train, test).first()
        assert sizes["total_rows"] == 2000
        assert sizes["train_rows"] + sizes["test_rows"] == 2000
        assert 1200 < sizes["train_rows"] < 1600
    a, _ = features.train_test_split(df, key="key")
    b, _ = features.train_test_split(df.repartition(7), key="key")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_csv_file_profile_and_regression(spark, scratch):
    from vitalis.plans import csv_files

    path = os.path.join(scratch, "golden.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_CSV)
    raw = csv_files.read_vital_csv(spark, path)
    assert raw.count() == 13
    report = csv_files.profile_csv(spark, path)
    counts = {r["statistic"]: r["value"] for r in report.filter(F.col("section") == "counts").collect()}
    assert counts == {"total_rows": 13.0, "clean_rows": 11.0, "dropped_rows": 2.0}
    cut = {r["measure"]: r["value"] for r in report.filter(F.col("section") == "cutoffs").collect()}
    assert math.isclose(cut["life_expectancy"], 50.2841, rel_tol=1e-5)
    run = csv_files.regress_csv(spark, path)
    counts = run.counts.first()
    # The row with no death rate is not a regression row.
    assert counts["total_rows"] == 10
    assert run.predictions.count() == counts["test_rows"]
    assert [r["term"] for r in run.coefficients.collect()] == ["year", "death_rate", "sex_index", "race_index", "intercept"]


def test_command_line_scores_a_csv_file(spark, scratch):
    from vitalis.__main__ import main

    path = os.path.join(scratch, "golden.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_CSV)
    main(["score_csv", path, f"{scratch}/scored"])
    scored = spark.read.parquet(f"{scratch}/scored")
    assert scored.columns == ["record_id", "year", "death_rate", "sex_index", "race_index", "label", "prediction"]


def _cell_writes(spark, rows):
    # Writes made up for the test: id, area, life expectancy, death rate, day of the write.
    schema = "id long, area_code string, life_expectancy double, death_rate double, ts timestamp"
    data = [(i, area, life, rate, dt.datetime(2020, 1, day)) for i, area, life, rate, day in rows]
    df = spark.createDataFrame(data, schema).selectExpr("*", "2000 AS year", "'R' AS race", "'F' AS sex")
    return cells.writes(df, "ts", cells.RECORD, "id")


def test_cells_are_merged_from_all_batches_and_a_replay_changes_nothing(spark, scratch):
    table = f"{scratch}/cells"
    first = _cell_writes(spark, [(1, "A", 70.0, 900.0, 1)])
    later = _cell_writes(spark, [(2, "A", 71.0, None, 2), (3, "B", 60.0, None, 2), (4, "C", None, 5.0, 2)])
    batches = [(0, first.where("false"), {}), (1, first, {"A": (70.0, 900.0)})]
    batches += [(n, later, {"A": (71.0, 900.0), "B": (60.0, None)}) for n in (2, 2, 3)]
    for n, writes, expected in batches:
        cells.merge(writes).write.mode("overwrite").parquet(f"{table}/batch={n}")
        got = {r.area_code: (r.life_expectancy, r.death_rate) for r in cells.read_cells(spark, table).collect()}
        assert got == expected


def test_order_of_writes_at_one_time(spark):
    ids = [None, -(2**63) + 1, -1, 0, 2**63 - 1]
    times = [None, dt.datetime(1, 1, 2), dt.datetime(1969, 12, 31), dt.datetime(9999, 12, 30)]
    rows = [(k, t, i) for k, (t, i) in enumerate((t, i) for t in times for i in ids)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, id long")
    orders = df.select("k", "ts", "id", *(cells._order("ts", kind, "id").alias(f"o{kind}") for kind in (0, 1))).orderBy("k").collect()
    for at in range(0, len(orders), len(ids)):
        same_time = orders[at : at + len(ids)]
        found = [r.o0 for r in same_time] + [r.o1 for r in same_time]
        assert found == sorted(set(found))
        if at:
            assert orders[at - 1].o1 < found[0]


def test_cell_merge_is_a_hash_aggregate(spark):
    plan = cells.merge(_cell_writes(spark, [(1, "A", 70.0, 900.0, 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_lookup_join_size_check_by_bytes(spark):
    from vitalis.operators.joins import row_width

    small = spark.createDataFrame([(1, None)], "file_id bigint, received_at timestamp")
    assert row_width(small) == 24
    large = spark.range(0, 300).select((F.col("id") % 3).alias("k"), "id")
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "k bigint, v string")
    broadcast = lookup_join(large, lookup, ["k"], "left")
    salted = lookup_join(large, lookup, ["k"], "left", max_broadcast_bytes=1, hot_rows=3)
    assert sorted(broadcast.collect()) == sorted(salted.select(*broadcast.columns).collect())
    assert "__salt" not in broadcast._jdf.queryExecution().analyzed().toString()
