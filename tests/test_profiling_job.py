"""The whole profiling run agrees with the individual profiling queries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir
from vitalis.plans import profiling as P


@pytest.fixture(scope="module")
def report(spark):
    return P.profiling_job(spark, data_dir("odd")).cache()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_report_columns(report):
    assert report.columns == P.REPORT_COLUMNS


def test_counts_match_row_counts(spark, report):
    want = P.row_counts(spark, data_dir("odd")).first().asDict()
    got = {r["statistic"]: r["value"] for r in report.filter(F.col("section") == "counts").collect()}
    assert got == {k: float(v) for k, v in want.items()}


def test_grouped_statistics_match(spark, report):
    want = P.grouped_statistics(spark, data_dir("odd")).collect()
    got = {
        (r["grouping"], r["race"], r["sex"], r["measure"], r["statistic"]): r["value"]
        for r in report.filter(F.col("section") == "statistics").collect()
    }
    for w in want:
        key = (w["grouping"], w["race"], w["sex"], w["measure"])
        assert _close(got[key + ("count",)], float(w["n"]))
        assert _close(got[key + ("mean",)], w["mean"])
        assert _close(got[key + ("stddev",)], w["stddev"])


def test_yearly_rows_match_yearly_means(spark, report):
    want = {r["year"]: r for r in P.yearly_means(spark, data_dir("odd")).collect()}
    rows = report.filter(
        (F.col("section") == "statistics") & (F.col("grouping") == "year") & (F.col("statistic") == "mean")
    ).collect()
    got = {(r["year"], r["measure"]): r["value"] for r in rows}
    for year, w in want.items():
        assert got[(year, "life_expectancy")] is not None
        assert abs(float(w["mean_life"]) - got[(year, "life_expectancy")]) < 1e-4 * abs(got[(year, "life_expectancy")]) + 1e-9


def test_cutoffs_and_shares_match(spark, report):
    base = data_dir("odd")
    bounds = P.sigma_bounds(spark, base).first()
    cut = {r["measure"]: r["value"] for r in report.filter(F.col("section") == "cutoffs").collect()}
    assert _close(cut["life_expectancy"], bounds["low_life"])
    assert _close(cut["death_rate"], bounds["low_rate"])
    want = {r["race"]: r for r in P.outlier_share_by_race(spark, base).collect()}
    rows = report.filter((F.col("section") == "outlier_shares") & (F.col("grouping") == "race")).collect()
    got = {(r["race"], r["statistic"]): r["value"] for r in rows}
    assert {k[0] for k in got} == set(want)
    for race, w in want.items():
        assert got[(race, "count")] == float(w["count"])
        assert abs(got[(race, "percent")] - w["percent"]) < 1e-5
    n_outliers = P.low_outliers(spark, base).count()
    overall = report.filter(
        (F.col("section") == "outliers") & (F.col("measure") == "life_expectancy")
        & (F.col("statistic") == "count")
    ).first()
    assert overall["value"] == float(n_outliers)


def test_job_writes_listing_and_charts_equal_to_the_queries(spark, caplog):
    import logging
    import re

    base = data_dir("odd")
    with caplog.at_level(logging.INFO, logger="vitalis.plans.profiling"):
        P.profiling_job(spark, base)
    root = re.search(r"profiling run written to (\S+)", caplog.text).group(1)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is None, str(x)) for x in t])

    assert rows(spark.read.parquet(f"{root}/low_outliers")) == rows(P.low_outliers(spark, base))
    for name, query in (("yearly_line_series", P.yearly_line_series),
                        ("life_bar_matrix", P.life_bar_matrix), ("rate_bar_matrix", P.rate_bar_matrix)):
        got, want = rows(spark.read.parquet(f"{root}/{name}")), rows(query(spark, base))
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[0] == w[0]
            for a, b in zip(g[1:], w[1:]):
                assert (a is None and b is None) or abs(a - b) <= 1e-4 * abs(b)
