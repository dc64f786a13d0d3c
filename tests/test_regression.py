"""Regression queries: features against equivalent SQL, the fit against a direct solution."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_rows import assert_same_rows, data_dir, duck
from vitalis.operators import features as feat
from vitalis.plans import regression as R
from vitalis.plans import regression_sql as S

CASES = {
    "category_index": (R.category_index, S.CATEGORY_INDEX_SQL),
    "feature_vectors": (R.feature_vectors, S.FEATURE_VECTORS_SQL),
    "normalized_features": (R.normalized_features, S.NORMALIZED_FEATURES_SQL),
    "keyed_split": (R.keyed_split, S.KEYED_SPLIT_SQL),
    "split_counts": (R.split_counts, S.SPLIT_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feature_query_matches_equivalent_sql(spark, name, folder):
    query, sql = CASES[name]
    base = data_dir(folder)
    result = query(spark, base)
    expected = duck(base).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), rel=1e-12)


def elastic_net(x: np.ndarray, y: np.ndarray, reg: float = 0.3, l1: float = 0.8, sweeps: int = 20000):
    """Direct coordinate descent on the standardised problem the model minimises."""
    mx, my = x.mean(axis=0), y.mean()
    sx, sy = x.std(axis=0), y.std()
    keep = sx > 0
    z = np.zeros_like(x)
    z[:, keep] = (x[:, keep] - mx[keep]) / sx[keep]
    u = (y - my) / sy
    n = len(y)
    lam = reg / sy
    b = np.zeros(x.shape[1])
    gram = z.T @ z / n
    corr = z.T @ u / n
    for _ in range(sweeps):
        prev = b.copy()
        for j in np.flatnonzero(keep):
            rho = corr[j] - gram[j] @ b + gram[j, j] * b[j]
            b[j] = np.sign(rho) * max(abs(rho) - lam * l1, 0.0) / (gram[j, j] + lam * (1 - l1))
        if np.max(np.abs(b - prev)) < 1e-15:
            break
    w = np.where(keep, b * sy / np.where(keep, sx, 1.0), 0.0)
    return w, my - w @ mx


@pytest.fixture(scope="module")
def training(spark):
    rows = R.prepared_rows(spark, data_dir("sf0.01")).filter(F.col("is_train"))
    pdf = rows.select(
        "label", feat.as_array("features").alias("f"), feat.as_array("norm_features").alias("nf")
    ).toPandas()
    y = pdf["label"].to_numpy(dtype=float)
    raw = np.array(pdf["f"].tolist(), dtype=float)
    norm = np.array(pdf["nf"].tolist(), dtype=float)
    return y, raw, norm


def _coefs(df):
    return {r["term"]: r["value"] for r in df.collect()}


def test_converged_coefficients_match_direct_solution(spark, training):
    y, _, norm = training
    w, b = elastic_net(norm, y)
    got = _coefs(R.converged_coefficients(spark, data_dir("sf0.01")))
    assert list(got) == R.FEATURES + ["intercept"]
    for name, expected in zip(R.FEATURES, w):
        assert math.isclose(got[name], expected, rel_tol=1e-4, abs_tol=1e-3)
    assert math.isclose(got["intercept"], b, rel_tol=1e-4, abs_tol=1e-3)


def test_twenty_iteration_fit_is_near_the_minimiser(spark, training):
    y, _, norm = training
    w, b = elastic_net(norm, y)
    got = _coefs(R.model_coefficients(spark, data_dir("sf0.01")))
    for name, expected in zip(R.FEATURES, w):
        assert abs(got[name] - expected) <= 0.1 * abs(expected) + 1e-6
    assert abs(got["intercept"] - b) <= 0.1 * abs(b)


def test_raw_feature_fit_is_near_the_minimiser(spark, training):
    y, raw, _ = training
    w, b = elastic_net(raw, y)
    got = _coefs(R.raw_feature_regression(spark, data_dir("sf0.01")))
    for name, expected in zip(R.FEATURES, w):
        assert abs(got[name] - expected) <= 0.1 * abs(expected) + 1e-6
    assert abs(got["intercept"] - b) <= 0.1 * abs(b) + 1e-6


def test_metrics_agree_with_residuals(spark):
    base = data_dir("sf0.01")
    m = R.training_metrics(spark, base).first()
    assert math.isclose(m["rmse"] ** 2, m["mse"], rel_tol=1e-12)
    res = R.training_residuals(spark, base)
    agg = res.agg(F.avg(F.col("residual") ** 2).alias("mse"), F.count("*").alias("n")).first()
    assert math.isclose(agg["mse"], m["mse"], rel_tol=1e-9)
    counts = R.split_counts(spark, base).first()
    assert agg["n"] == counts["train_rows"]
    assert 0.0 < m["r2"] <= 1.0


def test_objective_history_never_rises(spark):
    hist = R.objective_history(spark, data_dir("sf0.01")).orderBy("iteration").collect()
    values = [r["objective"] for r in hist]
    assert len(values) == hist[0]["total_iterations"] + 1
    assert [r["iteration"] for r in hist] == list(range(len(values)))
    # With all coefficients at zero the standardised objective is one half.
    assert math.isclose(values[0], 0.5, rel_tol=1e-9)
    assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_regression_job_scores_every_test_row(spark):
    base = data_dir("sf0.01")
    scored = R.regression_job(spark, base)
    counts = R.split_counts(spark, base).first()
    assert scored.count() == counts["test_rows"]
    assert scored.columns == [
        "record_id", "year", "death_rate", "sex_index", "race_index", "label", "prediction"
    ]
    assert scored.filter(F.col("prediction").isNull()).count() == 0


def test_keyed_split_ignores_partitioning(spark):
    base = data_dir("sf0.01")
    a = R.keyed_split(spark, base)
    b = R.keyed_split(spark, base).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_test_metrics_match_direct_predictions(spark):
    base = data_dir("sf0.01")
    coefs = _coefs(R.model_coefficients(spark, base))
    rows = R.prepared_rows(spark, base).filter(~F.col("is_train"))
    pdf = rows.select("label", feat.as_array("norm_features").alias("nf")).toPandas()
    x = np.array(pdf["nf"].tolist(), dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    pred = x @ np.array([coefs[n] for n in R.FEATURES]) + coefs["intercept"]
    mse = float(np.mean((y - pred) ** 2))
    got = R.test_metrics(spark, base).first()
    assert got["rows"] == len(y)
    assert math.isclose(got["mse"], mse, rel_tol=1e-9)
    assert math.isclose(got["rmse"] ** 2, got["mse"], rel_tol=1e-12)
    assert math.isclose(got["r2"], 1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2), rel_tol=1e-9)


def test_kept_model_scores_like_the_fitted_one(spark, scratch):
    from pyspark.ml.regression import LinearRegressionModel

    from vitalis.operators import regression as reg

    rows = R.prepared_rows(spark, data_dir("odd"))
    model = R._fit(rows.filter(F.col("is_train")))
    path = reg.save_model(model, f"{scratch}/model")
    loaded = LinearRegressionModel.load(path)
    test = rows.filter(~F.col("is_train"))
    a = sorted(r["prediction"] for r in reg.predict(model, test).select("prediction").collect())
    b = sorted(r["prediction"] for r in reg.predict(loaded, test).select("prediction").collect())
    assert a == b


def test_scores_are_close_to_the_converged_model(spark):
    from vitalis.operators import regression as reg

    rows = R.stored_rows(spark, data_dir("sf0.01"))
    train, test = rows.filter(F.col("is_train")), rows.filter(~F.col("is_train"))
    fast = reg.predict(R._fit(train), test, "fast").select("record_id", "fast").dropDuplicates(["record_id"])
    exact = R._fit(train, max_iter=R.CONVERGED_MAX_ITER, tol=R.CONVERGED_TOL)
    slow = reg.predict(exact, test, "slow").select("record_id", "slow").dropDuplicates(["record_id"])
    worst = fast.join(slow, "record_id").agg(
        F.max(F.abs(F.col("fast") - F.col("slow")) / F.abs(F.col("slow")))
    ).first()[0]
    assert worst < 0.02
    m_fast, m_slow = reg.training_metrics(R._fit(train), train).first(), reg.training_metrics(exact, train).first()
    for k in ("rmse", "mse", "r2"):
        assert abs(m_fast[k] - m_slow[k]) <= 0.05 * abs(m_slow[k])


def test_regression_job_writes_its_reports(spark, caplog):
    import logging
    import re

    from pyspark.ml.regression import LinearRegressionModel

    with caplog.at_level(logging.INFO, logger="vitalis.plans.regression"):
        R.regression_job(spark, data_dir("odd"))
    root = re.search(r"regression run written to (\S+)", caplog.text).group(1)
    counts = spark.read.parquet(f"{root}/counts").first()
    assert counts["total_rows"] == counts["train_rows"] + counts["test_rows"]
    terms = [r["term"] for r in spark.read.parquet(f"{root}/coefficients").collect()]
    assert sorted(terms) == sorted(R.FEATURES + ["intercept"])
    history = spark.read.parquet(f"{root}/objective_history").collect()
    assert len(history) == history[0]["total_iterations"] + 1
    assert spark.read.parquet(f"{root}/training_metrics").count() == 1
    assert LinearRegressionModel.load(f"{root}/model").numFeatures == 4


def _keyed_training(spark):
    rows = R.prepared_rows(spark, data_dir("sf0.01")).filter(F.col("is_train"))
    pdf = rows.select("record_id", "label", feat.as_array("features").alias("raw"), feat.as_array("norm_features").alias("normalised")).toPandas()
    folds = np.array([int(hashlib.md5(f"fold:{i}".encode()).hexdigest()[0], 16) % 4 for i in pdf["record_id"]])
    return pdf, folds


def test_tuning_equals_fits_on_the_rows_themselves(spark):
    results = R.regression_tuning(spark, data_dir("sf0.01")).collect()
    assert len(results) == 12 and sum(r.chosen for r in results) == 1
    assert min(results, key=lambda r: r.cv_rmse).chosen
    pdf, folds = _keyed_training(spark)
    y = pdf["label"].to_numpy(dtype=float)
    for r in results:
        x, squared = np.array(pdf[r.features].tolist()), 0.0
        for k in range(4):
            w, b = elastic_net(x[folds != k], y[folds != k], r.penalty, r.l1_share)
            squared += ((y - x @ w - b)[folds == k] ** 2).sum()
        assert r.cv_rmse == pytest.approx(math.sqrt(squared / len(y)), rel=1e-6), r


def test_missing_life_is_estimated_by_the_direct_solution(spark, training, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/vital_records.parquet")
    known = ["Male", "All Groups"]
    added = [(1, "2000", "800", "n/a", *known), (1, "2000", "800", "n/a", *known), (2, "2000", "800", None, *known), (3, "2000", "800", "NaN", *known),
             (4, "2000", "800", "-", "Male", "Nobody"), (5, "20O0", "800", "-", *known), (6, "2000", "NaN", "-", *known), (7, "2000", "800", "-", None, "All Groups"),
             (8, "2000", "800", "75", *known)]
    made_up = spark.createDataFrame(added, "record_id long, year string, death_rate string, life_expectancy string, sex string, race string")
    raw.unionByName(made_up.withColumn("record_id", -F.col("record_id")), allowMissingColumns=True).write.parquet(f"{scratch}/vital_records.parquet")
    got = [tuple(r) for r in R.estimate_missing_life(spark, scratch).where("record_id < 0").orderBy(F.desc("record_id")).collect()]
    assert [r[0] for r in got] == [-1, -1, -2, -3, -4]
    assert got[4][4] is None
    index = {(r.column_name, r.value): r.idx for r in R.category_index(spark, data_dir("sf0.01")).collect()}
    x = np.array([2000, 800, index["sex", "Male"], index["race", "All Groups"]])
    w, b = elastic_net(training[2], training[0])
    for r in got[:4]:
        assert r[1:4] == (2000.0, "All Groups", "Male")
        assert r[4] == pytest.approx(w @ x / np.linalg.norm(x) + b, rel=1e-3)
