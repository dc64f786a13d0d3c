"""Regression queries: life expectancy from year, death rate, sex and race.

Rows are the records whose year, death rate and life expectancy are numbers
(not NaN) and whose race and sex are present; repeats are kept. Sex and race
are indexed over all those rows before the split, so no test row meets an
unseen category. Features are divided by their Euclidean norm row by row, a
keyed 70/30 split picks the training rows, and an elastic net (penalty 0.3,
L1 share 0.8, standardised, at most 20 iterations) is fitted on them.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions import is_decimal_literal, read_float
from vitalis.operators import features as feat
from vitalis.operators import regression as reg
from vitalis.operators.moments import Moments, fit_from_moments, moments_by
from vitalis.session import new_output_path, stored
from vitalis.sources.tables import vital_records

log = logging.getLogger(__name__)

# Model terms in feature order; the category columns and the index each becomes.
FEATURES = ["year", "death_rate", "sex_index", "race_index"]
CATEGORIES = {"sex": "sex_index", "race": "race_index"}
# Fitting parameters of the standard model.
MAX_ITER = 20
REG_PARAM = 0.3
L1_RATIO = 0.8
# Parameters of the fit run to convergence, for exact comparison.
CONVERGED_MAX_ITER = 1000
CONVERGED_TOL = 1e-14
# Settings that tuning compares, and the folds of its cross-validation.
FEATURE_SETS = {"normalised": "norm_features", "raw": "features"}
PENALTIES = [0.03, 0.3, 3.0]
L1_SHARES = [0.2, 0.8]
FOLDS = 4


def indexed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Regression rows with their category indexes and the split flag, as plain columns."""
    return _indexed(feat.keyed_split(feat.regression_rows(vital_records(spark, base)), "record_id"))


def _indexed(rows: DataFrame) -> DataFrame:
    return feat.index_categories(rows, CATEGORIES)[1]


def vectorize(rows: DataFrame) -> DataFrame:
    """Add the raw (``features``) and normalised (``norm_features``) feature vectors."""
    vectors = feat.assemble_features(rows, FEATURES, "features")
    return feat.normalize_rows(vectors, "features", "norm_features")


def prepared_rows(spark: SparkSession, base: str) -> DataFrame:
    """Regression rows with category indexes, raw and normalised feature vectors and the split flag."""
    return vectorize(indexed_rows(spark, base))


def stored_rows(spark: SparkSession, base: str) -> DataFrame:
    """Regression rows parsed once and stored in the shared folder, then indexed and vectorised.

    Fitting and every diagnostic pass over the rows several times; the
    delivered text is parsed in one pass, and the category dictionary and all
    later passes read the compact stored copy. A lost executor recomputes from
    that copy, not from the raw table.
    """
    rows = feat.keyed_split(feat.regression_rows(vital_records(spark, base)), "record_id")
    return vectorize(_indexed(stored(rows, "regression_rows")))


def _training(spark: SparkSession, base: str) -> DataFrame:
    return stored_rows(spark, base).filter(F.col("is_train"))


def _fit(train: DataFrame, features: str = "norm_features", **kw) -> LinearRegressionModel:
    params = {"max_iter": MAX_ITER, "reg": REG_PARAM, "l1_ratio": L1_RATIO}
    params.update(kw)
    return reg.fit_elastic_net(train, features, "label", **params)


def category_index(spark: SparkSession, base: str) -> DataFrame:
    """Index of every sex and race value, most frequent first, with its row count."""
    rows = feat.regression_rows(vital_records(spark, base))
    return feat.category_dictionary(rows, list(CATEGORIES))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each row's raw feature vector: year, death rate, sex index, race index."""
    return prepared_rows(spark, base).select(
        "record_id", "label", feat.as_array("features").alias("features")
    )


def normalized_features(spark: SparkSession, base: str) -> DataFrame:
    """Each row's feature vector scaled to unit Euclidean length."""
    return prepared_rows(spark, base).select(
        "record_id", "label", feat.as_array("norm_features").alias("norm_features")
    )


def keyed_split(spark: SparkSession, base: str) -> DataFrame:
    """Training or test side of every regression row."""
    rows = feat.regression_rows(vital_records(spark, base))
    return feat.keyed_split(rows, "record_id").select("record_id", "is_train")


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Regression rows, and how many train and test."""
    rows = feat.regression_rows(vital_records(spark, base))
    return feat.split_counts(feat.keyed_split(rows, "record_id"))


def model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of the standard 20-iteration fit; the model is kept for scoring."""
    model = _fit(_training(spark, base))
    path = reg.save_model(model, new_output_path(spark, "elastic_net_model"))
    log.info("elastic-net model kept at %s", path)
    return reg.model_coefficients(spark, model, FEATURES)


def converged_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of the same model fitted until it no longer changes."""
    model = _fit(_training(spark, base), max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL)
    return reg.model_coefficients(spark, model, FEATURES)


def raw_feature_regression(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of the same model on raw, unnormalised features."""
    model = _fit(_training(spark, base), features="features")
    return reg.model_coefficients(spark, model, FEATURES)


def objective_history(spark: SparkSession, base: str) -> DataFrame:
    """Iteration count and the training objective after each iteration of the standard fit."""
    return reg.objective_history(spark, _fit(_training(spark, base)))


def training_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Prediction and residual (label - prediction) of every training row."""
    train = _training(spark, base)
    scored = reg.training_residuals(_fit(train), train)
    return scored.select("record_id", "label", "prediction", "residual")


def training_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MSE and R-squared of the standard fit on its training rows."""
    train = _training(spark, base)
    return reg.training_metrics(_fit(train), train)


@dataclass
class RegressionRun:
    """Everything one regression run reports."""

    model: LinearRegressionModel
    counts: DataFrame
    coefficients: DataFrame
    history: DataFrame
    metrics: DataFrame
    predictions: DataFrame


def regression_pipeline(
    spark: SparkSession,
    df: DataFrame,
    numeric: list[str],
    categorical: list[str],
    label: str,
    key: str,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
) -> RegressionRun:
    """Index categories over all rows, build and normalise features, split by key, fit, diagnose, score.

    ``df`` holds the rows to model (no NULL in the used columns); the features
    are the numeric columns followed by the category indexes, in that order.
    The rows are stored once in the shared folder before the passes begin.
    """
    indexes = {c: f"{c}_index" for c in categorical}
    base = stored(feat.keyed_split(df, key).withColumnRenamed(label, "label"), "regression_rows")
    _, indexed = feat.index_categories(base, indexes)
    names = numeric + list(indexes.values())
    rows = feat.normalize_rows(feat.assemble_features(indexed, names, "features"))
    train, test = rows.filter(F.col("is_train")), rows.filter(~F.col("is_train"))
    model = reg.fit_elastic_net(train, "norm_features", "label", max_iter, reg_param, l1_ratio)
    return RegressionRun(
        model=model,
        counts=feat.split_counts(rows),
        coefficients=reg.model_coefficients(spark, model, names),
        history=reg.objective_history(spark, model),
        metrics=reg.training_metrics(model, train),
        predictions=reg.predict(model, test).select(key, *names, "label", "prediction"),
    )


def write_run(run: RegressionRun, root: str) -> None:
    """Write a run's reports and model under ``root``: counts, coefficients, history, metrics, model."""
    run.counts.write.parquet(f"{root}/counts")
    run.coefficients.write.parquet(f"{root}/coefficients")
    run.history.write.parquet(f"{root}/objective_history")
    run.metrics.write.parquet(f"{root}/training_metrics")
    reg.save_model(run.model, f"{root}/model")


def regression_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole regression run; writes its reports and model, logs them, returns scored test rows."""
    rows = feat.regression_rows(vital_records(spark, base))
    run = regression_pipeline(
        spark, rows, ["year", "death_rate"], list(CATEGORIES), "label", "record_id"
    )
    root = new_output_path(spark, "regression_run")
    write_run(run, root)
    counts = spark.read.parquet(f"{root}/counts").first()
    log.info(
        "rows %s, training %s, test %s", counts["total_rows"], counts["train_rows"], counts["test_rows"]
    )
    log.info("coefficients %s", [tuple(r) for r in spark.read.parquet(f"{root}/coefficients").collect()])
    log.info("iterations %s", run.model.summary.totalIterations)
    log.info("objective history %s", list(run.model.summary.objectiveHistory))
    log.info("training metrics %s", spark.read.parquet(f"{root}/training_metrics").first().asDict())
    log.info("regression run written to %s", root)
    return run.predictions


def test_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MSE and R-squared of the standard fit on the held-out test rows, with their count.

    The training metrics say how well the model fits the rows it saw; these
    say how well it predicts rows it did not see.
    """
    rows = stored_rows(spark, base)
    model = _fit(rows.filter(F.col("is_train")))
    return reg.fit_metrics(model, rows.filter(~F.col("is_train")))


def _save_scorer(indexer: StringIndexerModel, model: LinearRegressionModel, root: str) -> None:
    """Keep all that scoring new rows takes: the category indexes and the model."""
    indexer.write().save(f"{root}/category_indexes")
    reg.save_model(model, f"{root}/model")


def fold_of(key: str) -> F.Column:
    """The fold of a row by its key: the first hex digit of md5('fold:<key>'), modulo the number of folds."""
    digit = F.substring(F.md5(F.concat(F.lit("fold:"), F.col(key).cast("string"))), 1, 1)
    return F.conv(digit, 16, 10).cast("int") % FOLDS


def cross_validate(train: DataFrame, label: str = "label", key: str = "record_id") -> list[tuple[str, float, float, float]]:
    """The root mean squared error of every setting, each row predicted by the fit without its fold.

    One pass adds up the moments of each fold; fits and errors need no rows.
    """
    variables = [[*(feat.as_array(c)[i] for i in range(len(FEATURES))), F.col(label)] for c in FEATURE_SETS.values()]
    folds = moments_by(train, fold_of(key), variables)
    results = []
    for name, by_fold in zip(FEATURE_SETS, folds):
        if not by_fold:
            continue
        total = reduce(Moments.__add__, by_fold.values())
        for penalty in PENALTIES:
            for share in L1_SHARES:
                errors = (
                    held.squared_error(*fit_from_moments(total - held if len(by_fold) > 1 else total, penalty, share))
                    for held in by_fold.values()
                )
                results.append((name, penalty, share, math.sqrt(max(sum(errors), 0.0) / total.n)))
    return results


def regression_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated error of every choice of features, penalty and L1 share; the best one is refitted and saved.

    Writes the model with its category indexes, and its error on the test rows
    (``test_metrics``), to one new folder.
    """
    rows = stored(feat.keyed_split(feat.regression_rows(vital_records(spark, base)), "record_id"), "regression_rows")
    indexer, indexed = feat.index_categories(rows, CATEGORIES)
    rows = vectorize(indexed)
    train, test = rows.filter(F.col("is_train")), rows.filter(~F.col("is_train"))
    results = cross_validate(train)
    schema = "features string, penalty double, l1_share double, cv_rmse double, chosen boolean"
    if not results:
        return spark.createDataFrame([], schema)
    best = min(results, key=lambda r: r[3])
    model = _fit(train, FEATURE_SETS[best[0]], reg=best[1], l1_ratio=best[2], max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL)
    root = new_output_path(spark, "tuned_regression")
    _save_scorer(indexer, model, root)
    reg.fit_metrics(model, test).write.parquet(f"{root}/test_metrics")
    log.info("best setting %s, test metrics %s, kept at %s", best, spark.read.parquet(f"{root}/test_metrics").first(), root)
    return spark.createDataFrame([(*r, r is best) for r in results], schema)


def rows_without_life(raw: DataFrame) -> DataFrame:
    """Records that lack a usable life expectancy but have all that predicts one; repeats are kept."""
    usable = F.col("race").isNotNull() & F.col("sex").isNotNull() & ~is_decimal_literal("life_expectancy")
    usable = usable & is_decimal_literal("year") & is_decimal_literal("death_rate")
    return raw.filter(usable).select(
        "record_id", read_float("year").alias("year"), read_float("death_rate").alias("death_rate"), "race", "sex"
    )


def score_with_saved(rows: DataFrame, root: str) -> DataFrame:
    """Add the ``prediction`` of the saved model under ``root``; NULL for a race or sex that it doesn't know."""
    indexer = StringIndexerModel.load(f"{root}/category_indexes").setHandleInvalid("keep")
    model = LinearRegressionModel.load(f"{root}/model")
    scored = reg.predict(model, vectorize(indexer.transform(rows)))
    known = F.lit(True)
    for column, labels in zip(indexer.getOutputCols(), indexer.labelsArray):
        known = known & (F.col(column) < len(labels))
    return scored.withColumn("prediction", F.when(known, F.col("prediction")))


def estimate_missing_life(spark: SparkSession, base: str) -> DataFrame:
    """Estimated life expectancy of the records delivered without a usable one.

    Fits and saves the model with its category indexes, then scores with the
    saved copy and writes the estimates.
    """
    raw = vital_records(spark, base)
    rows = stored(feat.keyed_split(feat.regression_rows(raw), "record_id"), "regression_rows")
    indexer, indexed = feat.index_categories(rows, CATEGORIES)
    model = _fit(vectorize(indexed).filter(F.col("is_train")), max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL)
    root = new_output_path(spark, "missing_life")
    _save_scorer(indexer, model, root)
    estimates = score_with_saved(rows_without_life(raw), root)
    estimates.select("record_id", "year", "race", "sex", "prediction").write.parquet(f"{root}/estimates")
    return spark.read.parquet(f"{root}/estimates")
