"""Elastic-net linear regression and its diagnostics, on MLlib.

With few features MLlib solves the elastic net from the feature moments: one
distributed pass aggregates a small matrix, and the L1/L2 optimisation then
runs on that matrix alone. Diagnostics that need the rows (residuals,
metrics, scores) are further single passes, each an aggregate or projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_elastic_net(
    df: DataFrame,
    features: str = "norm_features",
    label: str = "label",
    max_iter: int = 20,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    tol: float = 1e-6,
) -> LinearRegressionModel:
    """Least squares with an intercept and an elastic-net penalty on standardised features."""
    lr = LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        solver="auto",
        loss="squaredError",
    )
    return lr.fit(df)


def save_model(model: LinearRegressionModel, path: str) -> str:
    """Keep a fitted model for later scoring (load it with ``LinearRegressionModel.load``)."""
    model.write().save(path)
    return path


def model_coefficients(
    spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]
) -> DataFrame:
    """One ``(term, value)`` row per feature coefficient, then the intercept."""
    values = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(names, values)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def objective_history(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """The training objective after each iteration, numbered from 0, with the iteration count."""
    summary = model.summary
    history = [float(v) for v in summary.objectiveHistory]
    total = int(summary.totalIterations)
    rows = [(i, v, total) for i, v in enumerate(history)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


def predict(model: LinearRegressionModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score rows: intercept plus coefficients times features."""
    return model.setPredictionCol(out).transform(df)


def training_residuals(
    model: LinearRegressionModel, train: DataFrame, label: str = "label"
) -> DataFrame:
    """Adds ``prediction`` and ``residual`` = label - prediction to every training row."""
    scored = predict(model, train)
    return scored.withColumn("residual", F.col(label).cast("double") - F.col("prediction"))


def fit_metrics(model: LinearRegressionModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Row count, RMSE, MSE and R-squared of the model on ``df``, from one aggregate pass."""
    scored = training_residuals(model, df, label)
    y = F.col(label).cast("double")
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    mse = F.try_divide(F.col("sse"), F.col("n").cast("double"))
    return sums.select(
        F.col("n").alias("rows"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n"))).alias("r2"),
    )


def training_metrics(
    model: LinearRegressionModel, train: DataFrame, label: str = "label"
) -> DataFrame:
    """RMSE, MSE and R-squared on the training rows, from one aggregate pass."""
    return fit_metrics(model, train, label).select("rmse", "mse", "r2")
