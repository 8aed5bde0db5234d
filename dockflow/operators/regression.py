"""Least-squares model of utilization on the four weather measures.

One distributed pass computes the means and the centred cross-products of the
five variables (Spark's covariance aggregates merge partial results with a
numerically stable update). The 4x4 normal equations are then solved on the
driver from that single aggregate row, and a second pass computes the
residual sum of squares with the coefficients as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ["temperature", "precipitation", "wind_speed", "clouds"]
TARGET = "utilization_rate"
RESULT_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    *[T.StructField(f"coef_{m}", T.DoubleType()) for m in MEASURES],
    T.StructField("r2", T.DoubleType()),
    T.StructField("n", T.LongType()),
])
# Eigenvalues of the measures' correlation matrix below this count as a
# constant or collinear measure: the least-squares minimum is then not unique.
COLLINEARITY_TOLERANCE = 1e-10


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))


def training_rows(sw: DataFrame) -> DataFrame:
    cond = _finite(TARGET)
    for m in MEASURES:
        cond = cond & _finite(m)
    return sw.where(cond).select(TARGET, *MEASURES)


def fit_utilization_model(spark: SparkSession, sw: DataFrame) -> DataFrame:
    """One row: intercept, four coefficients, r2 and n (see module doc)."""
    rows = training_rows(sw)
    cols = [TARGET, *MEASURES]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"mean_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"cov_{a}__{b}"))
    stats = rows.agg(*aggs).first()
    n = int(stats["n"])
    nulls = [None] * 6
    if n < 5:
        return spark.createDataFrame([(*nulls, n)], RESULT_SCHEMA)

    def cov(a, b):
        key = f"cov_{a}__{b}" if cols.index(a) <= cols.index(b) else f"cov_{b}__{a}"
        return float(stats[key])

    sxx = np.array([[cov(a, b) for b in MEASURES] for a in MEASURES])
    sxy = np.array([cov(a, TARGET) for a in MEASURES])
    d = np.sqrt(np.diag(sxx))
    if np.any(d <= 0) or not np.all(np.isfinite(sxx)):
        return spark.createDataFrame([(*nulls, n)], RESULT_SCHEMA)
    corr = sxx / np.outer(d, d)
    if np.linalg.eigvalsh(corr).min() < COLLINEARITY_TOLERANCE:
        return spark.createDataFrame([(*nulls, n)], RESULT_SCHEMA)
    coef = np.linalg.solve(sxx, sxy)
    intercept = float(stats[f"mean_{TARGET}"]) - float(
        sum(c * float(stats[f"mean_{m}"]) for c, m in zip(coef, MEASURES)))
    pred = F.lit(intercept)
    for c, m in zip(coef, MEASURES):
        pred = pred + F.lit(float(c)) * F.col(m)
    mean_y = float(stats[f"mean_{TARGET}"])
    fit = rows.agg(F.sum(F.pow(F.col(TARGET) - pred, 2)).alias("rss"),
                   F.sum(F.pow(F.col(TARGET) - F.lit(mean_y), 2)).alias("tss"),
                   (F.min(TARGET) < F.max(TARGET)).alias("varies"))
    # Rounding leaves a constant target with a total just above 0.
    r2 = F.when(F.col("varies"), 1 - F.col("rss") / F.col("tss"))
    return fit.select(F.lit(intercept).alias("intercept"),
                      *[F.lit(float(c)).alias(f"coef_{m}") for c, m in zip(coef, MEASURES)],
                      r2.cast("double").alias("r2"), F.lit(n).cast("bigint").alias("n"))
