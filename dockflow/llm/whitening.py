"""Whitening of integer vectors: uncorrelated components of unit variance.

The covariance of all distinct vectors is summed in whole numbers, so it is
exact and does not depend on partitions, repeated tasks or the vectors' offset
from zero. Its eigenvectors are exact to double precision (see ``eigen``). What
reaches the driver grows with the dimension, not with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.eigen import EXACT, symmetric_eigen
from dockflow.session import work_dir

# Whole numbers up to here are exact in double precision.
WHOLE = 1 << 53


@dataclass
class Whitening:
    """``n`` distinct vectors with sums ``n * centre + rest``; the columns of
    ``axes`` are unit eigenvectors of their covariance, by falling ``variance``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        centred = (x - self.centre) - (self.rest / self.n).astype(float)
        return centred @ self.axes / np.sqrt(self.variance)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """n**2 times the squared distance from the mean; null beyond 64 bits."""
        y = x - self.centre
        most = 2 * self.n * max(int(np.abs(y).max(initial=0)), 1)
        kind = np.int64 if most * most * x.shape[1] < 1 << 63 else object
        far = self.n * y.astype(kind) - self.rest.astype(kind)
        return [int(d) if d < 1 << 63 else None for d in (far * far).sum(axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_cells(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``table`` of blocks of vectors over all vectors, cell by cell. Each
    task adds up its own; cells are numbers of ``kind``."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = table(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(j), pa.array([str(v) for v in total.flat])], names=["i", "j", "value"])

    sums = vectors.mapInArrow(cells, "i long, j long, value string") \
        .groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).toPandas()
    out = np.zeros((sums.i.max() + 1, sums.j.max() + 1), dtype=object)
    out[sums.i, sums.j] = [int(v) if kind.startswith("decimal") else v for v in sums.value]
    return out


def _whole_products(y: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns, exact."""
    most = int(np.abs(y).max(initial=0))
    if most * most * len(y) < WHOLE:
        return (y.T.astype(float) @ y.astype(float)).astype(np.int64).astype(object)
    return y.T.astype(object) @ y.astype(object)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on a stored table of distinct integer vectors of one length, in column
    ``x``. Components without variance are left out; None without vectors."""
    counted = _sum_cells(distinct, lambda x: np.append(x.astype(object).sum(axis=0), len(x))[None], "decimal(38,0)") \
        if not distinct.isEmpty() else None
    if counted is None:
        return None
    *sums, n = map(int, counted[0])
    centre = [round(s / n) if abs(s) < WHOLE else s // n for s in sums]
    shift = np.array(centre, dtype=np.int64)
    products = _sum_cells(distinct, lambda x: _whole_products(x - shift), "decimal(38,0)")
    rest = np.array([s - n * c for s, c in zip(sums, centre)], dtype=object)
    covariance = (n * products - np.outer(rest, rest)).astype(EXACT) / EXACT(n) ** 2
    values, axes = symmetric_eigen(covariance)
    total = np.trace(covariance)
    held = np.flatnonzero(values > total * len(values) * np.finfo(float).eps)[:components]
    return Whitening(n, shift, rest, axes[:, held].astype(float), values[held].astype(float), (values[held] / total).astype(float))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the
    identity, measured over all of them."""
    if not len(model.variance):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([model.project(x), np.ones(len(x))])
        return w.T @ w

    sums = _sum_cells(distinct, products, "double").astype(float) / model.n
    means = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``vectors`` has vec_id and ``x``, an array of whole numbers. Null vectors,
    and those whose length is not the most frequent one, are left out. Equal
    vectors count once in the fit, and each gets its rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, deviation long, whitened array<double>"
    given = vectors.select("vec_id", "x").where(F.size(F.coalesce("x", F.array().cast("array<long>"))) > 0)
    lengths = given.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    model, error = None, 0.0
    if lengths:
        given = given.where(F.size("x") == lengths.length)
        folder = work_dir(spark, "whitening")
        given.select("x").distinct().write.parquet(folder)
        distinct = spark.read.schema("x array<long>").parquet(folder)
        model = fit_whitening(distinct, components)
        error = identity_error(distinct, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.deviation(x), pa.int64()),
                     pa.array(list(model.project(x)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    whitened = given.mapInArrow(project, schema) if model else spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if model else F.array().cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
