"""Clusters of stations by their typical day.

The clusters minimise the squared distance of the stations' daily curves to
their cluster's mean. Starts are tried on a sample of curves, since a start only
has to lie near a good solution; from the best of them every curve is assigned
and the means are taken anew until they stand still, in one pass over all
stations each time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOURS = 24
STARTS = 100
SAMPLE_STATIONS = 20_000
MOST_PASSES = 200

CURVES = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("curve", T.ArrayType(T.DoubleType()))])


def daily_curves(by_hour: DataFrame) -> DataFrame:
    """24 mean utilizations per station from (station_id, hour, avg_utilization);
    a missing hour takes the mean of the others. Stations without any drop out."""
    rated = by_hour.where("avg_utilization is not null")
    values = F.map_from_entries(F.collect_list(F.struct("hour", "avg_utilization")))
    grouped = rated.groupBy("station_id").agg(values.alias("values"), F.avg("avg_utilization").alias("mean"))
    curve = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(F.try_element_at("values", h), "mean"))
    return grouped.select("station_id", curve.alias("curve"))


def _distances(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - means[None]) ** 2).sum(axis=2)


def find_means(x: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """The best means of at most ``k`` clusters over many spread-out starts."""
    rng, best = np.random.default_rng(0), (np.inf, x[:1])
    for _ in range(starts):
        means = x[rng.integers(len(x))][None]
        while len(means) < k:
            gap = _distances(x, means).min(axis=1)
            if not gap.any():
                break
            means = np.vstack((means, x[rng.choice(len(x), p=gap / gap.sum())]))
        for _ in range(MOST_PASSES):
            near = _distances(x, means).argmin(axis=1)
            after = np.stack([x[near == c].mean(axis=0) if (near == c).any() else m for c, m in enumerate(means)])
            if np.array_equal(after, means):
                break
            means = after
        best = min(best, (float(_distances(x, means).min(axis=1).sum()), means), key=lambda b: b[0])
    return best[1]


def _nearest(means: np.ndarray) -> tuple:
    """Cluster and squared distance of ``curve``, as columns."""
    squares = [F.aggregate(F.zip_with("curve", F.lit(m.tolist()), lambda a, b: (a - b) ** 2), F.lit(0.0), lambda s, v: s + v)
               for m in means]
    gaps = F.array(*squares)
    return (F.array_position(gaps, F.array_min(gaps)) - 1).cast("int"), F.array_min(gaps)


def _assigned(curves: DataFrame, means: np.ndarray) -> DataFrame:
    cluster, square = _nearest(means)
    return curves.withColumns({"cluster": cluster, "distance": F.sqrt(square)})


def station_profiles(curves: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Cluster and distance of every station, and each cluster's mean curve with
    its number of stations. Clusters count from 0 by rising average. ``curves``
    is a stored table; it is read once per pass."""
    spark = curves.sparkSession
    total = curves.count()
    sample = curves.orderBy(F.xxhash64("station_id")).limit(SAMPLE_STATIONS) if total > SAMPLE_STATIONS else curves
    x = np.array([r.curve for r in sample.orderBy("station_id").select("curve").collect()]).reshape(-1, HOURS)
    means = find_means(x, k) if total else np.zeros((0, HOURS))
    schema = "cluster int, curve array<double>, stations long"
    if not total:
        return curves.select("station_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")), spark.createDataFrame([], schema)
    for _ in range(MOST_PASSES):
        own = _assigned(curves, means).groupBy("cluster").agg(
            F.count("*").alias("n"), F.array(*[F.avg(F.get("curve", F.lit(h))) for h in range(HOURS)]).alias("mean")).collect()
        own.sort(key=lambda r: sum(r["mean"]))
        after = np.array([r["mean"] for r in own])
        still = after.shape == means.shape and np.abs(after - means).max() < 1e-9
        means = after
        if still:
            break
    clusters = spark.createDataFrame([(c, r["mean"], r["n"]) for c, r in enumerate(own)], schema)
    return _assigned(curves, means).select("station_id", "cluster", "distance"), clusters
