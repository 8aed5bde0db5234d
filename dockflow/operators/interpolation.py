"""Hourly weather at every station from the nearest requested points.

Each station and hour needs the k nearest points with readings in that hour. A
station's nearest points are the same in every hour, so they are searched once,
several times more than k, and each hour takes the first k that have readings.
Stations near each other go through this together, a month at a time, so that
they share the readings around them.

The few hours in which too few of these points have readings are searched by
themselves. Both searches bucket points and stations into cubes (see
``operators.nearest``), finest first: once a station has enough points nearer
than a cube's side among the 27 cubes around it, no other point can be nearer.
The others go on to larger cubes, the last of which hold the whole earth.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.clock import hour_start
from dockflow.functions.geo import haversine_km, unit_vector
from dockflow.operators.nearest import neighbour_cells
from dockflow.session import ensure_checkpoint_dir

MEASURES = ["temperature", "precipitation", "wind_speed", "clouds"]
# Cube sides as chords on the unit sphere: from 0.1 km in steps of about 3 to
# 13 km, then 130 and 1,300 km, and all.
CUBES = (2e-5, 6e-5, 2e-4, 6e-4, 2e-3, 2e-2, 2e-1, 2.0)
# A station looks for so many times k points with readings in an average hour,
# and for this many points at most.
SPARE, MOST_POINTS = 4, 1000
# Stations and hours that one call of ``_weather_of_group`` takes.
GROUP_STATIONS, GROUP_SECONDS = 256, 31 * 86400
STATION = ["lat", "lon", "station_id"]
POINT = ["point_lat", "point_lon"]
COLUMNS = [*STATION, "hour_start", *MEASURES, "points", "farthest_km"]
SCHEMA = ("lat double, lon double, station_id string, hour_start bigint, temperature double, precipitation double, "
          "wind_speed double, clouds double, points bigint, farthest_km double, sure boolean")


def interpolated_weather(readings: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """One row per station and hour in which any point has readings.

    A point's weather in an hour is the mean of its readings. Each measure is the
    mean over the ``k`` nearest points, all if there are fewer, weighted by the
    inverse square of their distance; points at distance 0 count alone.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    hourly = readings.groupBy((F.col("lat") + 0.0).alias("point_lat"), (F.col("lon") + 0.0).alias("point_lon"),
                              hour_start(F.col("received_at")).alias("hour_start")) \
        .agg(*[F.avg(m).alias(m) for m in MEASURES]).checkpoint()
    points = hourly.select(*POINT).distinct().checkpoint()
    rows, hours = hourly.agg(F.count("*"), F.count_distinct("hour_start")).first()
    most = min(-(-SPARE * k * points.count() * hours // max(rows, 1)), max(MOST_POINTS, k))
    asked = _with_vector(stations.select(*STATION, F.struct(*STATION).alias("station")).distinct(), "lat", "lon", "s")
    near = _nearest_points(asked, _with_vector(points, *POINT, "p"), most)
    found = _from_nearest_points(near, hourly, k, most).checkpoint()
    open_pairs = found.where("not sure").select(*STATION, F.struct(*STATION).alias("station"), "hour_start").checkpoint()
    done = found.where("sure").select(*COLUMNS)
    if open_pairs.isEmpty():
        return done
    its_hours = hourly.join(open_pairs.select("hour_start").distinct().hint("merge"), "hour_start", "left_semi")
    return done.unionByName(_hour_by_hour(_with_vector(open_pairs, "lat", "lon", "s"), _with_vector(its_hours, *POINT, "p"), k))


def _with_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    return df.withColumns(dict(zip((f"{prefix}x", f"{prefix}y", f"{prefix}z"), unit_vector(F.col(lat), F.col(lon)))))


def _around(asked: DataFrame, points: DataFrame, side: float, also: list[str]) -> DataFrame:
    """``asked`` with each of ``points`` in the 27 cubes around it, equal in
    ``also``. Sizes are known only at run time, so no side is taken for small."""
    cell = {c: F.floor(F.col(s) / side) for c, s in (("cx", "sx"), ("cy", "sy"), ("cz", "sz"))}
    chord = F.sqrt(sum(((F.col(f"p{a}") - F.col(f"s{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
    return asked.withColumns(cell).join(
        neighbour_cells(points, "px", "py", "pz", side, points.columns).hint("merge"), [*also, "cx", "cy", "cz"]) \
        .withColumns({"distance_km": haversine_km(F.col("lat"), F.col("lon"), *map(F.col, POINT)), "chord": chord})


def _place(*key: str) -> Column:
    return F.row_number().over(Window.partitionBy(*key).orderBy("distance_km", *POINT))


def _nearest_points(stations: DataFrame, points: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest points of each station, all if there are fewer, by
    ``place`` from 1; with the ``cube`` of the station where they were found."""
    found = []
    for side in CUBES:
        near = _around(stations, points, side, []).withColumn("place", _place("station")).where(F.col("place") <= most) \
            .select(*STATION, "station", *POINT, "distance_km", "chord", "place",
                    F.struct(F.lit(side).alias("side"), "cx", "cy", "cz").alias("cube")).checkpoint()
        if side == CUBES[-1]:
            found.append(near)
            break
        sure = near.where((F.col("place") == most) & (F.col("chord") < side * (1 - 1e-9))).select("station").hint("merge")
        found.append(near.join(sure, "station", "left_semi"))
        stations = stations.join(sure, "station", "left_anti").checkpoint()
        if stations.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).drop("chord")


def _from_nearest_points(near: DataFrame, hourly: DataFrame, k: int, most: int) -> DataFrame:
    """Weather from the ``near`` points of each station, for every hour. It is
    ``sure`` unless farther points may be among the k nearest of the hour."""
    number = F.row_number().over(Window.partitionBy("cube").orderBy("station"))
    groups = near.where("place = 1").select("station", F.struct("cube", F.floor((number - 1) / GROUP_STATIONS).alias("part")).alias("area"))
    near = near.drop("cube").join(groups.hint("merge"), "station").drop("station").checkpoint()
    hourly = hourly.withColumn("month", F.floor(F.col("hour_start") / GROUP_SECONDS))
    hours = hourly.select("month", "hour_start").distinct()
    around = near.select("area", *POINT).distinct().join(hourly.hint("merge"), POINT) \
        .unionByName(near.select("area").distinct().crossJoin(hours), allowMissingColumns=True)
    around = around.toDF(*around.columns)  # new columns, as both sides come from the same rows
    return near.crossJoin(hours.select("month").distinct()).groupBy("area", "month").cogroup(around.groupBy("area", "month")) \
        .applyInPandas(lambda stations, readings: _weather_of_group(stations, readings, k, most), SCHEMA)


def _weather_of_group(near: pd.DataFrame, hourly: pd.DataFrame, k: int, most: int) -> pd.DataFrame:
    """The weather at a few stations in the hours of ``hourly``, which also has a
    row without a point for each hour."""
    hours, hour = np.unique(hourly["hour_start"].to_numpy(), return_inverse=True)
    real = hourly["point_lat"].notna().to_numpy()
    hourly, hour = hourly[real], hour[real]
    numbers = pd.MultiIndex.from_frame(hourly[POINT].drop_duplicates())
    # The last row stays empty: it stands for points without readings in these hours.
    there = np.zeros((len(numbers) + 1, len(hours)), dtype=bool)
    values = np.zeros((len(MEASURES), *there.shape))
    row = numbers.get_indexer(pd.MultiIndex.from_frame(hourly[POINT]))
    there[row, hour] = True
    for i, m in enumerate(MEASURES):
        values[i, row, hour] = hourly[m].to_numpy()
    near = near.assign(row=numbers.get_indexer(pd.MultiIndex.from_frame(near[POINT]))).sort_values("place", kind="stable")
    out = []
    for (lat, lon, station_id), points in near.groupby(STATION, sort=False, dropna=False):
        rows, km = points["row"].to_numpy(), points["distance_km"].to_numpy()[:, None]
        taken = there[rows]
        taken &= taken.cumsum(axis=0) <= k
        at_point = (taken & (km == 0)).any(axis=0)
        taken &= ~at_point | (km == 0)
        weight = taken / np.where(km == 0, 1.0, km) ** 2
        count, total = taken.sum(axis=0), weight.sum(axis=0)
        out.append(pd.DataFrame({
            "lat": lat, "lon": lon, "station_id": station_id, "hour_start": hours,
            **{m: (values[i, rows] * weight).sum(axis=0) / np.where(count, total, 1.0) for i, m in enumerate(MEASURES)},
            "points": count, "farthest_km": (taken * km).max(axis=0), "sure": (count >= k) | at_point | (len(points) < most)}))
    return pd.concat(out, ignore_index=True)


def _hour_by_hour(open_pairs: DataFrame, hourly: DataFrame, k: int) -> DataFrame:
    """Weather of the stations and hours in ``open_pairs``, each searched by itself."""
    key, found = ["station", "hour_start"], []
    for side in CUBES:
        best = _around(open_pairs, hourly, side, ["hour_start"]).withColumn("place", _place(*key)).where(F.col("place") <= k)
        at_point = F.min("distance_km").over(Window.partitionBy(*key)) == 0
        weight = F.when(~at_point, 1 / F.col("distance_km") ** 2).when(F.col("distance_km") == 0, 1.0).otherwise(0.0)
        taken = best.withColumn("weight", weight).where("weight > 0").groupBy(*key, *STATION).agg(
            *[(F.sum(F.col(m) * F.col("weight")) / F.sum("weight")).alias(m) for m in MEASURES],
            F.count("*").alias("points"), F.max("distance_km").alias("farthest_km"), F.max("chord").alias("chord")).checkpoint()
        sure = (F.col("chord") < side * (1 - 1e-9)) & ((F.col("points") >= k) | (F.col("farthest_km") == 0))
        done = taken if side == CUBES[-1] else taken.where(sure)
        found.append(done)
        if side == CUBES[-1]:
            break
        open_pairs = open_pairs.join(done.select(*key).hint("merge"), key, "left_anti").checkpoint()
        if open_pairs.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(*COLUMNS)
