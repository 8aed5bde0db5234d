"""Ridership, interpolated weather, rebalancing and daily profiles against plain
searches. All rows are made up for the test."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.operators import changepoints, history, interpolation, profiles, rebalancing

STATUS = "batch_id long, seq long, received_at double, station_id string, num_bikes_available long"


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    return 2 * 6371 * math.asin(math.sqrt(min(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2, 1)))


def test_rides_between_successive_statuses(spark):
    records = [(1, 0, 0.0, "a", 9), (1, 1, 0.0, "a", 5), (3, 0, 3600.0, "a", 2), (2, 0, 7200.0, "a", 6), (4, 0, 18001.0, "a", 0),
               (5, 0, 18001.0, "a", 1), (1, 2, 0.0, "b", 4), (3, 1, 3600.0, "b", 4)]
    # Station a is stored twice; document 4 follows over three hours later.
    weather = [(3, 0, 5.0, 0.0), (3, 0, 5.0, 0.0), (2, 0, 15.0, 1.0), (4, 0, 15.0, 1.0), (5, 0, 35.0, 9.0), (3, 1, 5.0, 0.0)]
    found = history.ridership_by_weather(
        spark.createDataFrame(records, STATUS),
        spark.createDataFrame(weather, "batch_id long, seq long, temperature double, precipitation double"), 10800.0)
    assert {tuple(r)[0][:4] + tuple(r)[1][:4]: tuple(r)[2:] for r in found.collect()} == {
        "ColdNo R": (3, 3.0, 6, 0, 2.0), "MildLigh": (1, 1.0, 0, 4, 0.0), "Hot Heav": (1, 0.0, 0, 1, None)}


def test_interpolated_weather_equals_a_search_of_all_points(spark):
    rng = random.Random(4)
    near = [(44 + rng.random() / 20, 10 + rng.random() / 20) for _ in range(60)]
    points = near + [(44.0, 10.0), (-60.0, 179.9), (89.9, 0.0)]
    readings = [(*p, 3600.0 * rng.randrange(3) + rng.random() * 3599, *[rng.random() * 30 for _ in range(4)])
                for p in points for _ in range(rng.randrange(1, 5))] + [(-60.0, 179.9, 5 * 3600.0, 1.0, 2.0, 3.0, 4.0)]
    stations = [*near[:3], (44.03, 10.02), (44.5, 10.5), (-61.0, -179.9), (0.0, 0.0)]
    found = interpolation.interpolated_weather(
        spark.createDataFrame(readings, "lat double, lon double, received_at double, temperature double, precipitation double, "
                                        "wind_speed double, clouds double"),
        spark.createDataFrame([(f"s{i}", *s) for i, s in enumerate(stations)], "station_id string, lat double, lon double"))
    found = {(r.station_id, r.hour_start): r for r in found.collect()}
    assert len(found) == 4 * len(stations)
    for (i, s), hour in itertools.product(enumerate(stations), (0, 3600, 7200, 18000)):
        own = {}
        for lat, lon, t, *measures in readings:
            if t // 3600 * 3600 == hour:
                own.setdefault((lat, lon), []).append(measures)
        nearest = sorted(((km(*s, *p), np.mean(m, axis=0)) for p, m in own.items()), key=lambda x: x[0])[:5]
        nearest = [x for x in nearest if x[0] == 0] or nearest
        weights = [1 / d ** 2 if d else 1 for d, _ in nearest]
        r = found[f"s{i}", hour]
        assert r.points == len(nearest) and r.farthest_km == pytest.approx(nearest[-1][0], rel=1e-9, abs=1e-6)
        assert [r.temperature, r.precipitation, r.wind_speed, r.clouds] == pytest.approx(
            list(np.average([m for _, m in nearest], axis=0, weights=weights)), rel=1e-6)


def test_interpolation_sends_no_stations_or_points_through_the_driver(spark):
    """Files of stations are small, but their rows grow with the hours."""
    stations = spark.createDataFrame([("s", 44.0, 10.0)], "station_id string, lat double, lon double")
    points = spark.createDataFrame([(44.0, 10.0, 0)], "point_lat double, point_lon double, hour_start long")
    pairs = interpolation._with_vector(stations, "lat", "lon", "s").crossJoin(spark.range(2).select(F.lit(0).cast("long").alias("hour_start")))
    near = interpolation._around(pairs, interpolation._with_vector(points, "point_lat", "point_lon", "p"), 2.0, ["hour_start"])
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString() and near.count() == 2


def test_transport_leaves_no_cheaper_detour():
    rng = np.random.default_rng(6)
    for _ in range(40):
        rows, columns = rng.integers(1, 8, 2)
        cost = rng.integers(-20, 50, (rows, columns)).astype(float)
        supply, room = rng.integers(0, 9, rows), rng.integers(0, 9, columns)
        room[-1] += max(supply.sum() - room.sum(), 0)
        flow = rebalancing.transport(cost, supply, room)
        assert (flow >= 0).all() and (flow.sum(1) == supply).all() and (flow.sum(0) <= room).all()
        # Shortest ways to move a unit elsewhere: a negative circle would be a saving.
        n = rows + columns + 1
        way = np.full((n, n), np.inf)
        way[:rows, rows:-1] = cost
        way[rows:-1, :rows] = np.where(flow > 0, -cost, np.inf).T
        way[rows:-1, -1] = np.where(flow.sum(0) < room, 0, np.inf)
        way[-1, rows:-1] = np.where(flow.sum(0) > 0, 0, np.inf)
        for k in range(n):
            way = np.minimum(way, way[:, k, None] + way[None, k])
        assert np.diag(way).min() >= 0


def test_plan_balances_stations_of_each_source(spark):
    stations = [(f"s{i}", 44 + i / 100, 10.0, c, 1, i) for i, c in enumerate((10, 10, 10, 10, 0, 20))] + [("s0", 50.0, 10.0, 10, 0, 0)]
    status = [(7, 0, 50.0, "s0", 10), (7, 1, 50.0, "s1", 0), (7, 2, 50.0, "s2", 5), (7, 3, 50.0, "s3", 1), (7, 4, 50.0, "s4", 9),
              (8, 0, 40.0, "s0", 0), (9, 0, 60.0, "s5", 1), (9, 1, 60.0, "s1", 2), (9, 2, 60.0, "s1", 7), (9, 3, 60.0, "gone", 7)]
    plan = rebalancing.rebalancing_plan(
        spark.createDataFrame(status, STATUS), spark.createDataFrame([(7, "x"), (7, "x"), (8, "x"), (9, "y")], "batch_id long, source string"),
        spark.createDataFrame(stations, "station_id string, lat double, lon double, capacity long, batch_id long, seq long"))
    moves = {(r.source, r.from_station_id, r.to_station_id): (r.bikes, r.distance_km) for r in plan.collect()}
    # x: s0 must lose 2, s1 lacks 2, s3 lacks 1 and s2 is beside it. y: s5 lacks 3.
    assert {k: n for k, (n, _) in moves.items()} == {("x", "s0", "s1"): 2, ("x", "s2", "s3"): 1, ("y", "s1", "s5"): 3}
    assert moves["x", "s0", "s1"][1] == pytest.approx(km(44, 10, 44.01, 10))


def test_profiles_cost_no_more_than_the_best_split(spark):
    rng = np.random.default_rng(8)
    curves = rng.random((11, 24)) + np.repeat([[0.0], [0.4], [2.0]], [4, 4, 3], axis=0)
    frame = spark.createDataFrame([(f"s{i}", c.tolist()) for i, c in enumerate(curves)], profiles.CURVES)
    stations, clusters = profiles.station_profiles(frame, k=2)
    cluster = np.array([r.cluster for r in sorted(stations.collect(), key=lambda r: int(r.station_id[1:]))])
    split_cost = lambda own: sum(((curves[own == c] - curves[own == c].mean(0)) ** 2).sum() for c in set(own.tolist()))
    best = min(split_cost(np.array(s)) for s in itertools.product((0, 1), repeat=11))
    assert split_cost(cluster) <= best * 1.05
    means = {r.cluster: r for r in clusters.collect()}
    assert sum(means[0].curve) < sum(means[1].curve) and [means[c].stations for c in (0, 1)] == np.bincount(cluster).tolist()
    for r in stations.collect():
        gaps = [np.linalg.norm(curves[int(r.station_id[1:])] - means[c].curve) for c in (0, 1)]
        assert r.distance == pytest.approx(gaps[r.cluster]) and gaps[r.cluster] == min(gaps)


def test_curves_fill_missing_hours(spark):
    rows = [("a", h, float(h)) for h in range(0, 24, 2)] + [("a", 1, None), ("b", 3, None)]
    found = profiles.daily_curves(spark.createDataFrame(rows, "station_id string, hour int, avg_utilization double")).collect()
    assert [r.station_id for r in found] == ["a"]
    assert found[0].curve == [float(h) if h % 2 == 0 else 11.0 for h in range(24)]
    empty = profiles.station_profiles(spark.createDataFrame([], profiles.CURVES))
    assert [f.count() for f in empty] == [0, 0]


def test_changes_equal_a_search_of_all_cuts(spark):
    rng = np.random.default_rng(9)

    def best_cost(x, penalty):
        costs = [-penalty]
        for end in range(1, len(x) + 1):
            costs.append(min(costs[a] + ((x[a:end] - x[a:end].mean()) ** 2).sum() + penalty for a in range(end)))
        return costs[-1]

    for n in (1, 2, 30, 80):
        x = np.repeat(rng.random(8), 10)[:n] + rng.normal(0, 0.1, n)
        starts = changepoints.cut_series(x, 0.1)
        pieces = np.split(x, starts[1:])
        cost = sum(((p - p.mean()) ** 2).sum() for p in pieces) + 0.1 * (len(pieces) - 1)
        assert starts[0] == 0 and cost == pytest.approx(best_cost(x, 0.1))
    rows = [("a", 1.0, 2.0, b, 0, float(-b), 0.9 if b < 40 else 0.1) for b in range(80)] + [("a", 1.0, 2.0, 99, 0, 0.5, None)]
    found = changepoints.utilization_changepoints(spark.createDataFrame(
        rows, "station_id string, lat double, lon double, batch_id long, seq long, received_at double, utilization_rate double"))
    assert sorted((r.first_batch_id, r.documents, round(r.avg_utilization, 9), r.previous_utilization and round(r.previous_utilization, 9))
                  for r in found.collect()) == [(39, 40, 0.9, 0.1), (79, 40, 0.1, None)]
