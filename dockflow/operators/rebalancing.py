"""Moving bikes from full to empty stations over the shortest total distance.

Every station system is a transport problem of its own, solved exactly by
shortest augmenting paths. A system is one feed document, some thousand
stations, so systems spread over tasks and none outgrows one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import haversine_km
from dockflow.operators.merge import last_per_key

LOW_PERCENT, HIGH_PERCENT = 20, 80
# What it is worth to bring one bike nearer to balance, in km: more than any
# detour that a plan could save.
_WORTH = 1e8


def transport(cost: np.ndarray, supply: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The cheapest whole-number flow that ships all ``supply`` of the rows to
    columns with ``room`` for it, by cost per unit."""
    rows, columns = cost.shape
    flow = np.zeros((rows, columns), dtype=np.int64)
    supply, room = supply.copy(), room.copy()
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    for start in range(rows):
        while supply[start]:
            # Dijkstra from a row; a full column leads on to the rows that fill it.
            row_at = np.full(rows, np.inf)
            row_from = np.full(rows, -1)
            near, column_from, done = np.full(columns, np.inf), np.full(columns, -1), np.zeros(columns, dtype=bool)
            row_at[start], reached = 0.0, [start]
            while True:
                for r in reached:
                    through = row_at[r] + cost[r] - row_price[r] - column_price
                    better = ~done & (through < near)
                    near[better], column_from[better] = through[better], r
                end = int(np.where(done, np.inf, near).argmin())
                if room[end]:
                    break
                done[end] = True
                reached = np.flatnonzero((flow[:, end] > 0) & np.isinf(row_at))
                row_at[reached], row_from[reached] = near[end], end
            seen = np.isfinite(row_at)
            row_price[seen] += near[end] - row_at[seen]
            column_price[done] -= near[end] - near[done]
            path, column = [], end
            while True:
                row = int(column_from[column])
                path.append((row, column))
                if row == start:
                    break
                column = int(row_from[row])
            amount = min(supply[start], room[end], *(flow[r, c] for (r, _), (_, c) in zip(path, path[1:])))
            for i, (row, column) in enumerate(path):
                flow[row, column] += amount
                if i + 1 < len(path):
                    flow[row, path[i + 1][1]] -= amount
            supply[start] -= amount
            room[end] -= amount
    return flow


def plan_moves(bikes: np.ndarray, capacity: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> list[tuple[int, int, int]]:
    """(from, to, bikes) of one system. First as few bikes as possible are left
    above or missing from the balanced range, then the distance is least."""
    low, high = capacity * LOW_PERCENT // 100, -(-capacity * HIGH_PERCENT // 100)
    above, missing = np.maximum(bikes - high, 0), np.maximum(low - bikes, 0)
    spare, free = np.maximum(np.minimum(bikes, high) - low, 0), np.maximum(high - np.maximum(bikes, low), 0)
    station = np.arange(len(bikes))
    giver, taker = np.concatenate((station, station)), np.concatenate((station, station))
    supply, room = np.concatenate((above, spare)), np.concatenate((missing, free))
    urgent_out, urgent_in = np.arange(len(giver)) < len(bikes), np.arange(len(taker)) < len(bikes)
    out, into = supply > 0, room > 0
    if not above.any():
        into &= urgent_in
    if not missing.any():
        out &= urgent_out
    giver, supply, urgent_out = giver[out], supply[out], urgent_out[out]
    taker, room, urgent_in = taker[into], room[into], urgent_in[into]
    if not len(giver) or not len(taker):
        return []
    phi, far = np.radians(lat), np.radians(lon)
    a = np.sin((phi[taker] - phi[giver, None]) / 2) ** 2 + np.cos(phi[giver, None]) * np.cos(phi[taker]) * np.sin(
        (far[taker] - far[giver, None]) / 2) ** 2
    cost = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(a, 1))) - _WORTH * urgent_in - _WORTH * urgent_out[:, None]
    # The last column takes the bikes that stay.
    flow = transport(np.column_stack((cost, np.zeros(len(giver)))), supply, np.append(room, supply.sum()))[:, :-1]
    moves = pd.DataFrame({"a": giver[i], "b": taker[j], "n": flow[i, j]} for i, j in np.argwhere(flow))
    if moves.empty:
        return []
    return [(a, b, n) for (a, b), n in moves.groupby(["a", "b"])["n"].sum().items() if a != b]


def rebalancing_plan(records: DataFrame, sources: DataFrame, stations: DataFrame) -> DataFrame:
    """Which bikes to carry between the stations of each ``source``.

    ``records`` are accepted status records and ``sources`` their documents
    (batch_id, source); the newest document by fetch time counts. A station takes
    part if ``stations`` gives it docks. It is balanced with bikes in 20 to 80
    percent of its docks.
    """
    documents = records.select("batch_id", "received_at").distinct().join(sources.distinct(), "batch_id")
    newest = documents.groupBy("source").agg(F.max(F.struct("received_at", "batch_id")).alias("d")) \
        .select("source", F.col("d.batch_id").alias("batch_id"))
    bikes = last_per_key(records.join(newest, "batch_id"), ["source", "station_id"], [F.col("seq")],
                         ["source", "station_id", "num_bikes_available"])
    places = last_per_key(stations, ["station_id"], [F.col("batch_id"), F.col("seq")], ["station_id", "lat", "lon", "capacity"])

    def plan(system: pd.DataFrame) -> pd.DataFrame:
        system = system.sort_values("station_id", ignore_index=True)
        moves = plan_moves(*(system[c].to_numpy() for c in ("num_bikes_available", "capacity", "lat", "lon")))
        a, b, n = np.array(moves, dtype=np.int64).reshape(-1, 3).T
        rows = {"source": system["source"].iloc[0], "bikes": n}
        for side, at in (("from", a), ("to", b)):
            rows |= {f"{side}_{c}": system[c].to_numpy()[at] for c in ("station_id", "lat", "lon")}
        return pd.DataFrame(rows)

    moves = bikes.join(places.where("capacity > 0"), "station_id").groupBy("source").applyInPandas(
        plan, "source string, from_station_id string, to_station_id string, bikes long, "
              "from_lat double, from_lon double, to_lat double, to_lon double")
    return moves.select("source", "from_station_id", "to_station_id", "bikes",
                        haversine_km("from_lat", "from_lon", "to_lat", "to_lon").alias("distance_km"))
