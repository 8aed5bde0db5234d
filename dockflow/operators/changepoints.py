"""Lasting changes in how full a station is.

A station's utilization over time is cut into stretches of constant mean, such
that the squared deviations plus a ``penalty`` for every stretch are least. The
dynamic program over all cuts drops a last cut for good once it is behind by
more than it could ever catch up, which keeps few cuts in play and the result
exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Squared utilization that a change must explain: a day of hourly statuses that
# are all 0.2 fuller is enough.
PENALTY = 1.0
_STRETCH = "station_id string, lat double, lon double, first_batch_id long, started_at double, documents long, " \
           "avg_utilization double, previous_utilization double"


def cut_series(x: np.ndarray, penalty: float) -> list[int]:
    """First places of the stretches of ``x`` with the least total cost."""
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    best, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, dtype=int)
    best[0], open_cuts = -penalty, np.array([0])
    for end in range(1, len(x) + 1):
        spread = squares[end] - squares[open_cuts] - (sums[end] - sums[open_cuts]) ** 2 / (end - open_cuts)
        total = best[open_cuts] + spread
        pick = int(total.argmin())
        best[end], last[end] = total[pick] + penalty, open_cuts[pick]
        open_cuts = np.append(open_cuts[total <= best[end]], end)
    starts, at = [], len(x)
    while at:
        at = int(last[at])
        starts.append(at)
    return starts[::-1]


def utilization_changepoints(history: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per stored station and stretch, in fetch order, with the mean of
    the stretch before. Statuses without a utilization are left out. A task holds
    the series of one station, three numbers per status document."""
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["received_at", "batch_id", "seq"], ignore_index=True)
        starts = cut_series(series["utilization_rate"].to_numpy(), penalty)
        ends = [*starts[1:], len(series)]
        means = [series["utilization_rate"].iloc[a:b].mean() for a, b in zip(starts, ends)]
        first = series.iloc[starts]
        return pd.DataFrame({
            "station_id": first["station_id"], "lat": first["lat"], "lon": first["lon"], "first_batch_id": first["batch_id"],
            "started_at": first["received_at"], "documents": np.subtract(ends, starts), "avg_utilization": means,
            "previous_utilization": [None, *means[:-1]]}).astype({"previous_utilization": float})

    rated = history.where("utilization_rate is not null").select(
        "station_id", "lat", "lon", "batch_id", "seq", "received_at", "utilization_rate")
    return rated.groupBy("station_id", "lat", "lon").applyInPandas(cut, _STRETCH)
