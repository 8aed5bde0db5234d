"""Reports of many versions against a recomputation of each. The rows are made
up for the test."""

import random

import numpy as np
import pytest

from dockflow.functions import bands
from dockflow.operators import live
from dockflow.operators.merge import HISTORY_SCHEMA
from dockflow.sources import schemas

HOUR = 3_600_000_000 * 1024


def band(value, limits, labels):
    return next((label for limit, label in zip(limits, labels) if value <= limit), labels[-1])


def recompute(stations, statuses, readings, b):
    """{(report, band): (value, count)} of what had landed up to ``b``."""
    now = [s for s in stations if (s[7] is None or s[7] <= b) and (s[8] is None or s[8] > b)]
    docks = {r[0]: r[2] for r in sorted(statuses, key=lambda r: r[4:]) if r[4] <= b}
    weather = {(r[5], r[6]): r for r in sorted(readings, key=lambda r: r[7]) if r[7] <= b}
    joined = [(s[4], docks[s[0]], weather.get((s[2], s[3]))) for s in now if s[0] in docks]
    capacity = sum(c for c, _, _ in joined)
    out = {("city", "all"): ((capacity - sum(d for _, d, _ in joined)) / capacity if capacity else None, len(joined))}
    rated = [((c - d) / c if c else None, w) for c, d, w in joined if w]
    groups = {}
    for u, w in rated:
        cold = "Cold (< 10°C)" if w[0] < 10 else band(w[0], (20, 30), (bands.TEMP_MILD, bands.TEMP_WARM, bands.TEMP_HOT))
        rain = band(w[1], (0, 2.5, 7.6), (bands.RAIN_NONE, bands.RAIN_LIGHT, bands.RAIN_MODERATE, bands.RAIN_HEAVY))
        for key in (("temperature", cold), ("precipitation", rain), ("hour", str(int(w[4] // 3600 % 24)))):
            groups.setdefault(key, []).append(u)
    for key, values in groups.items():
        known = [u for u in values if u is not None]
        out[key] = (sum(known) / len(known) if known else None, len(values))
    for i, name in enumerate(("temperature", "precipitation", "wind_speed", "clouds")):
        pairs = np.array([(u, w[i]) for u, w in rated if u is not None]).reshape(-1, 2)
        defined = len(pairs) > 1 and (np.ptp(pairs, axis=0) > 0).all()
        out["correlation", name] = (np.corrcoef(pairs.T)[0, 1] if defined else None, len(rated))
    return out


def test_every_version_equals_its_recomputation(spark):
    rng = random.Random(5)
    moments = rng.sample(range(1, 40 * HOUR), 400)
    at = lambda: moments.pop()
    versions = sorted(at() for _ in range(25))
    stations = []
    for i in range(14):
        entered, left = sorted((at(), at()))
        lat = float(i % 9)
        stations.append((f"s{i % 12}", "n", lat, float(i), rng.choice((0, 5, 10, 20)), i, 0, rng.choice((None, entered)), rng.choice((None, left))))
    statuses = [(f"s{i}", 1, rng.randrange(12), None, b, i) for b in versions for i in range(13) if rng.random() < 0.4]
    readings = [(rng.choice((5.0, 15.5, 25.0, 33.0)), rng.choice((0.0, 2.5, 3.0, 9.0)), 4.0, rng.random() * 100, 3600.0 * rng.randrange(30),
                 float(i % 9), float(i), at(), 0) for i in range(14) for _ in range(rng.randrange(9))]
    found = live.report_versions(
        spark.createDataFrame(stations, HISTORY_SCHEMA), spark.createDataFrame(statuses, schemas.STATIONS_STATUS),
        spark.createDataFrame(readings, schemas.WEATHER_DATA), spark.createDataFrame([(b,) for b in versions], "batch_id long"))
    rows = {(r.batch_id, r.report, r.band): (r.value, r["count"]) for r in found.collect()}
    want = {(b, *key): v for b in versions for key, v in recompute(stations, statuses, readings, b).items()}
    assert set(rows) == set(want)
    for key, (value, count) in want.items():
        assert rows[key][1] == count, key
        assert rows[key][0] == (None if value is None else pytest.approx(value, abs=1e-8)), key
