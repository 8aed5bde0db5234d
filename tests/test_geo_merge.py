"""Nearest station, snapping, merges and ingest against brute-force forms."""

import math
import random

import pytest
from pyspark.sql import functions as F
from dockflow.operators import merge as M
from dockflow.plans import feeds, ingest
from dockflow.sources import schemas, tables


def py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(a, 1.0)))


def brute_nearest(points, stations):
    out = {}
    for lat, lon in points:
        best = min(stations, key=lambda s: (py_haversine(lat, lon, s[2], s[3]), s[5], s[6], s[0]))
        out[(lat, lon)] = best[0]
    return out


def test_bounded_nearest_within_50_metres(spark, sf001):
    exact = {(r.lat, r.lon): r.distance_km for r in ingest.nearest_station_job(spark, sf001).collect()}
    bounded = ingest.nearest_station_bounded_job(spark, sf001).collect()
    assert len(bounded) == len(exact)
    for r in bounded:
        assert exact[(r.lat, r.lon)] - 1e-9 <= r.distance_km <= exact[(r.lat, r.lon)] + 0.05
        assert r.distance_km == pytest.approx(py_haversine(r.lat, r.lon, r.station_lat, r.station_lon),
                                              rel=1e-9)


def test_snap_weather_copies_station_coordinates(spark, sf001):
    near = {(r.lat, r.lon): r for r in ingest.nearest_station_job(spark, sf001).collect()}
    stations = {(r.lat, r.lon) for r in tables.stations_info(spark, sf001).collect()}
    snapped = ingest.snap_weather_job(spark, sf001)
    rows = snapped.collect()
    assert len(rows) == snapped.select("batch_id").distinct().count()
    assert all((r.lat, r.lon) in stations for r in rows)
    assert len(near) > 0


INFO_COLS = schemas.STATION_INFO_COLUMNS


def sequential_merges(spark, stored, docs):
    """The station table after merging each document in turn (one merge step each)."""
    table = stored
    for b in sorted({d[5] for d in docs}):
        doc = spark.createDataFrame([d for d in docs if d[5] == b], schemas.STATIONS_INFO)
        table = spark.createDataFrame(M.merge_step(table, doc).collect(), schemas.STATIONS_INFO)
    return table


def test_status_first_batch_wins(spark):
    stored = spark.createDataFrame([("A", 1, 1, None, 1, 0)], schemas.STATIONS_STATUS)
    recs = spark.createDataFrame([("A", 5, 5, 10, 2, 0), ("B", 2, 2, 10, 2, 1), ("B", 3, 3, 11, 2, 2),
                                  ("B", 9, 9, 12, 3, 0), ("C", 4, 4, 13, 3, 1)], schemas.STATIONS_STATUS)
    got = sorted(tuple(r) for r in M.apply_status_documents(stored, recs).collect())
    assert got == [("B", 2, 2, 10, 2, 1), ("B", 3, 3, 11, 2, 2), ("C", 4, 4, 13, 3, 1)]


def test_two_stations_at_one_point_swap_on_each_merge(spark):
    stored = spark.createDataFrame([("Z", "z", 1.0, 1.0, 5, 0, 0)], schemas.STATIONS_INFO)
    doc = [("X", "x", 0.0, 0.0, 5, 0, 0), ("Y", "y", 0.0, 0.0, 5, 0, 1)]
    table = stored
    seen = []
    for b in (1, 2, 3):
        recs = spark.createDataFrame([(s, n, la, lo, c, b, q) for s, n, la, lo, c, _, q in doc],
                                     schemas.STATIONS_INFO)
        table = spark.createDataFrame(M.merge_step(table, recs).collect(), schemas.STATIONS_INFO)
        seen.append([r.station_id for r in table.collect() if r.lat == 0.0][0])
    assert seen == ["Y", "X", "Y"]


def test_document_fold_equals_one_merge_at_a_time(spark):
    rng = random.Random(3)
    points = [(float(i % 7), float(i % 5)) for i in range(12)]
    stored = [(f"s{i}", f"n{i}", *points[i], 5, 0, i) for i in range(6)]
    docs = []
    for b in range(1, 9):
        for q in range(rng.randint(0, 6)):
            sid = f"s{rng.randint(0, 14)}"
            docs.append((sid, f"n{sid}", *points[rng.randint(0, 11)], rng.randint(0, 9), b, q))
    stored_df = spark.createDataFrame(stored, schemas.STATIONS_INFO)
    docs_df = spark.createDataFrame(docs, schemas.STATIONS_INFO)
    folded = M.standing(M.station_history(stored_df, docs_df))
    expected = sequential_merges(spark, stored_df, docs)
    assert sorted(tuple(r) for r in folded.collect()) == sorted(tuple(r) for r in expected.collect())


def test_ingest_jobs_write_versions_and_skip_replays(spark, sf001, scratch):
    first = ingest.ingest_station_information_job(spark, sf001, store_root=scratch)
    rows = sorted(tuple(r) for r in first.collect())
    again = ingest.ingest_station_information_job(spark, sf001, store_root=scratch)
    assert sorted(tuple(r) for r in again.collect()) == rows
    assert first.groupBy("lat", "lon").count().where("count > 1").count() == 0
    status = ingest.ingest_station_status_job(spark, sf001, store_root=scratch)
    stored = tables.stations_status(spark, sf001)
    appended = status.exceptAll(stored)
    assert appended.count() > 0
    assert appended.select("station_id").intersect(stored.select("station_id")).count() == 0
    weather = ingest.ingest_weather_job(spark, sf001, store_root=scratch,
                                        quarantine_dir=f"{scratch}/q")
    assert weather.groupBy("lat", "lon").count().where("count > 1").count() == 0
    assert spark.read.parquet(f"{scratch}/q").where(F.col("error").isNull()).count() == 0


def test_keep_last_per_location_by_arrival(spark, sf001):
    got = feeds.keep_last_per_location_job(spark, sf001)
    assert got.count() == got.select("lat", "lon").distinct().count()


def test_stations_that_share_no_point_are_not_folded_one_by_one(spark, monkeypatch):
    """Later records of such stations change nothing, however many there are. All rows are made up."""
    def no_rows(batches, keys):
        assert all(b.empty for b in batches)
        return iter(())

    monkeypatch.setattr(M, "complete_groups", no_rows)
    schema = "station_id string, name string, lat double, lon double, capacity long, batch_id long, seq long"
    stored = spark.createDataFrame([("a", "A", 1.0, 1.0, 5, 1, 0)], schema)
    records = spark.createDataFrame(
        [("a", "later", 1.5, 1.0, 6, b, 0) for b in (2, 3)] + [("b", f"{b}-{s}", 2.0, 0.0 if s else -0.0, 7, b, s) for b in (4, 3) for s in (1, 2)]
        + [("b", "moved", 3.0, 3.0, 7, 4, 5)], schema)
    found = M.station_history(stored, records).select("name", "entered", "left").collect()
    assert sorted(map(tuple, found)) == [("3-2", 3, None), ("A", None, None)]
