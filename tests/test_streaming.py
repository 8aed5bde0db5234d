"""Streams end equal to their batch forms, also across a stop and restart."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from dockflow.operators import validate as V
from dockflow.plans import ingest
from dockflow.sources import schemas, tables
from dockflow.streaming.thinning import ThinnedFetches

LANDED = ["info_docs", "status_docs", "weather_docs"]


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """A tables folder whose landed tables are folders of two files each:
    the earlier half of the landing ids first, the rest added later."""
    root = str(tmp_path_factory.mktemp("tables"))
    halves = {}
    for name in LANDED:
        df = tables.read_table(spark, sf0001, name)
        cut = df.approxQuantile("batch_id", [0.5], 0.0)[0]
        halves[name] = (df.where(F.col("batch_id") <= cut), df.where(F.col("batch_id") > cut))
        halves[name][0].coalesce(1).write.parquet(f"{root}/{name}.parquet")
    for name in schemas.STORED:
        tables.read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")

    def add_rest():
        for name in LANDED:
            halves[name][1].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    return root, add_rest


def run_twice(spark, landed, job, work_root):
    root, add_rest = landed
    job(spark, root, work_root=work_root, max_files_per_trigger=1)
    add_rest()
    return job(spark, root, work_root=work_root, max_files_per_trigger=1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def arrival_fold(cands, interval=300.0):
    kept = []
    df = pd.DataFrame(cands, columns=["k", "t", "b"]).drop_duplicates("b").sort_values("b")
    last = {}
    for r in df.itertuples():
        if r.k not in last or r.t >= last[r.k] + interval:
            kept.append(r.b)
            last[r.k] = r.t
    return sorted(kept)


@pytest.fixture(scope="module")
def mixed(spark, sf0001, tmp_path_factory):
    """A tables folder whose landed tables are three files each, with low and
    high landing ids mixed in every file."""
    root = str(tmp_path_factory.mktemp("mixed"))
    for name in LANDED:
        df = tables.read_table(spark, sf0001, name)
        for k in (2, 0, 1):
            df.where(F.pmod(F.xxhash64("batch_id"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(
                f"{root}/{name}.parquet")
    for name in schemas.STORED:
        tables.read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    return root


def ingest_state(applier):
    return [rows(applier.log()), *[rows(applier.table(t)) for t in schemas.STORED]]


def apply_in_order(spark, tables_dir):
    """The stored tables and the log after applying every document by itself, in
    plain Python, with a search of all stations for each reading."""
    info = {(r.lat, r.lon): r for r in tables.stations_info(spark, tables_dir).collect()}
    status = tables.stations_status(spark, tables_dir).collect()
    weather = {(r.lat, r.lon): r for r in tables.weather_data(spark, tables_dir).collect()}
    known = {r.station_id for r in status}
    docs = {name: tables.read_table(spark, tables_dir, name) for name in LANDED}
    records = {}
    for r in [*V.accepted_info_records(docs["info_docs"]).collect(), *V.accepted_status_records(docs["status_docs"]).collect()]:
        records.setdefault(r.batch_id, []).append(r)
    todo = [(r.batch_id, r.feed, r.error, None) for r in V.reject_bad_batches(docs["info_docs"], docs["status_docs"]).collect()]
    todo += [(r.batch_id, "weather", r.coordinate_error or r.reading_error, r) for r in V.classify_readings(docs["weather_docs"]).collect()]
    log = []
    for b, feed, error, reading in sorted(todo, key=lambda t: t[0]):
        n = 0
        own = sorted(records.get(b, []), key=lambda r: r.seq)
        if error is None and feed == "station_information":
            held = {r.station_id for r in info.values()}
            info.update({(r.lat, r.lon): r for r in own if r.station_id not in held})
            n = sum(r.batch_id == b for r in info.values())
        elif error is None and feed == "station_status":
            new = [r for r in own if r.station_id not in known]
            status, known, n = status + new, known | {r.station_id for r in new}, len(new)
        elif error is None and info:
            at = min(info, key=lambda p: (distance(reading.lat, reading.lon, *p), info[p].batch_id, info[p].seq))
            weather[at], n = reading, 1
        elif error is None:
            error = "no_stations"
        log.append((feed, b, error is None, error, n))
    return (sorted(log), {(r.station_id, *p, r.batch_id, r.seq) for p, r in info.items()},
            sorted((r.station_id, r.batch_id, r.seq) for r in status), {(*p, r.batch_id, r.temperature) for p, r in weather.items()})


def distance(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    return math.asin(math.sqrt(min(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2, 1)))


def test_readings_meet_the_stations_of_their_time(spark):
    """Made-up points: a station opens beside a requested point at document 50."""
    at = lambda b, lat, lon: (b, lat, lon, float(b), 1.0, 0.0, 0.0, 0.0)
    readings = spark.createDataFrame([at(10, 44.0, 10.0), at(60, 44.0, 10.0), at(20, -30.0, 170.0), at(5, 44.2, 10.0)],
                                     "batch_id long, lat double, lon double, received_at double, temperature double, "
                                     "precipitation double, wind_speed double, clouds double")
    points = spark.createDataFrame([("old", 44.3, 10.0, -1, 1, 0), ("new", 44.001, 10.0, 50, 50, 0), ("far", -31.0, 171.0, 15, 15, 0)],
                                   "station_id string, lat double, lon double, entered long, batch_id long, seq long")
    snap = lambda p: {r.batch_id: r.lat for r in ingest.snap_readings_in_time(readings, p).collect()}
    assert snap(points) == {10: 44.3, 60: 44.001, 20: -31.0, 5: 44.3}
    assert snap(points.where("station_id = 'new'")) == {60: 44.001}


class Stopped(Exception):
    pass


def test_late_fetches_revise_what_was_decided_after_them(spark, tmp_path):
    """Made-up fetches of two points in three micro-batches, one of them known."""
    hour = 3_600_000_000 << 10
    fetches = [(k * hour // 7 + j, "1", str(j), 400.0 * k + (-900.0 if k % 5 == 0 else 150.0 * (k % 3))) for k in range(1, 40) for j in (0, 1)]
    thinned = ThinnedFetches(spark, str(tmp_path))
    schema = "batch_id long, latitude string, longitude string, received_at double"
    for part in (fetches[40:], fetches[1:40:3] + fetches[60:], [f for i, f in enumerate(fetches[:40]) if i % 3 != 1]):
        thinned(spark.createDataFrame(part, schema), 0)
    assert sorted(r.batch_id for r in thinned.kept().collect()) == arrival_fold([(f[2], f[3], f[0]) for f in fetches])
