"""Outages, staleness, weather coverage and forecasts over the landed history."""

import bisect
import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from dockflow.operators import decode as D
from dockflow.operators import forecast as FC
from dockflow.operators import history as H
from dockflow.operators import monitoring as M
from dockflow.plans import feeds, history, ingest
from tests.helpers import rows_of

STATUS = ("batch_id long, seq long, received_at double, station_id string, num_bikes_available long, "
          "num_docks_available long, last_reported long")


def test_outages_are_unbroken_runs_in_fetch_order(spark):
    recs = spark.createDataFrame([
        (1, 0, 10.0, "a", 0, 5, None), (2, 0, 20.0, "a", 0, 0, None), (3, 0, 30.0, "a", 4, 0, None),
        (9, 0, 25.0, "a", 0, 3, None),                                  # landed late: between 2 and 3
        (4, 0, 40.0, "a", 7, 7, None), (4, 1, 40.0, "a", 0, 7, None),  # repeated: the last one counts
        (1, 1, 10.0, "b", 3, 3, None)], STATUS)
    assert rows_of(H.station_outages(recs)) == sorted([
        ("a", "empty", 1, 10.0, 30.0, 3), ("a", "full", 2, 20.0, 25.0, 1), ("a", "full", 3, 30.0, 40.0, 1),
        ("a", "empty", 4, 40.0, None, 1)], key=lambda t: tuple((x is None, str(x)) for x in t))


def test_staleness_keeps_vanished_stations(spark):
    recs = spark.createDataFrame([
        (1, 0, 10.0, "a", 1, 1, 8), (1, 1, 10.0, "b", 1, 1, None),
        (2, 0, 20.0, "a", 1, 1, 5), (3, 0, 30.0, "b", 1, 1, 31), (4, 0, 5.0, "c", 1, 1, 4)], STATUS)
    sources = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (3, "x"), (4, "y")], "batch_id long, source string")
    got = {(r.batch_id, r.station_id): (r.listed, r.last_reported, r.seconds_since_report)
           for r in M.status_staleness(recs, sources).collect()}
    assert got == {(1, "a"): (True, 8, 2.0), (1, "b"): (True, None, None), (2, "a"): (True, 8, 12.0),
                   (2, "b"): (False, None, None), (3, "a"): (False, 8, 22.0), (3, "b"): (True, 31, -1.0),
                   (4, "c"): (True, 4, 1.0)}


def test_coverage_counts_every_reading_once(spark, sf0001):
    stations = spark.createDataFrame([(1.0, 2.0, "a"), (3.0, 4.0, "b")], "lat double, lon double, station_id string")
    snapped = spark.createDataFrame([(1.0, 2.0, 10.0, 1.0), (1.0, 2.0, 86399.0, 2.0), (3.0, 4.0, 86400.0, 5.0)],
                                    "lat double, lon double, timestamp double, distance_km double")
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    got = {(r.station_id, r.day): (r.readings, r.mean_distance_km) for r in M.weather_coverage(snapped, stations).collect()}
    assert got == {("a", first): (2, 1.5), ("a", second): (0, None), ("b", first): (0, None), ("b", second): (1, 5.0)}
    total = history.weather_point_coverage_job(spark, sf0001).agg(F.sum("readings")).first()[0]
    assert total == ingest.snap_weather_job(spark, sf0001).count()


def test_json_records_are_read_back(spark, sf0001):
    replies = spark.createDataFrame([
        (1, '[{"station_id": 7, "name": "È \\" x", "lat": "1.5", "lon": 2, "capacity": 5.0}, {}]'),
        (2, '{"station_id": "a", "name": 3, "lat": "x", "capacity": 4}'), (3, "[]"), (4, "["), (5, None)],
        "batch_id long, records string")
    assert rows_of(D.scan_record_arrays(replies)) == [
        (1, 0, "7", 'È " x', 1.5, 2.0, None), (1, 1, None, None, None, None, None), (2, 0, "a", None, None, None, 4)]
    read = feeds.scan_json_records_job(spark, sf0001)
    covered = feeds.export_json_records_job(spark, sf0001).select("batch_id")
    decoded = feeds.decode_station_info_job(spark, sf0001).drop("received_at").join(covered, "batch_id", "left_semi")
    assert rows_of(read) == rows_of(decoded) and read.count() > 0


def test_statuses_take_the_latest_earlier_reading(spark, sf0001):
    rows = history.utilization_weather_history_job(spark, sf0001)
    readings = defaultdict(list)
    for r in ingest.snap_weather_job(spark, sf0001).collect():
        readings[r.lat, r.lon].append((r.timestamp, r.batch_id))
    for found in readings.values():
        found.sort()
    expected = {}
    for r in feeds.status_utilization_history_job(spark, sf0001).collect():
        at = readings[r.lat, r.lon]
        k = bisect.bisect_right(at, (r.received_at, float("inf"))) - 1
        if k >= 0 and r.received_at - at[k][0] <= history.MAX_AGE:
            expected[r.batch_id, r.seq, r.lat, r.lon] = at[k][1]
    assert {(r.batch_id, r.seq, r.lat, r.lon): r.weather_batch_id for r in rows.collect()} == expected and expected


def test_latest_reading_at_the_ends_of_its_age(spark):
    statuses = spark.createDataFrame([(1.0, 1.0, t) for t in (99.0, 100.0, 200.0, 201.0)], "lat double, lon double, received_at double")
    readings = spark.createDataFrame([(1.0, 1.0, 100.0, b, float(b), 0.0, 0.0, 0.0) for b in (1, 3, 2)],
                                     "lat double, lon double, timestamp double, batch_id long, temperature double, "
                                     "precipitation double, wind_speed double, clouds double")
    got = H.with_latest_reading(statuses, readings, 100.0).select("received_at", "reading.weather_batch_id")
    assert {tuple(r) for r in got.collect()} == {(99.0, None), (100.0, 3), (200.0, 3), (201.0, None)}


def test_forecast_beats_the_mean(spark, sf001):
    rows = history.utilization_forecast_job(spark, sf001).toPandas()
    past = feeds.status_utilization_history_job(spark, sf001).where(F.col("received_at") < history.CUTOFF)
    mean = past.agg(F.avg("utilization_rate")).first()[0]
    error = lambda guess: ((rows.utilization_rate - guess) ** 2).mean() ** 0.5
    assert rows.predicted_utilization.notna().all()
    assert error(rows.predicted_utilization) < 0.9 * error(mean)


def test_forecast_without_past_is_null(spark):
    rows = spark.createDataFrame([("a", 10.0, 0.5, None)], "station_id string, received_at double, utilization_rate double, "
                                 "reading struct<temperature: double, precipitation: double>")
    known = FC.with_factors(rows)
    assert FC.forecast(known, FC.fit(known.limit(0))).first().predicted_utilization is None
    assert abs(FC.forecast(known, FC.fit(known)).first().predicted_utilization - 0.5) < 1e-9
