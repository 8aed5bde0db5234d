"""The feed and merge jobs over whole tables against a plain reading of the
landed JSON documents."""

import json
import math
import re
from collections import defaultdict

import duckdb
import pytest

from dockflow.plans import feeds, ingest

INFO = ("station_id", "name", "lat", "lon", "capacity")
STATUS = ("station_id", "num_bikes_available", "num_docks_available", "last_reported")
NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def read(tables_dir, name):
    return duckdb.sql(f"SELECT DISTINCT * FROM '{tables_dir}/{name}.parquet'").fetchall()


def documents(tables_dir, name):
    """{batch_id: (received_at, source, station records or None)}"""
    found = {}
    for batch_id, received_at, source, payload in read(tables_dir, name):
        try:
            records = json.loads(payload or "")["data"]["stations"]
        except (ValueError, KeyError, TypeError):
            records = None
        found[batch_id] = (received_at, source, records if isinstance(records, list) else None)
    return found


def whole(x):
    return x if type(x) is int else None


def text_id(x):
    return x if isinstance(x, str) else str(x) if type(x) is int else None


def degrees(x):
    if type(x) in (int, float):
        return float(x)
    return float(x) if isinstance(x, str) and NUMBER.fullmatch(x) else None


def accepted(records, keys):
    """Whether a document passes: every key somewhere, every record valid."""
    def good(r):
        counts = [r.get(k) for k in keys if k in ("num_bikes_available", "num_docks_available", "capacity")]
        fine = r.get("station_id") not in ("", 0) and text_id(r.get("station_id")) is not None
        fine &= all(type(c) is int and c >= 0 for c in counts)
        if "name" in keys:
            lat, lon = degrees(r.get("lat")), degrees(r.get("lon"))
            fine &= isinstance(r.get("name"), str) and r["name"] != ""
            fine &= lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
        return fine
    return bool(records) and all(any(k in r for r in records) for k in keys) and all(map(good, records))


def typed_status(r):
    return (text_id(r.get("station_id")), *(whole(r.get(k)) for k in STATUS[1:]))


def typed_info(r):
    return (r["station_id"] if isinstance(r["station_id"], str) else str(r["station_id"]), r["name"], degrees(r["lat"]), degrees(r["lon"]), r["capacity"])


def info_rows(tables_dir):
    """(batch_id, seq, typed record) of accepted information documents."""
    return [(b, q, *typed_info(r)) for b, (_, _, records) in documents(tables_dir, "info_docs").items()
            if accepted(records, INFO) for q, r in enumerate(records)]


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_status_records_are_decoded_and_appended(spark, tables_dir):
    docs = documents(tables_dir, "status_docs")
    decoded = [(b, q, at, *typed_status(r)) for b, (at, _, records) in docs.items() for q, r in enumerate(records or [])]
    assert collected(feeds.decode_station_status_job(spark, tables_dir)) == sorted(decoded, key=str)
    stored = [tuple(r) for r in duckdb.sql(
        f"SELECT station_id, num_bikes_available, num_docks_available, last_reported, batch_id, seq FROM '{tables_dir}/stations_status.parquet'").fetchall()]
    new = [(*typed_status(r), b, q) for b, (_, _, records) in docs.items() if accepted(records, STATUS[:3]) for q, r in enumerate(records)]
    assert collected(feeds.union_evolving_job(spark, tables_dir)) == sorted(stored + new, key=str)


def messages(docs, keys, topic):
    """Messages of the documents that decode, as text with sorted keys."""
    return [(topic, json.dumps({k: r.get(k) for k in keys}, sort_keys=True)) for _, _, records in docs
            if records and all(any(k in r for r in records) for k in keys) for r in records]


def published(df):
    return sorted((r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect())


def test_status_records_are_published(spark, tables_dir):
    docs = documents(tables_dir, "status_docs").values()
    assert published(feeds.publish_station_status_job(spark, tables_dir)) == sorted(messages(docs, STATUS, "station_status"))


def test_station_service_publishes_thinned_documents(spark, tables_dir):
    want = []
    for name, keys, topic in (("info_docs", INFO, "station_information"), ("status_docs", STATUS, "station_status")):
        last, kept = {}, []
        for _, doc in sorted(documents(tables_dir, name).items(), key=lambda d: (d[1][0], d[0])):
            if doc[0] >= last.get(doc[1], -math.inf) + 300:
                last[doc[1]] = doc[0]
                kept.append(doc)
        want += messages(kept, keys, topic)
    assert published(feeds.station_service_publish_job(spark, tables_dir)) == sorted(want)


def test_new_and_first_stations_of_each_document(spark, tables_dir):
    stored = {r[0] for r in duckdb.sql(f"SELECT station_id FROM '{tables_dir}/stations_info.parquet'").fetchall()}
    rows = info_rows(tables_dir)
    assert collected(feeds.new_stations_job(spark, tables_dir)) == sorted((r for r in rows if r[2] not in stored), key=str)
    assert collected(feeds.preview_document_stations_job(spark, tables_dir)) == sorted((r for r in rows if r[1] < 5), key=str)


def test_one_merge_step_over_the_stored_table(spark, tables_dir, scratch):
    columns = "station_id, name, lat, lon, capacity, batch_id, seq"
    stored = duckdb.sql(f"SELECT {columns} FROM '{tables_dir}/stations_info.parquet'").fetchall()
    rows = info_rows(tables_dir)
    first = min(r[0] for r in rows)
    ids, table = {r[0] for r in stored}, {r[2:4]: r for r in stored}
    for b, q, *record in sorted(rows):
        if b == first and record[0] not in ids:
            table[record[2], record[3]] = (*record, b, q)
    merged = ingest.merge_parquet_job(spark, tables_dir, store_root=scratch).select(*columns.split(", "))
    assert collected(merged) == sorted(table.values(), key=str)


def parsed_point(latitude, longitude):
    if not all(t and NUMBER.fullmatch(t) for t in (latitude, longitude)):
        return None
    lat, lon = float(latitude), float(longitude)
    return (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 else None


def test_last_reading_of_each_point_by_arrival(spark, tables_dir):
    last = {}
    for b, at, latitude, longitude, _ in sorted(read(tables_dir, "weather_docs"), key=lambda r: r[0]):
        if point := parsed_point(latitude, longitude):
            last[point] = (*point, b, at)
    assert collected(feeds.keep_last_per_location_job(spark, tables_dir)) == sorted(last.values(), key=str)


def test_readings_move_to_their_nearest_station(spark, tables_dir):
    stations = duckdb.sql(f"SELECT lat, lon, batch_id, seq, station_id FROM '{tables_dir}/stations_info.parquet'").fetchall()
    asked = {r[0]: parsed_point(r[2], r[3]) for r in read(tables_dir, "weather_docs")}

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 12742 * math.asin(math.sqrt(min(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2, 1)))

    nearest = {p: min(((km(*p, *s[:2]), s) for s in stations), key=lambda x: (x[0], x[1][2:])) for p in set(asked.values()) if p}
    rows = ingest.snap_weather_job(spark, tables_dir).collect()
    assert len(rows) == len({r.batch_id for r in rows}) > 0
    for r in rows:
        distance, (lat, lon, *_, station) = nearest[asked[r.batch_id]]
        assert (r.lat, r.lon, r.station_id) == (lat, lon, station) and abs(r.distance_km - distance) < 1e-6


def test_utilization_by_station_and_hour_and_of_the_city_now(spark, tables_dir):
    stations = defaultdict(list)
    for i, capacity in duckdb.sql(f"SELECT station_id, capacity FROM '{tables_dir}/stations_info.parquet'").fetchall():
        stations[i].append(capacity)
    hours, latest = defaultdict(list), {}
    for b, (at, _, records) in sorted(documents(tables_dir, "status_docs").items()):
        for r in records if accepted(records, STATUS) else []:
            station, _, docks, _ = typed_status(r)
            latest[station] = docks
            for c in stations[station]:
                hours[station, int(at // 3600 % 24)].append((c - docks) / c if c else None)
    found = {(r.station_id, r.hour): r for r in feeds.station_hour_of_day_utilization_job(spark, tables_dir).collect()}
    assert set(found) == set(hours)
    for key, rates in hours.items():
        known = [x for x in rates if x is not None]
        assert found[key].records == len(rates)
        assert found[key].avg_utilization == (pytest.approx(sum(known) / len(known)) if known else None)
    used = sum(c - docks for s, docks in latest.items() for c in stations[s])
    total = sum(c for s in latest for c in stations[s])
    city = feeds.current_city_utilization_job(spark, tables_dir).first()
    assert (city.total_bikes_used, city.total_capacity) == (used, total) and city.city_utilization_rate == pytest.approx(used / total)
