"""Decoding and validation rules on small made-up documents."""

import json

import pytest

from dockflow.operators import decode as D
from dockflow.operators import validate as V
from dockflow.functions.clock import LANDING_EPOCH
from dockflow.sources import schemas


def landing_id(seconds_after_epoch: float) -> int:
    """A landing id whose landing time is the given offset after the epoch."""
    return int(round(seconds_after_epoch * 1e6)) * 1024


def weather_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_DOCS)


def station_docs(spark, docs):
    return spark.createDataFrame(
        [(b, 1.0, "https://feeds.example.org/x.json", p) for b, p in docs], schemas.INFO_DOCS)


def payload(stations):
    return json.dumps({"data": {"stations": stations}})


GOOD_INFO = {"station_id": "s1", "name": "One", "lat": 40.7, "lon": -74.0, "capacity": 10}
GOOD_STATUS = {"station_id": "s1", "num_bikes_available": 3, "num_docks_available": 7,
               "last_reported": 1700000000}


@pytest.mark.parametrize("lat,lon,error", [
    ("90", "-180", None), ("90.1", "0", "range:latitude"), ("nan", "0", "range:latitude"),
    ("abc", "0", "type:latitude"), ("", "0", "missing:latitude"), (None, "0", "missing:latitude"),
    ("0", "", "missing:longitude"), ("n/a", "1", "type:latitude"), (" 44.50 ", "10", None),
    ("1e1", "-1E2", None), ("44", "181", "range:longitude"), ("inf", "0", "range:latitude"),
    ("   ", "0", "type:latitude"), ("1_0", "0", "type:latitude"), ("+.5", "5.", None),
])
def test_validate_coordinates(spark, lat, lon, error):
    row = V.validate_coordinates(weather_rows(spark, [(1, 0.0, lat, lon, None)])).first()
    assert row.error == error
    if error is None:
        assert row.lat == float(lat) and row.lon == float(lon)
    else:
        assert row.lat is None and row.lon is None


def reading(temp=20.0, rain=None, wind=3.0, clouds=40, **drop):
    body = {"main": {"temp": temp}, "wind": {"speed": wind}, "clouds": {"all": clouds}}
    if rain is not None:
        body["rain"] = rain
    for key in drop:
        body.pop(key)
    return json.dumps(body)


NOW = 1000.0


@pytest.mark.parametrize("text,received,error", [
    (reading(temp=100), NOW, None), (reading(temp=100.1), NOW, "range:temperature"),
    (reading(temp="20"), NOW, "type:temperature"), (reading(temp=None), NOW, "type:temperature"),
    (reading(main=True), NOW, "missing:temperature"), (reading(wind=201), NOW, "range:wind_speed"),
    (reading(rain={"3h": 4}), NOW, None), (reading(rain={"1h": None}), NOW, None),
    (reading(rain={"1h": "x"}), NOW, "type:precipitation"),
    (reading(rain={"1h": -1}), NOW, "range:precipitation"), (reading(clouds=40.0), NOW, None),
    (reading(clouds=True), NOW, "type:clouds"), (reading(), NOW + 3600, None),
    (reading(), NOW - 3601, "range:timestamp"), ('{"main": {"temp": 1', NOW, "malformed"),
    ("[1, 2]", NOW, "malformed"), (None, NOW, "malformed"),
    ('{"cod": "400", "message": "bad request"}', NOW, "missing:temperature"),
])
def test_validate_weather(spark, text, received, error):
    df = weather_rows(spark, [(1, received, "1", "1", text)])
    row = V.validate_weather(df, now=NOW).first()
    assert row.error == error
    if error is None:
        assert row.timestamp == received and row.temperature is not None


def test_weather_defaults_to_landing_time(spark):
    b = landing_id(1000.0)
    rows = [(b, LANDING_EPOCH + 1000.0 + 3600, "1", "1", reading()),
            (b + 1024 * 10, LANDING_EPOCH + 1000.0 - 3700, "1", "1", reading())]
    got = {r.batch_id: r.error for r in V.validate_weather(weather_rows(spark, rows)).collect()}
    assert got == {b: None, b + 1024 * 10: "range:timestamp"}
    fresh = [r.batch_id for r in V.filter_fresh(weather_rows(spark, rows)).collect()]
    assert fresh == [b]


def test_decode_weather_rain_defaults(spark):
    rows = [(1, 1.0, "1", "1", reading(rain={"3h": 2})), (2, 1.0, "1", "1", reading()),
            (3, 1.0, "1", "1", reading(rain={"1h": "x"})), (4, 1.0, "1", "1", "not json"),
            (4, 1.0, "1", "1", "not json")]
    got = {r.batch_id: r.precipitation for r in D.decode_weather(weather_rows(spark, rows)).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def one_info(**overrides):
    rec = dict(GOOD_INFO)
    for k, v in overrides.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


@pytest.mark.parametrize("record,error", [
    (one_info(station_id="0"), None), (one_info(station_id=7), None),
    (one_info(station_id=0), "invalid:station_id"), (one_info(station_id=""), "invalid:station_id"),
    (one_info(station_id=None), "invalid:station_id"), (one_info(capacity=0), None),
    (one_info(capacity=-1), "invalid:capacity"), (one_info(capacity=5.0), "invalid:capacity"),
    (one_info(capacity="5"), "invalid:capacity"), (one_info(capacity=True), "invalid:capacity"),
    (one_info(lat="40.7"), None), (one_info(lat=None), "invalid:coordinates"),
    (one_info(lat=91), "invalid:coordinates"), (one_info(name=""), "invalid:name"),
    (one_info(name=42), "invalid:name"), (one_info(capacity=KeyError), "missing:capacity"),
])
def test_validate_station_info(spark, record, error):
    docs = station_docs(spark, [(1, payload([record]))])
    row = V.validate_station_info(docs).first()
    assert row.error == error
    verdict = V.reject_bad_batches(docs, docs.limit(0)).first()
    assert verdict.error == error and verdict.accepted == (error is None)


def test_key_missing_from_some_records_counts_as_null(spark):
    docs = station_docs(spark, [(1, payload([GOOD_INFO, one_info(capacity=KeyError)]))])
    errors = [r.error for r in V.validate_station_info(docs).orderBy("seq").collect()]
    assert errors == [None, "invalid:capacity"]


def test_last_reported_rules(spark):
    nulled = dict(GOOD_STATUS, last_reported=None)
    absent = {k: v for k, v in GOOD_STATUS.items() if k != "last_reported"}
    docs = station_docs(spark, [(1, payload([nulled])), (2, payload([absent]))])
    strict = {r.batch_id: r.error for r in V.validate_station_status(docs).collect()}
    assert strict == {1: None, 2: "missing:last_reported"}
    lenient = {r.batch_id: r.error for r in V.validate_station_status(docs, False).collect()}
    assert lenient == {1: None, 2: None}


def test_one_bad_record_rejects_its_document_only(spark):
    bad = dict(GOOD_STATUS, num_bikes_available=-1)
    docs = station_docs(spark, [(1, payload([GOOD_STATUS, bad, dict(GOOD_STATUS, num_docks_available="3")])),
                                (2, payload([GOOD_STATUS])), (3, payload([])), (4, "{truncated"),
                                (4, "{truncated")])
    got = {r.batch_id: (r.accepted, r.error, r.records)
           for r in V.reject_bad_batches(docs.limit(0), docs).collect()}
    assert got == {1: (False, "invalid:num_bikes_available", 3), 2: (True, None, 1),
                   3: (False, "empty", 0), 4: (False, "malformed", 0)}


def test_decode_keeps_json_types_apart(spark):
    recs = [one_info(station_id=7, lat="40.5", capacity="12"), one_info(capacity=5.0),
            one_info(name=None, lon=KeyError)]
    docs = station_docs(spark, [(9, payload(recs)), (9, payload(recs))])
    rows = D.decode_station_info(docs).orderBy("seq").collect()
    assert [(r.seq, r.station_id, r.lat, r.capacity) for r in rows] == [
        (0, "7", 40.5, None), (1, "s1", 40.7, None), (2, "s1", 40.7, 10)]
    assert rows[2].name is None and rows[2].lon is None


def test_feed_discovery(spark):
    feeds = [{"name": "station_status", "url": "s1"}, {"name": "station_information", "url": "i1"},
             {"name": "station_information", "url": "i2"}]
    docs = station_docs(spark, [
        (1, json.dumps({"data": {"en": {"feeds": feeds}}})),
        (2, json.dumps({"data": {"it": {"feeds": feeds}}})),
        (3, "{oops"), (4, None)])
    got = {r.batch_id: (r.station_information_url, r.station_status_url)
           for r in D.feed_discovery(docs).collect()}
    assert got == {1: ("i1", "s1"), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_rejection_summary_counts_distinct_batches(spark):
    info = station_docs(spark, [(1, payload([one_info(name="")])), (1, payload([one_info(name="")]))])
    wx = weather_rows(spark, [(5, 0.0, "", "1", reading()), (5, 0.0, "", "1", reading()),
                              (6, 0.0, "1", "1", "oops")])
    got = {(r.feed, r.error): r.batches
           for r in V.rejection_summary(info, info.limit(0), wx, now=0.0).collect()}
    assert got == {("station_information", "invalid:name"): 1, ("weather", "missing:latitude"): 1,
                   ("weather", "malformed"): 1}


def test_verdicts_go_through_long_documents_record_by_record(spark):
    """The same verdicts as those of a stream, but without a function over the
    whole list of a document. All documents are made up for the test."""
    good = '{"station_id": "a", "num_bikes_available": 1, "num_docks_available": 2, "last_reported": 3}'
    bad = good.replace(": 2", ": -2")
    texts = [f"[{good}, {good}]", f'[{good}, {bad}, {{"station_id": ""}}]', "[]", "5"]
    payloads = [f'{{"data": {{"stations": {t}}}}}' for t in texts] + ["no json", None]
    rows = [(i, 1.0, "s", p) for i, p in enumerate(payloads)]
    docs = spark.createDataFrame([*rows, rows[1]], "batch_id long, received_at double, source string, payload string")
    found = V.reject_bad_batches(docs.limit(0), docs)
    assert "transform(" not in found._jdf.queryExecution().optimizedPlan().toString()
    streamed = V.station_verdicts(docs, V.FEED_STATUS).distinct().select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, streamed.collect())) and found.count() == 6


def test_only_records_of_copied_documents_are_regrouped(spark, monkeypatch):
    """Made-up status documents of 20 stations; the third landed three times and
    the last has a bad record."""
    def doc(b, bikes=1):
        records = [{"station_id": f"s{i}", "num_bikes_available": bikes, "num_docks_available": i, "last_reported": b} for i in range(20)]
        return (b, float(b), "made up", json.dumps({"data": {"stations": records}}))
    docs = spark.createDataFrame([*map(doc, range(1, 11)), doc(3), doc(3), doc(11, bikes=-1)],
                                 "batch_id long, received_at double, source string, payload string")
    regrouped, drop = [], type(docs).dropDuplicates

    def counted(self, *args):
        regrouped.append(self.count())
        return drop(self, *args)
    monkeypatch.setattr(type(docs), "dropDuplicates", counted)
    found = V.accepted_status_records(docs).collect()
    assert sorted((r.batch_id, r.seq, r.station_id) for r in found) == sorted((b, i, f"s{i}") for b in range(1, 11) for i in range(20))
    assert sum(regrouped) == 60
