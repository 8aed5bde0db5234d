"""Fetch thinning, message publishing and status-history reports."""

import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.operators import history as H
from dockflow.operators import thinning as TH
from dockflow.operators import validate as V
from dockflow.plans import feeds
from dockflow.sources import schemas, tables
from tests.helpers import assert_same_rows, norm, rows_of


def brute_thin(rows, interval=300.0):
    kept = []
    df = pd.DataFrame(rows, columns=["k", "t", "b"]).sort_values(["k", "t", "b"])
    for _, g in df.groupby("k"):
        last = None
        for r in g.itertuples():
            if last is None or r.t >= last + interval:
                kept.append(r.b)
                last = r.t
    return sorted(kept)


def thin(spark, rows, **kw):
    df = spark.createDataFrame(rows, "k string, t double, b long")
    return sorted(r.b for r in TH.thin_by_interval(df, ["k"], "t", "b", **kw).collect())


def test_thinning_example(spark):
    rows = [("p", t, i) for i, t in enumerate([0.0, 200.0, 400.0, 600.0, 700.0])]
    assert thin(spark, rows) == [0, 2, 4]


@pytest.mark.parametrize("seed", [1, 2])
def test_thinning_equals_sequential_fold(spark, seed):
    rng = random.Random(seed)
    rows, b = [], 0
    for k in ("hot", "a", "b"):
        t = rng.uniform(0, 1000)
        for _ in range(600 if k == "hot" else 60):
            t += rng.choice([0.0, 1.0, 30.0, 299.999, 300.0, 300.001, 900.0, 5000.0])
            b += 1
            rows.append((k, t, b))
    assert thin(spark, rows) == brute_thin(rows)
    # Block length does not change the result.
    assert thin(spark, rows, block_seconds=300.0) == brute_thin(rows)
    assert thin(spark, rows, block_seconds=86400.0) == brute_thin(rows)


def test_thin_readings_job_matches_fold(spark, sf001):
    cands = feeds.thinning_candidates(tables.weather_docs(spark, sf001)).collect()
    rows = [(f"{r.latitude}|{r.longitude}", r.received_at, r.batch_id) for r in cands]
    got = sorted(r.batch_id for r in feeds.thin_readings_job(spark, sf001).collect())
    assert got == brute_thin(rows)


def made_up_info_doc(stations):
    # A made-up station feed for the test.
    return json.dumps({"data": {"stations": stations}})


def test_history_reports(spark, sf001):
    hist = feeds.status_utilization_history_job(spark, sf001)
    rows = hist.collect()
    assert len(rows) == hist.select("batch_id", "seq", "lat", "lon").distinct().count()
    hourly = {r.hour_start: r for r in feeds.hourly_city_utilization_job(spark, sf001).collect()}
    for hour, r in hourly.items():
        sel = [x for x in rows if math.floor(x.received_at / 3600) * 3600 == hour]
        assert r.total_capacity == sum(x.capacity for x in sel)
        assert r.documents == len({x.batch_id for x in sel})
    q = feeds.approx_utilization_quantiles_job(spark, sf001).collect()
    for r in q:
        vals = sorted(x.utilization_rate for x in rows
                      if x.station_id == r.station_id and x.utilization_rate is not None)
        assert r.records == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * len(vals))


def test_latest_status_by_arrival(spark, sf001):
    recs = V.accepted_status_records(tables.status_docs(spark, sf001)).collect()
    latest = {r.station_id: (r.batch_id, r.seq) for r in feeds.latest_station_status_job(spark, sf001).collect()}
    for sid, key in latest.items():
        assert key == max((r.batch_id, r.seq) for r in recs if r.station_id == sid)


def test_approx_distinct_locations_close_to_exact(spark, sf001):
    docs = tables.weather_docs(spark, sf001).dropDuplicates(["batch_id"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    exact = {r.day: (r.n, r.req) for r in docs.groupBy(
        F.to_date(F.timestamp_seconds("received_at")).alias("day")).agg(
        F.count_distinct("latitude", "longitude").alias("n"), F.count(F.lit(1)).alias("req")).collect()}
    for r in feeds.approx_distinct_locations_job(spark, sf001).collect():
        n, req = exact[r.day]
        assert abs(r.distinct_points - n) <= 0.05 * n and r.requests == req


@pytest.mark.parametrize("sql, job", [
    (H.HOURLY_CITY_UTILIZATION_SQL, feeds.hourly_city_utilization_job),
    (H.STATION_HOUR_OF_DAY_UTILIZATION_SQL, feeds.station_hour_of_day_utilization_job),
])
def test_history_reports_match_reference_sql(spark, sf001, sql, job):
    import duckdb
    hist = feeds.status_utilization_history_job(spark, sf001).toPandas()
    con = duckdb.connect()
    con.register("status_history", hist)
    res = con.execute(sql)
    expected = sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=lambda t: tuple((x is None, str(x)) for x in t))
    got = rows_of(job(spark, sf001))
    assert_same_rows(got, expected)


def test_station_changes_between_documents(spark):
    from dockflow.operators.monitoring import station_changes
    recs = spark.createDataFrame([
        (1, 0, 0.0, "a", "A", 1.0, 1.0, 10), (1, 1, 0.0, "b", "B", 2.0, 2.0, 5),
        (1, 2, 0.0, "b", "B-late", 2.0, 2.0, 5),      # repeated in a document: first position wins
        (2, 0, 0.0, "a", "A", 1.0, 1.0, 12), (2, 1, 0.0, "b", "B", 2.0, 2.0, 5),
        (3, 0, 0.0, "b", None, 2.0, 2.5, 5), (3, 1, 0.0, "c", "C", 3.0, 3.0, 1)],
        "batch_id long, seq long, received_at double, station_id string, name string, "
        "lat double, lon double, capacity long")
    got = sorted((r.station_id, r.batch_id, r.previous_batch_id, r.previous_capacity, r.capacity,
                  r.previous_name, r.name) for r in station_changes(recs).collect())
    assert got == [("a", 2, 1, 10, 12, "A", "A"), ("b", 3, 2, 5, 5, "B", None)]


def test_landing_delays(spark):
    from dockflow.operators.monitoring import landing_delays
    from dockflow.functions.clock import LANDING_EPOCH
    landed = [(int(round(s * 1e6)) * 1024, LANDING_EPOCH + s - d, None, None, None)
              for s, d in [(10.0, 1.0), (20.0, 3.0), (30.0, 4000.0), (30.0, 4000.0)]]
    docs = spark.createDataFrame(landed, schemas.WEATHER_DOCS)
    row = landing_delays({"weather": docs}).first()
    assert (row.feed, row.documents, row.late_documents) == ("weather", 3, 1)
    assert row.max_delay == pytest.approx(4000.0, abs=1e-3)
    assert row.p50_delay == pytest.approx(3.0, abs=1e-3)
