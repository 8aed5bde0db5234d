"""Analytics reports: a six-station golden case and DuckDB comparisons."""

import pytest
from pyspark.sql import functions as F

from dockflow.operators import reports as R
from dockflow.operators.regression import fit_utilization_model
from dockflow.plans import analytics as A
from dockflow.sources import schemas
from tests.helpers import assert_same_rows, duck_rows, rows_of

INFO = [("A", "Alpha", 40.70, -74.00, 20, 1, 0), ("B", "Bravo", 40.72, -73.98, 40, 1, 1),
        ("C", "Charlie", 40.74, -73.96, 10, 1, 2), ("D", "Delta", 40.76, -73.94, 0, 1, 3),
        ("E", "Echo", 40.78, -73.92, 30, 1, 4), ("F", "Foxtrot", 40.80, -73.90, 25, 1, 5)]
STATUS = [("A", 12, 5, 1704067200, 2, 0), ("B", 20, 20, 1704067200, 2, 1),
          ("C", 0, 12, 1704067200, 2, 2), ("D", 0, 0, None, 2, 3), ("E", 3, 27, 1704067200, 2, 4)]
WEATHER = [(10.0, 0.0, 2.0, 20.0, 1704067300.0, 40.70, -74.00, 5, 0),
           (20.0, 2.5, 4.0, 40.0, 1704070799.7, 40.72, -73.98, 2, 0),
           (30.0, 7.6, 6.0, 90.0, 1704070800.0, 40.74, -73.96, 3, 0),
           (30.1, 7.7, 8.0, 100.0, 1704070900.0, 40.76, -73.94, 4, 0)]


@pytest.fixture()
def golden(spark):
    info = spark.createDataFrame(INFO, schemas.STATIONS_INFO)
    status = spark.createDataFrame(STATUS, schemas.STATIONS_STATUS)
    weather = spark.createDataFrame(WEATHER, schemas.WEATHER_DATA)
    return info, status, weather


def test_city_utilization_golden(golden):
    info, status, _ = golden
    assert rows_of(R.city_utilization(info, status)) == [(36, 100, 0.36)]


def test_station_utilization_golden(golden):
    info, status, _ = golden
    got = dict((r.station_id, r.utilization_rate)
               for r in R.station_utilization(info, status).collect())
    assert got == {"A": 0.75, "B": 0.5, "C": -0.2, "D": None, "E": 0.1}


def test_band_reports_golden(golden):
    sw = R.join_station_weather(*golden)
    temp = [tuple(r) for r in R.utilization_by_temperature_of(sw).collect()]
    assert temp == [("Hot (> 30°C)", None, 1), ("Mild (10-20°C)", 0.625, 2), ("Warm (20-30°C)", -0.2, 1)]
    rain = [tuple(r) for r in R.utilization_by_precipitation_of(sw).collect()]
    assert [r[0] for r in rain] == ["No Rain", "Light Rain (0-2.5mm)",
                                    "Moderate Rain (2.5-7.6mm)", "Heavy Rain (>7.6mm)"]
    assert [r[2] for r in rain] == [1, 1, 1, 1]


def test_correlations_and_hourly_golden(golden):
    sw = R.join_station_weather(*golden)
    corr = rows_of(R.weather_correlations_of(sw))[0]
    assert corr == pytest.approx((-0.964579, -0.997413, -0.964579, -0.999703), abs=1e-6)
    hourly = rows_of(R.hourly_weather_utilization_of(sw))
    assert hourly == [(0, 0.625, 15.0, 1.25, 3.0, 30.0, 2), (1, -0.2, 30.05, 7.65, 7.0, 95.0, 2)]
    table = R.utilization_weather_table_of(sw)
    assert table.count() == 4 and len(table.columns) == 18


def test_correlations_are_null_when_undefined(spark, golden):
    info, status, weather = golden
    dry = weather.withColumn("precipitation", F.lit(0.0))
    corr = R.weather_correlations_of(R.join_station_weather(info, status, dry)).first()
    assert corr.precipitation_correlation is None
    one = R.weather_correlations_of(R.join_station_weather(info, status, weather.limit(1))).first()
    assert all(v is None for v in one)
    none = R.weather_correlations_of(R.join_station_weather(info, status, weather.limit(0))).first()
    assert all(v is None for v in none)


def test_city_utilization_empty_gives_one_null_row(spark, golden):
    info, status, _ = golden
    assert rows_of(R.city_utilization(info, status.limit(0))) == [(None, None, None)]


def test_regression_matches_least_squares(spark, sf001):
    import numpy as np
    sw = R.join_station_weather(*A._stored(spark, sf001))
    fit = fit_utilization_model(spark, sw).first()
    rows = [r for r in sw.collect() if r.utilization_rate is not None]
    x = np.array([[1, r.temperature, r.precipitation, r.wind_speed, r.clouds] for r in rows])
    y = np.array([r.utilization_rate for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit.n == len(rows)
    assert [fit.intercept, fit.coef_temperature, fit.coef_precipitation, fit.coef_wind_speed,
            fit.coef_clouds] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
    resid = y - x @ coef
    assert fit.r2 == pytest.approx(1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())), rel=1e-6)


def test_regression_null_when_not_unique(spark, golden):
    info, status, weather = golden
    fit = fit_utilization_model(spark, R.join_station_weather(info, status, weather)).first()
    assert fit.intercept is None and fit.n == 3


ORACLES = {
    "join_station_status": (A.join_station_status_job, R.JOIN_STATION_STATUS_SQL),
    "station_utilization": (A.station_utilization_job, R.STATION_UTILIZATION_SQL),
    "station_utilization_report": (A.station_utilization_report_job, R.STATION_UTILIZATION_REPORT_SQL),
    "city_utilization": (A.city_utilization_job, R.CITY_UTILIZATION_SQL),
    "join_station_weather": (A.join_station_weather_job, R.JOIN_STATION_WEATHER_SQL),
    "utilization_by_temperature": (A.utilization_by_temperature_job, R.UTILIZATION_BY_TEMPERATURE_SQL),
    "utilization_by_precipitation": (A.utilization_by_precipitation_job,
                                     R.UTILIZATION_BY_PRECIPITATION_SQL),
    "weather_correlations": (A.weather_correlations_job, R.WEATHER_CORRELATIONS_SQL),
    "hourly_weather_utilization": (A.hourly_weather_utilization_job, R.HOURLY_WEATHER_UTILIZATION_SQL),
    "utilization_weather_table": (A.utilization_weather_table_job, R.UTILIZATION_WEATHER_TABLE_SQL),
    "temperature_band": (A.temperature_band_job, R.TEMPERATURE_BAND_SQL),
    "precipitation_band": (A.precipitation_band_job, R.PRECIPITATION_BAND_SQL),
    "preview": (A.preview_job, R.PREVIEW_SQL),
    "haversine_km": (A.haversine_km_job, R.HAVERSINE_KM_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, name, sf):
    job, sql = ORACLES[name]
    tables_dir = f"{data_root}/{sf}"
    cols, expected = duck_rows(tables_dir, sql)
    got = job(spark, tables_dir)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


def test_export_csv_round_trip(spark, sf001, scratch):
    out = f"{scratch}/hourly"
    expected = rows_of(A.hourly_weather_utilization_job(spark, sf001))
    assert rows_of(A.export_csv_job(spark, sf001, out)) == expected
    # Writing again supersedes the earlier output: it stays apart, undeleted.
    assert rows_of(A.export_csv_job(spark, sf001, out)) == expected
    assert spark.read.text(f"{out}/export-000001").count() == len(expected)
    text = spark.read.text(f"{out}/export-000002").collect()
    assert len(text) == len(expected) and not text[0].value.startswith("hour")


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for name, (job, _) in ORACLES.items():
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_analytics_run_delivers_the_table_and_five_reports(spark, sf001, scratch):
    table = A.utilization_weather_table_job(spark, sf001, out_dir=f"{scratch}/out")
    assert_same_rows(rows_of(table), duck_rows(sf001, R.UTILIZATION_WEATHER_TABLE_SQL)[1])
    for name, sql in (("city_utilization", R.CITY_UTILIZATION_SQL),
                      ("utilization_by_temperature", R.UTILIZATION_BY_TEMPERATURE_SQL),
                      ("utilization_by_precipitation", R.UTILIZATION_BY_PRECIPITATION_SQL),
                      ("weather_correlations", R.WEATHER_CORRELATIONS_SQL),
                      ("hourly_weather_utilization", R.HOURLY_WEATHER_UTILIZATION_SQL)):
        assert_same_rows(rows_of(spark.read.parquet(f"{scratch}/out/{name}")), duck_rows(sf001, sql)[1])


def test_constant_utilization_has_no_r2(spark):
    from dockflow.operators.regression import fit_utilization_model
    rows = [(40.3, float(i), float(i * i % 7), float(i % 3), float(i % 5)) for i in range(20)]
    frame = spark.createDataFrame(rows, "utilization_rate double, temperature double, precipitation double, "
                                        "wind_speed double, clouds double")
    assert fit_utilization_model(spark, frame).first().r2 is None


def test_weather_object_after_white_space(spark):
    from dockflow.operators.decode import decode_weather
    frame = spark.createDataFrame([(1, 2.0, "1", "2", '\n\t {"main": {"temp": 4.5}}')],
                                  "batch_id long, received_at double, latitude string, longitude string, payload string")
    assert decode_weather(frame).first().temperature == 4.5
