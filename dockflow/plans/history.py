"""Jobs that set the landed status history against the landed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import forecast as FC
from dockflow.operators import history as H
from dockflow.operators import monitoring as M
from dockflow.operators import profiles as P
from dockflow.operators import reports as R
from dockflow.operators import validate as V
from dockflow.operators.changepoints import PENALTY, utilization_changepoints
from dockflow.operators.interpolation import interpolated_weather
from dockflow.operators.rebalancing import rebalancing_plan
from dockflow.plans.feeds import station_hour_of_day_utilization_job, status_utilization_history_job
from dockflow.plans.ingest import snap_weather_job
from dockflow.session import ensure_checkpoint_dir, work_dir
from dockflow.sources import tables

# A reading counts for as long as the freshness rule takes it.
MAX_AGE = 3600.0
# Statuses fetched before this moment (2026-06-15T00:00:00Z) train the forecast.
CUTOFF = 1781481600.0
# Statuses further apart say little about the rides between them.
MAX_GAP = 10800.0


def weather_point_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.weather_coverage(snap_weather_job(spark, tables_dir), tables.stations_info(spark, tables_dir))


def _with_weather(spark: SparkSession, tables_dir: str, max_age: float) -> DataFrame:
    history = status_utilization_history_job(spark, tables_dir).select(
        "batch_id", "seq", "received_at", "station_id", "lat", "lon", "utilization_rate")
    return H.with_latest_reading(history, snap_weather_job(spark, tables_dir), max_age)


def utilization_weather_history_job(spark: SparkSession, tables_dir: str, max_age: float = MAX_AGE,
                                    out_dir: str | None = None) -> DataFrame:
    """Write every status of the history with the weather at its time, and the
    four weather reports over these rows, as Parquet under ``out_dir``; return
    the rows as written."""
    out = out_dir or work_dir(spark, "weather-history")
    paired = _with_weather(spark, tables_dir, max_age).where("reading is not null")
    paired.select("batch_id", "seq", "received_at", "station_id", "lat", "lon", "utilization_rate",
                  "reading.weather_batch_id", "reading.timestamp", "reading.temperature", "reading.precipitation",
                  "reading.wind_speed", "reading.clouds").write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    for name, report in (("utilization_by_temperature", R.utilization_by_temperature_of),
                         ("utilization_by_precipitation", R.utilization_by_precipitation_of),
                         ("weather_correlations", R.weather_correlations_of),
                         ("hourly_weather_utilization", R.hourly_weather_utilization_of)):
        report(rows).write.parquet(f"{out}/{name}")
    return rows


def utilization_forecast_job(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF,
                             model_dir: str | None = None) -> DataFrame:
    """Fit the forecast to the statuses before ``cutoff``, save it, and set the
    saved model's forecast of every later status beside what happened."""
    ensure_checkpoint_dir(spark)
    path = f"{model_dir or work_dir(spark, 'forecast')}/model"
    rows = FC.with_factors(_with_weather(spark, tables_dir, MAX_AGE)).where("utilization_rate is not null").checkpoint()
    FC.fit(rows.where(F.col("received_at") < cutoff)).write.parquet(path)
    return FC.forecast(rows.where(F.col("received_at") >= cutoff), spark.read.parquet(path)).select(
        "batch_id", "seq", "received_at", "station_id", "lat", "lon", "utilization_rate", "predicted_utilization")


def ridership_by_weather_job(spark: SparkSession, tables_dir: str, max_gap: float = MAX_GAP) -> DataFrame:
    records = V.accepted_status_records(tables.status_docs(spark, tables_dir))
    paired = _with_weather(spark, tables_dir, MAX_AGE).where("reading is not null") \
        .select("batch_id", "seq", "reading.temperature", "reading.precipitation")
    return H.ridership_by_weather(records, paired, max_gap)


def interpolated_weather_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return interpolated_weather(V.valid_readings(tables.weather_docs(spark, tables_dir)), tables.stations_info(spark, tables_dir), k)


def rebalancing_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = tables.status_docs(spark, tables_dir)
    return rebalancing_plan(V.accepted_status_records(docs), docs.select("batch_id", "source"), tables.stations_info(spark, tables_dir))


def station_profiles_job(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Cluster the stations by their typical day. The curves, the clusters and
    their mean curves are written as Parquet under ``out_dir``; returns the
    cluster of each station as written."""
    out = out_dir or work_dir(spark, "profiles")
    P.daily_curves(station_hour_of_day_utilization_job(spark, tables_dir)).write.parquet(f"{out}/curves")
    stations, clusters = P.station_profiles(spark.read.schema(P.CURVES).parquet(f"{out}/curves"), k)
    clusters.write.parquet(f"{out}/clusters")
    stations.write.parquet(f"{out}/stations")
    return spark.read.schema(stations.schema).parquet(f"{out}/stations")


def utilization_changepoints_job(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    return utilization_changepoints(status_utilization_history_job(spark, tables_dir), penalty)
