"""The analytics run over the three stored tables.

``run_analytics`` builds the station-weather join once and derives the
per-station weather table and the five reports from it. When it writes them,
the shared join is persisted so the six outputs cost one scan of each table.
The ``*_job`` functions are single reports over a tables folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockflow.operators import reports as R
from dockflow.session import work_dir
from dockflow.sources import tables
from dockflow.sources.store import list_dirs


@dataclass
class AnalyticsRun:
    utilization_weather_table: DataFrame
    city_utilization: DataFrame
    utilization_by_temperature: DataFrame
    utilization_by_precipitation: DataFrame
    weather_correlations: DataFrame
    hourly_weather_utilization: DataFrame

    def outputs(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def _stored(spark: SparkSession, tables_dir: str):
    return (tables.stations_info(spark, tables_dir), tables.stations_status(spark, tables_dir),
            tables.weather_data(spark, tables_dir))


def run_analytics(spark: SparkSession, tables_dir: str) -> AnalyticsRun:
    """All analytics outputs as lazy DataFrames over one station-weather join."""
    info, status, weather = _stored(spark, tables_dir)
    sw = R.join_station_weather(info, status, weather)
    return AnalyticsRun(
        utilization_weather_table=R.utilization_weather_table_of(sw),
        city_utilization=R.city_utilization(info, status),
        utilization_by_temperature=R.utilization_by_temperature_of(sw),
        utilization_by_precipitation=R.utilization_by_precipitation_of(sw),
        weather_correlations=R.weather_correlations_of(sw),
        hourly_weather_utilization=R.hourly_weather_utilization_of(sw),
    )


def write_analytics(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write every analytics output as Parquet under ``out_dir``, where none
    of them may exist yet.

    The station-weather join is persisted for the duration of the writes so
    the five reports and the table reuse it instead of re-reading the inputs.
    """
    info, status, weather = _stored(spark, tables_dir)
    sw = R.join_station_weather(info, status, weather).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = AnalyticsRun(
            utilization_weather_table=R.utilization_weather_table_of(sw),
            city_utilization=R.city_utilization(info, status),
            utilization_by_temperature=R.utilization_by_temperature_of(sw),
            utilization_by_precipitation=R.utilization_by_precipitation_of(sw),
            weather_correlations=R.weather_correlations_of(sw),
            hourly_weather_utilization=R.hourly_weather_utilization_of(sw),
        )
        paths = {}
        for name, df in run.outputs().items():
            path = f"{out_dir.rstrip('/')}/{name}"
            df.write.parquet(path)
            paths[name] = path
        return paths
    finally:
        sw.unpersist()


HOURLY_CSV_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("avg_utilization", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("avg_precipitation", T.DoubleType()),
    T.StructField("avg_wind_speed", T.DoubleType()),
    T.StructField("avg_clouds", T.DoubleType()),
    T.StructField("count", T.LongType()),
])


def export_hourly_csv(hourly: DataFrame, out_dir: str) -> None:
    """Write the hourly report as headerless CSV, replacing earlier output.

    NULL is written as an empty field; the report is at most 25 rows, so one
    output file keeps it in hour order.
    """
    (hourly.coalesce(1).write
     .option("header", "false").option("nullValue", "").option("emptyValue", "")
     .csv(out_dir))


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOURLY_CSV_SCHEMA).option("header", "false").csv(path)


# -- single reports over a tables folder ------------------------------------

def join_station_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    info, status, _ = _stored(spark, tables_dir)
    return R.join_station_status(info, status)


def station_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    info, status, _ = _stored(spark, tables_dir)
    return R.station_utilization(info, status)


def station_utilization_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    info, status, _ = _stored(spark, tables_dir)
    return R.station_utilization_report(info, status)


def city_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    info, status, _ = _stored(spark, tables_dir)
    return R.city_utilization(info, status)


def join_station_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.join_station_weather(*_stored(spark, tables_dir))


def utilization_by_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analytics(spark, tables_dir).utilization_by_temperature


def utilization_by_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analytics(spark, tables_dir).utilization_by_precipitation


def weather_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analytics(spark, tables_dir).weather_correlations


def hourly_weather_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analytics(spark, tables_dir).hourly_weather_utilization


def utilization_weather_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver the table and the five reports, and return the table as written."""
    paths = write_analytics(spark, tables_dir, out_dir or work_dir(spark, "analytics"))
    return spark.read.parquet(paths["utilization_weather_table"])


def temperature_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.temperature_bands(tables.weather_data(spark, tables_dir))


def precipitation_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.precipitation_bands(tables.weather_data(spark, tables_dir))


def preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return R.preview(tables.stations_info(spark, tables_dir), n)


def haversine_km_job(spark: SparkSession, tables_dir: str,
                     lat0: float = 44.4949, lon0: float = 10.3426) -> DataFrame:
    return R.distances_to(tables.stations_info(spark, tables_dir), lat0, lon0)


def export_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hourly report as headerless CSV and return it read back.

    Every run writes the next numbered folder of ``out_dir``, which takes the
    place of the ones before it; nothing in ``out_dir`` is deleted.
    """
    out = out_dir or work_dir(spark, "hourly_weather_csv")
    exports = [int(n.removeprefix("export-")) for n in list_dirs(spark, out) if n.startswith("export-")]
    path = f"{out}/export-{max(exports, default=0) + 1:06d}"
    export_hourly_csv(run_analytics(spark, tables_dir).hourly_weather_utilization, path)
    return read_hourly_csv(spark, path)


def utilization_weather_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares model of utilization on the four weather measures."""
    from dockflow.operators.regression import fit_utilization_model
    return fit_utilization_model(spark, R.join_station_weather(*_stored(spark, tables_dir)))
