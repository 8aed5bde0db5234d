"""Station utilization and its relation to the weather.

Every function takes DataFrames and returns a lazy DataFrame; the reports
share one join (stations x statuses x weather) so a job that writes several
of them persists that join once.

Utilization is occupied docks over capacity, ``(capacity - free docks) /
capacity``. It is NULL for zero capacity (``try_divide``, so ANSI mode does
not fail the job) and negative when a feed reports more free docks than the
station has. Weather is attached by exact coordinates: stored readings carry
the coordinates of the station they were snapped to.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.bands import precipitation_band, temperature_band
from dockflow.functions.clock import hour_of_day
from dockflow.functions.geo import haversine_km

STATUS_JOIN_COLUMNS = ["station_id", "name", "lat", "lon", "capacity",
                       "num_bikes_available", "num_docks_available", "last_reported"]
WEATHER_MEASURES = ["temperature", "precipitation", "wind_speed", "clouds"]
STATION_WEATHER_COLUMNS = ["lat", "lon", "station_id", "name", "capacity",
                           "num_bikes_available", "num_docks_available", "last_reported",
                           "utilization_rate", *WEATHER_MEASURES, "timestamp"]
CORRELATION_COLUMNS = [f"{m}_correlation" for m in WEATHER_MEASURES]


def utilization_rate(capacity: Column, free_docks: Column) -> Column:
    """Share of docks occupied; NULL at zero capacity, never clamped."""
    return F.try_divide((capacity - free_docks).cast("double"), capacity.cast("double"))


def join_station_status(info: DataFrame, status: DataFrame) -> DataFrame:
    """Inner join on exact station id; k info rows and m status rows give k*m."""
    i = info.select("station_id", "name", "lat", "lon", "capacity")
    s = status.select("station_id", "num_bikes_available", "num_docks_available", "last_reported")
    return i.join(s, "station_id", "inner").select(*STATUS_JOIN_COLUMNS)


def station_utilization(info: DataFrame, status: DataFrame) -> DataFrame:
    j = join_station_status(info, status)
    return j.withColumn("utilization_rate",
                        utilization_rate(F.col("capacity"), F.col("num_docks_available")))


def station_utilization_report(info: DataFrame, status: DataFrame) -> DataFrame:
    return station_utilization(info, status).select("station_id", "name", "utilization_rate")


def city_utilization_of(joined: DataFrame) -> DataFrame:
    """Capacity-weighted utilization over all rows; one row, NULLs when empty."""
    agg = joined.agg(
        F.sum(F.col("capacity") - F.col("num_docks_available")).cast("bigint").alias("total_bikes_used"),
        F.sum("capacity").cast("bigint").alias("total_capacity"))
    return agg.withColumn("city_utilization_rate",
                          F.try_divide(F.col("total_bikes_used").cast("double"),
                                       F.col("total_capacity").cast("double")))


def city_utilization(info: DataFrame, status: DataFrame) -> DataFrame:
    return city_utilization_of(join_station_status(info, status))


def join_station_weather(info: DataFrame, status: DataFrame, weather: DataFrame) -> DataFrame:
    """Utilization rows with the stored reading at the station's exact point."""
    u = station_utilization(info, status)
    w = weather.select("lat", "lon", *WEATHER_MEASURES, "timestamp")
    return u.join(w, ["lat", "lon"], "inner").select(*STATION_WEATHER_COLUMNS)


def with_temperature_band(df: DataFrame) -> DataFrame:
    return df.withColumn("temp_range", temperature_band(F.col("temperature")))


def with_precipitation_band(df: DataFrame) -> DataFrame:
    return df.withColumn("precip_range", precipitation_band(F.col("precipitation")))


def utilization_by_temperature_of(sw: DataFrame) -> DataFrame:
    return (with_temperature_band(sw).groupBy("temp_range")
            .agg(F.avg("utilization_rate").alias("avg_utilization"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy("temp_range"))


def utilization_by_precipitation_of(sw: DataFrame) -> DataFrame:
    return (with_precipitation_band(sw).groupBy("precip_range")
            .agg(F.avg("utilization_rate").alias("avg_utilization"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("avg_utilization").desc_nulls_last(), F.col("precip_range").asc()))


def pearson(y: str, x: str) -> Column:
    """Pearson r over rows where both sides are non-NULL.

    Written with the regression sums and ``try_divide`` so that fewer than two
    rows or a constant side give NULL instead of failing under ANSI mode.
    """
    r = F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                     F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def weather_correlations_of(sw: DataFrame) -> DataFrame:
    return sw.agg(*[pearson("utilization_rate", m).alias(f"{m}_correlation")
                    for m in WEATHER_MEASURES])


def hourly_weather_utilization_of(sw: DataFrame) -> DataFrame:
    return (sw.withColumn("hour", hour_of_day(F.col("timestamp")))
            .groupBy("hour")
            .agg(F.avg("utilization_rate").alias("avg_utilization"),
                 *[F.avg(m).alias(f"avg_{m}") for m in WEATHER_MEASURES],
                 F.count(F.lit(1)).alias("count"))
            .orderBy("hour"))


def utilization_weather_table_of(sw: DataFrame) -> DataFrame:
    """Every station-weather row with the four correlations appended.

    The correlations are one aggregate row, attached as a scalar subquery:
    Spark evaluates it once and inlines the values, with no shuffle of the
    per-station rows.
    """
    corr = weather_correlations_of(sw).select(F.struct(*CORRELATION_COLUMNS).alias("c"))
    c = corr.scalar()
    return sw.select(*STATION_WEATHER_COLUMNS,
                     *[c.getField(name).alias(name) for name in CORRELATION_COLUMNS])


def temperature_bands(weather: DataFrame) -> DataFrame:
    return weather.select("lat", "lon", "temperature",
                          temperature_band(F.col("temperature")).alias("temp_range"))


def precipitation_bands(weather: DataFrame) -> DataFrame:
    return weather.select("lat", "lon", "precipitation",
                          precipitation_band(F.col("precipitation")).alias("precip_range"))


def preview(info: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored stations in feed order (a top-n, not a sample)."""
    return info.orderBy("batch_id", "seq", "station_id", "lat", "lon").limit(n)


def distances_to(info: DataFrame, lat0: float = 44.4949, lon0: float = 10.3426) -> DataFrame:
    """Great-circle distance from every stored station to one point."""
    return info.select("station_id", "lat", "lon",
                       haversine_km(F.col("lat"), F.col("lon"), lat0, lon0).alias("distance_km"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views stations_info, stations_status, weather_data.

JOIN_STATION_STATUS_SQL = """
SELECT i.station_id, i.name, i.lat, i.lon, i.capacity,
       s.num_bikes_available, s.num_docks_available, s.last_reported
FROM stations_info i JOIN stations_status s ON i.station_id = s.station_id
"""

STATION_UTILIZATION_SQL = f"""
SELECT *, CAST(capacity - num_docks_available AS DOUBLE) / NULLIF(capacity, 0) AS utilization_rate
FROM ({JOIN_STATION_STATUS_SQL}) j
"""

STATION_UTILIZATION_REPORT_SQL = f"""
SELECT station_id, name, utilization_rate FROM ({STATION_UTILIZATION_SQL}) u
"""

CITY_UTILIZATION_SQL = f"""
SELECT CAST(sum(capacity - num_docks_available) AS BIGINT) AS total_bikes_used,
       CAST(sum(capacity) AS BIGINT) AS total_capacity,
       CAST(sum(capacity - num_docks_available) AS DOUBLE) / NULLIF(sum(capacity), 0)
         AS city_utilization_rate
FROM ({JOIN_STATION_STATUS_SQL}) j
"""

JOIN_STATION_WEATHER_SQL = f"""
SELECT u.lat, u.lon, u.station_id, u.name, u.capacity, u.num_bikes_available,
       u.num_docks_available, u.last_reported, u.utilization_rate,
       w.temperature, w.precipitation, w.wind_speed, w.clouds, w.timestamp
FROM ({STATION_UTILIZATION_SQL}) u JOIN weather_data w ON u.lat = w.lat AND u.lon = w.lon
"""

_TEMP_BAND_SQL = """CASE WHEN temperature < 10 THEN 'Cold (< 10°C)'
            WHEN temperature >= 10 AND temperature <= 20 THEN 'Mild (10-20°C)'
            WHEN temperature > 20 AND temperature <= 30 THEN 'Warm (20-30°C)'
            ELSE 'Hot (> 30°C)' END"""

_RAIN_BAND_SQL = """CASE WHEN precipitation = 0 THEN 'No Rain'
            WHEN precipitation > 0 AND precipitation <= 2.5 THEN 'Light Rain (0-2.5mm)'
            WHEN precipitation > 2.5 AND precipitation <= 7.6 THEN 'Moderate Rain (2.5-7.6mm)'
            ELSE 'Heavy Rain (>7.6mm)' END"""

TEMPERATURE_BAND_SQL = f"""
SELECT lat, lon, temperature, {_TEMP_BAND_SQL} AS temp_range FROM weather_data
"""

PRECIPITATION_BAND_SQL = f"""
SELECT lat, lon, precipitation, {_RAIN_BAND_SQL} AS precip_range FROM weather_data
"""

UTILIZATION_BY_TEMPERATURE_SQL = f"""
SELECT {_TEMP_BAND_SQL} AS temp_range, avg(utilization_rate) AS avg_utilization,
       count(*) AS count
FROM ({JOIN_STATION_WEATHER_SQL}) sw GROUP BY 1 ORDER BY 1
"""

UTILIZATION_BY_PRECIPITATION_SQL = f"""
SELECT {_RAIN_BAND_SQL} AS precip_range, avg(utilization_rate) AS avg_utilization,
       count(*) AS count
FROM ({JOIN_STATION_WEATHER_SQL}) sw GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""


def _pearson_sql(m: str) -> str:
    return (f"regr_sxy(utilization_rate, {m}) / NULLIF(sqrt(regr_sxx(utilization_rate, {m})"
            f" * regr_syy(utilization_rate, {m})), 0)")


WEATHER_CORRELATIONS_SQL = "SELECT " + ", ".join(
    f"{_pearson_sql(m)} AS {m}_correlation" for m in WEATHER_MEASURES
) + f" FROM ({JOIN_STATION_WEATHER_SQL}) sw"

HOURLY_WEATHER_UTILIZATION_SQL = f"""
SELECT CAST(floor(timestamp / 3600) % 24 AS INTEGER) AS hour,
       avg(utilization_rate) AS avg_utilization, avg(temperature) AS avg_temperature,
       avg(precipitation) AS avg_precipitation, avg(wind_speed) AS avg_wind_speed,
       avg(clouds) AS avg_clouds, count(*) AS count
FROM ({JOIN_STATION_WEATHER_SQL}) sw GROUP BY 1 ORDER BY 1
"""

UTILIZATION_WEATHER_TABLE_SQL = f"""
SELECT sw.*, c.* FROM ({JOIN_STATION_WEATHER_SQL}) sw, ({WEATHER_CORRELATIONS_SQL}) c
"""

PREVIEW_SQL = """
SELECT * FROM stations_info ORDER BY batch_id, seq, station_id, lat, lon LIMIT 5
"""

HAVERSINE_KM_SQL = """
SELECT station_id, lat, lon,
       2 * 6371 * asin(sqrt(least(1.0,
         pow(sin(radians(44.4949 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(44.4949)) * pow(sin(radians(10.3426 - lon) / 2), 2))))
         AS distance_km
FROM stations_info
"""
