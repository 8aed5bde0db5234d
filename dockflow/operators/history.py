"""Utilization over the landed status history.

The stored status table keeps each station's first status only; these
reports read every accepted status document instead, as a time series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.bands import precipitation_band, temperature_band
from dockflow.functions.clock import hour_of_day, hour_start, utc_date
from dockflow.operators.merge import last_per_key
from dockflow.operators.reports import city_utilization_of, utilization_rate

HISTORY_COLUMNS = ["batch_id", "seq", "received_at", "station_id", "lat", "lon", "capacity",
                   "num_docks_available", "utilization_rate"]
LATEST_COLUMNS = ["station_id", "num_bikes_available", "num_docks_available", "last_reported",
                  "batch_id", "seq", "received_at"]

# Relative accuracy of the approximate percentiles: a returned value's rank
# is within n / QUANTILE_ACCURACY of the exact one.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def status_history(records: DataFrame, info: DataFrame) -> DataFrame:
    """Every accepted status record joined to the stored stations with its id."""
    st = info.select("station_id", "lat", "lon", "capacity")
    joined = records.select("batch_id", "seq", "received_at", "station_id",
                            "num_docks_available").join(st, "station_id", "inner")
    return joined.select(*HISTORY_COLUMNS[:-1],
                         utilization_rate(F.col("capacity"), F.col("num_docks_available"))
                         .alias("utilization_rate"))


def hourly_city_utilization(history: DataFrame) -> DataFrame:
    """Capacity-weighted city utilization per UTC clock hour."""
    return (history.withColumn("hour_start", hour_start(F.col("received_at")))
            .groupBy("hour_start")
            .agg(F.count_distinct("batch_id").alias("documents"),
                 F.sum(F.col("capacity") - F.col("num_docks_available")).cast("bigint")
                 .alias("total_bikes_used"),
                 F.sum("capacity").cast("bigint").alias("total_capacity"))
            .withColumn("city_utilization_rate",
                        F.try_divide(F.col("total_bikes_used").cast("double"),
                                     F.col("total_capacity").cast("double"))))


def station_hour_of_day_utilization(history: DataFrame) -> DataFrame:
    """Mean utilization of each station per UTC hour of day."""
    return (history.withColumn("hour", hour_of_day(F.col("received_at")))
            .groupBy("station_id", "hour")
            .agg(F.avg("utilization_rate").alias("avg_utilization"),
                 F.count(F.lit(1)).alias("records")))


def latest_station_status(records: DataFrame) -> DataFrame:
    """Each station's record from the latest landed document (highest
    batch_id, then seq): arrival order, not last_reported."""
    return last_per_key(records, ["station_id"], [F.col("batch_id"), F.col("seq")], LATEST_COLUMNS)


def current_city_utilization(latest: DataFrame, info: DataFrame) -> DataFrame:
    st = info.select("station_id", "capacity")
    joined = latest.select("station_id", "num_docks_available").join(st, "station_id", "inner")
    return city_utilization_of(joined)


def approx_utilization_quantiles(history: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each station's utilization."""
    rated = history.where(F.col("utilization_rate").isNotNull())
    q = F.percentile_approx("utilization_rate", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rated.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("station_id", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_locations(weather_docs: DataFrame) -> DataFrame:
    """Per UTC day, the approximate number of distinct requested point texts
    and the exact number of requests, to size the per-point fetch cache."""
    reqs = (weather_docs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("batch_id", "received_at", "latitude", "longitude")
            .dropDuplicates(["batch_id"]))
    return (reqs.withColumn("day", utc_date(F.col("received_at")))
            .groupBy("day")
            .agg(F.approx_count_distinct(F.struct("latitude", "longitude"), DISTINCT_RSD)
                 .alias("distinct_points"),
                 F.count(F.lit(1)).alias("requests")))


def station_outages(records: DataFrame) -> DataFrame:
    """Periods in which a station had no bike (kind ``empty``) or no free dock
    (``full``): the longest runs of such records in fetch order.

    A period ends with the station's next record; ``ended_at`` is NULL while it
    is still open. A station that a document repeats counts with its last
    record there.
    """
    counts = ["num_bikes_available", "num_docks_available"]
    rows = last_per_key(records, ["batch_id", "station_id"], [F.col("seq")],
                        ["batch_id", "station_id", "received_at", *counts])
    in_order = Window.partitionBy("station_id").orderBy("received_at", "batch_id")
    placed = rows.withColumn("place", F.row_number().over(in_order)) \
        .withColumn("next_at", F.lead("received_at").over(in_order))
    kinds = F.array_compact(F.array(F.when(F.col(counts[0]) == 0, F.lit("empty")),
                                    F.when(F.col(counts[1]) == 0, F.lit("full"))))
    out = placed.withColumn("kind", F.explode(kinds))
    # Within a run, the place among all records and among those of the kind
    # grow together.
    run = F.col("place") - F.row_number().over(Window.partitionBy("station_id", "kind").orderBy("place"))
    return (out.withColumn("run", run).groupBy("station_id", "kind", "run")
            .agg(F.min_by("batch_id", "place").alias("first_batch_id"),
                 F.min("received_at").alias("started_at"),
                 F.max_by("next_at", "place").alias("ended_at"),
                 F.count(F.lit(1)).alias("documents"))
            .drop("run"))


def ridership_by_weather(records: DataFrame, weather: DataFrame, max_gap: float) -> DataFrame:
    """Bikes taken and returned per kind of weather, from the changes between a
    station's successive records at most ``max_gap`` seconds apart.

    ``weather`` holds the weather of the later record (batch_id, seq,
    temperature, precipitation), once for each stored station of its id. Rides
    that cancel out between two records stay unseen.
    """
    rows = last_per_key(records, ["batch_id", "station_id"], [F.col("seq")],
                        ["batch_id", "station_id", "seq", "received_at", "num_bikes_available"])
    before = Window.partitionBy("station_id").orderBy("received_at", "batch_id")
    intervals = rows.select(
        "batch_id", "seq", (F.col("received_at") - F.lag("received_at").over(before)).alias("seconds"),
        (F.col("num_bikes_available") - F.lag("num_bikes_available").over(before)).alias("change")) \
        .where(F.col("seconds") <= float(max_gap))
    bands = [temperature_band(F.col("temperature")).alias("temp_range"), precipitation_band(F.col("precipitation")).alias("precip_range")]
    return intervals.join(weather, ["batch_id", "seq"]).groupBy(*bands).agg(
        F.count("*").alias("intervals"), (F.sum("seconds") / 3600).alias("station_hours"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_taken"),
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("bikes_returned")) \
        .withColumn("taken_per_hour", F.try_divide("bikes_taken", "station_hours"))


def with_latest_reading(history: DataFrame, readings: DataFrame, max_age: float) -> DataFrame:
    """``history`` with ``reading``: the last weather reading fetched at the
    row's exact point up to its ``received_at`` and at most ``max_age`` seconds
    before, NULL if there is none.

    Both sides are cut into periods of ``max_age``, and a reading goes to its
    own period and the next one. So one point's readings spread over many
    groups, and each row still meets every reading that may count.
    """
    width = max(float(max_age), 1.0)
    period = lambda t: F.floor(F.col(t) / width)
    reading = F.struct("timestamp", F.col("batch_id").alias("weather_batch_id"),
                       "temperature", "precipitation", "wind_speed", "clouds")
    weather = readings.select("lat", "lon", F.explode(F.array(period("timestamp"), period("timestamp") + 1)).alias("period"),
                              F.col("timestamp").alias("at"), F.col("batch_id").alias("id"), reading.alias("reading"))
    rows = history.select("lat", "lon", period("received_at").alias("period"),
                          F.col("received_at").alias("at"), F.struct(*history.columns).alias("row"))
    before = Window.partitionBy("lat", "lon", "period").orderBy("at", F.col("row").isNotNull(), "id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = rows.unionByName(weather, allowMissingColumns=True) \
        .withColumn("reading", F.last("reading", ignorenulls=True).over(before)).where("row is not null")
    fresh = F.col("at") - F.col("reading.timestamp") <= float(max_age)
    return met.select("row.*", F.when(fresh, F.col("reading")).alias("reading"))


# Reference SQL (DuckDB) for the history reports, over a view
# ``status_history`` holding the rows of ``status_history``.
HOURLY_CITY_UTILIZATION_SQL = """
SELECT CAST(floor(received_at / 3600) * 3600 AS BIGINT) AS hour_start,
       count(DISTINCT batch_id) AS documents,
       CAST(sum(capacity - num_docks_available) AS BIGINT) AS total_bikes_used,
       CAST(sum(capacity) AS BIGINT) AS total_capacity,
       CAST(sum(capacity - num_docks_available) AS DOUBLE) / NULLIF(sum(capacity), 0)
         AS city_utilization_rate
FROM status_history GROUP BY 1
"""

STATION_HOUR_OF_DAY_UTILIZATION_SQL = """
SELECT station_id, CAST(floor(received_at / 3600) % 24 AS INTEGER) AS hour,
       avg(utilization_rate) AS avg_utilization, count(*) AS records
FROM status_history GROUP BY 1, 2
"""
