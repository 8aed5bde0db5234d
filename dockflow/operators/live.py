"""The utilization and weather reports as of many moments at once.

A version of the reports shows what had landed up to one document. Successive
versions share nearly all of their rows, so none is computed by itself: each
station's row of the joined tables holds from one version to another, it counts
for the reports from the first on and is taken back at the second, and running
sums over the versions give every report. The work grows with the changes, not
with versions times stations. Sums are decimal, so taking back leaves nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.bands import precipitation_band, temperature_band
from dockflow.functions.clock import hour_of_day
from dockflow.operators.reports import WEATHER_MEASURES, utilization_rate

SUMS = ["n", "k", "u", "x", "uu", "xx", "ux"]
# A sum that is not whole; its rounding is far below what reports tell apart.
_EXACT = "decimal(32,12)"
_LEAST_VARIANCE = 1e-9
_HOUR_OF_IDS = 3_600_000_000 * 1024


def _first_version(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version``, the first of ``versions`` at or after the landed id
    ``at``; changes after the last version drop out. Only changes and versions
    that landed in the same hour meet."""
    rows = changes.select("at", F.struct(*changes.columns).alias("row")).unionByName(
        versions.select(F.col("batch_id").alias("at"), F.col("batch_id").alias("version")), allowMissingColumns=True) \
        .withColumn("hour", F.floor(F.col("at") / _HOUR_OF_IDS))
    backwards = lambda order: order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = backwards(Window.partitionBy("hour").orderBy(F.desc("at"), F.col("row").isNotNull()))
    hours = rows.groupBy("hour").agg(F.min("version").alias("first"))
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.last("first", ignorenulls=True).over(later).alias("later"))
    return rows.withColumn("version", F.last("version", ignorenulls=True).over(here)).where("row is not null") \
        .join(hours, "hour").select("row.*", F.coalesce("version", "later").alias("version")).where("version is not null")


def _segments(stations: DataFrame, statuses: DataFrame, readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of stations, latest statuses and latest weather joined, with the
    versions they hold from (``version``) and up to (``until``, null: still)."""
    place = F.struct("station_id", "lat", "lon", F.coalesce("entered", F.lit(-1)).alias("entered"), "capacity")
    rows = stations.select(place.alias("place"), "left")
    opened = _first_version(rows.select("place", F.col("place.entered").alias("at")), versions)
    closed = _first_version(rows.where("left is not null").select("place", F.col("left").alias("at")), versions)
    places = opened.select("place", "place.station_id", "place.lat", "place.lon")
    newest = lambda df, keys, value, order: _first_version(df.withColumn("at", F.col("batch_id")), versions) \
        .groupBy(*keys, "version").agg(F.max_by(value, F.struct(*order)).alias("value"))
    docks = newest(statuses, ["station_id"], F.col("num_docks_available"), ["batch_id", "seq"])
    weather = newest(readings, ["lat", "lon"], F.struct(*WEATHER_MEASURES, "timestamp"), ["batch_id", "seq"])
    changes = [opened.select("place", "version", F.lit(True).alias("open")),
               closed.select("place", "version", F.lit(False).alias("open")),
               docks.join(places, "station_id").select("place", "version", F.col("value").alias("docks")),
               weather.join(places, ["lat", "lon"]).select("place", "version", F.col("value").alias("weather"))]
    timeline = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes).groupBy("place", "version").agg(
        F.min("open").alias("open"), F.max("docks").alias("docks"), F.first("weather", ignorenulls=True).alias("weather"))
    order = Window.partitionBy("place").orderBy("version")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.select("place", "version", F.lead("version").over(order).alias("until"),
                           *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("open", "docks", "weather")]) \
        .where("open and docks is not null")


def _entry(report: str, band: Column, k: Column, u: Column, x: Column | None = None) -> Column:
    """What one row adds to the sums of a report: rows, rows with values, and
    the sums of the values and of their products."""
    x = F.lit(0.0) if x is None else x
    exact = lambda c, name: F.when(k, c).otherwise(0.0).cast(_EXACT).alias(name)
    return F.struct(F.lit(report).alias("report"), band.cast("string").alias("band"), F.lit(1).cast("long").alias("n"),
                    k.cast("long").alias("k"), exact(u, "u"), exact(x, "x"), exact(u * u, "uu"), exact(x * x, "xx"), exact(u * x, "ux"))


def report_versions(stations: DataFrame, statuses: DataFrame, readings: DataFrame, versions: DataFrame) -> DataFrame:
    """All reports of every version: batch_id, report, band, value and count.

    ``stations`` is a ``merge.station_history``, ``statuses`` are accepted status
    records, ``readings`` weather at station points, and ``versions`` holds the
    ``batch_id`` of each version. The city's share and the correlations are there
    in every version, null where undefined; a band only while it has rows.
    """
    rows = _segments(stations, statuses, readings, versions)
    capacity, weather = F.col("place.capacity"), lambda c: F.col(f"weather.{c}")
    u = utilization_rate(capacity, F.col("docks"))
    rated = u.isNotNull()
    city = _entry("city", F.lit("all"), F.lit(True), (capacity - F.col("docks")).cast("double"), capacity.cast("double"))
    of_weather = [_entry("temperature", temperature_band(weather("temperature")), rated, u),
                  _entry("precipitation", precipitation_band(weather("precipitation")), rated, u),
                  _entry("hour", hour_of_day(weather("timestamp")), rated, u),
                  *[_entry("correlation", F.lit(m), rated & weather(m).isNotNull(), u, weather(m)) for m in WEATHER_MEASURES]]
    entries = F.when(F.col("weather").isNull(), F.array(city)).otherwise(F.array(city, *of_weather))
    moves = F.array_compact(F.array(F.struct(F.col("version").alias("at"), F.lit(True).alias("counts")),
                                    F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), F.lit(False).alias("counts")))))
    changes = rows.select(moves.alias("moves"), F.explode(entries).alias("e")).select("e.*", F.explode("moves").alias("m")) \
        .groupBy("report", "band", F.col("m.at").alias("batch_id")) \
        .agg(*[F.sum(F.when(F.col("m.counts"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in SUMS])

    always = [("city", "all"), *[("correlation", m) for m in WEATHER_MEASURES]]
    bands = changes.select("report", "band").union(changes.sparkSession.createDataFrame(always, "report string, band string")).distinct()
    every = versions.select("batch_id").distinct().withColumn("b", F.explode(bands.agg(F.collect_list(F.struct("report", "band"))).scalar()))
    so_far = Window.partitionBy("report", "band").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = every.select("batch_id", "b.*").join(changes, ["report", "band", "batch_id"], "left") \
        .select("batch_id", "report", "band", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("double").alias(c) for c in SUMS])
    spread = lambda a, aa: F.col(aa) / F.col("k") - (F.col(a) / F.col("k")) ** 2
    defined = (F.col("k") > 1) & (spread("u", "uu") > _LEAST_VARIANCE) & (spread("x", "xx") > _LEAST_VARIANCE)
    r = (F.col("ux") / F.col("k") - F.col("u") * F.col("x") / F.col("k") ** 2) / F.sqrt(spread("u", "uu") * spread("x", "xx"))
    value = F.when(F.col("report") == "city", F.try_divide("u", "x")) \
        .when(F.col("report") != "correlation", F.try_divide("u", "k")) \
        .when(defined, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))
    return sums.where("n > 0 or report in ('city', 'correlation')") \
        .select("batch_id", "report", "band", value.alias("value"), F.col("n").cast("long").alias("count"))
