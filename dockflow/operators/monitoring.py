"""Feed-quality monitoring: landing delays, station attribute changes, stations
that stopped reporting, and stations without weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.clock import landing_time, utc_date
from dockflow.operators.history import QUANTILE_ACCURACY
from dockflow.operators.merge import last_per_key
from dockflow.session import ensure_checkpoint_dir

# A document landing more than this long after it was fetched fails the
# freshness rule of the weather checks.
LATE_SECONDS = 3600.0
DOCUMENT_BLOCKS = 64

DELAY_COLUMNS = ["feed", "day", "documents", "late_documents", "p50_delay", "p90_delay",
                 "max_delay"]
CHANGE_COLUMNS = ["station_id", "batch_id", "previous_batch_id", "name", "previous_name",
                  "lat", "previous_lat", "lon", "previous_lon", "capacity", "previous_capacity"]


def landing_delays(landed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and UTC day of landing: documents landed, how many landed
    more than an hour after they were fetched, and approximate median and
    90th percentile of the delay (landing time minus fetch time, seconds).

    ``landed`` maps a feed name to its landed table; each document counts once.
    """
    parts = []
    for feed, docs in landed.items():
        parts.append(docs.select(F.lit(feed).alias("feed"), "batch_id", "received_at")
                     .dropDuplicates(["batch_id"]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    landed_at = landing_time(F.col("batch_id"))
    delays = rows.select("feed", utc_date(landed_at).alias("day"),
                         (landed_at - F.col("received_at")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (delays.groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("late_documents"),
                 q.alias("_q"), F.max("delay").alias("max_delay"))
            .select("feed", "day", "documents", "late_documents",
                    F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p90_delay"), "max_delay"))


def station_changes(records: DataFrame) -> DataFrame:
    """Stations whose name, coordinates or capacity differ from their record
    in the previous accepted information document listing them.

    A station listed twice in one document is taken at its first position.
    The comparison needs each station's documents in order, so rows are
    grouped by station: one row per document that lists it.
    """
    per_doc = last_per_key(records.withColumn("_neg_seq", -F.col("seq")),
                           ["station_id", "batch_id"], [F.col("_neg_seq")],
                           ["station_id", "batch_id", "name", "lat", "lon", "capacity"])
    w = Window.partitionBy("station_id").orderBy("batch_id")
    prev = per_doc.select(
        "*", *[F.lag(c).over(w).alias(f"previous_{c}") for c in ("batch_id", "name", "lat", "lon",
                                                                  "capacity")])
    changed = F.lit(False)
    for c in ("name", "lat", "lon", "capacity"):
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    return prev.where(F.col("previous_batch_id").isNotNull() & changed).select(*CHANGE_COLUMNS)


def status_staleness(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Per status document and station, the time since the station last
    reported, to find stations that stopped reporting.

    A document has a row for every station that its feed (``sources``:
    ``batch_id``, ``source``) has listed up to its fetch, so a station that
    vanished stays visible (``listed`` is false). ``last_reported`` is the
    greatest value seen so far; an older one in a newer document does not
    lower it.
    """
    listed = records.join(sources.distinct(), "batch_id").groupBy("source", "batch_id", "received_at", "station_id") \
        .agg(F.max("last_reported").alias("reported"))
    docs = listed.select("source", "batch_id", "received_at").distinct()
    known = listed.groupBy("source", "station_id").agg(F.min("received_at").alias("first_at"))
    # Every document meets every station of its feed, so the documents of a feed
    # are dealt into blocks and its stations go to each.
    block = F.pmod(F.xxhash64("batch_id"), F.lit(DOCUMENT_BLOCKS)).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(DOCUMENT_BLOCKS - 1)))
    rows = docs.withColumn("block", block).join(known.select("*", blocks.alias("block")), ["source", "block"]) \
        .where("received_at >= first_at").drop("block") \
        .join(listed.select("batch_id", "station_id", "reported", F.lit(True).alias("listed")),
              ["batch_id", "station_id"], "left")
    # The default frame takes in all documents fetched at the same moment.
    so_far = Window.partitionBy("source", "station_id").orderBy("received_at")
    return rows.select("batch_id", "station_id", "received_at", F.coalesce("listed", F.lit(False)).alias("listed"),
                       F.max("reported").over(so_far).alias("last_reported")) \
        .withColumn("seconds_since_report", F.col("received_at") - F.col("last_reported"))


def weather_coverage(snapped: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and UTC day, the number of weather readings snapped to the
    station and their mean distance, to find stations without weather of their
    own. Every station has a row for each day on which any has a reading."""
    ensure_checkpoint_dir(snapped.sparkSession)
    counted = snapped.groupBy("lat", "lon", utc_date(F.col("timestamp")).alias("day")) \
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("distance_km").alias("mean_distance_km")).checkpoint()
    days = counted.agg(F.collect_set("day")).scalar()
    return stations.select("lat", "lon", "station_id", F.explode(days).alias("day")) \
        .join(counted, ["lat", "lon", "day"], "left") \
        .select("lat", "lon", "station_id", "day", F.coalesce("readings", F.lit(0)).alias("readings"), "mean_distance_km")
