"""Batch ingest: validate landed batches, snap weather, merge into versions.

Every job starts from the current version of its table in a store (or from the
stored table of the tables folder when the store has no version yet), applies
the landed batches that are new to it as if all had come in landing order, and
writes the result as a new version; nothing is written when nothing changed. The
store lives under ``store_root`` (default: a fresh folder under the cluster's
shared folder). Jobs return the table as it now stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import merge as M
from dockflow.operators import nearest as N
from dockflow.operators import validate as V
from dockflow.session import work_dir
from dockflow.sources import schemas, tables
from dockflow.sources.ledger import Ledger
from dockflow.sources.store import VersionedTable, path_exists


def _store(spark: SparkSession, store_root: str | None, name: str) -> VersionedTable:
    root = store_root or work_dir(spark, "tables")
    return VersionedTable(spark, root, name, schemas.STORED[name])


def current(spark: SparkSession, tables_dir: str, store: VersionedTable) -> DataFrame:
    """The table's current rows: its newest version, or the tables folder's."""
    found = store.read()
    return tables.read_table(spark, tables_dir, store.table) if found is None else found


# -- nearest station and snapping ------------------------------------------

def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.valid_points(tables.weather_docs(spark, tables_dir)).select("lat", "lon").distinct()


def nearest_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.nearest_station(_points(spark, tables_dir), tables.stations_info(spark, tables_dir))


def nearest_station_bounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.nearest_station_bounded(_points(spark, tables_dir),
                                     tables.stations_info(spark, tables_dir))


def snap_readings(readings: DataFrame, stations: DataFrame,
                  points: DataFrame | None = None) -> DataFrame:
    """Label valid readings with their nearest station's exact coordinates.

    The nearest station is searched once per distinct requested point
    (``points``, by default those of ``readings``; any superset gives the same
    result), then joined back to the readings; a point holding a large share
    of readings is handled by adaptive execution's skew-join splitting.
    """
    pts = (points if points is not None else readings).select("lat", "lon").distinct()
    near = N.nearest_station(pts, stations)
    return readings.join(near, ["lat", "lon"], "inner").select(
        "batch_id", "temperature", "precipitation", "wind_speed", "clouds",
        F.col("received_at").alias("timestamp"),
        F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"),
        "station_id", "distance_km")


def snap_readings_in_time(readings: DataFrame, points: DataFrame) -> DataFrame:
    """``snap_readings`` where each reading meets only the stations of its time.

    ``points`` are places with a station from the document ``entered`` on (see
    ``operators.merge.occupied_points``). Each requested point is searched once for
    its nearest stations over time; a reading takes the one that stood when it landed.
    """
    near = M.few(N.nearest_stations_in_time(readings, points).groupBy("lat", "lon").agg(
        F.collect_list(F.struct("entered", "station_lat", "station_lon")).alias("over_time")))
    stood = F.array_max(F.filter("over_time", lambda s: s["entered"] < F.col("batch_id")))
    return readings.join(near, ["lat", "lon"]).withColumn("station", stood).where("station is not null").select(
        "temperature", "precipitation", "wind_speed", "clouds", F.col("received_at").alias("timestamp"),
        F.col("station.station_lat").alias("lat"), F.col("station.station_lon").alias("lon"), "batch_id",
        F.lit(0).cast("bigint").alias("seq"))


def snap_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = tables.weather_docs(spark, tables_dir)
    # Points come from the coordinate check alone, which reads no payload.
    return snap_readings(V.valid_readings(docs), tables.stations_info(spark, tables_dir),
                         points=V.valid_points(docs))


# -- merges -----------------------------------------------------------------

def merge_parquet_job(spark: SparkSession, tables_dir: str, b: int | None = None,
                      store_root: str | None = None) -> DataFrame:
    """One merge turn: apply accepted information document ``b`` (default:
    the lowest accepted one) to the station table."""
    store = _store(spark, store_root, "stations_info")
    stored = current(spark, tables_dir, store)
    recs = V.accepted_info_records(tables.info_docs(spark, tables_dir))
    if b is None:
        b = recs.agg(F.min("batch_id")).first()[0]
        if b is None:
            return stored
    doc = recs.where(F.col("batch_id") == F.lit(b))
    if M.new_stations(doc, stored).isEmpty():
        return stored
    merged = M.merge_step(stored, doc).checkpoint()
    store.write(merged)
    return store.read()


def info_ledger(spark: SparkSession, root: str) -> Ledger:
    """The station table and the accepted records it is folded from."""
    return Ledger(spark, root, {"stations_info": schemas.STATIONS_INFO, "info_records": schemas.STATIONS_INFO})


def current_stations(spark: SparkSession, tables_dir: str, ledger: Ledger) -> DataFrame:
    """The station table of a ledger, or the tables folder's before its first."""
    return ledger.read("stations_info") if ledger.holds("stations_info") else tables.stations_info(spark, tables_dir)


def apply_info_docs(spark: SparkSession, tables_dir: str, ledger: Ledger, docs: DataFrame) -> bool:
    """Apply landed information documents to the station table; write a new
    version when they change it.

    Documents may come in any order and more than once: the accepted records
    are kept beside the table, and the station table is folded from the tables
    folder's rows and all of them in ``batch_id`` order. Both change in one
    commit, so documents applied again after a stop are not taken for known.
    """
    ledger.begin()
    known = ledger.read("info_records")
    fresh = ledger.write("info_records", V.accepted_info_records(docs).join(
        known.select("batch_id").distinct(), "batch_id", "left_anti"))
    if fresh.isEmpty():
        ledger.begin()
        return False
    before = current_stations(spark, tables_dir, ledger)
    after = M.standing(M.station_history(tables.stations_info(spark, tables_dir), ledger.read("info_records"))).checkpoint()
    changed = not after.exceptAll(before.select(*after.columns)).isEmpty()
    if changed:
        ledger.write("stations_info", after, replace=True)
    ledger.commit()
    return changed


def apply_status_docs(spark: SparkSession, tables_dir: str, store: VersionedTable,
                      docs: DataFrame) -> DataFrame | None:
    """Give every station that the tables folder has no status of its records
    in the lowest accepted document listing it, whatever order documents come
    in. Returns the rows added to the folder's (None if nothing changed)."""
    base = tables.read_table(spark, tables_dir, store.table).select(*schemas.STATION_STATUS_COLUMNS)
    stored = current(spark, tables_dir, store)
    earlier = M.new_stations(stored, base).select(*schemas.STATION_STATUS_COLUMNS)
    recs = V.accepted_status_records(docs).select(*schemas.STATION_STATUS_COLUMNS)
    added = M.apply_status_documents(base, earlier.unionByName(recs)).distinct().checkpoint()
    if added.exceptAll(earlier).isEmpty():
        return None
    store.write(base.unionByName(added))
    return added


def apply_weather_docs(spark: SparkSession, tables_dir: str, store: VersionedTable,
                       docs: DataFrame, stations: DataFrame, quarantine_dir: str) -> None:
    """Validate landed readings (now = landing time), quarantine rejected ones
    once with their first error, snap the rest to ``stations`` and keep the
    last-landed reading per station point.

    Only the last reading of a requested point can be the last of a station
    point, so the others are dropped before the nearest-station search. A
    reading applied again, or after a later one, changes nothing.
    """
    classified = V.classify_readings(docs).checkpoint()
    bad = F.col("coordinate_error").isNotNull() | F.col("reading_error").isNotNull()
    rejected = classified.where(bad).select(
        "batch_id", "received_at", "latitude", "longitude",
        F.coalesce("coordinate_error", "reading_error").alias("error"))
    if path_exists(spark, quarantine_dir):
        known = spark.read.schema(rejected.schema).parquet(quarantine_dir).select("batch_id")
        rejected = rejected.join(known, "batch_id", "left_anti").checkpoint()
    rejected.write.mode("append").parquet(quarantine_dir)
    good = classified.where(~bad)
    last = M.last_per_key(good, ["lat", "lon"], [F.col("batch_id")], good.columns)
    snapped = snap_readings(last, stations).withColumn("seq", F.lit(0).cast("bigint")).checkpoint()
    if not snapped.isEmpty():
        store.write(M.apply_weather_readings(current(spark, tables_dir, store), snapped))


def ingest_station_information_job(spark: SparkSession, tables_dir: str,
                                   store_root: str | None = None) -> DataFrame:
    """Merge accepted information documents, in landing order, into the
    station table."""
    ledger = info_ledger(spark, f"{store_root or work_dir(spark, 'tables')}/stations")
    apply_info_docs(spark, tables_dir, ledger, tables.info_docs(spark, tables_dir))
    return current_stations(spark, tables_dir, ledger)


def ingest_station_status_job(spark: SparkSession, tables_dir: str,
                              store_root: str | None = None) -> DataFrame:
    """Insert statuses of stations not yet stored; first batch wins."""
    store = _store(spark, store_root, "stations_status")
    apply_status_docs(spark, tables_dir, store, tables.status_docs(spark, tables_dir))
    return current(spark, tables_dir, store)


def ingest_weather_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Validate, snap to the stored stations and merge landed readings."""
    store = _store(spark, store_root, "weather_data")
    apply_weather_docs(spark, tables_dir, store, tables.weather_docs(spark, tables_dir),
                       tables.stations_info(spark, tables_dir),
                       quarantine_dir or work_dir(spark, "weather_quarantine"))
    return current(spark, tables_dir, store)
