"""Jobs over the landed feed documents of a tables folder.

Decoding, validation, batch verdicts, status history reports, message
publishing and the two feed services. Each ``*_job`` takes a session and a
tables folder and returns a lazy DataFrame (jobs that publish write their
messages first and return what the sink holds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.jsonv import keep_rows
from dockflow.operators import decode as D
from dockflow.operators import history as H
from dockflow.operators import publish as P
from dockflow.operators import thinning as TH
from dockflow.operators import validate as V
from dockflow.operators.merge import keep_last_per_location, new_stations, union_evolving
from dockflow.session import work_dir
from dockflow.sources import schemas, tables


def feed_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.feed_discovery(tables.discovery_docs(spark, tables_dir))


def decode_station_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_station_info(tables.info_docs(spark, tables_dir))


def decode_station_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_station_status(tables.status_docs(spark, tables_dir))


def decode_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_weather(tables.weather_docs(spark, tables_dir))


def validate_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_coordinates(tables.weather_docs(spark, tables_dir))


def validate_weather_job(spark: SparkSession, tables_dir: str, now: float | None = None) -> DataFrame:
    return V.validate_weather(tables.weather_docs(spark, tables_dir), now)


def filter_fresh_job(spark: SparkSession, tables_dir: str, now: float | None = None) -> DataFrame:
    return V.filter_fresh(tables.weather_docs(spark, tables_dir), now)


def validate_station_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_station_info(tables.info_docs(spark, tables_dir))


def validate_station_status_job(spark: SparkSession, tables_dir: str,
                                require_last_reported: bool = True) -> DataFrame:
    return V.validate_station_status(tables.status_docs(spark, tables_dir), require_last_reported)


def reject_bad_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.reject_bad_batches(tables.info_docs(spark, tables_dir),
                                tables.status_docs(spark, tables_dir))


def rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rejection_summary(tables.info_docs(spark, tables_dir),
                               tables.status_docs(spark, tables_dir),
                               tables.weather_docs(spark, tables_dir))


def new_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = V.accepted_info_records(tables.info_docs(spark, tables_dir))
    return new_stations(recs, tables.stations_info(spark, tables_dir)).select(
        "batch_id", "seq", "station_id", "name", "lat", "lon", "capacity")


def union_evolving_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = V.accepted_status_records(tables.status_docs(spark, tables_dir),
                                     require_last_reported=False)
    return union_evolving(tables.stations_status(spark, tables_dir),
                          recs.select(*schemas.STATION_STATUS_COLUMNS))


def keep_last_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_last_per_location(V.valid_points(tables.weather_docs(spark, tables_dir)))


def preview_document_stations_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stations of every accepted information document."""
    recs = V.accepted_info_records(tables.info_docs(spark, tables_dir))
    return recs.where(F.col("seq") < n).select(
        "batch_id", "seq", "station_id", "name", "lat", "lon", "capacity")


# -- status history ---------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = V.accepted_status_records(tables.status_docs(spark, tables_dir))
    return H.status_history(recs, tables.stations_info(spark, tables_dir))


def status_utilization_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def hourly_city_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hourly_city_utilization(_history(spark, tables_dir))


def station_hour_of_day_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.station_hour_of_day_utilization(_history(spark, tables_dir))


def approx_utilization_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_utilization_quantiles(_history(spark, tables_dir))


def latest_station_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_station_status(V.accepted_status_records(tables.status_docs(spark, tables_dir)))


def station_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.station_outages(V.accepted_status_records(tables.status_docs(spark, tables_dir)))


def current_city_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_station_status_job(spark, tables_dir)
    return H.current_city_utilization(latest, tables.stations_info(spark, tables_dir))


def approx_distinct_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_distinct_locations(tables.weather_docs(spark, tables_dir))


# -- thinning ---------------------------------------------------------------

def thinning_candidates(weather_docs: DataFrame) -> DataFrame:
    """Requests the fetch cache sees: latitude and longitude non-empty and
    numeric (range is checked later), each landed batch once."""
    checked = V.with_coordinate_checks(
        weather_docs.select("batch_id", "received_at", "latitude", "longitude"))
    err = F.col("coordinate_error")
    return (keep_rows(checked, err.isNull() | err.startswith("range:"))
            .select("batch_id", "received_at", "latitude", "longitude")
            .dropDuplicates(["batch_id"]))


def thin_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = thinning_candidates(tables.weather_docs(spark, tables_dir))
    return TH.thin_by_interval(cands, ["latitude", "longitude"]).select(
        "batch_id", "latitude", "longitude", "received_at")


# -- publishing -------------------------------------------------------------

def _publish_and_read(spark: SparkSession, messages: DataFrame, sink: dict | None,
                      purpose: str) -> DataFrame:
    """Write messages to ``sink`` (a folder under the shared folder when not
    given) and return what was published there, when it can be read back."""
    if sink is None:
        sink = {"format": "json", "path": work_dir(spark, purpose)}
    P.write_messages(messages, sink)
    if sink.get("format") == "kafka":
        return messages.select("topic", "value")
    return spark.read.schema("value STRING, topic STRING").json(sink["path"]).select("topic", "value")


def publish_station_info_job(spark: SparkSession, tables_dir: str, sink: dict | None = None) -> DataFrame:
    msgs = P.station_messages(tables.info_docs(spark, tables_dir), P.TOPIC_INFO)
    return _publish_and_read(spark, msgs, sink, "publish_station_info")


def publish_station_status_job(spark: SparkSession, tables_dir: str, sink: dict | None = None) -> DataFrame:
    msgs = P.station_messages(tables.status_docs(spark, tables_dir), P.TOPIC_STATUS)
    return _publish_and_read(spark, msgs, sink, "publish_station_status")


def publish_weather_job(spark: SparkSession, tables_dir: str, sink: dict | None = None) -> DataFrame:
    msgs = P.weather_messages(tables.weather_docs(spark, tables_dir))
    return _publish_and_read(spark, msgs, sink, "publish_weather")


def export_json_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each document's record array as JSON files and read them back."""
    out = out_dir or work_dir(spark, "json_records")
    P.json_record_arrays(tables.info_docs(spark, tables_dir)).write.json(out)
    return spark.read.schema("batch_id BIGINT, records STRING").json(out)


def scan_json_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station records read back from the exported JSON arrays."""
    return D.scan_record_arrays(export_json_records_job(spark, tables_dir))


def weather_service_publish_job(spark: SparkSession, tables_dir: str,
                                sink: dict | None = None) -> DataFrame:
    """The weather feed service: guard the request, thin repeated fetches of
    a point to one per five minutes, publish the kept readings."""
    docs = tables.weather_docs(spark, tables_dir)
    kept = TH.thin_by_interval(thinning_candidates(docs), ["latitude", "longitude"])
    # Messages are a fraction of the payloads, so they go through the join.
    messages = P.weather_messages(docs).join(kept.select("batch_id"), "batch_id", "left_semi").select("topic", "value")
    return _publish_and_read(spark, messages, sink, "weather_service")


def _thinned_docs(docs: DataFrame) -> DataFrame:
    slim = docs.select("batch_id", "received_at", "source").dropDuplicates(["batch_id"])
    kept = TH.thin_by_interval(slim, ["source"])
    return docs.join(kept.select("batch_id"), "batch_id", "left_semi")


def station_service_publish_job(spark: SparkSession, tables_dir: str,
                                sink: dict | None = None) -> DataFrame:
    """The station feed service: thin each feed's documents to one per five
    minutes, decode them and publish their records on the station topics."""
    info = _thinned_docs(tables.info_docs(spark, tables_dir))
    status = _thinned_docs(tables.status_docs(spark, tables_dir))
    msgs = (P.station_messages(info, P.TOPIC_INFO).select("topic", "value")
            .unionByName(P.station_messages(status, P.TOPIC_STATUS).select("topic", "value")))
    return _publish_and_read(spark, msgs, sink, "station_service")


# -- monitoring -------------------------------------------------------------

def feed_landing_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delay per feed and day, to watch documents that land late."""
    from dockflow.operators.monitoring import landing_delays
    return landing_delays({
        "discovery": tables.discovery_docs(spark, tables_dir),
        V.FEED_INFO: tables.info_docs(spark, tables_dir),
        V.FEED_STATUS: tables.status_docs(spark, tables_dir),
        V.FEED_WEATHER: tables.weather_docs(spark, tables_dir),
    })


def station_capacity_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose name, coordinates or capacity changed between the
    accepted information documents that list them."""
    from dockflow.operators.monitoring import station_changes
    return station_changes(V.accepted_info_records(tables.info_docs(spark, tables_dir)))


def station_status_staleness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time since each station last reported, at every accepted status document."""
    from dockflow.operators.monitoring import status_staleness
    docs = tables.status_docs(spark, tables_dir)
    return status_staleness(V.accepted_status_records(docs), docs.select("batch_id", "source"))
