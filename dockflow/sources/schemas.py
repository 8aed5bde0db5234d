"""Declared schemas for every table the jobs read or write.

Nothing is inferred: landed payloads stay JSON text until the decoders type
them, and stored tables are read with the types below so that files written
by different runs always union cleanly.
"""

from pyspark.sql import types as T

# Landed feed documents, one row per fetched document (re-landed copies repeat
# the row exactly).
DISCOVERY_DOCS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])

INFO_DOCS = DISCOVERY_DOCS
STATUS_DOCS = DISCOVERY_DOCS

WEATHER_DOCS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.DoubleType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Stored snapshot tables.
STATIONS_INFO = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

STATIONS_STATUS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("num_bikes_available", T.LongType()),
    T.StructField("num_docks_available", T.LongType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

WEATHER_DATA = T.StructType([
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("clouds", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LANDED = {
    "discovery_docs": DISCOVERY_DOCS,
    "info_docs": INFO_DOCS,
    "status_docs": STATUS_DOCS,
    "weather_docs": WEATHER_DOCS,
}

STORED = {
    "stations_info": STATIONS_INFO,
    "stations_status": STATIONS_STATUS,
    "weather_data": WEATHER_DATA,
}

ALL_TABLES = {**LANDED, **STORED}

STATION_INFO_COLUMNS = [f.name for f in STATIONS_INFO.fields]
STATION_STATUS_COLUMNS = [f.name for f in STATIONS_STATUS.fields]
WEATHER_DATA_COLUMNS = [f.name for f in WEATHER_DATA.fields]
