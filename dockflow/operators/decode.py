"""Decoding landed feed documents into typed rows.

Landed tables may hold a document twice (a re-landed copy repeats the row
exactly). The decoders project each document down to the few fields the jobs
use and only then drop copies, so the de-duplicating shuffle moves small
typed rows rather than raw payloads of up to megabytes.

Feed order is kept explicitly: ``posexplode`` gives each station record its
0-based position ``seq`` in the document's list.

Each payload is parsed once, in a projection of its own; field values are
then extracted and typed in later projections (see ``jsonv.typed_fields``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import jsonv as J
from dockflow.functions.text import numeric_text_to_double

INFO_KEYS = ["station_id", "name", "lat", "lon", "capacity"]
STATUS_KEYS = ["station_id", "num_bikes_available", "num_docks_available", "last_reported"]
WEATHER_PATHS = {
    "temperature": "$.main.temp",
    "wind_speed": "$.wind.speed",
    "clouds": "$.clouds.all",
}
RAIN_PATH = "$.rain['1h']"
MEASURES = ["temperature", "precipitation", "wind_speed", "clouds"]


def station_arrays(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per landed document with ``stations``, its ``data.stations``
    list as ``array<variant>`` (NULL when the payload is null, not JSON, or
    has no such array)."""
    v = J.parse(F.col("payload"))
    return docs.select("batch_id", "received_at", *carry,
                       J.get_array(v, "$.data.stations").alias("stations"))


def explode_records(arrays: DataFrame, *carry: str) -> DataFrame:
    """One row per list element: ``seq`` (0-based position) and ``r`` (variant)."""
    # posexplode gives no row for a NULL list, so no filter is needed.
    return (arrays
            .select("batch_id", "received_at", *carry,
                    F.posexplode("stations").alias("seq", "r"))
            .withColumn("seq", F.col("seq").cast("bigint")))


def typed_records(records: DataFrame, keys: list[str], carry: list[str],
                  keep_variants: bool = False) -> DataFrame:
    """Type the given keys of each record variant ``r``."""
    return J.typed_fields(records, {k: J.get(F.col("r"), f"$.{k}") for k in keys}, carry,
                          keep_variants)


def id_text(name: str) -> Column:
    """A station id: a JSON string as is, or a JSON integer in decimal."""
    k = F.col(f"{name}_kind")
    return (F.when(k == "string", F.col(f"{name}_str"))
            .when(k == "integer", F.col(f"{name}_int").cast("string")))


def coordinate(name: str) -> Column:
    """A JSON number, or a string that reads as a number, as a double."""
    k = F.col(f"{name}_kind")
    return (F.when(k.isin("integer", "number"), F.col(f"{name}_num"))
            .when(k == "string", numeric_text_to_double(F.col(f"{name}_str"))))


def info_columns() -> list[Column]:
    return [id_text("station_id").alias("station_id"),
            F.col("name_str").alias("name"),
            coordinate("lat").alias("lat"),
            coordinate("lon").alias("lon"),
            F.col("capacity_int").alias("capacity")]


def status_columns() -> list[Column]:
    return [id_text("station_id").alias("station_id"),
            F.col("num_bikes_available_int").alias("num_bikes_available"),
            F.col("num_docks_available_int").alias("num_docks_available"),
            F.col("last_reported_int").alias("last_reported")]


def decode_station_info(info_docs: DataFrame) -> DataFrame:
    """One typed row per station record of each distinct document, feed order."""
    recs = explode_records(station_arrays(info_docs))
    typed = typed_records(recs, INFO_KEYS, ["batch_id", "seq", "received_at"])
    return (typed.select("batch_id", "seq", "received_at", *info_columns())
            .dropDuplicates(["batch_id", "seq"]))


def scan_record_arrays(replies: DataFrame) -> DataFrame:
    """Typed station records of the station service's replies (``batch_id``,
    ``records``: JSON text of an array, or of one record alone), with each
    record's position ``seq``. Text that is not JSON gives no rows."""
    parsed = replies.select("batch_id", J.parse(F.col("records")).alias("v"))
    one = F.schema_of_variant("v").startswith("OBJECT")
    listed = F.when(one, F.array("v")).otherwise(J.get_array(F.col("v"), "$"))
    recs = parsed.select("batch_id", F.posexplode(listed).alias("seq", "r"))
    return typed_records(recs, INFO_KEYS, ["batch_id", "seq"]).select(
        "batch_id", F.col("seq").cast("bigint").alias("seq"), *info_columns())


def decode_station_status(status_docs: DataFrame) -> DataFrame:
    """One typed row per status record of each distinct document, feed order."""
    recs = explode_records(station_arrays(status_docs))
    typed = typed_records(recs, STATUS_KEYS, ["batch_id", "seq", "received_at"])
    return (typed.select("batch_id", "seq", "received_at", *status_columns())
            .dropDuplicates(["batch_id", "seq"]))


def feed_discovery(discovery_docs: DataFrame) -> DataFrame:
    """URLs of the station information and status feeds of each discovery
    document: the first ``data.en.feeds`` element with that exact name."""
    parsed = discovery_docs.select(
        "batch_id", "source", J.get_array(J.parse(F.col("payload")), "$.data.en.feeds").alias("feeds"))

    def first_url(name: str) -> Column:
        hits = F.filter(F.col("feeds"), lambda f: J.as_string(J.get(f, "$.name")) == F.lit(name))
        return F.try_variant_get(F.get(hits, 0), "$.url", "string")

    return (parsed.select(
        "batch_id", "source",
        first_url("station_information").alias("station_information_url"),
        first_url("station_status").alias("station_status_url"))
        .dropDuplicates(["batch_id"]))


def typed_weather(weather_docs: DataFrame, keep_variants: bool = False) -> DataFrame:
    """Landed weather documents with ``is_object`` and the four measure paths
    typed (``temperature``, ``wind_speed``, ``clouds`` and ``rain`` for
    ``rain.1h``), one row per landed row (copies not yet dropped)."""
    carry = ["batch_id", "received_at", "latitude", "longitude"]
    s0 = weather_docs.select(*carry, F.ltrim(F.col("payload"), F.lit(" \t\r\n")).startswith("{").alias("_starts"),
                             J.parse(F.col("payload")).alias("_p"))
    s1 = s0.select(*carry, F.coalesce(F.col("_starts") & F.col("_p").isNotNull(),
                                      F.lit(False)).alias("is_object"), "_p")
    p = F.col("_p")
    fields = {name: J.get(p, path) for name, path in WEATHER_PATHS.items()}
    fields["rain"] = J.get(p, RAIN_PATH)
    return J.typed_fields(s1, fields, [*carry, "is_object"], keep_variants)


def precipitation_value() -> Column:
    """Rain in the last hour: 0 when ``rain``, its ``1h`` key or its value is
    absent or null; the JSON number as a double; NULL for any other value."""
    k = F.col("rain_kind")
    return (F.when(k.isin("absent", "null"), F.lit(0.0))
            .when(k.isin("integer", "number"), F.col("rain_num")))


def measure_values() -> dict[str, Column]:
    return {"temperature": F.col("temperature_num"),
            "precipitation": precipitation_value(),
            "wind_speed": F.col("wind_speed_num"),
            "clouds": F.col("clouds_num")}


def decode_weather(weather_docs: DataFrame) -> DataFrame:
    """One typed reading per distinct weather document whose payload is a
    JSON object, stamped with its fetch time; values are not range-checked."""
    values = measure_values()
    return (J.keep_rows(typed_weather(weather_docs), F.col("is_object"))
            .select("batch_id", "latitude", "longitude",
                    *[values[m].alias(m) for m in MEASURES],
                    F.col("received_at").alias("timestamp"))
            .dropDuplicates(["batch_id"]))
