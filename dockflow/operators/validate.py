"""Validation of landed documents as row classifiers.

Each classifier adds ``error``: NULL when the row is valid, otherwise the
first failing rule as ``missing:<field>``, ``type:<field>``, ``range:<field>``
or ``invalid:<field>``. Valid and rejected rows are two filters on that column.

Station documents are accepted or rejected whole: one bad record rejects the
document with that record's error. The decision is computed on the
document's record array with higher-order functions, row-local per document,
so no shuffle is needed to find a document's first bad record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import jsonv as J
from dockflow.functions.clock import landing_time
from dockflow.functions.text import is_numeric_text, numeric_text_to_double
from dockflow.operators import decode as D

FEED_INFO = "station_information"
FEED_STATUS = "station_status"
FEED_WEATHER = "weather"

# Inclusive ranges of the weather measures.
WEATHER_RANGES = {
    "temperature": (-100.0, 100.0),
    "precipitation": (0.0, 1000.0),
    "wind_speed": (0.0, 200.0),
    "clouds": (0.0, 100.0),
}
FRESHNESS_SECONDS = 3600.0


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _within(x: Column, lo: float, hi: float) -> Column:
    # NaN sorts above every number in Spark, so it fails the upper bound.
    return _true((x >= F.lit(lo)) & (x <= F.lit(hi)))


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The code of the first rule whose failure condition holds, else NULL."""
    out = None
    for failed, code in rules:
        out = F.when(_true(failed), F.lit(code)) if out is None else out.when(_true(failed), F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


# -- coordinates ------------------------------------------------------------

def with_coordinate_checks(df: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` (NULL unless valid) and ``coordinate_error`` for
    the requested point given as text in ``latitude`` and ``longitude``.

    The text checks run in one projection and the rules in the next, so each
    regular expression is evaluated once per row.
    """
    staged = df.select("*",
                       is_numeric_text(F.col("latitude")).alias("_lat_isnum"),
                       is_numeric_text(F.col("longitude")).alias("_lon_isnum"),
                       numeric_text_to_double(F.col("latitude")).alias("_lat_num"),
                       numeric_text_to_double(F.col("longitude")).alias("_lon_num"))
    lat_t, lon_t = F.col("latitude"), F.col("longitude")
    error = first_failure([
        (lat_t.isNull() | (lat_t == ""), "missing:latitude"),
        (lon_t.isNull() | (lon_t == ""), "missing:longitude"),
        (~_true(F.col("_lat_isnum")), "type:latitude"),
        (~_true(F.col("_lon_isnum")), "type:longitude"),
        (~_within(F.col("_lat_num"), -90.0, 90.0), "range:latitude"),
        (~_within(F.col("_lon_num"), -180.0, 180.0), "range:longitude"),
    ])
    checked = staged.withColumn("coordinate_error", error)
    return (checked
            .withColumn("lat", F.when(F.col("coordinate_error").isNull(), F.col("_lat_num")))
            .withColumn("lon", F.when(F.col("coordinate_error").isNull(), F.col("_lon_num")))
            .drop("_lat_isnum", "_lon_isnum", "_lat_num", "_lon_num"))


def validate_coordinates(weather_docs: DataFrame) -> DataFrame:
    """Classify each distinct landed request by its latitude/longitude text."""
    checked = with_coordinate_checks(weather_docs.select("batch_id", "latitude", "longitude"))
    return (checked.select("batch_id", "latitude", "longitude", "lat", "lon",
                           F.col("coordinate_error").alias("error"))
            .dropDuplicates(["batch_id"]))


def valid_points(weather_docs: DataFrame) -> DataFrame:
    """Distinct landed requests with usable coordinates: batch_id, received_at,
    latitude, longitude and the parsed lat, lon."""
    checked = with_coordinate_checks(
        weather_docs.select("batch_id", "received_at", "latitude", "longitude"))
    return (J.keep_rows(checked, F.col("coordinate_error").isNull())
            .select("batch_id", "received_at", "latitude", "longitude", "lat", "lon")
            .dropDuplicates(["batch_id"]))


# -- weather readings -------------------------------------------------------

def _now(now) -> Column:
    if now is None:
        return landing_time(F.col("batch_id"))
    return now if isinstance(now, Column) else F.lit(float(now))


def reading_error(now: Column) -> Column:
    """First failing rule of a reading, over the columns of ``typed_weather``."""
    values = D.measure_values()
    rules: list[tuple[Column, str]] = [(~F.col("is_object"), "malformed")]
    for name in D.MEASURES:
        lo, hi = WEATHER_RANGES[name]
        k = F.col("rain_kind" if name == "precipitation" else f"{name}_kind")
        if name == "precipitation":
            numeric = k.isin("absent", "null", "integer", "number")
        else:
            rules.append((k == "absent", f"missing:{name}"))
            numeric = k.isin("integer", "number")
        rules.append((~numeric, f"type:{name}"))
        rules.append((~_within(values[name], lo, hi), f"range:{name}"))
    ts = F.col("received_at")
    rules.append((ts.isNull(), "missing:timestamp"))
    rules.append((~_true((ts >= now - FRESHNESS_SECONDS) & (ts <= now + FRESHNESS_SECONDS)),
                  "range:timestamp"))
    return first_failure(rules)


def classify_readings(weather_docs: DataFrame, now=None, distinct: bool = True) -> DataFrame:
    """Both checks of each distinct reading in one pass: requested point,
    parsed lat/lon, coordinate error, reading error and the measures
    (NULL unless the reading passes its own checks)."""
    typed = D.typed_weather(weather_docs)
    values = D.measure_values()
    checked = typed.select("batch_id", "received_at", "latitude", "longitude",
                           *[values[m].alias(m) for m in D.MEASURES],
                           reading_error(_now(now)).alias("reading_error"))
    out = with_coordinate_checks(checked)
    for m in D.MEASURES:
        out = out.withColumn(m, F.when(F.col("reading_error").isNull(), F.col(m)))
    return out.dropDuplicates(["batch_id"]) if distinct else out


def validate_weather(weather_docs: DataFrame, now=None) -> DataFrame:
    """Classify each distinct landed reading by presence, type and range of
    its five measures; ``now`` defaults to each row's landing time."""
    typed = D.typed_weather(weather_docs)
    values = D.measure_values()
    checked = typed.select("batch_id", "received_at",
                           *[values[m].alias(m) for m in D.MEASURES],
                           reading_error(_now(now)).alias("error"))
    ok = F.col("error").isNull()
    return (checked.select("batch_id", *[F.when(ok, F.col(m)).alias(m) for m in D.MEASURES],
                           F.when(ok, F.col("received_at")).alias("timestamp"), "error")
            .dropDuplicates(["batch_id"]))


def valid_readings(weather_docs: DataFrame, now=None) -> DataFrame:
    """Readings that pass both checks."""
    c = classify_readings(weather_docs, now)
    return (J.keep_rows(c, F.col("coordinate_error").isNull() & F.col("reading_error").isNull())
            .drop("coordinate_error", "reading_error"))


def filter_fresh(weather_docs: DataFrame, now=None) -> DataFrame:
    """Readings fetched within an hour of ``now`` (default: their landing time)."""
    landed = landing_time(F.col("batch_id"))
    ref = landed if now is None else _now(now)
    return (weather_docs.where((F.col("received_at") >= ref - FRESHNESS_SECONDS)
                               & (F.col("received_at") <= ref + FRESHNESS_SECONDS))
            .select("batch_id", "received_at", landed.alias("landed_at"), "latitude", "longitude")
            .dropDuplicates(["batch_id"]))


# -- station records --------------------------------------------------------

class _TypedColumns:
    """Field access over the columns made by ``jsonv.typed_fields``."""

    def kind(self, n: str) -> Column:
        return F.col(f"{n}_kind")

    def int(self, n: str) -> Column:
        return F.col(f"{n}_int")

    def str(self, n: str) -> Column:
        return F.col(f"{n}_str")

    def coord(self, n: str) -> Column:
        return D.coordinate(n)


class _StagedElement:
    """Field access on an element of a staged record array, whose fields are
    the raw variant ``<key>`` and its ``schema_of_variant`` text ``<key>__s``
    (each computed once per element)."""

    def __init__(self, e: Column):
        self.e = e

    def kind(self, n: str) -> Column:
        v, t = self.e[n], self.e[f"{n}__s"]
        return (F.when(v.isNull(), F.lit("absent"))
                .when(t == "VOID", F.lit("null"))
                .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
                .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit("number"))
                .when(t == "STRING", F.lit("string"))
                .otherwise(F.lit("other")))

    def int(self, n: str) -> Column:
        return F.when(self.kind(n) == "integer", F.try_variant_get(self.e[n], "$", "bigint"))

    def str(self, n: str) -> Column:
        return F.when(self.kind(n) == "string", F.try_variant_get(self.e[n], "$", "string"))

    def coord(self, n: str) -> Column:
        k = self.kind(n)
        return (F.when(k.isin("integer", "number"), F.try_variant_get(self.e[n], "$", "double"))
                .when(k == "string", numeric_text_to_double(F.try_variant_get(self.e[n], "$", "string"))))


def _station_id_ok(f) -> Column:
    k = f.kind("station_id")
    return _true(((k == "string") & (F.length(f.str("station_id")) > 0))
                 | ((k == "integer") & (f.int("station_id") != 0)))


def _count_ok(f, n: str) -> Column:
    return _true((f.kind(n) == "integer") & (f.int(n) >= 0))


def info_record_error(f, present: dict[str, Column]) -> Column:
    """First failing rule of a station information record."""
    return first_failure(
        [(~present[k], f"missing:{k}") for k in D.INFO_KEYS]
        + [(~_station_id_ok(f), "invalid:station_id"),
           (~_true((f.kind("name") == "string") & (F.length(f.str("name")) > 0)), "invalid:name"),
           (~(_within(f.coord("lat"), -90.0, 90.0) & _within(f.coord("lon"), -180.0, 180.0)),
            "invalid:coordinates"),
           (~_count_ok(f, "capacity"), "invalid:capacity")])


def status_keys(require_last_reported: bool) -> list[str]:
    return D.STATUS_KEYS if require_last_reported else D.STATUS_KEYS[:3]


def status_record_error(f, present: dict[str, Column],
                        require_last_reported: bool = True) -> Column:
    """First failing rule of a station status record."""
    return first_failure(
        [(~present[k], f"missing:{k}") for k in status_keys(require_last_reported)]
        + [(~_station_id_ok(f), "invalid:station_id"),
           (~_count_ok(f, "num_bikes_available"), "invalid:num_bikes_available"),
           (~_count_ok(f, "num_docks_available"), "invalid:num_docks_available")])


def _with_key_presence(arrays: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        arrays = arrays.withColumn(f"_has_{k}", J.has_key(F.col("stations"), k))
    return arrays


def _presence(keys: list[str]) -> dict[str, Column]:
    return {k: F.col(f"_has_{k}") for k in keys}


def validate_station_info(info_docs: DataFrame) -> DataFrame:
    """Classify every station record of every distinct information document."""
    return (classified_info_records(info_docs).drop("received_at")
            .dropDuplicates(["batch_id", "seq"]))


def validate_station_status(status_docs: DataFrame, require_last_reported: bool = True) -> DataFrame:
    """Classify every status record of every distinct status document."""
    return (classified_status_records(status_docs, require_last_reported).drop("received_at")
            .dropDuplicates(["batch_id", "seq"]))


def document_verdicts(arrays: DataFrame, feed: str, require_last_reported: bool = True) -> DataFrame:
    """Add ``records``, ``error`` and ``accepted`` to station document arrays.

    ``error`` is ``malformed`` without a record list, ``empty`` for an empty
    one, else the error of the lowest-position bad record, else NULL. The
    record array is transformed in three stages (raw values, their JSON
    types, the rules), so each value is extracted and inspected once.
    """
    keys = D.INFO_KEYS if feed == FEED_INFO else D.STATUS_KEYS
    arrays = _with_key_presence(arrays, keys)
    present = _presence(keys)

    def rec_error(e: Column) -> Column:
        f = _StagedElement(e)
        if feed == FEED_INFO:
            return info_record_error(f, present)
        return status_record_error(f, present, require_last_reported)

    st = F.col("stations")
    raw = F.transform(st, lambda r: F.struct(*[J.get(r, f"$.{k}").alias(k) for k in keys]))
    staged = arrays.withColumn("_raw", raw).withColumn("_typed", F.transform(
        F.col("_raw"), lambda e: F.struct(*[e[k].alias(k) for k in keys],
                                          *[F.schema_of_variant(e[k]).alias(f"{k}__s") for k in keys])))
    errors = F.transform(F.col("_typed"), rec_error)
    first_bad = F.get(F.filter(errors, lambda x: x.isNotNull()), 0)
    error = (F.when(st.isNull(), F.lit("malformed"))
             .when(F.size(st) == 0, F.lit("empty"))
             .otherwise(first_bad))
    return (staged.withColumn("records", F.when(st.isNull(), F.lit(0)).otherwise(F.size(st)).cast("bigint"))
            .withColumn("error", error)
            .withColumn("accepted", F.col("error").isNull())
            .drop("_raw", "_typed", *[f"_has_{k}" for k in keys]))


def station_verdicts(docs: DataFrame, feed: str, require_last_reported: bool = True) -> DataFrame:
    """(feed, batch_id, accepted, error, records) of every landed station
    document row (copies not dropped)."""
    v = document_verdicts(D.station_arrays(docs), feed, require_last_reported)
    return v.select(F.lit(feed).alias("feed"), "batch_id", "accepted", "error", "records")


def reject_bad_batches(info_docs: DataFrame, status_docs: DataFrame,
                       require_last_reported: bool = True) -> DataFrame:
    """Accept or reject every distinct station document, with its first error."""
    return (_verdicts(info_docs, classified_info_records(info_docs), FEED_INFO)
            .unionByName(_verdicts(status_docs, classified_status_records(status_docs, require_last_reported), FEED_STATUS)))


def _verdicts(docs: DataFrame, classified: DataFrame, feed: str) -> DataFrame:
    """``station_verdicts`` of every distinct document from its ``classified``
    records, which takes far less time on long documents."""
    bad = J.keep_rows(classified.select("batch_id", "seq", "error"), F.col("error").isNotNull()) \
        .groupBy("batch_id").agg(F.min(F.struct("seq", "error")).alias("bad"))
    st = F.col("stations")
    sizes = D.station_arrays(docs).select("batch_id", F.when(st.isNotNull(), F.size(st)).alias("n")).dropDuplicates(["batch_id"])
    error = F.when(F.col("n").isNull(), "malformed").when(F.col("n") == 0, "empty").otherwise(F.col("bad.error"))
    return sizes.join(bad, "batch_id", "left").select(
        F.lit(feed).alias("feed"), "batch_id", error.isNull().alias("accepted"), error.alias("error"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("records"))


def classified_info_records(info_docs: DataFrame) -> DataFrame:
    """Typed information records with their error and fetch time (copies of
    a document not yet dropped)."""
    flags = [f"_has_{k}" for k in D.INFO_KEYS]
    arrays = _with_key_presence(D.station_arrays(info_docs), D.INFO_KEYS)
    recs = D.explode_records(arrays, *flags)
    typed = D.typed_records(recs, D.INFO_KEYS, ["batch_id", "seq", "received_at", *flags])
    return typed.select("batch_id", "seq", "received_at", *D.info_columns(),
                        info_record_error(_TypedColumns(), _presence(D.INFO_KEYS)).alias("error"))


def classified_status_records(status_docs: DataFrame, require_last_reported: bool = True) -> DataFrame:
    """Typed status records with their error and fetch time (copies of a
    document not yet dropped)."""
    keys = D.STATUS_KEYS
    flags = [f"_has_{k}" for k in keys]
    arrays = _with_key_presence(D.station_arrays(status_docs), keys)
    recs = D.explode_records(arrays, *flags)
    typed = D.typed_records(recs, keys, ["batch_id", "seq", "received_at", *flags])
    return typed.select("batch_id", "seq", "received_at", *D.status_columns(),
                        status_record_error(_TypedColumns(), _presence(keys),
                                            require_last_reported).alias("error"))


def distinct_records(docs: DataFrame, classify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The records that ``classify`` makes of station documents, each document once.

    Only documents that landed more than once are regrouped to drop the copies.
    Their ids go to every task, so that no payload and no other record is moved.
    """
    copied = docs.groupBy(F.col("batch_id").alias("copied")).agg(F.count("*").alias("n")).where("n > 1").select("copied")
    is_copied = F.col("batch_id").eqNullSafe(F.col("copied"))
    return classify(docs.join(F.broadcast(copied), is_copied, "left_anti")).unionByName(
        classify(docs.join(F.broadcast(copied), is_copied, "left_semi")).dropDuplicates(["batch_id", "seq"]))


def _records_of_accepted(docs: DataFrame, classify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Records of documents without a bad record, each document once.

    The documents with a bad record are a small key set; the anti-join on
    ``batch_id`` drops their records without regrouping the others.
    """
    bad = J.keep_rows(classify(docs).select("batch_id", "error"), F.col("error").isNotNull()) \
        .select("batch_id").distinct()
    return distinct_records(docs, classify).join(F.broadcast(bad), "batch_id", "left_anti").drop("error")


def accepted_info_records(info_docs: DataFrame) -> DataFrame:
    """Typed records of accepted information documents, each document once."""
    return _records_of_accepted(info_docs, classified_info_records)


def accepted_status_records(status_docs: DataFrame, require_last_reported: bool = True) -> DataFrame:
    """Typed records of accepted status documents, each document once."""
    return _records_of_accepted(status_docs, lambda docs: classified_status_records(docs, require_last_reported))


def weather_rejections(weather_docs: DataFrame, now=None, distinct: bool = True) -> DataFrame:
    """(feed, batch_id, error) of every rejected reading: its coordinate
    error, else its reading error."""
    c = classify_readings(weather_docs, now, distinct)
    err = F.coalesce(F.col("coordinate_error"), F.col("reading_error"))
    rejected = c.select("batch_id", err.alias("error"))
    return J.keep_rows(rejected, F.col("error").isNotNull()).select(
        F.lit(FEED_WEATHER).alias("feed"), "batch_id", "error")


def rejection_summary(info_docs: DataFrame, status_docs: DataFrame, weather_docs: DataFrame,
                      now=None) -> DataFrame:
    """Rejected batches per feed and error code."""
    station = (reject_bad_batches(info_docs, status_docs).where(~F.col("accepted"))
               .select("feed", "batch_id", "error"))
    rejected = station.unionByName(weather_rejections(weather_docs, now))
    return rejected.groupBy("feed", "error").agg(F.count_distinct("batch_id").alias("batches"))
