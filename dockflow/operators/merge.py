"""Merging accepted feed batches into the stored tables.

Rules of the stored tables:

* ``stations_info`` holds one row per exact point (lat, lon). A document's
  stations whose id is not yet stored are new; the new rows are appended and
  then, per point, the last row wins (stored before incoming, incoming by
  position), so a new station evicts a stored one at the same point. A
  document without new stations changes nothing. Documents apply one at a
  time in landing order, so a station evicted earlier is new again later.
* ``stations_status`` is insert-only: a station's first accepted document
  gives all of its records in that document; a stored station never changes.
* ``weather_data`` keeps, per exact point, the reading that landed last.

Every "last per key" here is an aggregate of ``max(struct(order, ...))``, which
combines map-side, so a hot key (one point holding a large share of
the readings) never lands whole in one task.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.components import connected_components
from dockflow.operators.grouped import complete_groups, group_bounds
from dockflow.session import ensure_checkpoint_dir
from dockflow.sources import schemas

INFO_COLUMNS = schemas.STATION_INFO_COLUMNS
STATUS_COLUMNS = schemas.STATION_STATUS_COLUMNS
WEATHER_COLUMNS = schemas.WEATHER_DATA_COLUMNS


# Tables of this many keys and fewer, counted first, go to every task whole.
FEW_KEYS = 200_000


def few(keys: DataFrame) -> DataFrame:
    """``keys``, computed once; if they are few, joins leave the other side where it is."""
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def last_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in columns if c not in keys])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}") for k in columns])


def new_stations(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Records whose station id matches no stored station (exact text)."""
    ids = stored.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return records.join(ids, "station_id", "left_anti")


def union_evolving(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append by column name; absent columns become NULL; stored columns first."""
    return stored.unionByName(incoming, allowMissingColumns=True)


def keep_last_per_location(points: DataFrame) -> DataFrame:
    """Per exact (lat, lon) the reading with the highest batch_id."""
    return last_per_key(points, ["lat", "lon"], [F.col("batch_id")],
                        ["lat", "lon", "batch_id", "received_at"])


def merge_step(stored: DataFrame, doc_records: DataFrame) -> DataFrame:
    """Merge one document's records into the station table (one ingest turn).

    Incoming are the records whose id is not stored; the result is the stored
    rows followed by the incoming ones, keeping the last row per point.
    Returns the table unchanged (same rows) when nothing is new.
    """
    incoming = new_stations(doc_records.select(*INFO_COLUMNS), stored)
    both = (stored.select(*INFO_COLUMNS, F.lit(0).alias("_src"), F.lit(0).cast("bigint").alias("_pos"))
            .unionByName(incoming.select(*INFO_COLUMNS, F.lit(1).alias("_src"),
                                         F.col("seq").alias("_pos"))))
    return last_per_key(both, ["lat", "lon"], [F.col("_src"), F.col("_pos")], INFO_COLUMNS)


# -- station information: many documents at once ----------------------------

# Landed ids between which a row stands in the table: it enters with one
# document and leaves with another. Null: before all documents, and still there.
HISTORY_SCHEMA = T.StructType([*schemas.STATIONS_INFO.fields,
                               T.StructField("entered", T.LongType()), T.StructField("left", T.LongType())])


def _fold_component(pdf: pd.DataFrame) -> list[tuple]:
    """Apply a component's documents in landing order to its stored rows."""
    stored = pdf[pdf["_stored"]]
    table = {(r.lat, r.lon): (r, None) for r in stored.itertuples(index=False)}
    docs = pdf[~pdf["_stored"]].sort_values(["batch_id", "seq"])
    held = Counter(row.station_id for row, _ in table.values())
    gone = []
    for landed, doc in docs.groupby("batch_id", sort=True):
        new = [r for r in doc.itertuples(index=False) if not held[r.station_id]]
        for r in new:
            if (r.lat, r.lon) in table:
                evicted, entered = table[(r.lat, r.lon)]
                held[evicted.station_id] -= 1
                if entered != landed:
                    gone.append((evicted, entered, landed))
            table[(r.lat, r.lon)] = (r, landed)
            held[r.station_id] += 1
    rows = [*gone, *((r, entered, None) for r, entered in table.values())]
    return [(r.station_id, r.name, r.lat, r.lon, r.capacity, r.batch_id, r.seq, entered, left) for r, entered, left in rows]


def station_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Every row the station table holds at any time while accepted documents
    apply one at a time in ``batch_id`` order, exactly as repeated ``merge_step``
    calls would, with the documents it ``entered`` and ``left`` with.

    Only stations listed at one point can evict each other. A station that
    shares no point stays from its first document on, so its later records,
    nearly all there are, change nothing and are never moved.

    The others are folded in sequence, but only within a connected component of
    the graph whose vertices are station ids and shared points and whose edges
    are the stored rows and records. Components are found with joins; those that
    receive no record pass through, and the others are folded in tasks that each
    take many whole components (``mapInPandas`` over partitions sorted by component).
    """
    ensure_checkpoint_dir(stored.sparkSession)

    def keyed(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(*INFO_COLUMNS, F.lit(is_stored).alias("_stored"),
                         F.xxhash64(F.lit("id"), F.col("station_id")).alias("id_v"),
                         # Adding 0.0 turns -0.0 into 0.0: one point, one key.
                         F.xxhash64(F.lit("pt"), F.col("lat") + 0.0, F.col("lon") + 0.0).alias("pt_v"))

    stored, records = keyed(stored, True), keyed(records.select(*INFO_COLUMNS), False)
    rows = stored.unionByName(records)
    listed = rows.groupBy("station_id", "id_v", "pt_v").agg(
        F.count_if("_stored").alias("stored"), F.min(F.when(~F.col("_stored"), F.col("batch_id"))).alias("batch_id")).checkpoint()
    # A hash collision can only make a point shared or merge two components, which keeps the fold exact.
    shared = listed.groupBy("pt_v").agg(F.count("*").alias("ids"), F.sum("stored").alias("rows")).where("ids > 1 or rows > 1")
    comps = connected_components(listed.join(shared, "pt_v", "left_semi").select(F.col("id_v").alias("a"), F.col("pt_v").alias("b")))
    comps = few(comps.select(F.col("node").alias("id_v"), F.col("component").alias("comp")))
    never = F.lit(None).cast("bigint")

    alone = stored.join(comps, "id_v", "left_anti").select(*INFO_COLUMNS, never.alias("entered"), never.alias("left"))
    first = few(listed.join(comps, "id_v", "left_anti").groupBy("station_id")
                 .agg(F.min("batch_id").alias("batch_id"), F.sum("stored").alias("stored")).where("stored = 0").drop("stored"))
    entering = last_per_key(records.join(first, ["station_id", "batch_id"]), ["station_id", "pt_v"], [F.col("seq")], [*INFO_COLUMNS, "pt_v"]) \
        .select(*INFO_COLUMNS, F.col("batch_id").alias("entered"), never.alias("left"))

    tagged = rows.join(comps, "id_v").checkpoint()
    # Components without incoming records keep their stored rows as they are.
    touched = tagged.where(~F.col("_stored")).select("comp").distinct()
    unchanged = (tagged.join(touched, "comp", "left_anti")
                 .select(*INFO_COLUMNS, never.alias("entered"), never.alias("left")))
    to_fold = (tagged.join(touched, "comp", "left_semi")
               .repartition("comp").sortWithinPartitions("comp"))

    def fold(batches):
        for pdf in complete_groups(batches, ["comp"]):
            rows = [r for lo, hi in group_bounds(pdf, ["comp"]) for r in _fold_component(pdf.iloc[lo:hi])]
            out = pd.DataFrame(rows, columns=HISTORY_SCHEMA.names)
            yield out.astype({"entered": "Int64", "left": "Int64"})

    return alone.unionByName(entering).unionByName(unchanged).unionByName(to_fold.mapInPandas(fold, schema=HISTORY_SCHEMA))


def standing(history: DataFrame) -> DataFrame:
    """The station table after all documents of a ``station_history``."""
    return history.where(F.col("left").isNull()).select(*INFO_COLUMNS)


def occupied_points(history: DataFrame) -> DataFrame:
    """The points of a ``station_history`` with the document that first put a
    station there (-1: stored before all). A station leaves only for another at
    the same point, so a point stays occupied from then on."""
    return history.groupBy("lat", "lon").agg(
        F.min(F.coalesce("entered", F.lit(-1))).alias("entered"),
        *[F.min_by(c, F.struct("batch_id", "seq")).alias(c) for c in ("station_id", "batch_id", "seq")])


# -- station status ---------------------------------------------------------

def apply_status_documents(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Records to append: for every station not yet stored, all of its records
    in the first accepted document that lists it. First batch wins.

    Nearly all records are of stored stations or of later documents. The first
    document is found per station, and only the records it gives are moved."""
    first = few(new_stations(records.groupBy("station_id").agg(F.min("batch_id").alias("batch_id")), stored))
    return records.join(first, ["station_id", "batch_id"]).select(*STATUS_COLUMNS)


# -- weather ----------------------------------------------------------------

def apply_weather_readings(stored: DataFrame, snapped: DataFrame) -> DataFrame:
    """Stored weather plus snapped readings, the highest batch_id per point."""
    both = stored.select(*WEATHER_COLUMNS).unionByName(snapped.select(*WEATHER_COLUMNS))
    return last_per_key(both, ["lat", "lon"], [F.col("batch_id"), F.col("seq")], WEATHER_COLUMNS)
