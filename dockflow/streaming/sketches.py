"""Percentiles of each station's utilization, kept up to date without rereading.

Every station has one quantile sketch. A micro-batch sketches its new status
documents and merges the result in, so its cost follows the new documents, and
the order in which they come doesn't matter. A percentile read from a sketch of
size ``SIZE`` has a rank within about 1.4 percent of the exact one, at 99 percent
confidence; up to ``SIZE`` statuses it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators import validate as V
from dockflow.operators.history import status_history
from dockflow.sources import tables
from dockflow.sources.ledger import Ledger

SIZE = 200
TABLES = {
    "documents": T.StructType([T.StructField("batch_id", T.LongType())]),
    "sketches": T.StructType([T.StructField("station_id", T.StringType()), T.StructField("sketch", T.BinaryType())]),
}


class UtilizationSketches:
    """Applies micro-batches of status documents to the stations' sketches."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.tables_dir = tables_dir
        self.ledger = Ledger(spark, f"{root}/sketches", TABLES)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.ledger.begin()
        new = self.ledger.write("documents", batch.select("batch_id").distinct().join(
            self.ledger.read("documents"), "batch_id", "left_anti"))
        if new.isEmpty():
            return
        records = V.accepted_status_records(batch).join(new, "batch_id", "left_semi")
        rates = status_history(records, tables.stations_info(self.ledger.spark, self.tables_dir)).where("utilization_rate is not null")
        sketched = rates.groupBy("station_id").agg(F.kll_sketch_agg_double("utilization_rate", SIZE).alias("sketch"))
        merged = self.ledger.read("sketches").unionByName(sketched).groupBy("station_id") \
            .agg(F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))
        self.ledger.write("sketches", merged, replace=True)
        self.ledger.commit()

    def percentiles(self) -> DataFrame:
        """Median and 90th percentile of each station, from its sketch."""
        self.ledger.begin()
        at = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        return self.ledger.read("sketches").select(
            "station_id", F.kll_sketch_get_n_double("sketch").alias("records"), at(0.5).alias("p50"), at(0.9).alias("p90"))
