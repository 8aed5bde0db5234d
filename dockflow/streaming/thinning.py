"""Thinning repeated weather fetches as a stream whose files come in any order.

Rows count in landing (``batch_id``) order. Per requested point text, the first
row is kept and a later row is kept when its fetch time is at least the interval
after the last kept row's; a late-landed row older than the last kept one is
therefore dropped.

A row that comes after higher landing ids still takes its place, and what was
decided after that place is decided anew. The state is therefore every fetch
with its decision (four short columns), not only the last time of each key. A
micro-batch reads the decisions of the keys it touches: the last kept time
before its first new row, and the fetches from there on. While files come in
order, that is next to nothing, and kept rows are only added. State and result
change in one commit (see ``sources.ledger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.thinning import CACHE_SECONDS, thin_by_arrival
from dockflow.sources.ledger import Ledger

KEY = ["latitude", "longitude"]
FETCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("received_at", T.DoubleType()),
])


class ThinnedFetches:
    """Keeps the thinned fetches of all micro-batches so far under ``root``."""

    def __init__(self, spark: SparkSession, root: str, interval: float = CACHE_SECONDS):
        self.ledger = Ledger(spark, root, {"fetches": FETCH, "kept": FETCH})
        self.interval = interval

    def kept(self) -> DataFrame:
        self.ledger.begin()
        return self.ledger.read("kept")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply new fetches; copies of known ones change nothing."""
        self.ledger.begin()
        fetches, kept = self.ledger.read("fetches"), self.ledger.read("kept")
        fresh = batch.select(*FETCH.names).where("received_at IS NOT NULL").dropDuplicates(["batch_id"]) \
            .join(fetches.select("batch_id"), "batch_id", "left_anti").select(*FETCH.names).checkpoint()
        if fresh.isEmpty():
            return
        since = fresh.groupBy(*KEY).agg(F.min("batch_id").alias("since"))
        touched = kept.join(since, KEY)
        last = touched.where("batch_id < since").groupBy(*KEY).agg(F.max("received_at").alias("last_kept"))
        open_again = fetches.join(since, KEY).where("batch_id > since").select(*FETCH.names).unionByName(fresh)
        decided = thin_by_arrival(open_again.join(last, KEY, "left"), KEY, self.interval)
        revised = not touched.where("batch_id > since").isEmpty()
        if revised:
            decided = kept.join(since, KEY, "left").where("since IS NULL OR batch_id < since") \
                .select(*FETCH.names).unionByName(decided.select(*FETCH.names))
        self.ledger.write("kept", decided, replace=revised)
        self.ledger.write("fetches", fresh)
        self.ledger.commit()
