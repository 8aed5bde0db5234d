"""Groups of rows that tasks compare, cut so that none outgrows a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Spread the groups of ``key`` over pairs of blocks.

    A group of up to ``most`` rows stays one block. A larger one is dealt by
    the hash of ``member`` into blocks of about that size, and every pair of
    blocks meets once, so all pairs of rows still meet. Adds ``block_a``,
    ``block_b`` (the pair) and ``side`` (0 or 1, the row's own block in it) and
    sorts the groups into partitions.
    """
    large = rows.groupBy(key).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = rows.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))) \
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    placed = dealt.withColumns({
        "block_a": F.least("_own", "_other"), "block_b": F.greatest("_own", "_other"),
        "side": (F.col("_own") > F.col("_other")).cast("int")}).drop("_blocks", "_own", "_other")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, key, "block_a", "block_b").sortWithinPartitions(key, "block_a", "block_b")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of two rows and more of batches that are sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        change[0] = first != last
        last = tuple(c[-1] for c in columns)
        cuts = np.flatnonzero(change)
        if len(cuts) == 0:
            held.append(batch)
            continue
        if cuts[0] > 0:
            held.append(batch.slice(0, cuts[0]))
        if sum(b.num_rows for b in held) > 1:
            yield pa.Table.from_batches(held)
        ends = np.append(cuts[1:], batch.num_rows)
        for a, b in zip(cuts[:-1], ends[:-1]):
            if b - a > 1:
                yield pa.Table.from_batches([batch.slice(a, b - a)])
        held = [batch.slice(cuts[-1])]
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)
