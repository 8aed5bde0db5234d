"""Thinning repeated fetches: keep a row only ``interval`` seconds or more
after the last kept row of its key (the five-minute fetch cache).

Per key, rows are visited in time order; the first is kept, and a later row is
kept when its time is at least ``interval`` after the last *kept* row's, so
dropped rows never restart the clock: times 0, 200, 400, 600, 700 keep 0, 400
and 700. This is a sequential fold, yet one key (a popular point) may hold a
large share of all rows, so the fold is split over fixed time blocks:

1. Per (key, block), in parallel: the first row kept in a block depends only
   on the threshold ``last kept + interval`` carried in from earlier blocks,
   and only thresholds inside the block's first ``interval`` seconds matter.
   For every possible starting row the block computes where its chain of kept
   rows ends (vectorised, one binary search per step). Neighbouring starting
   rows that end alike are merged into one threshold range.
2. Per key: the block summaries (a few ranges each) are threaded in block
   order to fix each block's incoming threshold. This holds one small entry
   per chain per block, not the rows.
3. Per (key, block), in parallel: the block replays its chain from that
   threshold and emits the kept rows.

Blocks are ``block_seconds`` long (an hour by default), so no task holds more
than one key-hour of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.grouped import complete_groups, group_bounds

CACHE_SECONDS = 300.0


def _chain_ends(t: np.ndarray, starts: np.ndarray, interval: float) -> np.ndarray:
    """Index of the last kept row of the chain from each start index."""
    pos = starts.copy()
    active = np.ones(len(pos), dtype=bool)
    while active.any():
        nxt = np.searchsorted(t, t[pos[active]] + interval, side="left")
        moved = nxt < len(t)
        idx = np.flatnonzero(active)
        pos[idx[moved]] = nxt[moved]
        active[idx[~moved]] = False
    return pos


def chain(t: np.ndarray, start: int, interval: float) -> list[int]:
    """Kept rows of ascending times when the first one kept is ``start``."""
    kept = []
    i = start
    while i < len(t):
        kept.append(i)
        i = int(np.searchsorted(t, t[i] + interval, side="left"))
    return kept


def thin_by_interval(df: DataFrame, keys: list[str], time_col: str = "received_at",
                     tie_col: str = "batch_id", interval: float = CACHE_SECONDS,
                     block_seconds: float = 3600.0) -> DataFrame:
    """Rows of ``df`` kept by the per-key interval rule, in ``time_col`` order
    (ties by ``tie_col``). Rows with a NULL time are never kept. Keys are
    compared exactly (NULL keys form their own key). ``df`` should hold one
    row per ``tie_col`` value within a key."""
    if block_seconds < interval:
        raise ValueError("block_seconds must be at least the interval")
    w = float(block_seconds)
    base = (df.where(F.col(time_col).isNotNull())
            .withColumn("_block", F.floor(F.col(time_col) / w).cast("bigint")))
    # Keys travel as the JSON text of one struct, so any key columns (NULLs
    # included) compare exactly as one string.
    key_text = F.to_json(F.struct(*[F.col(k) for k in keys]))
    slim = base.select(key_text.alias("_k"), "_block", F.col(time_col).alias("_t"),
                       F.col(tie_col).alias("_tie"))
    kb = ["_k", "_block"]

    def by_block(frame: DataFrame) -> DataFrame:
        return frame.repartition(*kb).sortWithinPartitions(*kb, "_t", "_tie")

    summary_schema = T.StructType([
        T.StructField("_k", T.StringType()), T.StructField("_block", T.LongType()),
        T.StructField("upper", T.DoubleType()), T.StructField("exit", T.DoubleType())])

    def summarize(batches):
        for pdf in complete_groups(batches, kb):
            t_all = pdf["_t"].to_numpy(dtype="float64")
            bounds = np.array(group_bounds(pdf, kb)).reshape(-1, 2)
            single = (bounds[:, 1] - bounds[:, 0]) == 1
            # A one-row block keeps its row for any threshold up to its time.
            first = bounds[single, 0]
            parts = [pd.DataFrame({"_k": pdf["_k"].to_numpy()[first],
                                   "_block": pdf["_block"].to_numpy()[first],
                                   "upper": t_all[first], "exit": t_all[first]})]
            out_k, out_b, out_u, out_e = [], [], [], []
            for lo, hi in bounds[~single].tolist():
                t = t_all[lo:hi]
                block = int(pdf["_block"].iat[lo])
                # Possible first kept rows: every row before the end of the
                # block's first `interval` seconds, and the first row after.
                head = int(np.searchsorted(t, block * w + interval, side="left"))
                starts = np.arange(min(head + 1, len(t)))
                ends = t[_chain_ends(t, starts, interval)]
                # Neighbouring starts that end alike share one range.
                last_of_run = np.append(ends[1:] != ends[:-1], True)
                n = int(last_of_run.sum())
                out_k += [pdf["_k"].iat[lo]] * n
                out_b += [block] * n
                out_u.append(t[starts][last_of_run])
                out_e.append(ends[last_of_run])
            if out_k:
                parts.append(pd.DataFrame({"_k": out_k, "_block": out_b,
                                           "upper": np.concatenate(out_u),
                                           "exit": np.concatenate(out_e)}))
            yield pd.concat(parts, ignore_index=True)

    summaries = by_block(slim).mapInPandas(summarize, summary_schema)

    entry_schema = T.StructType([
        T.StructField("_k", T.StringType()), T.StructField("_block", T.LongType()),
        T.StructField("threshold", T.DoubleType())])

    def thread(batches):
        for pdf in complete_groups(batches, ["_k"]):
            uppers_all = pdf["upper"].to_numpy(dtype="float64")
            exits_all = pdf["exit"].to_numpy(dtype="float64")
            blocks_all = pdf["_block"].to_numpy()
            bounds = np.array(group_bounds(pdf, ["_k"])).reshape(-1, 2)
            single = (bounds[:, 1] - bounds[:, 0]) == 1
            # A key with one block and one range starts from nothing kept.
            first = bounds[single, 0]
            parts = [pd.DataFrame({"_k": pdf["_k"].to_numpy()[first], "_block": blocks_all[first],
                                   "threshold": np.full(len(first), -np.inf)})]
            out_k, out_b, out_t = [], [], []
            for klo, khi in bounds[~single].tolist():
                last_kept = None
                kblocks = blocks_all[klo:khi]
                change = np.flatnonzero(np.append(True, kblocks[1:] != kblocks[:-1]))
                for lo, hi in zip(change.tolist(), np.append(change[1:], khi - klo).tolist()):
                    threshold = -np.inf if last_kept is None else last_kept + interval
                    out_k.append(pdf["_k"].iat[klo])
                    out_b.append(int(kblocks[lo]))
                    out_t.append(threshold)
                    uppers = uppers_all[klo + lo:klo + hi]
                    j = int(np.searchsorted(uppers, threshold, side="left"))
                    if j < len(uppers):
                        last_kept = float(exits_all[klo + lo + j])
            if out_k:
                parts.append(pd.DataFrame({"_k": out_k, "_block": out_b, "threshold": out_t}))
            yield pd.concat(parts, ignore_index=True)

    entries = (summaries.repartition("_k").sortWithinPartitions("_k", "_block", "upper")
               .mapInPandas(thread, entry_schema))

    kept_schema = T.StructType([T.StructField("_k", T.StringType()),
                                T.StructField("_block", T.LongType()),
                                T.StructField("_tie", df.schema[tie_col].dataType)])

    def replay(batches):
        for pdf in complete_groups(batches, kb):
            t_all = pdf["_t"].to_numpy(dtype="float64")
            thresholds = pdf["threshold"].to_numpy(dtype="float64")
            bounds = np.array(group_bounds(pdf, kb)).reshape(-1, 2)
            single = (bounds[:, 1] - bounds[:, 0]) == 1
            first = bounds[single, 0]
            rows = [first[thresholds[first] <= t_all[first]]]
            for lo, hi in bounds[~single].tolist():
                t = t_all[lo:hi]
                start = int(np.searchsorted(t, thresholds[lo], side="left"))
                rows.append(lo + np.asarray(chain(t, start, interval), dtype=np.int64))
            yield pdf.iloc[np.sort(np.concatenate(rows))][["_k", "_block", "_tie"]]

    kept = by_block(slim.join(entries, kb, "inner")).mapInPandas(replay, kept_schema)
    keyed = base.select("*", key_text.alias("_k"))
    return (keyed.join(kept.withColumnRenamed("_tie", tie_col), [*kb, tie_col], "left_semi")
            .drop("_k", "_block"))


def thin_by_arrival(df: DataFrame, keys: list[str], interval: float = CACHE_SECONDS) -> DataFrame:
    """Rows kept when each key's rows are visited in ``batch_id`` order instead,
    starting from ``last_kept``, the time of a row kept before (or null).

    A row can only be kept if it is later than every row visited before it: an
    earlier one of that time would have been kept in its place. Among those rows
    both orders are the same, so ``thin_by_interval`` decides. They are found in
    blocks of an hour of landing, so no task holds all rows of a key. Keys and
    ``batch_id`` are not null.
    """
    hour_of_landing = F.shiftright("batch_id", 10) / 3_600_000_000
    due = df.where(F.col("last_kept").isNull() | (F.col("received_at") >= F.col("last_kept") + interval)) \
        .withColumn("_landed", F.floor(hour_of_landing))
    earlier = Window.partitionBy(*keys).orderBy("_landed").rowsBetween(Window.unboundedPreceding, -1)
    blocks = due.groupBy(*keys, "_landed").agg(F.max("received_at").alias("_top")) \
        .withColumn("_before", F.max("_top").over(earlier)).drop("_top")
    visited = Window.partitionBy(*keys, "_landed").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = due.join(blocks, [*keys, "_landed"]).withColumn(
        "_before", F.greatest("_before", F.max("received_at").over(visited)))
    rising = latest.where(F.col("_before").isNull() | (F.col("received_at") > F.col("_before")))
    return thin_by_interval(rising.drop("_before", "_landed", "last_kept"), keys, interval=interval)
