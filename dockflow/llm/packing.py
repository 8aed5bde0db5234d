"""Packing of tokenized documents into training sequences of a fixed length.

Bins are filled by minimum bin slack: each new sequence starts with the
longest piece left, and a subset-sum over the lengths still available finds
the fullest combination that goes with it. The subset-sum keeps the reachable
totals as the bits of one integer. Pieces of one length are interchangeable,
so the search works on the number of pieces per length - at most ``capacity``
numbers, however many documents there are - and a combination is used as many
times as the counts allow. Every use of a combination finishes off a length,
so there are at most as many combinations as lengths. Spark then deals the
pieces of each length to their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm import tokens, words
from dockflow.llm.batches import to_batch
from dockflow.session import work_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: whole sequences, after a
    shorter first piece when ``n`` is no multiple of the capacity."""
    head = n % capacity
    return ([(0, head)] if head else []) + [(a, capacity) for a in range(head, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut the long ones.

    A null or empty text gives one piece with the end id alone. Rows that
    share an id or have none are packed like any other.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.spaced_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u2").tobytes()
        for batch in batches:
            for part in words.slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.frombuffer(encoder.encode(text) + end, "<u2").astype("<u4")
                    rows += [(doc_id, i, a, n, zlib.crc32(ids[a:a + n]))
                             for i, (a, n) in enumerate(cut(len(ids), capacity))]
                yield to_batch(rows, PIECE_SCHEMA)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(tokenize, PIECE_SCHEMA)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths whose sum comes closest to ``room`` without passing it.

    Lengths are taken from the longest down, in runs of 1, 2, 4 ... pieces, and
    bit ``t`` of the reachable set says that total ``t`` can be made. The
    states are kept to trace the chosen pieces back.
    """
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((x for x in counts if counts[x] and x <= room), reverse=True):
        left, run = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            run = min(run, left)
            steps.append((reach, length, run))
            reach |= reach << length * run & mask
            left, run = left - run, run * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, run in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * run
            total -= length * run
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) of the combinations that hold every counted piece."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        lengths = [longest, *fullest(counts, capacity - longest)]
        counts[longest] += 1
        used = {x: lengths.count(x) for x in lengths}
        times = min(counts[x] // n for x, n in used.items())
        plan.append((times, lengths))
        for x, n in used.items():
            counts[x] -= times * n
            if not counts[x]:
                del counts[x]
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length four rows of numbers with a column per combination: the
    rank of the first piece that goes there, the pieces per sequence, the first
    sequence, and the offset of the first piece."""
    taken: dict[int, int] = {}
    places: dict[int, list[tuple]] = {}
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            copies, first = lengths.count(length), taken.get(length, 0)
            places.setdefault(length, []).append((first, copies, sequence, offset))
            taken[length] = first + times * copies
            offset += copies * length
        sequence += times
    return {k: np.array(v, dtype=np.int64).T for k, v in places.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (column ``length``, 1 to ``capacity``) a sequence and
    an offset in it; sequences have no gaps. Other columns stay.

    The pieces are written to the shared folder first, so that a repeated task
    numbers the same rows.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    pieces.withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    pieces = spark.read.schema(pieces.withColumn("_part", F.lit(0)).schema).parquet(folder)

    per_part = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    here = Window.partitionBy("length", "_part").orderBy(*[c for c in pieces.columns if c not in ("length", "_part")])
    ranked = pieces.withColumn("_rank", F.row_number().over(here) - 1).join(bases, ["length", "_part"]) \
        .withColumn("_rank", F.col("_rank") + F.col("_base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "_rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for x in np.unique(length):
                first, copies, base, start = places[int(x)]
                at = length == x
                k = np.searchsorted(first, rank[at], side="right") - 1
                times, copy = np.divmod(rank[at] - first[k], copies[k])
                sequence[at], offset[at] = base[k] + times, start[k] + copy * x
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ranked.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema).drop("_part", "_rank", "_base")
