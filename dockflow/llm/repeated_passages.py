"""Removal of passages that an earlier document holds already.

Documents are parsed against the rest of the corpus in the manner of relative
Lempel-Ziv: the corpus is cut into overlapping reference blocks, every block is
indexed once under its content with the first document that holds it, and a
document is factored into the blocks it copies. A factor counts when it is at
least ``window`` words long.

Blocks are cut by content, so equal passages give equal blocks wherever they
stand: the anchors of a text are the places of the least hash among the runs
of ``GRAM`` words of any window, and the block of an anchor reaches as far as
windows through that anchor can. A block that an earlier document holds is
copied whole. Where a factor begins or ends inside a block, the block as a
whole is new although windows in it may not be; there, at the factor
boundaries, every window is looked up by itself. Only blocks whose anchor
occurs in several documents and in several blocks need that. The result is
exact: a word goes if and only if a window over it is in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import words
from dockflow.session import work_dir

GRAM = 12
ANCHOR_SCHEMA = "doc_id long, row_key long, place int, anchor long, block long"
WINDOW_SCHEMA = "doc_id long, row_key long, place int, hash long"


def _running(values: np.ndarray, span: int, pick, back: bool = False) -> np.ndarray:
    """``pick`` over ``span`` values from each place on, or up to it."""
    out, width = values.copy(), 1
    while width < span:
        step = min(width, span - width)
        if back:
            out[step:] = pick(out[step:], out[:-step].copy())
        else:
            out[:-step] = pick(out[:-step], out[step:].copy())
        width += step
    return out


class Passages:
    """Anchors, blocks and windows of the texts of a column."""

    def __init__(self, column: pa.Array, window: int):
        self.words = words.find_words(column)
        self.window = window
        first = self.words.first
        self.row = np.repeat(np.arange(len(column)), np.diff(first))
        self.ranges = words.RangeHash(self.words.hashes())
        n, reach = len(self.row), window - GRAM + 1
        self.full = np.zeros(n, dtype=bool)
        self.least = np.zeros(n, dtype=np.uint64)
        self.grams = np.zeros(n, dtype=np.uint64)
        if n < window:
            return
        at = np.arange(n)
        self.full = at + window <= first[1:][self.row]
        self.grams[:n - GRAM + 1] = self.ranges.of(at[:n - GRAM + 1], at[GRAM - 1:] + 1)
        self.least = np.where(self.full, _running(self.grams, reach, np.minimum), np.uint64(0))

    def anchors(self) -> np.ndarray:
        """Places that are the least of some window over them."""
        return np.flatnonzero((_running(self.least, self.window - GRAM + 1, np.maximum, back=True) == self.grams)
                              & (self.grams > 0))

    def blocks(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the block of each anchor."""
        first = self.words.first
        return (np.maximum(first[self.row[anchors]], anchors - (self.window - GRAM)),
                np.minimum(first[self.row[anchors] + 1], anchors + self.window))

    def windows_of(self, anchors: np.ndarray) -> np.ndarray:
        """Starts of the windows whose least place an anchor is."""
        start = anchors[:, None] - np.arange(self.window - GRAM + 1)
        own = (start >= 0) & (self.least[start] == self.grams[anchors][:, None]) & self.full[start]
        return np.unique(start[own])


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                p = Passages(part.column("text"), window)
                at = p.anchors()
                start, end = p.blocks(at)
                block = words.mix(p.ranges.of(start, end) + (at - start).astype(np.uint64))
                row = pa.array(p.row[at])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("row_key").take(row),
                     pa.array((at - p.words.first[p.row[at]]).astype(np.int32)),
                     pa.array(_signed(p.grams[at])), pa.array(_signed(block))],
                    names=[c.split()[0] for c in ANCHOR_SCHEMA.split(", ")])
    return run


def _places(part: pa.RecordBatch, column: str, first: np.ndarray) -> np.ndarray:
    """The word places that a list column holds for its rows, in the slice."""
    lists = part.column(column)
    counts = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return np.asarray(lists.flatten()).astype(np.int64) + np.repeat(first[:-1], counts)


def _hash_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                p = Passages(part.column("text"), window)
                at = p.windows_of(_places(part, "edges", p.words.first))
                row = pa.array(p.row[at])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("row_key").take(row),
                     pa.array((at - p.words.first[p.row[at]]).astype(np.int32)),
                     pa.array(_signed(p.ranges.of(at, at + window)))],
                    names=[c.split()[0] for c in WINDOW_SCHEMA.split(", ")])
    return run


def _cut_text(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> bytes:
    """``text`` without its marked words and the white space after each."""
    if not gone.any():
        return text
    edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edge[::2], edge[1::2]):
        kept.append(text[at:start[a]])
        at = start[b] if b < len(start) else end[b - 1]
    return b"".join([*kept, text[at:]])


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                w = words.find_words(part.column("text"))
                n, reach = len(w.start), window - GRAM
                change = np.zeros(n + 1, dtype=np.int64)
                row = np.repeat(np.arange(part.num_rows), np.diff(w.first))
                for column, before in (("copied", reach), ("found", 0)):
                    at = _places(part, column, w.first)
                    np.add.at(change, np.maximum(w.first[row[at]], at - before), 1)
                    np.add.at(change, np.minimum(w.first[row[at] + 1], at + window), -1)
                gone = np.cumsum(change)[:n] > 0
                texts, removed = [], []
                for i in range(part.num_rows):
                    a, b, at = w.first[i], w.first[i + 1], w.offsets[i]
                    text = w.data[at:w.offsets[i + 1]].tobytes()
                    texts.append(_cut_text(text, w.start[a:b] - at, w.end[a:b] - at, gone[a:b]).decode())
                    removed.append(int(gone[a:b].sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pc.if_else(pc.is_valid(part.column("text")), pa.array(texts, pa.string()), None),
                     pa.array(np.diff(w.first).astype(np.int64)), pa.array(removed, pa.int64())],
                    names=["row", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` without the words that a document with a smaller id holds in
    the same ``window`` consecutive words, with ``n_words`` (before) and
    ``n_removed``; columns of these names are replaced, all others stay.

    Windows are judged on the texts as given. The white space after a removed
    word goes with it. Texts shorter than a window, empty and null texts stay
    as they are, and so does a document without an id, which also serves as no
    reference. Rows that share an id do not count as each other's reference.
    """
    if window < 2 * GRAM:
        raise ValueError(f"windows have {2 * GRAM} words or more")
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "repeated-passages")
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"),
                        F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    texts = keyed.where("doc_id is not null and text is not null").drop("row")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def places(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("doc_id", "row_key").agg(F.collect_list("place").alias(name))

    # Sums by key are stored before they are joined back to their rows: a join of
    # two stored tables can split a key that holds many rows.
    anchors = written(texts.mapInArrow(_find_anchors(window), ANCHOR_SCHEMA), "anchors")
    shared = written(anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        (F.min("block") != F.max("block")).alias("varied")).where("low < high").select("anchor", "varied"), "shared")
    met = written(anchors.join(shared, "anchor"), "met")
    index = written(met.groupBy("block").agg(F.min("doc_id").alias("first")), "index")
    factors = written(met.join(index, "block").where("doc_id > first or varied")
                      .select("doc_id", "row_key", "place", (F.col("doc_id") > F.col("first")).alias("copied")), "factors")

    edges = texts.join(places(factors.where("not copied"), "edges"), ["doc_id", "row_key"])
    windows = written(edges.mapInArrow(_hash_windows(window), WINDOW_SCHEMA), "windows")
    earliest = written(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                       .where("first < last").select("hash", "first"), "earliest")
    found = windows.join(earliest, "hash").where("doc_id > first")

    marked = keyed.join(places(factors.where("copied"), "copied").join(
        places(found, "found"), ["doc_id", "row_key"], "full"), ["doc_id", "row_key"], "left")
    kinds = docs.select(F.struct(*others).alias("row"), F.lit("").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    for field in kinds.fields:
        field.nullable = True
    cleaned = marked.select("row", "text", "copied", "found").mapInArrow(_remove(window), kinds)
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c)
                            for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
