"""Toxicity scores for documents from a recurrent network over their words.

A text is read in overlapping windows of words. Each word enters the network
(``gru``) with itself and its first and last characters, so unseen forms of a
known stem count too. A document's score is that of its highest window: a few
bad words make a long text toxic.

The network is fitted in numpy on a bounded sample of labelled documents. A
label says that a text is toxic, not where, so fitting alternates between
scoring all windows of the sample and a training pass over the highest window
of every document, with a random one of each clean document beside it.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import gru, words

WINDOW = 64
STRIDE = 32
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 20_000
ROUNDS = 8
BATCH = 1024
THRESHOLD = 0.7

_MARK = np.zeros(256, dtype=np.int64)
_MARK[[ord(c) for c in ".,;:!?\"')"]] = 1


def _features(column: pa.Array) -> tuple[words.Words, np.ndarray]:
    """Words of the rows, and for each the hashes of itself without a closing
    mark, of its first four bytes and of its last four."""
    w = words.find_words(column)
    end = np.maximum(w.end - _MARK[w.data[w.end - 1]] if len(w.end) else w.end, w.start + 1)
    ranges = words.RangeHash(words.byte_values(w.data, lower=True))
    return w, np.stack([ranges.of(w.start, end), ranges.of(w.start, np.minimum(w.start + 4, end)),
                        ranges.of(np.maximum(end - 4, w.start), end) ^ np.uint64(1)], axis=1)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every window; rows without words have none."""
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(counts)), n)
    return row, first[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """1 + the place of each hash in a sorted table, 0 where it is not there."""
    if not len(table):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at + 1, 0)


@dataclass
class Model:
    """A fitted network with the words and characters that it knows. Without
    ``parameters`` it knows nothing, and every text scores 0."""

    words: np.ndarray
    chars: np.ndarray
    parameters: dict[str, np.ndarray] | None

    def index(self, features: np.ndarray) -> np.ndarray:
        return np.stack([_known(self.words, features[:, 0]), _known(self.chars, features[:, 1]),
                         _known(self.chars, features[:, 2])], axis=1)

    def score_windows(self, index: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Logits of the windows that begin at ``start`` in texts up to ``end``."""
        by_word, by_char = gru.gate_tables(self.parameters)
        out = np.empty(len(start), dtype=np.float32)
        for a in range(0, len(start), BATCH):
            at = np.arange(WINDOW)[:, None] + start[a:a + BATCH]
            ended = at >= end[a:a + BATCH]
            # Windows are in text order, so a batch covers one run of words.
            run = index[start[a]:at[-1, -1] + 1]
            gates = by_word[run[:, 0]] + by_char[run[:, 1]] + by_char[run[:, 2]]
            x = gates[np.minimum(at - start[a], len(gates) - 1)]
            gru.hold(x, ended)
            out[a:a + BATCH] = gru.logits(self.parameters, x, ended)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; 0 for texts without words."""
        if self.parameters is None:
            return np.zeros(len(column))
        w, features = _features(column)
        row, start = _windows(w.first)
        best = np.full(len(column), -np.inf)
        np.maximum.at(best, row, self.score_windows(self.index(features), start, w.first[row + 1]))
        return 1 / (1 + np.exp(-np.clip(best, -50, 50))) * (best > -np.inf)


def _common(hashes: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """Hashes that occur in ``least`` rows and more, sorted."""
    order = np.lexsort((row, hashes))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    found, counts = np.unique(hashes[new], return_counts=True)
    return found[counts >= least]


def fit(texts: list[str], toxic: list[int], seed: int = 1) -> Model:
    """Fit a network to labelled texts."""
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = []
    for part in words.slices(batch, "text"):
        w, found = _features(part.column("text"))
        parts.append((found, np.diff(w.first)))
    features, counts = np.concatenate([f for f, _ in parts]), np.concatenate([n for _, n in parts])
    del parts
    first = np.concatenate(([0], np.cumsum(counts)))
    label = np.asarray(toxic, dtype=np.float32)
    row_of_word = np.repeat(np.arange(len(texts)), counts)
    least = 3 if len(texts) > 500 else 2
    known = _common(features[:, 0], row_of_word, least)
    chars = _common(np.concatenate((features[:, 1], features[:, 2])), np.concatenate((row_of_word,) * 2), least)
    model = Model(known, chars, gru.new_parameters(len(known) + 1, len(chars) + 1, seed))
    index, (row, start) = model.index(features), _windows(first)
    end, rng, adam = first[row + 1], np.random.default_rng(seed), gru.Adam(model.parameters, 0.01)
    if not len(row):
        return model
    value = rng.random(len(row))
    passes = max(1, 3000 // len(texts))
    for _ in range(ROUNDS):
        order = np.lexsort((value, row))
        highest = order[np.append(row[order][1:] != row[order][:-1], True)]
        clean = np.flatnonzero(label[row] == 0)
        other = rng.choice(clean, min(len(clean), len(highest))) if len(clean) else clean
        chosen = np.concatenate((highest, other))
        for _ in range(passes):
            rng.shuffle(chosen)
            for a in range(0, len(chosen), 64):
                pick = chosen[a:a + 64]
                at = np.arange(WINDOW)[:, None] + start[pick]
                steps = index[np.minimum(at, len(index) - 1)]
                steps[at >= end[pick]] = -1
                adam.step(gru.gradients(model.parameters, steps, label[row[pick]])[1])
        value = model.score_windows(index, start, end)
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Fit on up to ``sample_rows`` toxic and as many clean documents of
    ``labels``, drawn by hash. Texts of over ``sample_chars`` characters are not
    learned from, which bounds what the driver holds; they are scored whole.

    Without a toxic or without a clean one there is nothing to tell apart: the
    model then scores every text 0, and a warning says so.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where("_id is not null")
    ranked = [known.where(F.col("_toxic") == k).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows) for k in (0, 1)]
    sample = docs.where(F.length(text_col).between(1, sample_chars)).join(
        F.broadcast(ranked[0].union(ranked[1])), F.col(id_col) == F.col("_id")).select("_id", text_col, "_toxic")
    rows = sorted(map(tuple, sample.collect()))
    if len({r[2] for r in rows}) < 2:
        warnings.warn("no toxic or no clean labelled document to fit on: every text scores 0", stacklevel=2)
        return Model(np.empty(0, np.uint64), np.empty(0, np.uint64), None)
    return fit([r[1] for r in rows], [r[2] for r in rows])


def score_documents(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a score from 0 to 1 over the whole text; a
    column of that name is replaced. Null and empty texts score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(model.score(part.column("text")))],
                                                 names=["row", "toxicity"])

    others = [c for c in docs.columns if c != "toxicity"]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    kinds = packed.select("row", F.lit(0.0).alias("toxicity")).schema
    return packed.mapInArrow(run, kinds).select("row.*", "toxicity")
