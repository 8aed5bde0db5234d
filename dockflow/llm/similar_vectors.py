"""Pairs of vectors with a high cosine, found through spherical-cap filters.

A filter is a direction; a vector passes those whose inner product with it
exceeds a bound. Directions are a random product code: the vector is turned by
a random rotation and cut in two halves, each half has a list of random code
words, and every pair of words is a direction. That gives very many directions
whose exceeding ones are listed from two short tables of scores. Vectors are
joined on the directions that they pass, and every pair that meets is verified
in double precision. The bound is set by simulation, so that a pair exactly at
the threshold shares a direction with the wanted probability.

Only the vectors themselves travel to the join. A task works out again which
directions they pass when a pair may have met before; scores are sums of whole
numbers, so every machine finds the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import to_batch
from dockflow.llm.groups import in_blocks, sorted_groups
from dockflow.operators.components import connected_components

RECALL = 0.997
BUCKET_ROWS = 100
BLOCK_ROWS = 2000
LINK_SCHEMA = "a long, b long, links long"
PASSED_SCHEMA = "filter long, rep long, copies long, vector binary"
# Whole numbers that stand for 1 in vectors and in code words.
_VECTOR_ONE, _WORD_ONE = 2**15, 2**20


def _unit(rows: np.ndarray) -> np.ndarray:
    x = rows.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class CapFilters:
    """The filter directions for one vector length: a column of ``left`` and one
    of ``right`` each, already turned, in whole numbers."""

    left: np.ndarray
    right: np.ndarray
    bound: float = 0.0

    def passed(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """For each row of ``unit`` the numbers of the filters it passes."""
        whole = np.rint(unit * _VECTOR_ONE)
        left, right = whole @ self.left, whole @ self.right
        most_left, most_right = left.max(1), right.max(1)
        for i in range(len(unit)):
            a = np.flatnonzero(left[i] >= self.bound - most_right[i])
            b = np.flatnonzero(right[i] >= self.bound - most_left[i])
            x, y = np.nonzero(left[i, a][:, None] + right[i, b] >= self.bound)
            yield np.sort(a[x] * self.right.shape[1] + b[y])


def _unit_rows(rng: np.random.Generator, n: int, d: int) -> np.ndarray:
    x = rng.standard_normal((n, d))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def make_filters(d: int, n: int, cosine: float, recall: float = RECALL) -> CapFilters:
    """Filters for ``n`` vectors of ``d`` numbers. More vectors get more
    directions, which keeps the groups that meet small."""
    rng = np.random.default_rng(11)
    half = max(1, d // 2)
    size = int(np.clip(np.sqrt(n * 40 / BUCKET_ROWS), 16, 20_000))
    words = (_unit_rows(rng, size, half), _unit_rows(rng, size, d - half) if d > half else np.zeros((1, 0)))
    rotation = np.linalg.qr(rng.standard_normal((d, d)))[0]
    filters = CapFilters(np.rint(rotation[:, :half] @ words[0].T * _WORD_ONE),
                         np.rint(rotation[:, half:] @ words[1].T * _WORD_ONE))
    a, other = _unit_rows(rng, 1000, d), _unit_rows(rng, 1000, d)
    across = other - (other * a).sum(1, keepdims=True) * a
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-300)
    b = cosine * a + np.sqrt(1 - cosine**2) * across
    best = 2.0
    while True:
        filters.bound = np.rint(best * _VECTOR_ONE * _WORD_ONE)
        shared = [len(np.intersect1d(x, y, assume_unique=True)) > 0 for x, y in zip(filters.passed(a), filters.passed(b))]
        if np.mean(shared) >= recall or best < -2:
            return filters
        best = (best if best < 1.2 else 1.2) - 0.02


def _first_meeting(near: np.ndarray, filters: list[np.ndarray], here: int) -> np.ndarray:
    """Keep the near pairs that share no filter before ``here``: each pair
    counts where it meets first."""
    earlier = [f[f < here] for f in filters]
    rows = np.repeat(np.arange(len(filters)), [len(f) for f in earlier])
    _, column, count = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    often = count[column] > 1
    if not often.any():
        return near
    kept, column = np.unique(column[often], return_inverse=True)
    passes = np.zeros((len(filters), len(kept)), dtype=np.float32)
    passes[rows[often], column] = 1
    return near & (passes @ passes.T == 0)


def _compare(group: pa.Table, unit: np.ndarray, caps: CapFilters, here: int, cosine: float) -> list[tuple]:
    """Links of one group, which met at filter ``here``: (a, a, copies linked to
    a), and (a, b, 0) rows that connect what the group connects."""
    ids, copies, side = (np.asarray(group[c]) for c in ("rep", "copies", "side"))
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if group["block_a"][0].as_py() != group["block_b"][0].as_py():
        near &= side[:, None] != side
    used = np.flatnonzero(near.any(1))
    if not len(used):
        return []
    near, ids, copies = near[np.ix_(used, used)], ids[used], copies[used]
    linked = _first_meeting(near, list(caps.passed(unit[used])), here) @ copies
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(near, least, np.iinfo(np.int64).max).min(1))
        if (lower == least).all():
            break
        least = lower
    return [(i, i, n) for i, n in zip(ids.tolist(), linked.tolist()) if n] \
        + [(i, m, 0) for i, m in zip(ids.tolist(), least.tolist()) if i != m]


def link_vectors(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of
    ``cosine`` and more), ``component_id`` (smallest id reachable by links) and
    ``kept`` (true for that smallest one).

    Equal vectors are compared as one and counted as many. Vectors that are
    null, empty, zero or hold a null or non-finite number link with nothing;
    vectors of different lengths do not link. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.col("v").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    distinct = rows.where(usable & F.col("vec_id").isNotNull()).groupBy("v") \
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    sizes = {r["d"]: r["n"] for r in distinct.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()}
    filters = {d: make_filters(d, n, cosine) for d, n in sizes.items()}
    lengths = {d: i for i, d in enumerate(sorted(filters))}
    single = isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType)
    number = np.dtype("<f4" if single else "<f8")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                size = np.asarray(pc.list_value_length(part.column("v")))
                found = []
                for d in np.unique(size).tolist():
                    own = part.filter(pa.array(size == d))
                    x = np.asarray(own.column("v").flatten()).astype(number).reshape(-1, d)
                    for v, rep, copies, passes in zip(x, own.column("rep").to_pylist(), own.column("copies").to_pylist(),
                                                      filters[d].passed(_unit(x))):
                        data = v.tobytes()
                        found += [(f, rep, copies, data) for f in (passes * len(lengths) + lengths[d]).tolist()]
                yield to_batch(found, PASSED_SCHEMA)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for group in sorted_groups(batches, ["filter", "block_a", "block_b"]):
            rows = np.stack([np.frombuffer(v, number) for v in group["vector"].to_pylist()])
            here = group["filter"][0].as_py() // len(lengths)
            found += _compare(group, _unit(rows), filters[rows.shape[1]], here, cosine)
            if len(found) > 50_000:
                yield to_batch(found, LINK_SCHEMA)
                found = []
        yield to_batch(found, LINK_SCHEMA)

    passed = distinct.mapInArrow(decode, PASSED_SCHEMA)
    links = in_blocks(passed, "filter", "rep", BLOCK_ROWS).mapInArrow(compare, LINK_SCHEMA) \
        .groupBy("a", "b").agg(F.sum("links").alias("links")).checkpoint()
    counted = links.where("a = b").select(F.col("a").alias("rep"), "links")
    components = connected_components(links).select(F.col("node").alias("rep"), "component")
    classes = distinct.join(counted, "rep", "left").join(components, "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    return rows.join(classes, "v", "left").select(
        "vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
