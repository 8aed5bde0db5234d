"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

Jaccard distance is a metric, which an exact join can exploit: pivots cut a
set of documents into Voronoi regions, documents near a border are copied into
every region whose side they could have a partner on (the triangle inequality
bounds that), and each region is joined in the same way until it is small.

On a whole corpus that alone cannot prune: unrelated documents share next to
no n-grams, so almost all distances are 1 and every document would be near
every border. So the corpus is first cut by min-hash: documents meet if they
agree on one of several bands of min-hashes. There are as many bands as it takes
for a pair just similar enough to be missed with probability ``MISS_RATE`` at
most. Documents that meet, directly or through others, form one area.

An area can still hold many documents that share a passage and nothing else.
Two sets that are similar enough also share one of their rarest n-grams, so an
area is first cut into the documents connected by those; the metric join then
links each part exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import words
from dockflow.llm.batches import to_batch
from dockflow.llm.groups import in_blocks, sorted_groups
from dockflow.operators.components import connected_components
from dockflow.session import work_dir

MISS_RATE = 4e-7
BAND_HASHES = 4
MOST_HASHES = 120
BLOCK_ROWS = 1000
PIVOTS = 8
SMALL_REGION = 48
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def bands_for(percent: int) -> tuple[int, int]:
    """Number of bands, and of min-hashes in each, for links from ``percent``.

    More hashes in a band let fewer unrelated documents meet but take more
    bands: it is the most, up to ``BAND_HASHES``, that ``MOST_HASHES`` allow.
    One hash in a band is always allowed.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent is over 0 and at most 100")
    for size in range(BAND_HASHES, 0, -1):
        agree = (percent / 100) ** size
        bands = math.ceil(math.log(MISS_RATE) / math.log1p(-agree)) if agree < 1 else 1
        if bands * size <= MOST_HASHES:
            break
    return bands, size


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of every row, and where each row's begin.

    A-Z count as a-z. A text of fewer than ``n`` words gives its whole word
    sequence as its only n-gram; one without words gives none.
    """
    w = words.find_words(column)
    counts = np.diff(w.first)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    row = np.repeat(np.arange(len(column)), grams)
    begin = np.concatenate(([0], np.cumsum(grams)))
    start = w.first[row] + np.arange(len(row)) - begin[row]
    hashes = words.RangeHash(w.hashes(lower=True)).of(start, np.minimum(start + n, w.first[row + 1]))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def _signatures(n: int, percent: int):
    n_bands, band_hashes = bands_for(percent)
    factors = np.random.default_rng(5).integers(1, 2**63, n_bands * band_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                hashes, first = shingle_sets(part.column("text"), n)
                size = np.diff(first)
                used = np.flatnonzero(size)
                sums = np.zeros((2, len(size)), dtype=np.uint64)
                bands = np.zeros((len(used), n_bands), dtype=np.uint64)
                if len(used):
                    for k, h in enumerate((hashes, words.mix(hashes + np.uint64(1)))):
                        sums[k, used] = np.add.reduceat(h, first[used])
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(hashes * factor, first[used])
                        bands[:, i // band_hashes] = words.mix(bands[:, i // band_hashes] ^ least)
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.where(size > 0, n_bands, 0)))).astype(np.int32),
                    pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), lists],
                    names=[c.split()[0] for c in SIGNATURE_SCHEMA.split(", ")])
    return run


class Region:
    """The documents of an area, joined in their metric space."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, percent: int):
        self.sets = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        self.size = np.diff(first)
        self.percent = percent
        self.reach = 1 - percent / 100 + 1e-9
        self.label = np.arange(len(self.sets))

    def _common(self, pivot: int, others: np.ndarray) -> np.ndarray:
        own = self.sets[pivot]
        held = np.concatenate([self.sets[i] for i in others])
        at = np.minimum(np.searchsorted(own, held), len(own) - 1)
        return np.add.reduceat(own[at] == held, np.concatenate(([0], np.cumsum(self.size[others])[:-1])), dtype=np.int64)

    def _measure(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances from a pivot; the documents that it links to join it."""
        common = self._common(pivot, others)
        union = self.size[pivot] + self.size[others] - common
        linked = others[100 * common >= self.percent * union]
        if len(linked):
            labels = np.unique(self.label[np.append(linked, pivot)])
            self.label[np.isin(self.label, labels)] = labels[0]
        return 1 - common / union

    def parts(self) -> list[np.ndarray]:
        """Documents that may link, directly or through others.

        With ``n`` n-grams in a set, ``percent`` of them are in any set that it
        links to, so the two have one of its rarest ``n - percent * n / 100 + 1``
        in common, rarest in the area and in one order for all.
        """
        doc = np.repeat(np.arange(len(self.sets)), self.size)
        _, gram, often = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        order = np.lexsort((gram, often[gram], doc))
        place = np.arange(len(doc)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        needed = -(-self.size * self.percent // 100)
        rare = order[(place <= np.repeat(self.size - needed, self.size)) & (often[gram[order]] > 1)]
        rare = rare[np.argsort(gram[rare], kind="stable")]
        doc, gram = doc[rare], gram[rare]
        begin = np.flatnonzero(np.diff(gram, prepend=-1))
        run = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(gram)))
        label = np.arange(len(self.sets))
        while len(begin):
            least = np.minimum.reduceat(label[doc], begin)[run]
            after = label.copy()
            np.minimum.at(after, doc, least)
            np.minimum.at(after, label[doc], least)
            after = after[after]
            if (after == label).all():
                break
            label = after
        order = np.argsort(label, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(label[order])) + 1)

    def join(self, members: np.ndarray) -> None:
        """Link all pairs of ``members`` within reach, except pairs that are
        connected already."""
        while len(members) > 1 and (self.label[members] != self.label[members[0]]).any():
            if len(members) > SMALL_REGION and self._split(members):
                return
            pivot, members = members[0], members[1:]
            distance = self._measure(pivot, members)
            far = self.label[members] != self.label[pivot]
            if not far.any():
                return
            # The pivot connects its partners. One of them has business with a
            # far document only if the triangle inequality lets them be near.
            edge = ~far & (distance >= distance[far].min() - self.reach)
            members = np.concatenate((members[far], members[edge]))

    def _split(self, members: np.ndarray) -> bool:
        """Join ``members`` by Voronoi regions; false if none gets smaller."""
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        distance = np.stack([self._measure(p, members) for p in pivots])
        home = distance.argmin(0)
        inside = distance <= distance.min(0) + 2 * self.reach
        regions = [members[inside[k]] for k in range(PIVOTS) if (home == k).any()]
        if max(map(len, regions)) > 0.7 * len(members):
            return False
        for region in regions:
            self.join(region)
        return True


def _join_areas(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["area", "block_a", "block_b"]):
            ids = np.asarray(group["doc_id"])
            order = np.argsort(ids)
            hashes, first = shingle_sets(group["text"].combine_chunks().take(pa.array(order)), n)
            region = Region(hashes, first, percent)
            for part in region.parts():
                region.join(part)
            ids = ids[order]
            yield to_batch([(a, b) for a, b in zip(ids.tolist(), ids[region.label].tolist()) if a != b], "a long, b long")
    return run


def group_documents(docs: DataFrame, n: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest id reachable over links.

    Two documents link when their n-gram sets have a Jaccard similarity of
    ``percent`` / 100 and more. Documents without words link with nothing.
    Equal sets are joined as one document. A document without an id gets no
    group; rows that share an id are one document with several texts.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "jaccard-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.mapInArrow(_signatures(n, percent), SIGNATURE_SCHEMA).write.parquet(folder)
    signed = spark.read.schema(SIGNATURE_SCHEMA).parquet(folder)

    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    banded = usable.join(classes.select("rep").distinct(), F.col("doc_id") == F.col("rep"), "left_semi") \
        .select("doc_id", F.posexplode("bands").alias("band", "hash"))
    meeting = banded.groupBy("band", "hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
        .where("low < high").select("band", "hash", "low")
    areas = connected_components(banded.join(meeting, ["band", "hash"]).select(F.col("doc_id").alias("a"), F.col("low").alias("b")))

    members = texts.join(areas.select(F.col("node").alias("doc_id"), F.col("component").alias("area")), "doc_id")
    links = in_blocks(members, "area", "doc_id", BLOCK_ROWS).mapInArrow(_join_areas(n, percent), "a long, b long")
    same = usable.join(classes, ["n_shingles", "set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    groups = connected_components(links.union(same))
    return signed.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
