"""Repair of conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A repair keeps, re-assigns or deletes each turn
and inserts empty ones; the cheapest repair is the cheapest parse of the turns
under a grammar in Chomsky normal form. Its non-terminals say who spoke last
before and after a span of turns, so any two neighbouring spans combine and
every bracketing yields the same parses: each span needs a single split.

Long conversations are cut into blocks of turn numbers. Each block is parsed in
a task of its own, and only its cells meet the other blocks of the
conversation, so a conversation with most of all turns stays spread out.

Turns are ordered by turn number, null first, then by role and text. A null
role or text counts as empty. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.batches import to_batch

REROLE, DELETE, CUT_OFF, INSERT = 1, 2, 5, 5
BLOCK_TURNS = 1024
SOUND_NEIGHBOURS = {"su", "ua", "au"}

# Who spoke last, and the speakers that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
           (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

Cells = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together: the binary rules.

    Repairs of equal cost never extend one another (the longer would hold more
    insertions), so the least text of the whole starts with that of its parts.
    """
    best: Cells = {}
    for (before, middle), (cost, audit) in left.items():
        for after in range(4):
            if (middle, after) in right:
                more, rest = right[middle, after]
                found = (cost + more, audit + rest)
                best[before, after] = min(best.get((before, after), found), found)
    return best


def _insertions() -> Cells:
    """The cells of an empty span, closed under further insertions."""
    cells = {(s, s): (0, "") for s in range(4)}
    one = cells | {(a, b): (INSERT, "I") for (a, speaker), b in FOLLOWS.items() if speaker in "ua"}
    while (wider := join_spans(one, cells)) != cells:
        cells = wider
    return cells


INSERTED = _insertions()


@lru_cache(maxsize=1024)
def turn_cells(initial: str, fault: str) -> Cells:
    """The lexical rules of one turn, with insertions around it."""
    cells = {(s, s): (DELETE, "D") for s in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        for (before, speaker), after in FOLLOWS.items():
            edits = [(REROLE + extra, "R")] if speaker in "ua" else []
            edits += [(extra, "K")] if speaker == initial else []
            if edits:
                cells[before, after] = min(edits)
    return join_spans(join_spans(INSERTED, cells), INSERTED)


def parse(spans: Iterable[Cells]) -> Cells:
    """Combine neighbouring spans bottom-up until one covers them all."""
    spans = list(spans) or [INSERTED]
    while len(spans) > 1:
        spans = [join_spans(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=4096)
def _parse_turns(initials: str, faults: str) -> Cells:
    """Most conversations are short and share their outline with others."""
    return parse(turn_cells(i, FAULTS[f]) for i, f in zip(initials, faults))


FAULTS = {"-": "", "b": "blank", "d": "duplicate", "t": "truncated"}
_ORDER = ["conv_id", "block", "turn", "role", "digest"]
_BLOCK = "conv_id long, block long, n_turns long, low long, high long, initials string, faults string, " \
         "costs array<long>, audits array<string>"
_REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, " \
          "audit string, blocks array<long>, edits array<string>, states array<long>"
_TURN = "conv_id long, block long, place long, role string, text string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_batches(rows: Iterable[tuple], schema: str, most: int = 2048, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of few rows and little text each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= most or size > chars:
            yield to_batch(held, schema)
            held, size = [], 0
    if held:
        yield to_batch(held, schema)


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns that place each turn: its block, role and text digest."""
    return turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("digest", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)))


def _find_faults(turns: DataFrame) -> DataFrame:
    """Equal turns once, with their number and the fault of the first of them;
    all later ones repeat it. Only digests of the texts are shuffled."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = turns.select(*_ORDER, last.alias("last")).groupBy(*_ORDER, "last").agg(F.count("*").alias("copies"))
    earliest = facts.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("earliest"))
    fault = F.when(F.col("last") == "", "b") \
        .when(~F.col("earliest.turn").eqNullSafe(F.col("turn")), "d") \
        .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    return facts.join(earliest, ["conv_id", "role", "digest"]).select(*_ORDER, fault.alias("fault"), "copies")


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks():
        for (conv, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
            numbers, initials, faults, low, high, before = 0, [], [], None, None, None
            for _, _, turn, role, _, fault, copies in rows:
                initials.append((role[:1] or " ") * copies)
                faults.append(fault + ("b" if fault == "b" else "d") * (copies - 1))
                if turn is not None and turn != before:
                    numbers, before, high = numbers + 1, turn, turn
                    low = turn if low is None else low
            initials, faults = "".join(initials), "".join(faults)
            cells = _parse_turns(initials, faults)
            found = [cells.get((a, b), (None, None)) for a in range(4) for b in range(4)]
            yield conv, block, numbers, low, high, initials, faults, [c for c, _ in found], [a for _, a in found]

    return _in_batches(blocks(), _BLOCK, most=256)


def _follow(edit: str, initial: str, state: int) -> int:
    """Who has spoken last after an edit."""
    if edit == "D":
        return state
    return FOLLOWS[state, initial if edit == "K" else "a" if state == USER else "u"]


def _cut(audit: str, initials: list[str]) -> Iterator[tuple[str, int]]:
    """The edits of each block and who spoke last before it."""
    at, state = 0, START
    for i, turns in enumerate(initials):
        begin, first, seen = at, state, 0
        while at < len(audit) and (seen < len(turns) or i == len(initials) - 1):
            edit = audit[at]
            state = _follow(edit, turns[seen] if edit == "K" else "", state)
            seen += edit != "I"
            at += 1
        yield audit[begin:at], first


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations():
        for conv, parts in groupby(_rows(batches), itemgetter(0)):
            _, blocks, numbers, lows, highs, initials, faults, costs, audits = zip(*parts)
            cells = parse({(k // 4, k % 4): cell for k, cell in enumerate(zip(c, a)) if cell[0] is not None}
                          for c, a in zip(costs, audits))
            cost, audit = min(cells[START, end] for end in (START, ASSISTANT) if (START, end) in cells)
            spoken, wrong = "".join(initials), "".join(faults)
            lows, highs = [t for t in lows if t is not None], [t for t in highs if t is not None]
            gaps = max(highs) - min(lows) + 1 - sum(numbers) if lows else 0
            edits, states = zip(*_cut(audit, initials))
            yield (conv, gaps, wrong.count("b"), wrong.count("d"), wrong.count("t"),
                   sum(a + b not in SOUND_NEIGHBOURS for a, b in pairwise(spoken)), cost, audit,
                   list(blocks), list(edits), list(states))

    return _in_batches(conversations(), _REPAIR, most=256)


def _partitioned(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation.

    ``turns`` has conv_id, turn, role and text. A turn counts for its first
    fault only: blank, a duplicate of an earlier turn, or truncated, that is
    without an end of sentence. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles don't follow one another. ``audit`` has one letter
    per edit (K keep, R re-assign, D delete, I insert); of equally cheap repairs
    it is the least text. ``blocks``, ``edits`` and ``states`` are for
    ``repair_turns``.
    """
    facts = _partitioned(_find_faults(_ordered(turns)), "conv_id", "block").sortWithinPartitions(*_ORDER)
    blocks = facts.mapInArrow(_parse_blocks, _BLOCK)
    return _partitioned(blocks, "conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, _REPAIR)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired():
        for (conv, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
            edits, state = next(rows)[5:7]
            place = 0
            for edit in edits:
                role, text = ("", "") if edit == "I" else next(rows)[3:5]
                if edit == "D":
                    continue
                state = _follow(edit, role[:1], state)
                if edit != "K":
                    role = "assistant" if state == ASSISTANT else "user"
                yield conv, block, place, role, text
                place += 1

    return _in_batches(repaired(), _TURN)


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after their repair; (block, place) orders a conversation."""
    edits = repairs.select("conv_id", F.explode(F.arrays_zip("blocks", "edits", "states")).alias("e")) \
        .select("conv_id", F.col("e.blocks").alias("block"), F.col("e.edits").alias("edits"), F.col("e.states").alias("state"))
    rows = _ordered(turns).unionByName(edits, allowMissingColumns=True) \
        .select("conv_id", "block", "turn", "role", "text", "edits", "state", "digest")
    return _partitioned(rows, "conv_id", "block") \
        .sortWithinPartitions("conv_id", "block", F.col("edits").isNull(), "turn", "role", "digest").mapInArrow(_apply, _TURN)


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        for conv, lines in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield conv, digest.hexdigest()

    return _in_batches(digests(), "conv_id long, sha256 string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. A digest is made in
    sequence, so one task streams each conversation, without holding it."""
    lines = turns.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "block", "place")
    return _partitioned(lines, "conv_id").sortWithinPartitions("conv_id", "block", "place") \
        .select("conv_id", "line").mapInArrow(_hash_texts, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The repairs with the digest of each repaired conversation."""
    repairs = find_repairs(turns)
    digests = conversation_digests(repair_turns(turns, repairs))
    return repairs.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
