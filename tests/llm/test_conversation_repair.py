"""Conversation repair against a search of all edits. The turns are made up for
the test, faults included."""

import hashlib
import itertools
import re

from dockflow.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def find_faults(turns):
    """Faults of (turn, role, text) rows in order."""
    faults = []
    for i, (_, role, text) in enumerate(turns):
        last = text.strip(" \t\n\v\f\r")[-1:]
        repeated = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not last else "duplicate" if repeated else "truncated" if last not in ".!?" else "")
    return faults


def search_repairs(turns, faults):
    """(cost, audit, lines) of the best repair among all texts of edits."""
    best = None
    for length in range(len(turns) + 3):
        for audit in itertools.product("DIKR", repeat=length):
            if sum(e != "I" for e in audit) != len(turns):
                continue
            cost, lines, rows = 0, [], iter(zip(turns, faults))
            for e in audit:
                if e == "I":
                    cost += 5
                    lines.append((None, ""))
                    continue
                (_, role, text), fault = next(rows)
                if e == "D":
                    cost += 2
                    continue
                cost += {"K": 0, "R": 1}[e] + 5 * (fault == "truncated") + 1000 * (fault in ("blank", "duplicate"))
                lines.append((role if e == "K" else None, text))
            for free in itertools.product(("user", "assistant"), repeat=sum(r is None for r, _ in lines)):
                chosen = iter(free)
                said = [(r or next(chosen), t) for r, t in lines]
                if SOUND.fullmatch("".join(r[:1] or " " for r, _ in said)):
                    found = (cost, "".join(audit), "\n".join(":".join(s) for s in said))
                    best = min(best or found, found)
    return best


def test_repairs_match_a_search_of_all_edits(spark):
    texts = ["Yes.", "No!", "Well", " \n", "Yes."]
    outlines = [o for n in range(1, 5) for o in itertools.product("suat", repeat=n)][::3]
    rows = {i: [(j, ROLES[r], texts[(i * 7 + j * (i % 4 + 1)) % 5] if i % 5 else f"Text {j}.") for j, r in enumerate(o)]
            for i, o in enumerate(outlines)}
    frame = spark.createDataFrame([(c, *t, "x") for c, turns in rows.items() for t in turns],
                                  "conv_id long, turn long, role string, text string, block string")
    found = {r.conv_id: r for r in conversation_repair.repair_report(frame).collect()}
    assert len(found) == len(rows)
    for conv, turns in rows.items():
        faults = find_faults(turns)
        cost, audit, lines = search_repairs(turns, faults)
        r = found[conv]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_blocks_of_a_long_conversation_join_exactly(spark):
    turns = [(7, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 6001) if t not in (1500, 3000)]
    repairs = conversation_repair.find_repairs(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    r = repairs.collect()[0]
    assert len(r.blocks) == 6 and r.gaps == 2 and r.illegal == 2
    # An assistant turn is missing after 1499 and after 2999: dropping the user
    # turn before each gap costs 2, an insertion 5.
    assert r.cost == 4 and r.audit.count("D") == 2 and len(r.audit) == 5998
    kept = conversation_repair.repair_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), repairs)
    roles = [x.role[0] for x in kept.orderBy("block", "place").collect()]
    assert SOUND.fullmatch("".join(roles)) and len(roles) == 5996


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "Hi."), (1, None, "user", None), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."),
            (1, 5, "assistant", "Yes."), (2, None, None, None)]
    found = {r.conv_id: r for r in conversation_repair.repair_report(spark.createDataFrame(rows, schema)).collect()}
    one, two = found[1], found[2]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.cost) == (0, 1, 1, 0, 6)
    assert one.audit in ("DDKDK", "DDDKK") and two.audit == "D" and two.gaps == 0
    assert two.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair_report(spark.createDataFrame([], schema)).collect() == []
