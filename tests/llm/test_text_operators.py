"""Document operators against brute-force versions on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm import jaccard_join, line_dedup, quality_rules, repeated_passages

SCHEMA = "doc_id long, text string, n_words string, row string, line long"


def corpus(seed: int, n: int = 60) -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefgh") + rnd.choice("xyz") * rnd.randrange(1, 4) + str(rnd.randrange(300))
    passage = [word() for _ in range(70)]
    texts: list[str | None] = [None, "", " \n\t", "a", "É x", "w " * 400, "w " * 400]
    for i in range(n):
        words = [word() for _ in range(rnd.randrange(1, 160))]
        if i % 4 == 0:
            words[5:5] = passage[rnd.randrange(15):]
        if i % 5 == 0 and len(texts) > 9:
            words = (texts[-1] or "").split() or words
            if i % 10 == 0:
                words[len(words) // 2] = word()
        texts.append("".join(w + rnd.choice("     \n") for w in words))
    return [(i * 3, t, "kept", "r", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus(4)
    return spark.createDataFrame(rows + [rows[-1]] + [(None, rows[-1][1], "kept", "r", 1)], SCHEMA), rows


def test_repeated_passages_match_brute_force(docs):
    frame, rows = docs
    first = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    found = repeated_passages.remove_repeated_passages(frame).collect()
    assert len(found) == len(rows) + 2
    by_id = {r.doc_id: r for r in found}
    removed = 0
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        removed += len(gone)
        assert (by_id[i].n_words, by_id[i].n_removed) == (len(words), len(gone))
        assert (by_id[i].text or "").split() == [w for k, w in enumerate(words) if k not in gone]
        assert by_id[i].row == "r" and (by_id[i].text is None) == (text is None)
    assert removed > 500 and by_id[None].n_removed == 0


def shingles(text: str | None, n: int) -> set:
    words = (text or "").split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_jaccard_groups_match_brute_force(docs):
    frame, rows = docs
    sets = {i: shingles(text, 4) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r for r in jaccard_join.group_documents(frame, 4, 85).collect()}
    assert {i: (len(sets[i]), group[i]) for i in sets} == {
        i: (r.n_shingles, r.component_id) for i, r in found.items() if i is not None}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("percent, shared, own", [(50, 20, 10), (80, 40, 5)])
def test_pairs_at_the_threshold_are_found(spark, percent, shared, own):
    rows = []
    for i in range(0, 400, 2):
        both = [f"s{i}x{k}" for k in range(shared)]
        rows += [(j, " ".join(both + [f"o{j}x{k}" for k in range(own)])) for j in (i, i + 1)]
    found = jaccard_join.group_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_region_join_finds_every_connection():
    rng = np.random.default_rng(2)
    centres = [rng.integers(0, 10**6, 100) for _ in range(12)]
    sets = []
    for i in range(300):
        own = centres[i % 12].copy()
        own[rng.integers(0, 100, rng.integers(1, 16))] = rng.integers(0, 10**6)
        sets.append(np.unique(own).astype(np.uint64))
    region = jaccard_join.Region(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))), 85)
    region.join(np.arange(300))
    label = list(range(300))
    for a in range(300):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    pairs = set(zip(region.label.tolist(), label))
    assert len(pairs) == len(set(region.label)) == len(set(label)) > 12


def test_repeated_lines(spark):
    lines = ["one two three four five six", "one two THREE four five six", "one two four five six",
             "zero one two three four five six", "six five four three two one", "short line", "short lime", " short  line "]
    rows = [(1, lines[0] + "\n\n" + lines[5]), (2, "\n".join(lines[1:5])), (3, "\n".join(lines[5:])), (4, None), (5, ""),
            (None, lines[0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _row string")
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert left[1].text == rows[0][1] and left[2].text == lines[4] and left[3].text == "short lime"
    assert left[4].text is None and left[5].text == "" and left[None].text == lines[0] and left[1]._row == "x"


def test_reordered_lines_do_not_hide_an_earlier_one(spark):
    """The menu lines are made up for the test."""
    menus = ["home news sport weather login 12", "home news sport travel maps 7", "news home sport weather login 13",
             "news home sport weather login 14"]
    rnd = random.Random(3)
    lines = menus + [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(5, 8))) for _ in range(250)]
    long = [str(i) for i in range(600)]
    lines += [" ".join(x) for x in (long, long[:300] + ["new"] + long[300:], long[1:], long[:598] + ["599", "598"])]

    def near(a: list[str], b: list[str]) -> bool:
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]

    words = [line.split() for line in lines]
    expected = {i for i in range(len(words)) if any(near(words[k], words[i]) for k in range(i))}
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert 3 in expected and {r.doc_id for r in found.collect()} == expected


def test_quality_measures(spark):
    """Each made-up text has its counts worked out by hand."""
    eight = "a b c d e f g h"
    rows = [(1, None), (2, " \n "), (3, f"{eight} x {eight}"), (4, "#1 <b>\nx\n x\nx\n\n"), (5, "w " * 30), (6, f"{eight} a b c d e f g h")]
    frame = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: (*list(r.quality)[:5], r.base_failed) for r in frame.collect()}
    assert found == {1: (0, 0, 0, 0, 0, True), 2: (0, 0, 0, 0, 0, True), 3: (17, 17, 0, 0, 16, True),
                     4: (5, 8, 3, 1, 0, True), 5: (30, 30, 0, 0, 30, True), 6: (16, 16, 0, 0, 16, True)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert jaccard_join.group_documents(none, 5, 80).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert quality_rules.judge(none).count() == 0


def test_documents_that_share_only_a_passage_are_not_compared():
    rng = np.random.default_rng(2)
    draw = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 9000, n))
    passage = draw(80)
    texts = [f"{draw(60)} {passage}" for _ in range(1500)]
    texts += [t + " end" for t in texts[:40]]
    region = jaccard_join.Region(*jaccard_join.shingle_sets(pa.array(texts), 4), percent=85)
    parts = region.parts()
    assert sorted(map(len, parts)) == [1] * 1460 + [2] * 40
    for part in parts:
        region.join(part)
    assert region.label.tolist() == [*range(1500), *range(40)]
