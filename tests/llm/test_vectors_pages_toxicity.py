"""Vector links, web archives and toxicity scores on small made-up rows."""

import gzip
import hashlib

import numpy as np
import pytest

from dockflow.llm import gru, similar_vectors, toxicity, warc, web_archive


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    x = np.concatenate([centres[i % 30] + rng.standard_normal((1, 16)) * 0.25 * (i % 3) for i in range(240)])
    x = np.concatenate([x, x[:5] * 2.0, x[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.minimum(label, np.where(near, label, len(x)).min(1))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] + [1.0] * 15), (1003, [float("nan")] * 16), (1004, []), (1005, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(*r, 2) for r in odd],
                                  "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: r for r in similar_vectors.link_vectors(frame, 0.95).collect()}
    assert len(found) == len(frame.collect())
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    links = [found[i].n_links for i in range(len(x))]
    assert all(a <= b for a, b in zip(links, near.sum(1))) and sum(links) >= 0.97 * near.sum()
    assert np.mean([found[i].component_id == label[i] for i in range(len(x))]) > 0.97


def test_pages_round_trip_through_archives(spark, scratch):
    html = ["x" * 2000, "x" * 2000, "é" * 600, "short", "short", "", None, "x" * 2000, "a\r\n\r\nb" * 300]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, "t") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    records = web_archive.archive_pages(pages, scratch)
    found = {int(r.record_id.split(":")[-1]): r for r in records.collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert found[i].payload_digest == hashlib.sha1(data).hexdigest() and found[i].payload_bytes == len(data)
        if i in (0, 1):
            assert (found[i].record_type, found[i].refers_to, found[i].payload) == ("revisit", "urn:page:7", None)
        else:
            assert (found[i].record_type, found[i].refers_to, bytes(found[i].payload)) == ("response", None, data)
    assert records.where("record_type = 'revisit' and uri = 'http://a/1'").count() == 1


@pytest.mark.parametrize("pack", [lambda x: x, gzip.compress])
def test_archives_of_other_writers(tmp_path, pack):
    one = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    path = tmp_path / "other.warc"
    path.write_bytes(b"".join(pack(one % (kind, i, len(body), body)) for i, (kind, body) in enumerate(
        [(b"warcinfo", b"software: x"), (b"response", b"HTTP/1.1 200 OK\r\n\r\n<p>"), (b"resource", b"")])))
    assert [r["record_type"] for r in warc.read_archive(str(path))] == ["warcinfo", "response", "resource"]
    assert [r["payload"] for r in warc.read_archive(str(path), {"record_type": "response"})] == [b"<p>"]


def test_gradients_match_differences():
    p = {k: v.astype(np.float64) for k, v in gru.new_parameters(5, 5).items()}
    rng = np.random.default_rng(2)
    index = rng.integers(1, 5, (6, 4, 3))
    index[4:, 1] = -1
    label = np.array([1.0, 0, 1, 0])
    _, g = gru.gradients(p, index, label)
    for k, v in p.items():
        at = tuple(n - 1 for n in v.shape)
        v[at] += 1e-5
        up = gru.gradients(p, index, label)[0]
        v[at] -= 2e-5
        down = gru.gradients(p, index, label)[0]
        v[at] += 1e-5
        assert abs((up - down) / 2e-5 - g[k][at]) < 1e-5, k


@pytest.mark.parametrize("labelled", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_toxicity_without_both_kinds_of_label(spark, labelled):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (3, None)], "doc_id long, text string")
    with pytest.warns(UserWarning, match="every text scores 0"):
        model = toxicity.fit_documents(docs, spark.createDataFrame(labelled, "doc_id long, toxic int"))
    assert sorted(map(tuple, toxicity.score_documents(docs, model).collect())) == [(1, "a b", 0), (2, "c", 0), (3, None, 0)]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_toxicity_on_held_out_documents(spark):
    """The bad words are made up for the test."""
    rng = np.random.default_rng(5)
    vocabulary = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so") for c in ("", "n", "st")]
    rows = []
    for i in range(600):
        words = list(rng.choice(vocabulary, rng.integers(5, 200)))
        if i % 3 == 0:
            for _ in range(1 + len(words) // 40):
                words[rng.integers(len(words))] = str(rng.choice(["grumpf", "blarg", "snotz"])) + str(rng.choice(["", "."]))
        rows.append((i, " ".join(words), int(i % 3 == 0), "x"))
    docs = spark.createDataFrame(rows + [(900, None, None, "x"), (901, " \n", None, "x")], "doc_id long, text string, bad int, toxicity string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "bad as toxic")
    model = toxicity.fit_documents(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    right = [(found[i].toxicity >= 0.7) == (i % 3 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert found[900].toxicity == found[901].toxicity == 0 and found[900].text is None
