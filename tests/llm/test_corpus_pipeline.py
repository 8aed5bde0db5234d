"""The corpus pipeline on small made-up tables."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def test_empty_tables_give_an_empty_result(spark, scratch):
    for name, schema in (("documents", DOCUMENTS), ("labels", LABELS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    places = corpus_pipeline.run(spark, scratch)
    assert places.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(places.columns)


def test_texts_without_words_stay(spark):
    copied = " ".join(f"w{i}" for i in range(60))
    rows = [(1, copied), (2, copied), (3, None), (4, ""), (5, " \n\t"), (6, None)]
    docs = spark.createDataFrame([(i, text, "en", "made up", 7) for i, text in rows], DOCUMENTS)
    for stage in (corpus_pipeline.drop_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_passages):
        left = {r.doc_id: r for r in stage(spark, docs, "").collect()}
        assert {i: r.text for i, r in left.items()} == {i: text for i, text in rows if i != 2}, stage
        assert left[3].n_chars == 7


def test_planted_cases_go_and_clean_documents_stay(spark, scratch):
    """Made-up documents: insults, near copies, a shared passage and a shared line."""
    rng = random.Random(7)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ra", "ten", "su", "gor") for b in ("ba", "net", "lis", "mon", "ka", "rit", "vel", "do")]
    insults = ["grubhead", "snotface", "wormbrain", "dungwit", "muckwad"]
    draw = lambda n, extra=(): [rng.choice(insults) if extra and rng.random() < 0.3 else rng.choice(plain) + rng.choice("xyzw") * rng.randrange(3)
                                for _ in range(n)]
    texts = {i: draw(120) for i in range(60)} | {i: draw(120, insults) for i in range(60, 90)}
    passage, line = draw(70), " ".join(draw(9))
    texts[100] = [*texts[1][:30], "changed", *texts[1][31:90], "twice", *texts[1][91:]]
    texts[101], texts[102] = [*draw(60), *passage, *draw(60)], [*draw(60), *passage, *draw(60)]
    docs = {i: " ".join(t) for i, t in texts.items()}
    docs[103], docs[104] = f"{' '.join(draw(40))}\n{line}", f"{line}\n{' '.join(draw(40))}"
    spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in docs.items()], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in range(90)], LABELS).write.parquet(f"{scratch}/labels.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    after = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{k}")
        kept = spark.read.parquet(f"{scratch}/{k}")
        after[name] = {r.doc_id: r.asDict().get("text") for r in kept.collect()}
    clean = {*range(60), 100, 101, 102, 103, 104}
    assert set(after["toxicity"]) == clean
    assert after["line dedup"] == {i: docs[i] for i in clean} | {104: docs[104].partition("\n")[2]}
    assert set(after["near copies"]) == clean - {100}
    assert after["repeated passages"][102] == " ".join([*texts[102][:60], *texts[102][130:]])
    assert {i: t for i, t in after["repeated passages"].items() if i not in (102, 104)} == {i: docs[i] for i in clean - {100, 102, 104}}
    assert set(after["packing"]) == clean - {100}
