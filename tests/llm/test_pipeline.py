"""The corpus pipeline from documents to packed sequences, on small made-up documents."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def test_every_stage_removes_only_what_it_should(spark, tmp_path):
    rng = random.Random(2)
    texts = {}
    for i in range(300):
        words = [f"{'ab'[i % 2]}word{rng.randrange(3000)}" for _ in range(rng.choice([30, 60, 200]))]
        texts[i] = " ".join(words)
    texts |= {i + 1000: texts[i] + " end" for i in range(40)} | {i + 2000: texts[i] for i in range(40)}
    bad = {3000: None, 3001: "", 3002: "too short", 3003: "same eight words come again and again here " * 30}
    # A made-up credential.
    texts[4000] = texts[7][::-1] + " password = abcdefgh12345"
    rows = [(i, t, "en" if i % 2 else None, None if i % 50 == 0 else f"s{i % 3}", None, "clash")
            for i, t in (texts | bad).items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "secret scan":
            text = docs.filter("doc_id = 4000").first().text
            assert "abcdefgh12345" not in text and text.startswith(texts[7][::-1])
    assert left["quality rules"] == set(texts)
    assert left["similar texts"] == left["secret scan"] == {*range(300), 4000}
    assert left["source mix"] < left["secret scan"] and len(left["source mix"]) > 150
    assert left["sequence packing"] == left["source mix"]


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
