"""Stages of the corpus pipeline on small rows."""

import random

import corpus_pipeline


def test_copies_but_for_a_few_lines_leave_one_document(spark, odd_docs):
    rng = random.Random(3)
    lines = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(44)]
    texts = {1: lines[:40], 2: lines[:10] + lines[40:41] + lines[11:30] + lines[41:42] + lines[31:40], 3: lines[:1] + lines[42:]}
    rows = [(doc, "\n".join(own), "en", "host", None, "s", 1, 2) for doc, own in texts.items()]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    left = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"].split("\n") for r in left.collect()} == {1: texts[1], 3: lines[42:]}
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 3"), "").collect()] == [1]


def test_texts_without_a_language_go(spark):
    rng = random.Random(4)
    words = {"aa": ["the", "and", "house", "water", "with"], "bb": ["der", "und", "haus", "wasser", "mit"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang, 7) for i, lang in enumerate(["aa", "bb"] * 60)]
    none = [(1001, "12 34", None, 7), (1002, None, None, 7), (1003, "", "aa", 7)]
    docs = spark.createDataFrame(rows + none, "doc_id long, text string, lang string, score int")
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(120))
