"""Stages of the training-data pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline

GERMAN = "der hund und die katze schlafen heute nicht weil sie hunger haben "
ENGLISH = "the dog and the cat do not sleep today because they are hungry "


def test_texts_of_unlearned_languages_go(spark):
    rows = [(i, *((GERMAN * 5, "de") if i % 2 else (ENGLISH * 5, "en"))) for i in range(40)]
    rows += [(50, "собака и кошка сегодня не спят потому что они очень голодные", None)]
    rows += [(51, "koira ja kissa eivät nuku tänään koska niillä on kova nälkä", None), (52, "12 !?", None), (53, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    # Where nothing tells the languages, every text with a letter stays.
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.where("lang is null"), "").orderBy("doc_id").collect()] == [50, 51]


def test_text_around_passages_keeps_its_lines(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    texts = [
        f"def f(x):\n    if x:\n        return 1\n\n{passage}\n\n    # end\n",
        f"one {passage} two\n\tthree",
        "a\n  b  c\n",
        passage,
    ]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.cut_recurring_passages(spark, docs, "").orderBy("doc_id").collect()
    want = ["def f(x):\n    if x:\n        return 1\n\n\n\n    # end\n", "one two\n\tthree", "a\n  b  c\n", ""]
    assert [(r.text, r.n_chars) for r in got] == [(x, len(x)) for x in want]
