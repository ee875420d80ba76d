"""The quality classifier on made-up texts that it has not learned from."""

from __future__ import annotations

import random

import pytest

from crawlscope.llm import subword_quality

SCHEMA = "doc_id long, text string, id string, label int, score string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Words of random letters. Bad texts have signs glued to them or say each word several times."""
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(600):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 80))]
        good = i % 4 > 0
        if not good:
            words = [w + "#%" for w in words] if i % 8 else [w for w in words for _ in range(4)]
        texts.append((i, " ".join(words), "x", 7, "y"))
        labels.append((i, int(good)))
    return spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_unseen_texts_are_told_apart(labelled):
    docs, labels = labelled
    model = subword_quality.train(docs, labels.where("doc_id < 400"))
    wrong = [r.doc_id for r in subword_quality.score(docs, model).join(labels, "doc_id").where("doc_id >= 400").collect()
             if (r.score >= 0.5) != r.quality]
    assert len(wrong) <= 2, wrong


def test_odd_rows_get_the_score_of_an_empty_text(spark, labelled, odd_docs, no_docs):
    model = subword_quality.train(*labelled, rows=50)
    rows = subword_quality.score(odd_docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string")
    assert len({r.score for r in subword_quality.score(blank, model).collect()}) == 1
    assert subword_quality.score(no_docs, model).count() == 0


def test_tables_to_learn_nothing_from(spark, no_docs, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(None, 1), (2, None), (77, 1)], "doc_id long, quality int")
    for docs, labels in ((no_docs, none), (odd_docs, none), (odd_docs, odd)):
        model = subword_quality.train(docs, labels)
        assert {r.score for r in subword_quality.score(odd_docs, model).collect()} == {0.5}
