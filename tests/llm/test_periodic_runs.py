"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

from crawlscope.llm.periodic_runs import collapse_periodic_runs
from tests.llm.conftest import SCHEMA, words_of


def runs_by_trial(words):
    """Every period at every place, from its plain meaning."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)  # smaller periods come first
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        words = words_of(texts[r.doc_id])
        runs = runs_by_trial(words)
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.collapsed_text == collapsed(words, runs) and r.n_words == len(words)


def test_runs_equal_a_trial_of_all_periods(spark, corpus):
    draw = random.Random(3)
    texts = [text for _, text in corpus]
    for k in range(400):
        # Few different words give many short runs, some within the period of longer ones.
        period = [draw.choice("ab" if k % 2 else "abcde") for _ in range(draw.choice([1, 2, 3, 5, 6, 7, 18, 19, 40, 57, 58]))]
        run = (period * 9)[:draw.randint(3 * len(period), 6 * len(period))]
        texts.append(" ".join(["x"] * draw.randint(0, 3) + run + [draw.choice("abx") for _ in range(draw.randint(0, 8))] + run[:7]))
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    check(collapse_periodic_runs(docs).collect(), texts)


def test_runs_of_a_very_long_text(spark):
    phrase = " ".join(f"p{i}" for i in range(5000))
    text = "start " + " ".join([phrase] * 5) + " end " + "again " * 300_000
    row = collapse_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 25_000, 5000), (25_002, 300_000, 1)]
    assert row.collapsed_text == f"start {phrase} end again"


def test_runs_of_odd_tables(spark, odd_docs, no_docs):
    rows = collapse_periodic_runs(odd_docs).collect()
    assert len(rows) == 5 and all(r.runs == [] for r in rows)
    assert sorted(r.n_words for r in rows) == [0, 0, 2, 100, 100]
    assert collapse_periodic_runs(no_docs).count() == 0
