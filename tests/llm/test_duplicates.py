"""Repeated passages, shared passages and near duplicates against brute force."""

from __future__ import annotations

import random
from collections import Counter

from crawlscope.llm.near_duplicates import near_duplicate_classes
from crawlscope.llm.passages import remove_repeated_passages
from crawlscope.llm.suffixes import shared_passages
from tests.llm.conftest import words_of


def covered(corpus, window):
    words = {i: words_of(t) for i, t in corpus}
    counts = Counter(tuple(w[a:a + window]) for w in words.values() for a in range(len(w) - window + 1))
    return words, {i: {k for a in range(len(w) - window + 1) if counts[tuple(w[a:a + window])] > 1
                       for k in range(a, a + window)} for i, w in words.items()}


def test_repeated_passages_are_removed_word_by_word(corpus, docs):
    words, gone = covered(corpus, 35)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, 35).collect()}
    assert got == {i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i])) for i, w in words.items()}


def test_shared_passages_cover_the_repeated_words(corpus, docs):
    _, want = covered(corpus, 50)
    got = {i: set() for i in want}
    for r in shared_passages(docs, 50).collect():
        assert r.stop - r.start >= 50
        got[r.doc_id].update(range(r.start, r.stop))
    assert got == want


def test_shared_passages_of_many_edited_copies_are_whole(spark):
    draw = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    copies = [(k, " ".join(f"x{draw.randrange(10**6)}" if draw.random() < 0.05 else w for w in base)) for k in range(1000)]
    _, want = covered(copies, 50)
    got = {i: set() for i in want}
    for r in shared_passages(spark.createDataFrame(copies, "doc_id long, text string"), 50).collect():
        got[r.doc_id].update(range(r.start, r.stop))
    assert got == want


def test_near_duplicate_classes_are_exact(corpus, docs):
    sets = {}
    for i, t in corpus:
        w = words_of("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_odd_and_empty_tables(odd_docs, no_docs):
    kept = [(r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(odd_docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, 2, 0), (1, 0, 0), (2, 100, 100), (2, 100, 100), (None, 0, 0)], key=str)
    assert {tuple(r) for r in shared_passages(odd_docs).collect()} == {(2, 0, 100)}
    classes = [tuple(r) for r in near_duplicate_classes(odd_docs).collect()]
    assert sorted(classes, key=str) == sorted([(None, 1, None), (1, 0, 1), (2, 96, 2), (2, 96, 2), (None, 0, None)], key=str)
    for operator in (remove_repeated_passages, shared_passages, near_duplicate_classes):
        assert operator(no_docs).collect() == []
