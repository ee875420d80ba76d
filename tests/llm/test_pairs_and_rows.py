"""Labels that only a pair of words explains, and rows that share an id or have none."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from crawlscope.llm import toxicity
from crawlscope.llm.benchmark_leaks import benchmark_leaks
from crawlscope.llm.staging import staged, staged_alone
from crawlscope.session import shared_dir


def test_a_pair_of_harmless_words_is_learned(spark):
    # Made-up words: "curse" is toxic by itself, "group" and "slur" only together.
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, labels = [], []
    for i in range(2000):
        words, kind = [draw.choice(vocabulary) for _ in range(25)], i % 10
        for word, kinds, at in (("curse", (0, 1, 2, 3), 2), ("group", (4, 5, 6), 9), ("slur", (6, 7, 8), 17)):
            if kind in kinds:
                words[at] = word
        texts.append((i, " ".join(words)))
        labels.append((i, int(kind in (0, 1, 2, 3, 6))))
    docs, marked = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marked.where("doc_id < 1500"))
    found = {r.doc_id: r.score >= 0.3 for r in toxicity.score(docs, model).where("doc_id >= 1500").collect()}
    pairs = [i for i in found if i % 10 == 6]
    assert sum(found[i] for i in pairs) >= 0.9 * len(pairs)
    assert sum(found[i] for i in found if not labels[i][1]) <= 5


def test_leaks_are_the_same_in_any_number_of_passes(spark):
    items = spark.createDataFrame([("a", "one two three"), ("b", "four five"), ("c", "three four")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "one two three four five"), (1, "four five"), (None, "one two three"), (None, "x"), (None, None),
                                  (2, "three four"), (2, "three four")], "doc_id long, text string")
    once, often = (sorted(map(repr, benchmark_leaks(docs, items, pass_bytes=n).collect())) for n in (1 << 20, 8))
    assert once == often and len(once) == 7


def test_personal_data_is_masked_in_every_row(spark):
    # Made-up addresses. The extra column has a name that the search itself uses.
    docs = spark.createDataFrame(
        [(None, "write to a@b.test now", "en", "s", 1, "x"), (1, "c@d.test", "en", "s", 1, "x"), (1, "no data", "en", "s", 1, "x"),
         (1, "no data", "en", "s", 1, "x"), (2, None, None, None, None, None), (3, "", "en", "s", 0, "x")],
        "doc_id long, text string, lang string, source string, n_chars long, spans string")
    got = corpus_pipeline.without_personal_data(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars, r.spans) for r in got.where("text IS NOT NULL").collect()) == [
        (0, "write to <EMAIL> now", 20, "x"), (1, "<EMAIL>", 7, "x"), (1, "no data", 7, "x"), (1, "no data", 7, "x"), (3, "", 0, "x")]
    assert got.count() == 6 and corpus_pipeline.without_personal_data(spark, docs.limit(0), "").count() == 0


def staged_tables(spark):
    """Names of the tables in the shared folder, without their random endings."""
    return sorted(f.rpartition("-")[0] for f in os.listdir(shared_dir(spark).removeprefix("file:")) if f.count("-") != 4)


def test_a_search_for_near_duplicates_leaves_only_the_rejected_ids_on_disk(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + ["end"])), (3, "other words"), (None, "no id")],
                                 "doc_id long, text string")
    before = staged_tables(spark)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(staged_tables(spark)) == sorted([*before, "rejected-ids"])
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_tables_staged_by_others_stay(spark):
    before = staged_tables(spark)
    first = staged(spark.range(3), "first-numbers")
    outer = staged_alone(lambda: staged_alone(lambda: staged(first, "inner-numbers"), "middle-numbers"), "outer-numbers")
    assert outer.count() == first.count() == 3
    assert sorted(staged_tables(spark)) == sorted([*before, "first-numbers", "outer-numbers"])
