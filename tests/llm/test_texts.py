"""Sharding, benchmark leaks, personal data, quality, toxicity, tokens and token totals."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crawlscope.llm import toxicity
from crawlscope.llm.benchmark_leaks import benchmark_leaks
from crawlscope.llm.byte_bpe import Ranks, decode, encode, ranks_in
from crawlscope.llm.personal_data import CLOSING, OPENING, find_personal_data, masked, mentions_in
from crawlscope.llm.quality import judge_quality
from crawlscope.llm.shards import balanced_shards
from crawlscope.llm.token_rollups import changes_between, commit, totals
from crawlscope.session import new_work_path
from tests.llm.conftest import words_of


def least_capacity(sizes, shards):
    """Smallest capacity of contiguous shards, tried one by one."""
    capacity = max(sizes)
    while True:
        used, filled = 1, 0
        for size in sizes:
            used, filled = (used, filled + size) if filled + size <= capacity else (used + 1, size)
        if used <= shards:
            return capacity
        capacity += 1


def test_shards_are_balanced_whole_and_numbered(spark, corpus, docs, odd_docs, no_docs):
    rows = balanced_shards(docs, 4).collect()
    text, shard_of, slots, size = dict(corpus), {}, defaultdict(list), Counter()
    for r in rows:
        assert shard_of.setdefault(text[r.doc_id] or "", r.shard) == r.shard
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(int)
    for (g, n) in docs.select(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 15)), F.octet_length(F.coalesce("text", F.lit(""))) + 1).collect():
        groups[g] += n
    assert max(size.values()) == least_capacity([groups[g] for g in sorted(groups)], 4)
    assert balanced_shards(odd_docs).count() == 5 and balanced_shards(no_docs).count() == 0


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_benchmark_leaks_in_one_or_several_passes(spark, pass_bytes):
    item = "One two THREE four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([("a", item), ("b", "short one"), ("c", None), (None, "x y"), ("d", "?!")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "zero, one-two three four five six seven eight nine ten! eleven"), (2, "a SHORT one a short"),
                                  (3, "one two three"), (4, None), (5, "x y")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in benchmark_leaks(docs, items, pass_bytes=pass_bytes).collect()}
    assert got == {1: (12, list(range(1, 12)), ["a"]), 2: (5, [1, 2], ["b"]), 3: (3, [], []), 4: (0, [], []), 5: (2, [], [])}


def test_benchmark_leaks_of_odd_tables(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(odd_docs, nothing).count() == 5 and benchmark_leaks(no_docs, nothing).count() == 0


def test_personal_data_by_form(spark, odd_docs, no_docs):
    texts = {"é a@b.com_x@y.zz": ["email:2:9", "email:9:16"], "1.2.3.4.5.6.7.8 999.1.2.3.4": ["ip:0:7", "ip:8:15"],
             "4111 1111 1111 1111 4111": [], "n 4111-1111-1111-1111,": ["card:2:21"], "+1 (555) 123-4567.": ["phone:0:17"],
             "9" * 5000: [], "a." * 5000: [], "1 " * 3000: []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.known] for r in find_personal_data(docs).collect()}
    assert got == dict(enumerate(texts.values()))
    assert find_personal_data(odd_docs).count() == 5 and find_personal_data(no_docs).count() == 0


def test_contexts_of_known_identifiers_reveal_others(spark):
    rows = [f"write to contact: user{i}@mail.test today" for i in range(9)] + ["then contact: key-77aa88 said", "in version: 2.0.1-beta now"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = find_personal_data(docs).join(docs, "doc_id").select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert got[0] == "write to contact: <EMAIL> today" and got[9] == "then contact: <CONTEXT> said" and got[10] == rows[10]


def test_found_identifiers_reveal_further_contexts(spark):
    # Addresses and keys are made up for the test.
    rows = [f"contact: user{i}@mail.test" for i in range(20)]
    rows += [f"{word} key-{i}aa88" for word, keys in (("contact:", range(10, 16)), ("account:", range(10, 22)), ("login", range(16, 26)))
             for i in keys]
    rows += ["version: key-10aa88"] + [f"version: 2.0.{i}-beta" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {i: ["email"] if "@" in t else [] if t.startswith("version:") else ["context"] for i, t in enumerate(rows)}


def test_a_context_may_hold_a_digit(spark):
    # Addresses and keys are made up for the test.
    rows = [f"line2: user{i}@mail.test" for i in range(9)] + ["line2: key-77aa88", "see line2:\tkey-78aa88", "+1 (555) 123-4567 key-79aa88"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [got[i] for i in (9, 10, 11)] == [[("context", 7, 17)], [("context", 11, 21)], [("phone", 0, 17)]]


def test_keys_are_found_by_the_words_before_them_and_plain_numbers_are_not(spark):
    # Keys, addresses and numbers are made up for the test.
    draw = random.Random(9)
    keys = [f'set token = "{draw.randrange(16 ** 39, 16 ** 40):x}" here' for _ in range(8)] + ['set token = "zq-81-short", here']
    plain = [f"the total = {draw.randrange(10 ** 7, 10 ** 8)} and the user{i}@mail.test" for i in range(20)] + ["the 1234567890123453 of"]
    docs = spark.createDataFrame(list(enumerate(keys + plain)), "doc_id long, text string")
    found = find_personal_data(docs).join(docs, "doc_id").select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))
    got = [r.text for r in found.orderBy("doc_id").collect()]
    assert got[:8] == ['set token = "<CONTEXT>" here'] * 8 and got[8] == 'set token = "<CONTEXT>", here'
    assert got[9:29] == [t.split("user")[0] + "<EMAIL>" for t in plain[:20]] and got[29] == plain[20]


def test_mentions_equal_a_plain_search_and_texts_are_split_once(spark):
    draw = random.Random(3)
    parts = [" ", " ", "\t", "\n", "\x0b", "\r", "\x1c", "\x85", "\u00a0", "ab", "Kéy", "字", "\U0001f600", "7", "42", "\u0664", "(", '"', ".", ","]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)] + ["", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mentions_in(F.col("text")).alias("m"))

    def plain(text):
        for word in re.finditer(r"[^\x20\x09-\x0D]+", text):
            value = word[0].lstrip(OPENING)
            start, value = word.end() - len(value), value.rstrip(CLOSING)
            if re.search("[0-9]", word[0]) and len(value) >= 6 and any(c.isalpha() for c in value):
                yield start, start + len(value), value
    got = [(r.text, [(m.start, m.end, m.value) for m in r.m or []]) for r in found.collect()]
    assert got == [(t, list(plain(t or ""))) for t in texts] and sum(len(m) for _, m in got) > 200
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(text") == 1


def test_personal_data_of_a_very_long_text(spark):
    # Made-up addresses, in a text long enough that work by the square of its length would take minutes.
    text = " ".join(f"é{i}wort a{i}@b.test 10.0.0.{i % 300}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_personal_data(docs).join(docs, "doc_id").select("known", masked(F.col("text"), F.col("known")).alias("text")).first()
    forms = [m.span() for m in re.finditer(r"a\d+@b\.test|10\.0\.0\.(?:[12]?\d?\d)(?!\d)", text) if "@" in m[0] or int(m[0].split(".")[3]) < 256]
    assert [(s.start, s.end) for s in row.known] == forms
    assert row.text == re.sub(r"a\d+@b\.test", "<EMAIL>", re.sub(r"10\.0\.0\.(\d+)", lambda m: "<IP>" if int(m[1]) < 256 else m[0], text))


def test_quality_statistics_and_verdicts(corpus, docs, odd_docs, no_docs):
    text = dict(corpus)
    for r in judge_quality(docs).collect():
        words = words_of(text[r.doc_id])
        runs = Counter(tuple(words[a:a + 5]) for a in range(len(words) - 4))
        again = {k for a in range(len(words) - 4) if runs[tuple(words[a:a + 5])] > 1 for k in range(a, a + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert 0 <= r.quality <= 1
    assert judge_quality(odd_docs).count() == 5 and judge_quality(no_docs).count() == 0


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark, odd_docs, no_docs):
    draw = random.Random(2)
    plain, bad = [f"word{i}" for i in range(200)], ["grumble", "blighter", "rotter"]
    rows = [(i, " ".join(draw.choices(plain, k=30) + (draw.sample(bad, 2) if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    right = toxicity.score(docs.where("doc_id >= 400"), model).join(docs, "doc_id").where("(score >= 0.3) = (toxic = 1)").count()
    assert right >= 195
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd_docs, model).collect()) and toxicity.score(no_docs, model).count() == 0
    untrained = toxicity.train(no_docs, docs.select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score(odd_docs, untrained).collect()} == {0.5}


def test_tokens_equal_the_public_library_and_decode_to_the_text(spark, odd_docs, no_docs):
    import tiktoken
    draw, ranks = random.Random(3), ranks_in()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, special_tokens={},
                                mergeable_ranks=dict(zip(ranks.pieces.to_pylist(), ranks.ids.tolist())))
    texts = ["", "don't stop", "a" * 3000, "ab" * 700 + "é" * 99, "　\x85\x1c x  \n"]
    texts += ["".join(draw.choice("ab é'sß\n\t 1२中🙂x.,") for _ in range(150)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in decode(encode(docs, ranks), ranks).collect():
        ids = [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert ids == library.encode_ordinary(texts[r.doc_id]) and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    assert encode(odd_docs, ranks).count() == 5 and decode(encode(no_docs, ranks), ranks).count() == 0


def test_long_words_merge_as_short_ones_do():
    ranks = Ranks({bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257, b"ca": 258, b"aa": 259, b"abab": 260})
    draw = random.Random(4)
    for _ in range(200):
        word = bytes(draw.choice(b"abc") for _ in range(draw.randint(2, 40)))
        parts = [word[k:k + 1] for k in range(len(word))]
        table = dict(zip(ranks.pieces.to_pylist(), ranks.ids.tolist()))
        while pairs := [(table[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in table]:
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        assert ranks._encode_long(list(word)) == [table[p] for p in parts]


def test_totals_follow_changes_and_each_batch_counts_once(spark):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7)], schema)
    then = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, "c", "en", "v1", 7), (4, "a", "en", "v1", None)], schema)
    store = new_work_path(spark, "totals")
    assert commit(changes_between(first.limit(0), first), store, "b1")
    assert commit(changes_between(first, then), store, "b2") and not commit(changes_between(first, then), store, "b2")
    got = {tuple(r) for r in totals(spark, store).collect()}
    assert got == {("a", "en", "v1", 2, 12), ("c", "en", "v1", 1, 7)}
    assert changes_between(then, then).count() == 0
    with pytest.raises(ValueError):
        commit(first, store, "../b3")


def test_totals_without_documents_and_of_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long, batch string"
    rows = spark.createDataFrame([(1, "a", "en", "v1", 10, "x"), (1, "a", "en", "v1", 10, "y"), (None, None, None, "v1", 3, None)], schema)
    store = new_work_path(spark, "totals")
    assert commit(changes_between(rows.limit(0), rows.limit(0)), store, "empty") and totals(spark, store).count() == 0
    assert commit(changes_between(rows.limit(0), rows), store, "all")
    assert {tuple(r) for r in totals(spark, store).collect()} == {("a", "en", "v1", 2, 20), (None, None, "v1", 1, 3)}
    assert commit(changes_between(rows, rows.limit(0)), store, "gone") and totals(spark, store).count() == 0
