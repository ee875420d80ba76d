"""Document quality by weak supervision: rules vote, and their votes are weighed by how
reliable each rule proves to be on the corpus itself."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.columns import bind
from crawlscope.llm.staging import staged

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words of an array that stand in runs of ``window`` words found at least twice in it."""
    def covered(starts: Column) -> Column:
        # Each start adds the words up to the next one, at most a whole window.
        begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(starts, begin, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(window), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])

    def repeated(hashes: Column) -> Column:
        def starts(ordered: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))
            hit = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(hit, lambda i: F.get(ordered, i)["at"]))
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            covered(bind(pairs, starts)))

    def runs(each: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(each) - window),
                           lambda i: F.xxhash64(*(F.get(each, i + k) for k in range(window))))

    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), runs)
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(bind(hashes, repeated))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, one row for each document. Words are runs of characters
    other than ASCII white space; a null text has none.

    ``word_chars``: characters in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words in
    five-word runs found twice or more. ``n_upper`` (A-Z), ``n_marks`` (characters other than
    letters, digits and white space) and ``n_ends`` (``.``, ``!`` and ``?``) serve the votes.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blank = r"[\x20\x09-\x0D]+"

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    def without(characters: str) -> Column:
        return F.char_length(text) - F.char_length(F.translate(text, characters, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return docs.select(
        F.col(id_col).alias("id"), bind(F.array_remove(F.split(text, blank), ""), counts).alias("w"),
        without(" \t\n\x0b\x0c\r").alias("n_blank"), F.char_length(text).alias("n_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_upper"),
        F.char_length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).cast("long").alias("n_marks"),
        without(".!?").cast("long").alias("n_ends"),
    ).select("id", "w.*", (F.col("n_chars") - F.col("n_blank")).cast("long").alias("word_chars"),
             "n_symbols", "n_dup_lines", "n_upper", "n_marks", "n_ends")


@dataclass(frozen=True)
class Rule:
    """Votes good where ``good`` holds, bad where ``bad`` holds, and else abstains. Both are SQL
    conditions over the text statistics."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule("word_length", "word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("marks", "20 * n_marks <= word_chars", "10 * n_marks > word_chars"),
    Rule("lines", "n_dup_lines = 0", "n_dup_lines > 2 AND 5 * n_dup_lines > n_ends"),
    Rule("repetition", "50 * n_repeat_words <= n_words", "10 * n_repeat_words > n_words"),
    Rule("capitals", "5 * n_upper <= word_chars", "2 * n_upper > word_chars"),
    Rule("sentences", "n_ends > 0 AND n_ends * 60 >= n_words", "n_ends = 0 OR 2 * n_ends > n_words"),
)
# Beliefs to start from: most documents are good, rules seldom fault a good one, and a bad
# one fails few of them. They keep the weight of this many documents.
SHARE, ON_GOOD, ON_BAD, PRIOR_WEIGHT = 0.8, 0.98, 0.75, 20.0
SUREST = 0.995


def rule_reliability(votes: DataFrame, rules: int, rounds: int = 20) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and for each rule how often it votes good on good documents
    and on bad ones, by expectation-maximisation. ``votes`` has an array ``v`` of 1 (good), 0 (bad)
    or null, and ``n``, how many documents voted so: at most 3 to the power of ``rules`` rows."""
    share, rates = SHARE, [(ON_GOOD, ON_BAD)] * rules
    votes = votes.coalesce(1).cache()
    for _ in range(rounds):
        weighed = votes.select("v", (F.col("n") * posterior(share, rates)).alias("good"), F.col("n").alias("n"))
        sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
        for k in range(rules):
            v = F.col("v")[k]
            sums += [F.sum(v * F.col("good")), F.sum(F.when(v.isNotNull(), F.col("good"))),
                     F.sum(v * (F.col("n") - F.col("good"))), F.sum(F.when(v.isNotNull(), F.col("n") - F.col("good")))]
        good, n, *seen = [float(x or 0) for x in weighed.agg(*sums).first()]

        def rate(yes: float, all_: float, prior: float) -> float:
            return min(SUREST, max(1 - SUREST, (yes + prior * PRIOR_WEIGHT) / (all_ + PRIOR_WEIGHT)))
        new = [(rate(*seen[4 * k:4 * k + 2], ON_GOOD), rate(*seen[4 * k + 2:4 * k + 4], ON_BAD)) for k in range(rules)]
        share_now = rate(good, n, SHARE)
        moved = max(abs(share_now - share), *(abs(a - b) for old, now in zip(rates, new) for a, b in zip(old, now)))
        share, rates = share_now, new
        if moved < 1e-4:
            break
    votes.unpersist()
    return share, rates


def posterior(share: float, rates: list[tuple[float, float]]) -> Column:
    """Probability that a document is good, given its votes ``v``. Abstentions say nothing."""
    def odds(good: float, bad: float) -> Column:
        return F.log(F.lit(good / bad))
    total = odds(share, 1 - share)
    for k, (on_good, on_bad) in enumerate(rates):
        v = F.col("v")[k]
        total = total + F.when(v == 1, odds(on_good, on_bad)).when(v == 0, odds(1 - on_good, 1 - on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def judge_quality(docs: DataFrame, threshold: float = 0.5, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Text statistics of each document and the probability that its quality is good.

    No single vote decides: a rule counts by how well it agrees with the others over the whole
    corpus. Returns one row for each input row: the id column, the statistics, ``votes`` (1 good,
    0 bad, null abstained, in the order of ``rules``), ``quality`` and ``good``, which holds from
    ``threshold`` on. Null and blank texts have no words and get votes like any other.
    """
    votes = F.array(*(F.when(F.expr(r.bad), 0).when(F.expr(r.good), 1) for r in rules))
    voted = staged(text_statistics(docs, id_col, text_col).withColumn("v", votes), "quality-votes")
    share, rates = rule_reliability(voted.groupBy("v").agg(F.count("*").alias("n")), len(rules))
    judged = voted.withColumn("quality", posterior(share, rates))
    return judged.withColumn("good", F.col("quality") >= threshold).withColumnsRenamed({"id": id_col, "v": "votes"})
