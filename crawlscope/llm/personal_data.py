"""Personal data in texts: four kinds known by their form, and identifiers known by context.

What patterns of characters find seeds a bootstrap, and so do values that look drawn at random.
The word before a seed and the two words before it become lexical patterns; patterns are scored by
the identifiers they introduce and identifiers by the patterns that introduce them, in turn.
Whatever else a trusted pattern introduces is taken for an identifier too, such as an account key
of a form nobody has described, and is a seed for further patterns, until no more are found.
Values take part only if they hold letters and digits: the words before a plain number do not
tell an identifier from a price, a date or a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.columns import bind, in_blocks, running_totals
from crawlscope.llm.staging import staged

# Forms in the order in which spans that start together are listed. Possessive quantifiers and
# starts at the edge of a run find the same matches as plain patterns, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"

# What may be an identifier: a word with a digit and a letter in it, at least this long. Java tests \s, and a
# space behind, several times faster than the same set written as ranges, and no non-space behind.
WITH_DIGIT = r"(?:^|(?<=\s))[^\s0-9]*+[0-9]\S*+"
SHORTEST = 6
# What encloses or follows a word without being a part of it.
OPENING, CLOSING = "\"'`([{<", "\"'`)]}>.,;:!?"
# A value that changes so often from letters to digits, and is so long, was drawn at random: a key or a token.
RANDOM, RANDOM_LENGTH = r"(?<![A-Za-z])(?:[A-Za-z]++[0-9]++){4}", 16
ROUNDS = 3
# A pattern is trusted when it introduced this many seeds, and when this share of what it
# introduces is believed to be identifiers.
SEEDS, TRUST = 5, 0.8


def spans_of(text: Column, pattern: str, keep) -> Column:
    """Matches that satisfy ``keep``, as structs of ``start``, ``end`` (code points, exclusive), ``value`` and
    ``gap``, the text between the match before and this one."""
    def located(matches: Column, gaps: Column) -> Column:
        ends = running_totals(F.transform(matches, lambda m, i: F.char_length(F.get(gaps, i)) + F.char_length(m)))
        return bind(ends, lambda at: F.filter(F.transform(matches, lambda m, i: F.struct(
            (F.get(at, i) - F.char_length(m)).alias("start"), F.get(at, i).alias("end"), m.alias("value"),
            F.get(gaps, i).alias("gap"))), lambda s: keep(s["value"])))

    none = F.array().cast("array<struct<start:int,end:int,value:string,gap:string>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, bind(F.split(text, pattern, -1), lambda gaps: located(matches, gaps))).otherwise(none))


def mentions_in(text: Column) -> Column:
    """Words of letters and digits, without the punctuation around them, as structs of ``start``, ``end``,
    ``value`` and ``before``, the up to two words in front in lower case."""
    def described(found: Column) -> Column:
        def mention(s: Column, i: Column) -> Column:
            # The word before may be a match itself.
            ahead = F.concat(F.coalesce(F.get(found, i - 1)["value"], F.lit("")), s["gap"])
            words = F.filter(F.split(F.lower(F.right(ahead, F.lit(80))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
            inner = F.ltrim(s["value"], F.lit(OPENING))
            start = s["end"] - F.char_length(inner)
            value = F.rtrim(inner, F.lit(CLOSING))
            return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                            F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2).alias("before"))
        return F.filter(F.transform(found, mention), lambda m: (F.char_length(m["value"]) >= SHORTEST) & m["value"].rlike(r"\p{L}"))

    return bind(spans_of(text, WITH_DIGIT, lambda v: F.lit(True)), described)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    def weigh(s: Column, x: Column) -> Column:
        double = 2 * x["d"].cast("int")
        return s + F.when(x["odd"], x["d"].cast("int")).otherwise(F.when(double > 9, double - 9).otherwise(double))
    from_right = F.transform(F.split(F.reverse(digits(value)), "(?!^)(?!$)"),
                             lambda d, i: F.struct(d.alias("d"), (i % 2 == 0).alias("odd")))
    return F.aggregate(from_right, F.lit(0), weigh) % 10 == 0


def known_forms(text: Column) -> Column:
    """Spans of the four kinds, by start and then in the order of KINDS."""
    def octets_fit(value: Column) -> Column:
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                        & (F.substring(F.regexp_replace(part, "^0+", "0"), -4, 4).cast("int") <= 255))
    checks = {
        "email": (EMAIL, lambda v: F.lit(True)),
        "ip": (IP, octets_fit),
        "card": (CARD, passes_luhn),
        "phone": (PHONE, lambda v: F.length(digits(v)).between(9, 15)),
    }

    def named(kind: str) -> Column:
        # An e-mail address is slow to look for, and most texts without one have no such sign.
        searched = F.when(F.contains(text, F.lit("@")), text).otherwise("") if kind == "email" else text
        return F.transform(spans_of(searched, *checks[kind]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.sort_array(F.concat(*map(named, KINDS)))


def trusted_contexts(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns that reliably introduce identifiers, from (pattern, value, seed).

    What trusted patterns introduce joins the seeds, until that makes no further pattern trusted."""
    edges = staged(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "identifier-graph")
    seeded, known = edges, 0
    while True:
        trusted = staged(_trusted_by(seeded, rounds), "identifier-contexts")
        count = trusted.count()
        if count == known:
            return trusted
        known = count
        found = edges.join(trusted, "pattern", "left_semi").select("value").distinct().withColumn("found", F.lit(True))
        seeded = staged(edges.join(found, "value", "left").select(
            "pattern", "value", (F.col("seed") | F.coalesce("found", F.lit(False))).alias("seed")), "identifier-seeds")


def _trusted_by(edges: DataFrame, rounds: int) -> DataFrame:
    """Patterns that the seeds among ``edges`` make trusted."""
    belief = edges.select("pattern", "value", "seed", F.col("seed").cast("double").alias("belief"))
    for _ in range(rounds):
        patterns = staged(belief.groupBy("pattern").agg(F.avg("belief").alias("trust"), F.sum(F.col("seed").cast("int")).alias("seeds")),
                          "identifier-patterns")
        good = patterns.where(F.col("seeds") >= SEEDS).select("pattern", "trust")
        values = staged(edges.join(good, "pattern").groupBy("value").agg(F.max("trust").alias("trust")), "identifier-values")
        belief = edges.join(values, "value", "left").select(
            "pattern", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("belief"))
    return good.where(F.col("trust") >= TRUST).select("pattern")


def _mentions_and_seeds(known: Column, mentions: Column) -> Column:
    """``mentions`` with the patterns that introduce them, and whether they are ``known`` or may be seeds."""
    def overlaps(x: Column, start: Column, end: Column) -> Column:
        return (x["start"] < end) & (x["end"] > start)

    def flagged(near: Column, m: Column) -> Column:
        # Within an identifier of several words, the words before are a part of it and introduce nothing.
        inner = F.exists(near, lambda k: (k["start"] < m["start"]) & (k["end"] > m["start"]))
        patterns = F.when(inner | (F.size(m["before"]) == 0), F.array().cast("array<string>")).otherwise(F.array_distinct(F.array(
            F.element_at(m["before"], -1), F.array_join(m["before"], " "))))
        random = (F.char_length(m["value"]) >= RANDOM_LENGTH) & m["value"].rlike(RANDOM)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), patterns.alias("patterns"),
                        F.exists(near, lambda k: overlaps(k, m["start"], m["end"])).alias("known"), random.alias("random"))

    def flagged_block(blocks: Column, ms: Column) -> Column:
        """The mentions ``ms``, each compared only with known spans in the part of the text that they take up."""
        start, end = ms[0]["start"], F.element_at(ms, -1)["end"]
        near = F.filter(F.flatten(F.filter(blocks, lambda b: overlaps(b, start, end))["spans"]), lambda k: overlaps(k, start, end))
        return bind(near, lambda ks: F.transform(ms, lambda m: flagged(ks, m)))

    blocks = F.transform(in_blocks(known), lambda ks: F.struct(
        ks[0]["start"].alias("start"), F.array_max(F.transform(ks, lambda k: k["end"])).alias("end"), ks.alias("spans")))
    return bind(blocks, lambda bs: F.flatten(F.transform(in_blocks(mentions, 64), lambda ms: flagged_block(bs, ms))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each document, by form and by context.

    Returns one row for each input row: the id column, ``known`` and ``spans``, arrays of
    (start, order, end, kind) in code points with the end exclusive, by start. ``known`` has
    the e-mail addresses, IP addresses, payment card numbers and phone numbers; ``spans`` has
    these and, as kind "context", identifiers that only their context gives away. A null text
    holds nothing. Repeated rows are each searched. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              known_forms(text).alias("known"), mentions_in(text).alias("mentions")), "personal-data")
    mentions = (rows.select("row", F.explode(_mentions_and_seeds(F.col("known"), F.col("mentions"))).alias("m"))
                .select("row", "m.*").withColumn("pattern", F.explode("patterns")))
    contexts = trusted_contexts(mentions.select("pattern", "value", (F.col("known") | F.col("random")).alias("seed")))
    span = F.struct("start", F.lit(len(KINDS)).alias("order"), "end", F.lit(CONTEXT).alias("kind"))
    more = mentions.where("NOT known").join(contexts, "pattern").groupBy("row").agg(F.collect_set(span).alias("more"))
    return (rows.join(more, "row", "left")
            .select(F.col("id").alias(id_col), "known",
                    F.when(F.col("more").isNull(), F.col("known")).otherwise(F.sort_array(F.concat("known", "more"))).alias("spans")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Of spans that overlap,
    the first names the whole stretch."""
    def stretch(at: Column, xs: Column) -> Column:
        """The text from ``at`` to the end of the spans ``xs``, masked."""
        end = F.greatest(at, F.array_max(F.transform(xs, lambda x: x["end"])))

        def add(part: Column, s: Column, x: Column) -> Column:
            fresh = F.concat(s["out"], F.substring(part, s["at"] - at + 1, x["start"] - s["at"]), F.lit("<"), F.upper(x["kind"]), F.lit(">"))
            return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] >= s["at"], fresh).otherwise(s["out"]).alias("out"))
        return bind(F.substring(text, at + 1, end - at), lambda part: F.aggregate(
            xs, F.struct(at.alias("at"), F.lit("").alias("out")), lambda s, x: add(part, s, x)))

    def join(s: Column, xs: Column) -> Column:
        return bind(stretch(s["at"], xs), lambda new: F.struct(new["at"].alias("at"), F.concat(s["out"], F.array(new["out"])).alias("out")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(in_blocks(spans), start, join, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))).otherwise(text)
