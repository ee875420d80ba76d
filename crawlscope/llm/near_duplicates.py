"""Near-duplicate documents by an exact Jaccard join over word shingles.

A grouped prefix join: each document's shingles are put in one order, those common in the
corpus last. Two sets that are similar enough share a shingle among the first few of both.
Documents alike in those first shingles and in size form a group; groups that meet in a
shingle are filtered by size and position, then expanded, and their members compared whole.

Only connected classes are wanted, so documents that meet are first compared with one
centre each. What is left to compare are pairs that could be links between classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.staging import staged
from crawlscope.llm.wordhash import Words, mix, prefix_sums, range_hash, split_words, text_slices
from crawlscope.operators.graph import connected_components

# Shingles moved to the end of the order. The list only saves work: with any order the
# result is the same.
COMMON_SHINGLES = 1 << 19
# Documents that must hold a shingle for it to be moved.
COMMON_FROM = 8
# Shingles counted at once in a task, which bounds its memory.
COUNTED_AT_ONCE = 1 << 19


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and where each text's begin, sorted by hash."""
    hashes, whole = words.windows(size)
    text = words.text_of
    counts = np.diff(words.begin)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([hashes[whole], range_hash(prefix_sums(words.hash), words.begin[short], words.begin[short + 1])])
    text = np.concatenate([text[whole], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[first], text[first]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def _countable(size: int, percent: int):
    """text batches -> shingles that can be among the first of a set, with the number of texts
    that hold them. The order starts with small hashes, so large ones are counted only where many
    texts in a row have them; a third more than the length of a prefix is counted in any case, since
    moving common shingles lets others in."""
    last = np.uint64((100 - percent) * 4 / 300 * 2.0 ** 64) if percent > 25 else np.uint64(2 ** 64 - 1)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        kept = (hashes <= last) | (counts >= COMMON_FROM)
        return pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), pa.array(counts[kept])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            texts = batch.column(0)
            for a, b in text_slices(texts):
                found.append(_shingles(split_words(texts.slice(a, b - a), lower=True), size)[0])
                held += len(found[-1])
                if held >= COUNTED_AT_ONCE:
                    yield counted(found)
                    found, held = [], 0
        if found:
            yield counted(found)
    return run


def _prefixes(size: int, percent: int, common: np.ndarray):
    """(id, text) batches -> set size, digest of the set and its first shingles in the order
    of the join. ``common`` has the shingles that come last, in ascending order of number."""
    place = np.argsort(common)
    known = common[place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_slices(texts):
                hashes, begin = _shingles(split_words(texts.slice(start, stop - start), lower=True), size)
                n = np.diff(begin)
                text = np.repeat(np.arange(len(n)), n)
                digests = []
                for second in (False, True):
                    digests.append(range_hash(prefix_sums(hashes, second), begin[:-1], begin[1:], second).view(np.int64))
                rank = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[at] == hashes, place[at] + 1, 0)
                ordered = hashes[np.lexsort((hashes, rank, text))]
                length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                offsets = np.concatenate([[0], np.cumsum(length)])
                source = np.repeat(begin[:-1] - offsets[:-1], length) + np.arange(offsets[-1])
                prefix = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ordered[source].view(np.int64)))
                alike = range_hash(prefix_sums(ordered[source]), offsets[:-1], offsets[1:]) ^ mix(n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(n), pa.array(digests[0]), pa.array(digests[1]),
                     pa.array(alike.view(np.int64)), prefix], ["id", "n", "set_a", "set_b", "grp", "prefix"])
    return run


def _meeting(percent: int):
    """Rows (shingle, grp, n, pos) sorted by shingle -> those that share it with a row they
    could link with. Only in short runs of equal shingles is every pair looked at; a long run
    is passed on whole."""
    short = 8

    def viable(rows: pa.Table, open_run: int | None) -> pa.Table:
        key, n, pos = (rows.column(c).to_numpy() for c in ("shingle", "n", "pos"))
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(np.append(begin, len(key)))
        keep = np.repeat((length > short) | (key[begin] == open_run if open_run is not None else False), length)
        for step in range(1, short):
            a, b = slice(None, -step), slice(step, None)
            rest, least = np.minimum(n[a] - pos[a], n[b] - pos[b]), np.minimum(n[a], n[b])
            link = ((key[a] == key[b]) & (100 * least >= percent * np.maximum(n[a], n[b]))
                    & ((100 + percent) * rest >= percent * (n[a] + n[b])))
            keep[a] |= link
            keep[b] |= link
        return rows.filter(pa.array(keep))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_run = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            key = rows.column("shingle").to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            # A run that fills more than a batch can't wait for its end.
            done = last or (len(key) if len(key) > batch.num_rows else 0)
            if done:
                yield from viable(rows.slice(0, done), open_run).to_batches()
                open_run = int(key[-1]) if done > last or key[-1] == open_run else None
            held = rows.slice(done) if done < len(key) else None
        if held is not None:
            yield from viable(held, open_run).to_batches()
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_slices(texts):
                hashes, begin = _shingles(split_words(texts.slice(start, stop - start), lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start),
                     pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["id", "shingles"])
    return run


class _Join:
    """One run of the join: its texts, the first shingles of each, and its threshold."""

    def __init__(self, docs: DataFrame, rows: DataFrame, size: int, percent: int):
        self.docs, self.rows, self.size, self.percent = docs, rows.select("id", "n", "prefix"), size, percent

    def could_link(self, a: str, b: str) -> Column:
        """Whether two sets can be similar enough if this is the first shingle they share:
        their sizes, and what follows in the shorter rest, must allow for it."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        rest = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
        return ((100 * F.least(n, m) >= self.percent * F.greatest(n, m))
                & ((100 + self.percent) * rest >= self.percent * (n + m)))

    @staticmethod
    def _ids(pairs: DataFrame) -> DataFrame:
        return staged(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "similar-ids")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Of pairs (a, b) of ids, those whose whole shingle sets are similar enough."""
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "similar-pairs")
        # What the first shingles share, and all that follows in the set whose first ones end
        # earlier, is the most that two sets can share.
        first = staged(self.rows.join(self._ids(pairs), "id", "left_semi"), "similar-firsts")
        most = (F.size(F.array_intersect("x.prefix", "y.prefix"))
                + F.greatest(F.col("x.n") - F.size("x.prefix"), F.col("y.n") - F.size("y.prefix")))
        pairs = staged(pairs.join(first.alias("x"), F.col("a") == F.col("x.id")).join(first.alias("y"), F.col("b") == F.col("y.id"))
                       .where((100 + self.percent) * most >= self.percent * (F.col("x.n") + F.col("y.n"))).select("a", "b"), "similar-likely")
        named = self._ids(pairs)
        schema = self.docs.select("id", F.array(F.lit(0).cast("long")).alias("shingles")).schema
        sets = staged(self.docs.join(named, "id", "left_semi").select("id", "text").mapInArrow(_sets(self.size), schema),
                      "similar-sets")
        shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
        union = F.size("x.shingles") + F.size("y.shingles") - shared
        return staged(pairs.join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
                      .where(100 * shared >= self.percent * union).select("a", "b"), "similar-links")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 75, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The class of near duplicates each document belongs to.

    A document's set holds its distinct runs of ``shingle_words`` words, in lower case as to
    A-Z; a shorter text is one shingle. Two documents link when 100 x shared shingles >=
    ``percent`` x all shingles of both. Classes are what links connect.

    Returns one row for each input row: the id column, ``n_shingles`` and ``component_id``, the
    smallest id of the class. A null or blank text has no shingles and links with nothing, not
    even another blank one. Ids must be distinct and not null for classes to tell rows apart:
    rows without an id get no class, and those sharing an id share their links.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    common = (docs.select("text").mapInArrow(_countable(shingle_words, percent), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_FROM)
              .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    last = common["shingle"].to_numpy().view(np.uint64)[::-1].copy()

    schema = docs.select("id", *(F.lit(0).cast("long").alias(c) for c in ("n", "set_a", "set_b", "grp")),
                         F.array(F.lit(0).cast("long")).alias("prefix")).schema
    rows = staged(docs.mapInArrow(_prefixes(shingle_words, percent, last), schema), "similar-prefixes")
    join = _Join(docs, rows, shingle_words, percent)

    # Equal sets are one member; members alike in prefix and size are one group.
    members = staged(rows.where("n > 0 AND id IS NOT NULL").groupBy("n", "set_a", "set_b")
                     .agg(F.min("id").alias("member"), F.first("grp").alias("grp")), "similar-members")
    in_group = members.select(F.col("member").alias("id"), "grp")
    groups = staged(in_group.groupBy("grp").agg(F.min("id").alias("centre")), "similar-groups")
    # Most documents lead a group; the few others are the smaller side to send around.
    others = staged(rows.select("id").join(groups.select(F.col("centre").alias("id")), "id", "left_anti"), "similar-others")
    entries = (rows.where("n > 0 AND id IS NOT NULL").join(others, "id", "left_anti")
               .select("grp", "n", F.posexplode("prefix").alias("pos", "shingle")).select("shingle", "grp", "n", "pos"))
    entries = staged(entries.repartition("shingle").sortWithinPartitions("shingle")
                     .mapInArrow(_meeting(percent), entries.schema), "similar-entries")

    # First comparisons: a group's members with its centre, and the groups that meet in a shingle
    # with the one among them whose set has the least before it.
    centres = staged(entries.groupBy("shingle").agg(F.min_by(F.struct("grp", "n", "pos"), F.struct(F.col("pos") / F.col("n"), "grp"))
                                                    .alias("c")).select("shingle", "c.*"), "similar-centres")
    met = (entries.alias("x").join(centres.alias("y"), "shingle")
           .where((F.col("x.grp") != F.col("y.grp")) & join.could_link("x", "y"))
           .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h")).distinct())
    centre = groups.select("grp", "centre")
    near = (met.join(centre.toDF("g", "a"), "g").join(centre.toDF("h", "b"), "h").select("a", "b")
            .unionByName(in_group.join(centre, "grp").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))))
    links = join.links(near)
    classes = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")

    # Then all pairs that could still link two classes. In each shingle, one side of such a pair
    # is outside the class of the centre.
    centre_class = centres.select("shingle", "grp").join(centre, "grp").select("shingle", F.col("centre").alias("id"))
    classed = in_group.join(classes, "id", "left").select("id", "grp", F.coalesce("component", "id").alias("class"))
    classed = staged(classed, "similar-classes")
    main = centre_class.join(classed.select("id", "class"), "id").select("shingle", F.col("class").alias("main"))
    spread = staged(entries.join(classed, "grp").join(main, "shingle"), "similar-spread")
    outside = staged(spread.where("class != main"), "similar-outside")
    rest = (outside.alias("x").join(spread.alias("y"), "shingle")
            .where((F.col("x.class") != F.col("y.class")) & join.could_link("x", "y"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    alone = in_group.join(classed.select("id", "class"), "id")
    main = alone.join(groups.select(F.col("centre").alias("id"), "grp"), ["id", "grp"]).select("grp", F.col("class").alias("main"))
    alone = alone.join(main, "grp")
    rest = rest.unionByName(
        alone.where("class != main").alias("x").join(alone.alias("y"), "grp").where(F.col("x.class") != F.col("y.class"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    links = links.unionByName(join.links(rest))
    classes = connected_components(links, "a", "b").select(F.col("node").alias("member"), "component")

    named = members.join(classes, "member", "left").select("n", "set_a", "set_b", F.coalesce("component", "member").alias("component"))
    return (rows.join(named, ["n", "set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
