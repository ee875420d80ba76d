"""Passages shared between documents, found with a sparse suffix array.

Only suffixes that begin at content-selected positions are kept, so that every long passage
holds some and equal passages hold the same. Sorted, those with the longest common beginning
are neighbours; comparing neighbours to the right and to the left of where they begin gives
the shared passage. A second order, by what stands before, brings together suffixes whose
match lies mostly to the left.

Where three or more different texts surround a selected position, two that share a passage
across it may be neighbours in neither order. There, single windows are counted over all
documents as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.staging import staged
from crawlscope.llm.wordhash import minimisers, mix, prefix_sums, range_hash, split_words, text_slices

# Words from which a suffix's place is selected, and by which its first neighbours are found.
SEED_WORDS = 8


def _seeds(window: int):
    """(id, text) -> each selected position, the hash of its seed, and that of all words that a
    window across the seed can hold."""
    reach = window - SEED_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first))
                at, seed = minimisers(words, window, SEED_WORDS)
                row = words.text_of[at]
                left, right = np.maximum(at - reach, words.begin[row]), np.minimum(at + window, words.begin[row + 1])
                around = range_hash(prefix_sums(words.hash), left, right) ^ mix((at - left).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(around.view(np.int64)), ids.take(pa.array(first + row)),
                     pa.array((at - words.begin[row]).astype(np.int32))], ["seed", "around", "id", "at"])
    return run


def _packed(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 2
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _suffixes(reach: int):
    """(id, text, seeds) -> each suffix as the ``reach`` words after its seed and, backwards, the
    words before it. A word is 16 bits of its hash; 0 stands beyond the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, seeds = batch.columns
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first))
                lists = seeds.slice(first, stop - first)
                flat = lists.flatten()
                row = np.repeat(np.arange(stop - first), np.diff(lists.offsets.to_numpy()))
                place = flat.field("at").to_numpy().astype(np.int64)
                at = place + words.begin[row]
                short = (words.hash % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
                short = np.append(short, np.uint16(0))
                step = np.arange(reach)
                after, before = at[:, None] + SEED_WORDS + step, at[:, None] - 1 - step
                after = np.where(after < words.begin[row + 1][:, None], after, len(short) - 1)
                before = np.where(before >= words.begin[row][:, None], before, len(short) - 1)
                yield pa.RecordBatch.from_arrays(
                    [flat.field("seed"), ids.take(pa.array(first + row)), pa.array(place.astype(np.int32)),
                     _packed(short[after]), _packed(short[before])], ["seed", "id", "at", "after", "before"])
    return run


def _common(words: np.ndarray) -> np.ndarray:
    """For each row but the last, how many leading words the next row shares."""
    differs = (words[1:] != words[:-1]) | (words[1:] == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), words.shape[1])


def _neighbours(window: int, reach: int):
    """Sorted suffixes -> passages of at least ``window`` words that neighbours share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
            held = batch.slice(batch.num_rows - 1)
            seed, at = rows["seed"].to_numpy(), rows["at"].to_numpy()
            sides = [_common(np.frombuffer(b"".join(rows[side].to_pylist()), np.uint16).reshape(-1, reach))
                     for side in ("after", "before")]
            match = np.flatnonzero((seed[1:] == seed[:-1]) & (sides[0] + sides[1] + SEED_WORDS >= window))
            both = np.concatenate([match, match + 1])
            after, before = (np.tile(side[match], 2) for side in sides)
            yield from pa.table({"id": rows["id"].take(pa.array(both)), "start": (at[both] - before).astype(np.int32),
                                 "stop": (at[both] + SEED_WORDS + after).astype(np.int32)}).to_batches()
    return run


def _windows(window: int):
    """(id, text, places) -> two hashes and the start of every window that holds a seed at one of the places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, places = batch.columns
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first))
                lists = places.slice(first, stop - first)
                row = np.repeat(np.arange(stop - first), np.diff(lists.offsets.to_numpy()))
                at = lists.flatten().to_numpy().astype(np.int64) + words.begin[row]
                start = at[:, None] - np.arange(window - SEED_WORDS + 1)
                inside = (start >= words.begin[row][:, None]) & (start + window <= words.begin[row + 1][:, None])
                holds = np.zeros(len(words.hash), bool)
                holds[start[inside]] = True
                start = np.flatnonzero(holds)
                hashes = [range_hash(prefix_sums(words.hash, second), start, start + window, second) for second in (False, True)]
                row = words.text_of[start]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(h.view(np.int64)) for h in hashes), ids.take(pa.array(first + row)),
                     pa.array((start - words.begin[row]).astype(np.int32))], ["window", "check", "id", "start"])
    return run


def _repeated_windows(docs: DataFrame, seeds: DataFrame, window: int) -> DataFrame:
    """Windows that stand at several places, across seeds with three or more different surroundings.

    Two different surroundings are neighbours in any order. Places with equal ones are found as
    neighbours of each other, so that one of them stands for all."""
    kinds = staged(seeds.groupBy("seed", "around").agg(F.min(F.struct("id", "at")).alias("one")), "suffix-surroundings")
    varied = staged(kinds.groupBy("seed").count().where("count > 2").select("seed"), "suffix-varied")
    places = kinds.join(varied, "seed", "left_semi").select("one.*").groupBy("id").agg(F.collect_list("at").alias("places"))
    number = F.lit(0).cast("long")
    windows = staged(docs.join(places, "id").select("id", "text", "places").mapInArrow(_windows(window), docs.select(
        number.alias("window"), number.alias("check"), "id", F.lit(0).alias("start")).schema), "suffix-windows")
    again = windows.groupBy("window", "check").count().where("count > 1").select("window", "check")
    return windows.join(again, ["window", "check"], "left_semi").selectExpr("id", "start", f"start + {window} AS stop")


def shared_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``window`` words or more that stand at more than one place in ``docs``.

    Words are runs of characters other than ASCII white space, compared as they are. Returns
    one row for each passage of each document: the id column, ``start`` and ``stop`` (word
    positions from 0, the end exclusive); passages that overlap or touch are one. Documents
    without any, among them null, blank and short texts, are absent. Repeated rows are copies
    of each other; rows without an id are passed over.
    """
    reach = window - SEED_WORDS
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    number, place = F.lit(0).cast("long"), F.lit(0)
    seeds = docs.mapInArrow(_seeds(window), docs.select(
        number.alias("seed"), number.alias("around"), "id", place.alias("at")).schema)
    again = staged(seeds.groupBy("seed").count().where("count > 1").select("seed"), "suffix-seeds")
    seeds = staged(seeds.join(again, "seed", "left_semi"), "suffix-places")

    suffixes = (docs.join(seeds.groupBy("id").agg(F.collect_list(F.struct("seed", "at")).alias("seeds")), "id")
                .select("id", "text", "seeds").mapInArrow(_suffixes(reach), docs.select(
                    number.alias("seed"), "id", place.alias("at"), F.lit(b"").alias("after"), F.lit(b"").alias("before")).schema)
                .repartition("seed"))
    schema = docs.select("id", place.alias("start"), place.alias("stop")).schema
    found = [suffixes.sortWithinPartitions("seed", *order).mapInArrow(_neighbours(window, reach), schema)
             for order in (("after", "before"), ("before", "after"))]
    by_start = "PARTITION BY id ORDER BY start, stop"
    found.append(_repeated_windows(docs, seeds, window))
    return (found[0].unionByName(found[1]).unionByName(found[2]).groupBy("id", "start").agg(F.max("stop").alias("stop"))
            .selectExpr("*", f"max(stop) OVER ({by_start} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached")
            .selectExpr("*", f"sum(CASE WHEN start <= reached THEN 0 ELSE 1 END) OVER ({by_start}) AS passage")
            .groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select(F.col("id").alias(id_col), "start", "stop"))
