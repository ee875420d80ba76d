"""Benchmark passages in training documents, found by Wu-Manber search over words.

The passages to look for are bounded runs of words from benchmark items. For each
length of passage, a shift table over two-word blocks says how far the search may skip;
where it may not, passages ending in the same block are compared word by word. Many
stretches of text are searched side by side, as numpy arrays.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.staging import staged
from crawlscope.llm.wordhash import NOT_ALPHANUMERIC, Words, mix, split_words, text_slices

# Benchmark text sent to the executors at once; more is searched for in several passes.
PASS_BYTES = 16 << 20
# Words one stretch of text advances through; stretches are searched side by side.
STRETCH = 256


def _blocks(hashes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block of ``size`` (one or two) words that ends at each ``last``."""
    return mix(hashes[last] + hashes[last - 1] * np.uint64(0x9E3779B97F4A7C15)) if size == 2 else hashes[last]


class Passages:
    """Passages of one length, with their shift table and suffix buckets."""

    def __init__(self, hashes: np.ndarray, start: np.ndarray, item: np.ndarray, length: int):
        self.hashes, self.length, self.block = hashes, length, min(2, length)
        suffix = _blocks(hashes, start + length - 1, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.start, self.item = suffix[order], start[order], item[order]
        bits = max(12, int(len(start) * length).bit_length() + 4)
        self.mask = np.uint64((1 << bits) - 1)
        longest = length - self.block + 1
        self.shift = np.full(1 << bits, longest, np.int32)
        for back in range(longest - 1, -1, -1):
            self.shift[_blocks(hashes, start + length - 1 - back, self.block) & self.mask] = back

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence in ``words``."""
        ends = self._possible_ends(words)
        suffix = _blocks(words.hash, ends, self.block)
        low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, side="right")
        count = high - low
        at = np.repeat(ends - self.length + 1, count)
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(len(at))
        for k in range(self.length):
            same = words.hash[at + k] == self.hashes[self.start[entry] + k]
            at, entry = at[same], entry[same]
        return at, self.item[entry]

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Last words of the places that the shift table doesn't rule out."""
        sizes = np.maximum(np.diff(words.begin) - self.length + 1, 0)
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        end = words.begin[text] + nth * STRETCH + self.length - 1
        stop = np.minimum(end + STRETCH, words.begin[text + 1])
        found = [np.zeros(0, np.int64)]
        while len(end):
            shift = self.shift[_blocks(words.hash, end, self.block) & self.mask]
            found.append(end[shift == 0])
            end = end + np.maximum(shift, 1)
            going = end < stop
            end, stop = end[going], stop[going]
        return np.concatenate(found)


def passages_of(texts: pa.Array, length: int) -> list[Passages]:
    """All runs of ``length`` words of each text, or the whole text where it has fewer."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    sizes = np.diff(words.begin)
    text = words.text_of
    own = np.minimum(sizes, length)[text]
    start = np.flatnonzero(np.arange(len(text)) + own <= words.last)
    return [Passages(words.hash, start[own[start] == n], text[start[own[start] == n]], int(n))
            for n in np.unique(own[start])]


def _search(passages: list[Passages], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first), NOT_ALPHANUMERIC, lower=True)
                hit, text = np.zeros(len(words.hash), bool), words.text_of
                pairs = [np.zeros(0, np.int64)]
                for group in passages:
                    at, item = group.occurrences(words)
                    for k in range(group.length):
                        hit[at + k] = True
                    pairs.append(text[at] * len(names) + item)
                at = np.flatnonzero(hit)
                found = sorted({(pair // len(names), names[pair % len(names)]) for pair in np.concatenate(pairs).tolist()})
                rows = np.arange(stop - first + 1)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, stop - first), pa.array(np.diff(words.begin)),
                    _lists(np.searchsorted(text[at], rows), pa.array((at - words.begin[text[at]]).astype(np.int32))),
                    _lists(np.searchsorted(np.array([row for row, _ in found], np.int64), rows),
                           pa.array([name for _, name in found], pa.string())),
                ], ["id", "n_words", "hit_words", "items"])
    return run


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                    pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where each document holds ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered. An
    item of fewer than ``window`` words is looked for as a whole; one without words, or
    without an id, is never found.

    Returns one row for each document: the id column, ``n_words``, ``hit_words`` (positions
    of the words inside any occurrence, from 0, ascending) and ``items`` (ids of the items
    found, as sorted strings). A null text has no words. The documents are not shuffled
    unless the benchmark exceeds ``pass_bytes`` of text: then they are searched once for each
    such portion, with the same result. Repeated rows stay, and ids may be null or shared.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .filter("item IS NOT NULL AND text IS NOT NULL"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    if passes > 1:
        # Each row gets a number of its own, by which the passes' results are put together.
        docs = staged(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "numbered-texts")
    schema = docs.select("id", F.lit(0).cast("long").alias("n_words"), F.array(F.lit(0)).alias("hit_words"),
                         F.array(F.lit("")).alias("items")).schema

    def searched(k: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        texts = part["text"].combine_chunks() if len(part) else pa.array([], pa.string())
        return docs.mapInArrow(_search(passages_of(texts, window), part["item"].to_pylist()), schema)

    if passes == 1:
        return searched(0).withColumnRenamed("id", id_col)
    # One portion's passages are in memory at a time.
    parts = [staged(searched(k), "benchmark-leaks") for k in range(passes)]
    found = functools.reduce(DataFrame.unionByName, parts).groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select(F.col("id.id").alias(id_col), "n_words", "hit_words", "items")
