"""Periodic runs in texts: a word or phrase said over and over without a break.

Seed and extend: a run of period q that lasts for four periods holds a gram of up to 3q words
and the same gram q words on. Such pairs of neighbouring equal grams are the seeds. Each lies
on the diagonal of its lag, on which it is extended both ways; seeds within the stretch that
the diagonal has covered already are passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.passages import joined
from crawlscope.llm.wordhash import Words, mix, prefix_sums, range_hash, split_words, text_slices

# A run lasts for this many words, and for this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = "struct<start:int,length:int,period:int>"


def _seeds(words: Words, sums: np.ndarray, gram: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and lags, from ``least`` to ``gram``, at which a gram stands next in the same
    text; one for each stretch of a diagonal that they cover."""
    room = np.repeat(np.diff(words.begin), np.diff(words.begin)) >= LEAST_PERIODS * least
    at = np.flatnonzero(room & (np.arange(len(room)) + gram <= words.last))
    text = words.text_of[at]
    key = range_hash(sums, at, at + gram) ^ mix(text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    at, text, key = at[order], text[order], key[order]
    lag = np.diff(at)
    near = (key[1:] == key[:-1]) & (text[1:] == text[:-1]) & (lag >= least) & (lag <= gram)
    start, lag = at[:-1][near], lag[near]
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (start[1:] > start[:-1] + gram)
    return start[fresh], lag[fresh]


def _furthest(holds: Callable[[np.ndarray], np.ndarray], limit: np.ndarray) -> np.ndarray:
    """The largest number up to ``limit`` for which ``holds``, given that it holds for all smaller ones."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = holds(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def runs_in(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs, by first word and period."""
    sums = prefix_sums(words.hash)
    longest = int(np.diff(words.begin).max(initial=0))
    # Grams as long as the least overlap of a run with itself find its period, as long as that
    # is no longer than the gram: a shorter step would then be the period. Three times longer
    # grams find the next longer periods.
    gram, least = LEAST_WORDS - 1, 1
    found = [np.zeros((0, 3), np.int64)]
    while LEAST_PERIODS * least <= longest:
        start, lag = _seeds(words, sums, gram, least)
        text = np.searchsorted(words.begin, start, side="right") - 1
        right = _furthest(lambda n: range_hash(sums, start, start + n) == range_hash(sums, start + lag, start + lag + n),
                          words.begin[text + 1] - start - lag)
        left = _furthest(lambda n: range_hash(sums, start - n, start) == range_hash(sums, start + lag - n, start + lag),
                         start - words.begin[text])
        found.append(np.stack([start - left, left + right + lag, lag], axis=1))
        gram, least = (LEAST_PERIODS - 1) * (gram + 1), gram + 1
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return start[whole], length[whole], period[whole]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for first, stop in text_slices(texts):
            words = split_words(texts.slice(first, stop - first))
            start, length, period = runs_in(words)
            size = len(words.hash)
            inside = np.cumsum(np.bincount(start + period, minlength=size + 1) - np.bincount(start + length, minlength=size + 1))
            fields = [start - words.begin[words.text_of[start]], length, period]
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in fields], ["start", "length", "period"])
            offsets = np.searchsorted(start, words.begin).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, stop - first), pa.array(np.diff(words.begin)), pa.ListArray.from_arrays(pa.array(offsets), runs),
                 joined(words, inside[:size] == 0)], ["id", "n_words", "runs", "collapsed_text"])


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each document, and its text with one period left of each.

    Words are runs of characters other than ASCII white space, compared as they are. A run is a
    stretch of words in which each equals the one ``period`` words on, for the smallest such
    period, that neither neighbour continues; it has six words and four periods at least. Runs
    may overlap. ``collapsed_text`` leaves out every word that any run holds after its first period.

    Returns one row for each input row: the id column, ``n_words``, ``runs`` (first word from 0,
    length and period in words, by first word and period) and ``collapsed_text``, the words left,
    joined by one space. A null or blank text has no words, no runs and an empty text. Repeated
    rows are each searched; ids may be null. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{RUN}>").alias("runs"),
                         F.lit("").alias("collapsed_text")).schema
    return rows.mapInArrow(_collapse, schema).withColumnRenamed("id", id_col)
