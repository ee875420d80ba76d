"""Removal of word passages that occur more than once in a corpus.

Each document is factored against the rest of the corpus in the manner of relative
Lempel-Ziv parsing. The reference is every text, indexed in overlapping blocks: the
words around each content-selected anchor, so that equal passages have equal anchors
wherever they stand. Where a whole block occurs elsewhere, the document's factor runs
across it without looking at single words. Factors end inside blocks that share their
anchor but not all their words; only there are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlscope.llm.staging import staged
from crawlscope.llm.wordhash import Words, minimisers, mix, prefix_sums, range_hash, split_words, text_slices

# Words that make an anchor. Longer ones are shared by fewer unrelated lines but
# are selected more densely.
ANCHOR_WORDS = 12


def _blocks(window: int):
    """(id, text) batches -> one row for each anchor: its hash, the hash of its block
    and its word position."""
    reach = window - ANCHOR_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first))
                at, anchor = minimisers(words, window, ANCHOR_WORDS)
                row = words.text_of[at]
                begin = words.begin[row]
                left, right = np.maximum(at - reach, begin), np.minimum(at + window, words.last[at])
                block = range_hash(prefix_sums(words.hash), left, right) ^ mix((at - left).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64)),
                     ids.take(pa.array(first + row)), pa.array((at - begin).astype(np.int32))],
                    ["anchor", "block", "id", "at"])
    return run


def _edge_windows(window: int):
    """(id, text, anchor positions) batches -> hash and start of every window that holds
    one of those anchors. Two hashes make the identity of a window 96 bits long."""
    reach = window - ANCHOR_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, anchors = batch.columns
            for first, stop in text_slices(texts):
                words = split_words(texts.slice(first, stop - first))
                at, row = _positions(anchors.slice(first, stop - first), words)
                begin = words.begin[row]
                start = _marked(np.maximum(at - reach, begin), at + 1, len(words.hash))
                start = start[start + window <= words.last[start]]
                both = [range_hash(prefix_sums(words.hash, second), start, start + window, second)
                        for second in (False, True)]
                row = words.text_of[start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[0].view(np.int64)), pa.array((both[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     ids.take(pa.array(first + row)), pa.array((start - words.begin[row]).astype(np.int32))],
                    ["window", "check", "id", "at"])
    return run


def _positions(lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word indices that a list column names by their position in each row's text, and their rows."""
    sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.begin[row], row


def _marked(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Indices below ``size`` that lie in any of the ranges."""
    change = np.bincount(start, minlength=size + 1)[:size + 1] - np.bincount(np.minimum(stop, size), minlength=size + 1)
    return np.flatnonzero(np.cumsum(change[:size]) > 0)


def _without(window: int):
    """(id, text, factor starts, window starts) batches -> the text without the covered words."""
    reach = window - ANCHOR_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, blocks, windows = batch.columns
            for first, stop in text_slices(texts):
                size = stop - first
                words = split_words(texts.slice(first, size))
                n = len(words.hash)
                at, row = _positions(blocks.slice(first, size), words)
                starts, _ = _positions(windows.slice(first, size), words)
                left = np.concatenate([np.maximum(at - reach, words.begin[row]), starts])
                right = np.concatenate([np.minimum(at + window, words.begin[row + 1]), starts + window])
                removed = np.zeros(n, bool)
                removed[_marked(left, right, n)] = True
                counts = np.concatenate([[0], np.cumsum(removed)])[words.begin]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, size), joined(words, ~removed), pa.array(np.diff(words.begin)),
                     pa.array(np.diff(counts))], ["id", "kept_text", "n_words", "n_removed"])
    return run


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, end, row = words.start[keep], words.end[keep], words.text_of[keep]
    if len(row) == 0:
        return pa.array([""] * (len(words.begin) - 1), pa.string())
    last = np.append(row[1:] != row[:-1], True)
    # A word takes the byte after it along, which becomes the space, unless it is the last.
    length = end - start + ~last
    to = np.concatenate([[0], np.cumsum(length)])
    source = np.repeat(start - to[:-1], length) + np.arange(to[-1])
    out = words.data[np.minimum(source, len(words.data) - 1)]
    out[(to[1:] - 1)[~last]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, length, len(words.begin) - 1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out.tobytes()))


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each document without the words of passages that stand more than once in ``docs``.

    A word goes if any run of ``window`` consecutive words that covers it also starts at
    another place, in the same document or another; no copy is spared. Words are runs of
    characters other than ASCII white space, compared as they are.

    Returns one row for each input row: the id column, ``kept_text`` (kept words joined by
    one space), ``n_words`` and ``n_removed``. A null or blank text has no words and an
    empty kept text; a text of fewer than ``window`` words stays whole. Repeated rows are
    copies of each other. Ids should be unique: rows that share an id, or have none, but
    not a text lose the words at all positions found in any of them. Other columns are ignored.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"window must be over {ANCHOR_WORDS} words")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    key = docs.schema["id"].dataType

    def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType([T.StructField(name, kind) for name, kind in fields])

    long, whole, text = T.LongType(), T.IntegerType(), T.StringType()
    blocks = docs.mapInArrow(_blocks(window), schema(("anchor", long), ("block", long), ("id", key), ("at", whole)))
    # Read back from a table, the right side of these joins lets Spark split a hot anchor.
    shared = staged(blocks.groupBy("anchor").count().filter("count > 1").select("anchor"), "passage-anchors")
    blocks = staged(blocks.join(shared, "anchor", "left_semi"), "passage-blocks")

    kinds = blocks.groupBy("anchor", "block").agg(F.count("*").alias("copies"), F.min(F.struct("id", "at")).alias("one"))
    kinds = staged(kinds, "passage-kinds")
    repeated = (blocks.join(kinds.filter("copies > 1").select("anchor", "block"), ["anchor", "block"], "left_semi")
                .groupBy("id").agg(F.collect_list("at").alias("blocks")))

    # One block of each kind stands for its copies where an anchor has several kinds.
    varied = staged(kinds.groupBy("anchor").count().filter("count > 1").select("anchor"), "passage-varied")
    edges = (kinds.join(varied, "anchor", "left_semi").select("one.*")
             .groupBy("id").agg(F.collect_list("at").alias("anchors")))
    windows = (docs.join(edges.withColumnRenamed("id", "edge_id"), F.col("id").eqNullSafe(F.col("edge_id")))
               .select("id", "text", "anchors")
               .mapInArrow(_edge_windows(window), schema(("window", long), ("check", whole), ("id", key), ("at", whole))))
    again = windows.groupBy("window", "check").count().filter("count > 1").select("window", "check")
    hits = (windows.join(again, ["window", "check"], "left_semi")
            .groupBy("id").agg(F.collect_list("at").alias("windows")))

    spans = (repeated.select("id", "blocks", F.lit(None).cast("array<int>").alias("windows"))
             .unionByName(hits.select("id", F.lit(None).cast("array<int>").alias("blocks"), "windows"))
             .groupBy(F.col("id").alias("span_id"))
             .agg(F.first("blocks", ignorenulls=True).alias("blocks"), F.first("windows", ignorenulls=True).alias("windows")))
    return (docs.join(spans, F.col("id").eqNullSafe(F.col("span_id")), "left")
            .select("id", "text", "blocks", "windows")
            .mapInArrow(_without(window), schema(("id", key), ("kept_text", text), ("n_words", long), ("n_removed", long)))
            .withColumnRenamed("id", id_col))
