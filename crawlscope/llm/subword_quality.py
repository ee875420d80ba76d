"""Text quality by supervised subword embeddings.

Every word, every pair of neighbouring words, and every three bytes within or at the edge of a
word has a learned vector in a hashed table. A text is the average of the vectors of all it
holds, and a softmax over that average gives its label. So unseen words are judged by what they
are made of. Pairs of a word and itself share one vector, whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.wordhash import WHITESPACE, mix, split_words, text_slices

# Labelled rows to learn from at most, drawn by a hash of their id, and rows of the table of
# vectors. Together they bound what training holds in memory, however long the texts are.
TRAINING_ROWS, BUCKETS = 4_000, 1 << 14
SIZE, STEPS, BATCH, STEP = 8, 1_900, 32, 2.0


def _subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word, of every pair of words, and of the three bytes around every
    byte of a word."""
    words = split_words(texts)
    pair, paired = words.windows(2)
    again = words.hash == np.roll(words.hash, -1)
    pair = np.where(again, np.uint64(0), pair)[paired]
    inside = np.ones(256, bool)
    inside[list(WHITESPACE)] = False
    data = np.where(inside[words.data], words.data, 0x20).astype(np.uint32)
    # Texts stand one after another; where they meet, a word ends as it does at a space.
    before, after = np.append(0x20, data[:-1]), np.append(data[1:], 0x20)
    edges = words.text_at[1:-1]
    before[edges[edges < len(data)]] = 0x20
    after[edges[edges > 0] - 1] = 0x20
    at = np.flatnonzero(data != 0x20)
    trigram = mix((before[at].astype(np.uint64) << np.uint64(16)) | (data[at].astype(np.uint64) << np.uint64(8)) | after[at].astype(np.uint64))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, words.text_at)))
    bucket = np.concatenate([words.hash, pair, trigram]) % np.uint64(BUCKETS)
    return np.concatenate([words.text_of, words.text_of[paired], text]), bucket.astype(np.int64)


@dataclass
class SubwordClassifier:
    """A vector for each bucket, and the weights and bias of the labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        # The softmax looks at the average linearly, so each vector's share in it is known beforehand.
        self.odds = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])

    def score(self, text: np.ndarray, bucket: np.ndarray, texts: int) -> np.ndarray:
        """Probability of label 1 for each text; that of the bias where a text holds nothing."""
        held = np.bincount(text, minlength=texts)
        odds = np.bincount(text, self.odds[bucket], texts) / np.maximum(held, 1) + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(begin: np.ndarray, bucket: np.ndarray, share: np.ndarray, label: np.ndarray) -> SubwordClassifier:
    """Stochastic gradient descent over small batches of texts, in falling steps. Text i has the part
    ``share`` of its subwords in ``bucket``, both from ``begin[i]`` to before ``begin[i + 1]``. Without
    any text both labels are equally likely."""
    draw = np.random.default_rng(5)
    vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    weights, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    # Few texts are gone through more often, so that any number of them gets as many steps.
    epochs = -(-STEPS // max(-(-len(label) // BATCH), 1)) if len(label) else 0
    steps = epochs * -(-len(label) // BATCH)
    done = 0
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for texts in (order[k:k + BATCH] for k in range(0, len(order), BATCH)):
            held = np.zeros((len(texts), BUCKETS), np.float32)
            for k, text in enumerate(texts):
                part = slice(begin[text], begin[text + 1])
                held[k, bucket[part]] = share[part]
            average = held @ vectors
            odds = average @ weights + bias
            likely = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = likely / likely.sum(axis=1, keepdims=True)
            error[np.arange(len(texts)), label[texts]] -= 1
            step = STEP * (1 - done / steps)
            toward = error @ weights.T
            weights -= step / len(texts) * average.T @ error
            bias -= step / len(texts) * error.sum(axis=0)
            # A subword is a small part of each text, so its vector takes the whole step.
            vectors -= step * (held.T @ toward)
            done += 1
    return SubwordClassifier(vectors, weights, bias)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, texts = batch.columns
        for start, stop in text_slices(texts):
            text, bucket = _subwords(texts.slice(start, stop - start))
            keys, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
            text = keys // BUCKETS
            share = (counts / np.bincount(text, counts)[text]).astype(np.float32)
            offsets = pa.array(np.searchsorted(text, np.arange(stop - start + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [labels.slice(start, stop - start), pa.ListArray.from_arrays(offsets, pa.array((keys % BUCKETS).astype(np.int16))),
                 pa.ListArray.from_arrays(offsets, pa.array(share))], ["label", "buckets", "shares"])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          rows: int = TRAINING_ROWS) -> SubwordClassifier:
    """A classifier of ``label_col`` (0 or 1), learned from the texts of at most ``rows`` labelled ids.
    Rows whose label or id is null, and labels without a document, are passed over."""
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(drawn), "id").select("label", "text")
              .mapInArrow(_shares, "label int, buckets array<short>, shares array<float>").toArrow().combine_chunks())
    if not len(sample):
        return fit(*(np.zeros(0, np.int64) for _ in range(4)))
    buckets, shares = (sample[c].combine_chunks() for c in ("buckets", "shares"))
    return fit(buckets.offsets.to_numpy(), buckets.flatten().to_numpy(), shares.flatten().to_numpy(), sample["label"].to_numpy())


def score(docs: DataFrame, model: SubwordClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as the id column and ``score``, the probability of label 1, one row for each input
    row. Null and blank texts hold no words and get the score of the model's bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_slices(texts):
                part = texts.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(shared.value.score(*_subwords(part), len(part)))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("id", F.lit(0.0).alias("score")).schema).withColumnRenamed("id", id_col)
