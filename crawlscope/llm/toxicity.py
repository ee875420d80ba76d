"""Toxicity scores by a factorisation machine over hashed terms.

Beside a weight, each term has a short vector; the product of two terms' vectors says what
their meeting in one text means. So an insult can count more beside the mention of a group
than either counts alone, which a sum of term weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.wordhash import NOT_ALPHANUMERIC, split_words, text_slices

# Labelled rows to learn from at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000
# Hash buckets of terms, and how many of them the model knows.
BUCKETS, TERMS = 1 << 20, 4096
# A term is a word, or the beginning of one: inflected words share it.
STEMS = (None, 5)
FACTORS, EPOCHS, STEP = 8, 300, 0.05
# Pull towards 0: weights explain what they can, and factors only the rest.
WEIGHT_DECAY, FACTOR_DECAY = 1e-5, 1e-3
# Likelihood ratio from which a term's link with label 1 is hardly chance.
CLEAR = 20.0


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of the distinct terms of each text."""
    found = []
    for salt, stem in enumerate(STEMS):
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True, stem=stem)
        bucket = (words.hash >> np.uint64(7 * salt)) % np.uint64(BUCKETS)
        found.append(words.text_of * BUCKETS + bucket.astype(np.int64))
    keys = np.unique(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


def _chunks(size: int, length: int = 1 << 20) -> Iterator[slice]:
    """Training looks at the terms of all its texts by parts, to keep temporary arrays small."""
    return (slice(k, k + length) for k in range(0, size, length))


def _sum(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, values, rows)


@dataclass
class FactorisationMachine:
    """Weights and factor vectors of the terms in ``buckets``, which is sorted."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
        hit = self.buckets[at] == bucket
        return row[hit], at[hit]

    def score(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Probability of label 1 for each of ``rows`` texts, given the terms each holds."""
        total = np.full(rows, self.bias) + _sum(row, self.weights[term], rows)
        for factor in self.factors.T:
            total += (_sum(row, factor[term], rows) ** 2 - _sum(row, factor[term] ** 2, rows)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _telling_buckets(row: np.ndarray, bucket: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The buckets that stand in texts of label 1 clearly more often than elsewhere. What speaks
    against the label is left out: long texts would gather much of it.

    Once found, buckets explain the texts that hold them, and the search goes on in the others. So
    terms are found that mean nothing by themselves, but make up label 1 together with another."""
    found, open_ = np.zeros(BUCKETS, bool), np.ones(len(label), bool)
    while found.sum() < TERMS and len(best := _clearest(row, bucket, label, open_)):
        found[best[:TERMS - int(found.sum())]] = True
        for part in _chunks(len(bucket)):
            open_[row[part][found[bucket[part]]]] = False
        if not label[open_].any():
            break
    return np.flatnonzero(found) if found.any() else np.zeros(1, np.int64)


def _clearest(row: np.ndarray, bucket: np.ndarray, label: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Buckets that tell label 1 in the texts ``among``, the clearest first."""
    positive, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for part in _chunks(len(bucket)):
        inside = among[row[part]]
        positive += np.bincount(bucket[part], label[row[part]] * inside, BUCKETS)
        every += np.bincount(bucket[part], inside, BUCKETS)
    share = min(max(label[among].mean(), 1e-9), 1 - 1e-9) if among.any() else 0.5
    rate = positive / np.maximum(every, 1)

    def part(count: np.ndarray, seen: np.ndarray, expected: float) -> np.ndarray:
        return count * np.log(np.where(count > 0, seen, expected) / expected)
    ratio = np.where(rate > share, 2 * (part(positive, rate, share) + part(every - positive, 1 - rate, 1 - share)), 0)
    best = np.argsort(-ratio, kind="stable")[:TERMS]
    return best[ratio[best] >= CLEAR]


def fit(row: np.ndarray, bucket: np.ndarray, label: np.ndarray) -> FactorisationMachine:
    """Logistic loss, minimised by Adam over all rows at once. Without rows of both labels every
    text gets the share of label 1, or one half where there is no row at all."""
    if len(label) == 0 or label.min() == label.max():
        share = float(label.mean()) if len(label) else 0.5
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return FactorisationMachine(np.zeros(1, np.int64), odds, np.zeros(1), np.zeros((1, FACTORS)))
    buckets = _telling_buckets(row, bucket, label)
    draw = np.random.default_rng(7)
    model = FactorisationMachine(buckets, float(np.log(label.mean() / (1 - label.mean()))), np.zeros(len(buckets)),
                                 draw.normal(0, 0.01, (len(buckets), FACTORS)))
    row, term = map(np.concatenate, zip(*(model.known(row[part], bucket[part]) for part in _chunks(max(len(bucket), 1)))))
    n, size = len(label), len(buckets)
    parameters = np.concatenate([[model.bias], model.weights, model.factors.T.ravel()])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    decay = np.concatenate([[0], np.full(size, WEIGHT_DECAY), np.full(size * FACTORS, FACTOR_DECAY)])
    for epoch in range(1, EPOCHS + 1):
        error = model.score(row, term, n) - label
        slope = [[error.sum()], np.bincount(term, error[row], size)]
        for factor in model.factors.T:
            meets = _sum(row, factor[term], n)[row] - factor[term]
            slope.append(np.bincount(term, error[row] * meets, size))
        gradient = np.concatenate(slope) / n + decay * parameters
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        parameters = parameters - STEP * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(spread / (1 - 0.999 ** epoch)) + 1e-8)
        model.bias, model.weights = float(parameters[0]), parameters[1:size + 1]
        model.factors = parameters[size + 1:].reshape(FACTORS, size).T
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, texts = batch.columns
        for start, stop in text_slices(texts):
            row, bucket = _terms(texts.slice(start, stop - start))
            offsets = np.searchsorted(row, np.arange(stop - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [labels.slice(start, stop - start), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket.astype(np.int32)))],
                ["label", "terms"])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A model of ``label_col`` (0 or 1), learned from the texts of at most ``rows`` labelled ids.
    Rows whose label or id is null, and labels without a document, are passed over."""
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(drawn), "id").select("label", "text")
              .mapInArrow(_features, "label double, terms array<int>").toArrow().combine_chunks())
    if not len(sample):
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    terms = sample["terms"].combine_chunks()
    row = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(terms.offsets.to_numpy()))
    return fit(row, terms.flatten().to_numpy(), sample["label"].to_numpy())


def score(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as the id column and ``score``, the probability of label 1, one row for each input
    row. Null and blank texts hold no terms and get the score of the model's bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_slices(texts):
                known = shared.value.known(*_terms(texts.slice(start, stop - start)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(shared.value.score(*known, stop - start))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("id", F.lit(0.0).alias("score")).schema).withColumnRenamed("id", id_col)
