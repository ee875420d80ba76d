"""A corpus made ready for training, from raw documents to token ids.

``run(spark, data_dir)`` applies STAGES in order to the ``documents`` table of a folder. Each
stage gets what the one before kept, written as Parquet, so that a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm import toxicity
from crawlscope.llm.benchmark_leaks import benchmark_leaks
from crawlscope.llm.byte_bpe import decode, encode, ranks_in
from crawlscope.llm.jobs import table
from crawlscope.llm.near_duplicates import near_duplicate_classes
from crawlscope.llm.personal_data import find_personal_data, masked
from crawlscope.llm.staging import small_batches, staged, staged_alone

TOXIC_FROM = 0.3


def _without(docs: DataFrame, rejected: Callable[[], DataFrame]) -> DataFrame:
    """The documents whose ids are not in what ``rejected`` finds; one without an id stays. Of the
    search only these ids stay on disk."""
    ids = staged_alone(lambda: rejected().select("doc_id"), "rejected-ids")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents scored as toxic by a model of the folder's labels."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    return _without(docs, lambda: toxicity.score(docs, model).where(F.col("score") >= TOXIC_FROM))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return _without(docs, lambda: near_duplicate_classes(docs).where("doc_id != component_id"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    items = table(spark, data_dir, "benchmark")
    return _without(docs, lambda: benchmark_leaks(docs, items).where(F.size("hit_words") > 0))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the kind of each piece of personal data in its place."""
    # The whole row stands in for its id, so that no two rows can be taken for each other.
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"), "doc")
    found = found.select("doc", masked(F.col("doc.text"), F.col("spans")).alias("text"))
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return found.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text decoded from them."""
    ranks = ranks_in()

    def checked() -> DataFrame:
        # Written in between, as each Python step of one job has workers and memory of its own.
        decoded = decode(staged(encode(docs, ranks), "token-ids"), ranks)
        return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return staged_alone(checked, "decoded-ids")


def _sparing(stage):
    """``stage`` with little text at a time in the executors' Python workers."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        with small_batches(spark):
            return stage(spark, docs, data_dir)
    return run_stage


STAGES = [
    ("toxicity", _sparing(without_toxic)),
    ("near duplicates", _sparing(without_near_duplicates)),
    ("benchmark decontamination", _sparing(without_benchmark_leaks)),
    ("personal data", without_personal_data),
    ("byte-level BPE", _sparing(tokenized)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that pass all stages, as token ids."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged_alone(functools.partial(stage, spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
