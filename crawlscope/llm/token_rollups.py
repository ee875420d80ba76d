"""Token totals of a changing corpus, kept by adding signed changes.

A store is a folder with one small table for each committed batch. Its rows say by how much
the batch changed the documents and tokens of a source, language and tokenizer version; the
totals are their sums. Nothing is counted again when documents come, go or change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def changes_between(before: DataFrame, after: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Signed changes that turn the counts of ``before`` into those of ``after``.

    Both have one row for each document and tokenizer: ``id_col``, source, lang, tokenizer and
    n_tokens. A new document adds its tokens, one that is gone takes them away, and one whose
    count, source or language changed does both; unchanged documents give no row. Null counts
    are 0, and rows that repeat are counted each time.
    """
    columns = [F.col(id_col).alias("id"), *KEYS, F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")]
    signed = (before.select(*columns, F.lit(-1).cast("long").alias("n_documents"))
              .unionByName(after.select(*columns, F.lit(1).cast("long").alias("n_documents"))))
    return (signed.groupBy("id", *KEYS, "n_tokens").agg(F.sum("n_documents").alias("n_documents"))
            .where("n_documents != 0").select(*KEYS, "n_documents", (F.col("n_documents") * F.col("n_tokens")).alias("n_tokens")))


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add the changes of ``batch`` to the store, once: a batch that is there already stays as
    it is, so that a job can be run again after any failure. Returns whether it was added.

    The batch appears under its name only when it has been written whole."""
    if not batch or not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError("a batch is named by letters, digits, - and _")
    spark = changes.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, own = path(f"{store}/batch={batch}"), path(f"{store}/_writing-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    sums = changes.groupBy(*KEYS).agg(*(F.sum(c).cast("long").alias(c) for c in ("n_documents", "n_tokens")))
    sums.coalesce(1).write.parquet(own.toString())
    if not files.exists(target) and files.rename(own, target):
        return True
    files.delete(own, True)
    return False


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all batches; a group
    whose documents are all gone is left out. Missing sources or languages form groups too."""
    return (spark.read.schema(CHANGES + ", batch string").parquet(store).groupBy(*KEYS)
            .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_documents != 0 OR n_tokens != 0"))
