"""Named corpus jobs. Each takes ``(spark, data_dir)`` and runs one operator over the whole
``documents`` table of that folder; long outputs such as texts are returned as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm.benchmark_leaks import benchmark_leaks
from crawlscope.llm import subword_quality, toxicity
from crawlscope.llm.byte_bpe import decode, encode, ranks_in
from crawlscope.llm.near_duplicates import near_duplicate_classes
from crawlscope.llm.passages import remove_repeated_passages
from crawlscope.llm.personal_data import KINDS, find_personal_data
from crawlscope.llm.quality import judge_quality
from crawlscope.llm.shards import balanced_shards
from crawlscope.llm.suffixes import shared_passages
from crawlscope.llm.token_rollups import changes_between, commit, totals
from crawlscope.llm.whitening import whitened_embeddings
from crawlscope.session import new_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    return balanced_shards(table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many stand in repeated 35-word runs, and a digest of the rest."""
    return remove_repeated_passages(table(spark, data_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word runs of benchmark items, and those items."""
    found = benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return near_duplicate_classes(table(spark, data_dir, "documents"), 5, 75)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document by the multilingual vocabulary, and the text decoded from them, as digests."""
    ranks = ranks_in(tokenizer_dir)
    return decode(encode(table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def counted_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Source, language and number of tokens of each document by the multilingual vocabulary."""
    # The tokenizer looks at texts only, so that source and language travel along in the id.
    keyed = documents.select(F.struct("doc_id", "source", "lang").alias("key"), "text")
    return encode(keyed, ranks_in(tokenizer_dir), "key").select(
        "key.*", F.lit("byte_bpe_multi_50k").alias("tokenizer"), "n_tokens")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new store to which
    the whole table is committed as its first batch."""
    counts = counted_tokens(table(spark, data_dir, "documents"), tokenizer_dir)
    store = new_work_path(spark, "token-totals")
    commit(changes_between(counts.limit(0), counts), store, "first")
    return totals(spark, store)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, two plain failures, and for the rest the verdict of the weighed rules."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the labels of a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = table(spark, data_dir, "documents")
    model = toxicity.train(documents, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts of the kinds known by form, and all spans as text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def shared_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share, by document and word position."""
    return shared_passages(table(spark, data_dir, "documents"), 50)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a classifier that has not seen the labels of a held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = table(spark, data_dir, "documents")
    model = subword_quality.train(documents, table(spark, data_dir, "labels").where(~held_out))
    return subword_quality.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 32 strongest components of all embeddings, one row for each of them."""
    found, model = whitened_embeddings(table(spark, data_dir, "embeddings"), 32)
    explained = F.lit(model.explained.tolist()) if len(model.explained) else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
