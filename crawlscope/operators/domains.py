"""Registrable domains (public suffix plus one label) by a public-suffix rule table.

Spark has no built-in for this. Rather than a per-row Python library, the rules
become a small lookup table keyed by suffix text, and a host is resolved with one
broadcast hash join per possible suffix length (the deepest rule bounds how many).
Every join is narrow: rows are never shuffled, so the job's cost grows with the rows
it annotates, not with a sort or an exchange. The rule table does not grow with the
crawl (a few thousand rules world-wide); its size is checked before broadcasting.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crawlscope.functions.urls import is_ipv4
from crawlscope.operators.joins import broadcast_if_small

EXACT, WILDCARD, EXCEPTION = 0, 1, 2
# Rule facts held on the driver at most (the public list has about ten thousand).
MAX_LOCAL_RULES = 200_000
FACT_COLUMNS = ["key", "exact", "wild", "exc"]


@dataclass
class SuffixRules:
    """Rule facts keyed by lower-case suffix text.

    ``facts`` has one row per key with three flags: ``exact`` (the key is a rule),
    ``wild`` (``*.key`` is a rule) and ``exc`` (``!key`` is a rule).
    ``depth`` is the largest number of labels a rule spans.
    """

    facts: DataFrame
    depth: int

    @classmethod
    def from_table(cls, rules: DataFrame) -> "SuffixRules":
        rule = F.lower(F.trim(F.col("rule")))
        key = (F.when(F.col("kind") == WILDCARD, F.regexp_replace(rule, r"^\*\.", ""))
               .when(F.col("kind") == EXCEPTION, F.regexp_replace(rule, r"^!", ""))
               .otherwise(rule))
        labels = F.size(F.split(rule, r"\."))
        norm = (rules.where(F.col("rule").isNotNull() & F.col("kind").isin(EXACT, WILDCARD, EXCEPTION))
                .select(key.alias("key"), F.col("kind"), labels.alias("labels"))
                .where(F.col("key") != ""))
        facts = (norm.groupBy("key")
                 .agg(F.max((F.col("kind") == EXACT).cast("int")).cast("boolean").alias("exact"),
                      F.max((F.col("kind") == WILDCARD).cast("int")).cast("boolean").alias("wild"),
                      F.max((F.col("kind") == EXCEPTION).cast("int")).cast("boolean").alias("exc"),
                      F.max("labels").alias("labels")))
        # The rule list is small and fixed (it does not grow with the crawl). Behind a
        # row-count check it is held as a local relation, so every broadcast of it is
        # built on the driver without a job; a larger list stays distributed.
        bounded = facts.limit(MAX_LOCAL_RULES + 1).collect()
        if len(bounded) <= MAX_LOCAL_RULES:
            depth = max([r["labels"] for r in bounded], default=0)
            local = pa.table({c: [r[c] for r in bounded] for c in FACT_COLUMNS},
                             schema=pa.schema([("key", pa.string()), ("exact", pa.bool_()),
                                               ("wild", pa.bool_()), ("exc", pa.bool_())]))
            facts = F.broadcast(facts.sparkSession.createDataFrame(local))
        else:
            depth = int(facts.agg(F.max("labels")).first()[0] or 0)
            facts = broadcast_if_small(facts.drop("labels"))
        return cls(facts=facts, depth=depth)


def _last_labels(lower_host: Column, n_labels: Column, k: int) -> Column:
    return F.when(n_labels >= k, F.substring_index(lower_host, ".", -k))


def with_registrable_domain(df: DataFrame, host: str | Column, rules: SuffixRules,
                            out: str = "registrable_domain") -> DataFrame:
    """Add column ``out``: the registrable domain of ``host``, in the host's own case.

    Rules match label-wise in lower case. The public suffix is the longest match,
    an exception rule beating all others (its suffix drops the exception's first
    label). NULL when the host equals its suffix, no rule matches, the host is an
    IPv4 address, or it is empty/NULL.
    """
    tag = uuid.uuid4().hex[:8]
    h = F.col(host) if isinstance(host, str) else host
    hcol, lcol, ncol = f"_h_{tag}", f"_lh_{tag}", f"_n_{tag}"
    cur = df.withColumn(hcol, h)
    cur = cur.withColumn(lcol, F.lower(F.col(hcol)))
    cur = cur.withColumn(ncol, F.size(F.split(F.col(lcol), r"\.", -1)))
    n = F.col(ncol)
    exact, wild, exc = {}, {}, {}
    for k in range(1, rules.depth + 1):
        f = rules.facts.select(F.col("key").alias(f"_k{k}_{tag}"), F.col("exact").alias(f"_e{k}_{tag}"),
                               F.col("wild").alias(f"_w{k}_{tag}"), F.col("exc").alias(f"_x{k}_{tag}"))
        cur = cur.join(f, _last_labels(F.col(lcol), n, k) == F.col(f"_k{k}_{tag}"), "left")
        exact[k], wild[k], exc[k] = (F.coalesce(F.col(f"_{c}{k}_{tag}"), F.lit(False)) for c in "ewx")
    # Longest exception: its public suffix is one label shorter than the rule.
    exc_len = F.greatest(*[F.when(exc[k], F.lit(k - 1)) for k in exc], F.lit(None).cast("int")) \
        if exc else F.lit(None).cast("int")
    # Longest exact rule, or wildcard '*.b' whose base b is k-1 labels long.
    matches = []
    for k in range(1, rules.depth + 1):
        cond = exact[k]
        if k - 1 in wild:
            cond = cond | (wild[k - 1] & (n >= k))
        matches.append(F.when(cond, F.lit(k)))
    match_len = F.greatest(*matches, F.lit(None).cast("int")) if matches else F.lit(None).cast("int")
    suffix_len = F.coalesce(exc_len, match_len)
    valid = F.col(hcol).isNotNull() & (F.col(hcol) != "") & ~is_ipv4(F.col(hcol))
    domain = F.when(valid & suffix_len.isNotNull() & (n > suffix_len),
                    F.call_function("substring_index", F.col(hcol), F.lit("."), -(suffix_len + 1)))
    helper = [hcol, lcol, ncol] + [f"_{c}{k}_{tag}" for k in range(1, rules.depth + 1) for c in "kewx"]
    return cur.withColumn(out, domain).drop(*helper)


def registrable_domains_of_hosts(hosts: DataFrame, rules: SuffixRules, host_col: str = "host") -> DataFrame:
    """``(host, registrable_domain)`` for a frame of hosts."""
    return with_registrable_domain(hosts, host_col, rules).select(host_col, "registrable_domain")
