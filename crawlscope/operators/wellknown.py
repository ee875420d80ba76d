"""Hosts that may serve the well-known privacy files, for a follow-up fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlscope.functions.metrics import ATTESTATIONS, RELATED_WEBSITE_SET, parse_metrics, wellknown_flag
from crawlscope.functions.urls import host_of_url
from crawlscope.operators.domains import SuffixRules, with_registrable_domain


def wellknown_flags(snapshot_pages: DataFrame) -> DataFrame:
    """``(page_id, host, rws, attestation)`` per page; flags true/false/NULL as read."""
    parsed = parse_metrics("custom_metrics")
    return (snapshot_pages
            .select("page_id", host_of_url("page").alias("host"), parsed.alias("_m"))
            .select("page_id", "host",
                    wellknown_flag(F.col("_m"), RELATED_WEBSITE_SET).alias("rws"),
                    wellknown_flag(F.col("_m"), ATTESTATIONS).alias("attestation")))


def wellknown_candidates(snapshot_pages: DataFrame) -> DataFrame:
    """Distinct ``(host, related_websites_set, privacy_sandbox_attestation)`` of pages where
    either file was found; flags 1 when true else 0. One shuffle (the distinct)."""
    flags = wellknown_flags(snapshot_pages)
    return (flags.where(F.col("rws") | F.col("attestation"))
            .select("host",
                    F.when(F.col("rws"), 1).otherwise(0).alias("related_websites_set"),
                    F.when(F.col("attestation"), 1).otherwise(0).alias("privacy_sandbox_attestation"))
            .distinct())


def attestation_check(features: DataFrame, flags: DataFrame, rules: SuffixRules) -> DataFrame:
    """``(domain, publishers, attested)`` per registrable domain that uses browser-privacy APIs as a
    third party or has an attestation file: the publishers where it uses one, and whether a page of
    the domain showed the file (NULL where none answered). ``features`` has publisher and
    third_party_domain and may repeat rows; ``flags`` is :func:`wellknown_flags`."""
    domain = F.lower("_domain").alias("domain")
    users = (with_registrable_domain(features, "third_party_domain", rules, out="_domain")
             .where(F.col("_domain").isNotNull()).groupBy(domain)
             .agg(F.count_distinct(F.lower("publisher")).alias("publishers")))
    attested = (with_registrable_domain(flags, "host", rules, out="_domain")
                .where(F.col("_domain").isNotNull() & F.col("attestation").isNotNull()).groupBy(domain)
                .agg(F.bool_or("attestation").alias("attested")))
    return (users.join(attested, "domain", "full").where(F.col("publishers").isNotNull() | F.col("attested"))
            .select("domain", F.coalesce("publishers", F.lit(0)).alias("publishers"), "attested"))
