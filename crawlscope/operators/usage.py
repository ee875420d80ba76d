"""Browser-privacy API usage from page metrics, and its canonical features.

``custom_metrics`` holds ``$.privacy-sandbox.privacySandBoxAPIUsage``: an object
from third-party host to the list of API strings that host used on the page.
Everything here is per-row expression work (JSON parse, array functions,
explode); the only shuffles are the final DISTINCTs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crawlscope.functions.hints import ACCEPT_CH_PREFIX, canonical_hint, hint_parts
from crawlscope.functions.metrics import metrics_ok, parse_metrics, usage_map, usage_present, usage_text
from crawlscope.functions.urls import host_of_url
from crawlscope.operators.domains import SuffixRules, with_registrable_domain

ARA_PREFIX = "attribution-reporting-register-source"


def _dedup_entries(m: Column) -> Column:
    """Map entries with repeated keys reduced to the last occurrence (JSON.parse semantics).
    The pairwise check runs only for the rare objects that repeat a key."""
    entries = F.map_entries(m)
    keys = F.map_keys(m)
    dedup = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                      lambda x: x["key"] == e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(dedup)


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def _usage_columns(pages: DataFrame) -> DataFrame:
    parsed = parse_metrics("custom_metrics")
    return (pages.withColumn("_m", parsed)
            .withColumn("_entries", _dedup_entries(usage_map(usage_text(F.col("_m"))))))


def api_usage(snapshot_pages: DataFrame, rules: SuffixRules | None, keep: list[str] | None = None) -> DataFrame:
    """One row per API string: ``(page_id, publisher, third_party_domain, api)``.

    Keys repeated in the JSON object keep their last value; values that are not
    arrays and array elements that are not strings give no row (see
    :func:`api_usage_rejects`). Duplicated strings stay duplicated. ``keep`` names
    extra page columns to carry along (e.g. ``client``). With ``rules`` None the
    publisher lookup is skipped (``publisher`` is NULL), for callers that do not
    need it.
    """
    keep = keep or []
    pages = snapshot_pages.select("page_id", "page", "custom_metrics", *keep)
    if rules is None:
        base = pages.withColumn("publisher", F.lit(None).cast("string"))
    else:
        base = with_registrable_domain(pages, host_of_url("page"), rules, out="publisher")
    entries = (_usage_columns(base)
               .select("page_id", "publisher", *keep, F.explode("_entries").alias("e"))
               .select("page_id", "publisher", *keep, F.col("e.key").alias("third_party_domain"),
                       F.explode(_as_array(F.col("e.value"))).alias("el")))
    return (entries.where(_is_string(F.col("el")))
            .select("page_id", "publisher", "third_party_domain", *keep,
                    F.variant_get(F.col("el"), "$", "string").alias("api")))


def api_usage_rejects(snapshot_pages: DataFrame) -> DataFrame:
    """Quarantine report ``(page_id, reason, n)`` of pages whose usage metrics cannot be
    read in full. Page-level reasons (n = 1): ``null`` (NULL or empty text),
    ``invalid_json`` (not a JSON object), ``not_object`` (usage present but not an
    object). Key-level: ``value_not_array`` (n keys), ``element_not_string`` (n elements).
    """
    df = _usage_columns(snapshot_pages.select("page_id", "custom_metrics"))
    cm, m, entries = F.col("custom_metrics"), F.col("_m"), F.col("_entries")
    is_null = cm.isNull() | (cm == "")
    invalid = ~is_null & ~metrics_ok(m)
    not_object = usage_present(m) & usage_map(usage_text(m)).isNull()
    not_array = F.size(F.filter(entries, lambda e: _as_array(e["value"]).isNull()))
    not_string = F.aggregate(
        entries, F.lit(0),
        lambda acc, e: acc + F.coalesce(F.size(F.filter(_as_array(e["value"]), lambda x: ~_is_string(x))), F.lit(0)))
    reasons = F.array(
        F.struct(F.lit("null").alias("reason"), F.when(is_null, 1).otherwise(0).alias("n")),
        F.struct(F.lit("invalid_json").alias("reason"), F.when(invalid, 1).otherwise(0).alias("n")),
        F.struct(F.lit("not_object").alias("reason"), F.when(not_object, 1).otherwise(0).alias("n")),
        F.struct(F.lit("value_not_array").alias("reason"), F.coalesce(not_array, F.lit(0)).alias("n")),
        F.struct(F.lit("element_not_string").alias("reason"), F.coalesce(not_string, F.lit(0)).alias("n")),
    )
    return (df.select("page_id", F.explode(F.filter(reasons, lambda r: r["n"] > 0)).alias("r"))
            .select("page_id", F.col("r.reason").alias("reason"), F.col("r.n").cast("long").alias("n")))


def normalize_client_hints(usage: DataFrame) -> DataFrame:
    """Expand accept-ch API strings: one row per listed hint with its 1-based position,
    the raw hint and its canonical feature name. Distinct per (page, third party, api,
    position), since repeated API strings list the same hints."""
    api = F.col("api")
    return (usage.where(api.startswith(ACCEPT_CH_PREFIX))
            .select("page_id", "third_party_domain", "api", F.posexplode(hint_parts(api)).alias("pos", "hint"))
            .select("page_id", "third_party_domain", "api", (F.col("pos") + 1).cast("int").alias("position"),
                    "hint", canonical_hint(F.col("hint")).alias("feature"))
            .dropDuplicates(["page_id", "third_party_domain", "api", "position"]))


def is_topics_api(api: Column) -> Column:
    """'opics' followed later by a '|' (the topics API with its flag arguments)."""
    at = F.instr(api, "opics")
    return (at > 0) & (F.call_function("locate", F.lit("|"), api, at + 5) > 0)


def topics_feature(api: Column) -> Column:
    return F.concat(F.substring_index(api, "|", 1), F.lit("-"), F.coalesce(F.get(F.split(api, r"\|"), 1), F.lit("")))


def api_features(api: Column) -> Column:
    """Canonical feature names of one API string (an array: accept-ch lists several)."""
    return (F.when(api.startswith(ACCEPT_CH_PREFIX), F.transform(hint_parts(api), canonical_hint))
            .when(is_topics_api(api), F.array(topics_feature(api)))
            .when(api.startswith(ARA_PREFIX), F.array(F.substring_index(api, "|", 1)))
            .otherwise(F.array(api)))


def feature_rows(usage: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """``(dims..., publisher, third_party_domain, from_topics, feature)`` before deduplication."""
    dims = dims or []
    api = F.col("api")
    return usage.select(*dims, "publisher", "third_party_domain",
                        (~api.startswith(ACCEPT_CH_PREFIX) & is_topics_api(api)).alias("from_topics"),
                        F.explode(api_features(api)).alias("feature"))


def privacy_features(usage: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Distinct ``(dims..., publisher, third_party_domain, feature)``; NULL publisher kept."""
    dims = dims or []
    return feature_rows(usage, dims).select(*dims, "publisher", "third_party_domain", "feature").distinct()
