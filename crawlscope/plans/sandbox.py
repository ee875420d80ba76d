"""Browser-privacy API adoption jobs over the crawl's page metrics.

Snapshot defaults: date 2024-06-01, desktop, root pages, rank at most 1 000 000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlscope.functions.hints import ACCEPT_CH_PREFIX, canonical_hint, hint_parts
from crawlscope.functions.metrics import metrics_ok, parse_metrics, usage_map, usage_text, wellknown_flag, \
    RELATED_WEBSITE_SET, ATTESTATIONS
from crawlscope.functions.urls import host_of_url
from crawlscope.operators import adoption, bundles, clusters, usage as usage_ops, wellknown as wk
from crawlscope.operators.domains import registrable_domains_of_hosts, with_registrable_domain
from crawlscope.operators.joins import broadcast_if_small
from crawlscope.operators.snapshot import DEFAULT_SNAPSHOT, Snapshot, page_snapshot as select_pages
from crawlscope.plans.common import api_sightings, pages, requests, rules


def page_snapshot(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Pages of one crawl snapshot, columns unchanged."""
    return select_pages(pages(spark, data_dir), snap)


def page_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host name of every crawled page URL."""
    return pages(spark, data_dir).select("page_id", host_of_url("page").alias("host"))


def registrable_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrable domain of every distinct page and request host."""
    hosts = (pages(spark, data_dir).select(host_of_url("page").alias("host"))
             .unionByName(requests(spark, data_dir).select(host_of_url("url").alias("host")))
             .where(F.col("host").isNotNull()).distinct())
    return registrable_domains_of_hosts(hosts, rules(spark, data_dir))


def wellknown_flags(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per snapshot page: host and the two well-known file flags (NULL where absent)."""
    return wk.wellknown_flags(select_pages(pages(spark, data_dir), snap))


def wellknown_candidates(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Hosts whose crawl found a related-website-set or attestation file."""
    return wk.wellknown_candidates(select_pages(pages(spark, data_dir), snap))


def attestation_check(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Which third parties that use browser-privacy APIs have an attestation file, and which
    attested domains use none."""
    features = usage_ops.feature_rows(_usage(spark, data_dir, snap))
    return wk.attestation_check(features, wellknown_flags(spark, data_dir, snap), rules(spark, data_dir))


def _usage(spark, data_dir, snap=DEFAULT_SNAPSHOT, keep=None) -> DataFrame:
    return usage_ops.api_usage(select_pages(pages(spark, data_dir), snap), rules(spark, data_dir), keep=keep)


def api_usage(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Raw API strings per snapshot page and third party."""
    return _usage(spark, data_dir, snap)


def api_usage_rejects(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Quarantine report of pages whose usage metrics cannot be read in full."""
    return usage_ops.api_usage_rejects(select_pages(pages(spark, data_dir), snap))


def normalize_client_hints(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """accept-ch strings expanded to one canonical hint feature per listed hint."""
    usage = usage_ops.api_usage(select_pages(pages(spark, data_dir), snap), None)
    return usage_ops.normalize_client_hints(usage)


def privacy_features(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Distinct (publisher, third party, canonical feature) triples."""
    return usage_ops.privacy_features(_usage(spark, data_dir, snap))


def feature_counts_by_publisher(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.feature_counts_by_publisher(privacy_features(spark, data_dir, snap))


def feature_counts_by_third_party(spark: SparkSession, data_dir: str,
                                  snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.feature_counts_by_third_party(privacy_features(spark, data_dir, snap))


def adoption_by_publisher(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Wide table: per publisher, distinct third parties per feature column."""
    return adoption.adoption_by_publisher(privacy_features(spark, data_dir, snap))


def adoption_by_third_party(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Wide table: per third party, distinct publishers per feature column."""
    return adoption.adoption_by_third_party(privacy_features(spark, data_dir, snap))


def feature_prevalence(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.feature_prevalence(privacy_features(spark, data_dir, snap))


def top_third_parties_by_feature(spark: SparkSession, data_dir: str, k: int = 10,
                                 snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.top_third_parties_by_feature(feature_counts_by_third_party(spark, data_dir, snap), k)


def adoption_by_client(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per client and feature: publishers and third parties (client filter lifted)."""
    u = _usage(spark, data_dir, snap.with_(client=None), keep=["client"])
    return adoption.reach_by(usage_ops.privacy_features(u, ["client"]), ["client"])


def feature_adoption_by_date(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per snapshot date and feature: publishers and third parties (date filter lifted)."""
    u = _usage(spark, data_dir, snap.with_(date=None), keep=["date"])
    return adoption.reach_by(usage_ops.privacy_features(u, ["date"]), ["date"])


def adoption_by_rank_bucket(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per rank bucket and feature: publishers, with the bucket's page count."""
    lifted = snap.with_(max_rank=None)
    snap_pages = select_pages(pages(spark, data_dir), lifted).where(F.col("rank").isNotNull())
    u = usage_ops.api_usage(snap_pages, rules(spark, data_dir), keep=["rank"])
    f = usage_ops.privacy_features(u, ["rank"])
    per = f.groupBy(F.col("rank").alias("bucket"), "feature").agg(F.count_distinct("publisher").alias("publishers"))
    sizes = snap_pages.groupBy(F.col("rank").alias("bucket")).agg(F.count(F.lit(1)).alias("pages_in_bucket"))
    return per.join(broadcast_if_small(sizes), "bucket").select("bucket", "feature", "publishers", "pages_in_bucket")


def client_hint_usage(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per canonical client hint: third parties, publishers and raw spellings."""
    u = _usage(spark, data_dir, snap)
    api = F.col("api")
    hints = (u.where(api.startswith(ACCEPT_CH_PREFIX))
             .select("publisher", "third_party_domain", F.explode(hint_parts(api)).alias("hint"))
             .withColumn("feature", canonical_hint(F.col("hint"))))
    return (hints.groupBy("feature")
            .agg(F.count_distinct("third_party_domain").alias("third_parties"),
                 F.count_distinct("publisher").alias("publishers"),
                 F.count_distinct("hint").alias("raw_spellings")))


def topics_api_callers(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Third parties calling the topics API, by the flag value passed."""
    rows = usage_ops.feature_rows(_usage(spark, data_dir, snap)).where(F.col("from_topics"))
    return (rows.groupBy("third_party_domain", "feature")
            .agg(F.count_distinct("publisher").alias("publishers")))


def third_party_reach(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.third_party_reach(privacy_features(spark, data_dir, snap))


def publisher_third_party_counts(spark: SparkSession, data_dir: str,
                                 snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.publisher_third_party_counts(privacy_features(spark, data_dir, snap))


def feature_cooccurrence(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.feature_cooccurrence(privacy_features(spark, data_dir, snap))


def client_feature_gap(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Third-party features seen on desktop only, mobile only, or both."""
    lifted = snap.with_(client=None)
    snap_pages = select_pages(pages(spark, data_dir), lifted).where(F.col("client").isin("desktop", "mobile"))
    u = usage_ops.api_usage(snap_pages, rules(spark, data_dir), keep=["client"])
    return adoption.client_feature_gap(usage_ops.privacy_features(u, ["client"]))


def unmapped_features(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.unmapped_features(privacy_features(spark, data_dir, snap))


def approx_feature_reach(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Sketch-based distinct publishers and third parties per feature."""
    rows = usage_ops.feature_rows(_usage(spark, data_dir, snap))
    return adoption.approx_feature_reach(rows)


def feature_count_quantiles(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    return adoption.feature_count_quantiles(feature_counts_by_publisher(spark, data_dir, snap))


def metrics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and client: pages, readable metrics, API usage and well-known flags."""
    m = parse_metrics("custom_metrics")
    df = pages(spark, data_dir).select("date", "client", "rank", m.alias("_m"))
    ok = metrics_ok(F.col("_m"))
    usage_n = F.size(usage_map(usage_text(F.col("_m"))))
    wk_any = (wellknown_flag(F.col("_m"), RELATED_WEBSITE_SET).isNotNull()
              | wellknown_flag(F.col("_m"), ATTESTATIONS).isNotNull())
    return (df.groupBy("date", "client")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(ok, 1)).alias("metrics_ok"),
                 F.count(F.when(usage_n > 0, 1)).alias("with_usage"),
                 F.count(F.when(wk_any, 1)).alias("with_wellknown"),
                 F.count(F.when(F.col("rank").isNull(), 1)).alias("null_rank")))


def third_party_clusters(spark: SparkSession, data_dir: str, k: int = clusters.DEFAULT_CLUSTERS,
                         snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Third parties grouped into k behaviour clusters by their feature-use profiles."""
    return clusters.cluster_third_parties(privacy_features(spark, data_dir, snap), k=k)


def adoption_changes(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Features that sites took up, kept or gave up from one crawl to the next, by client."""
    r, crawled = rules(spark, data_dir), pages(spark, data_dir)
    snap_pages = select_pages(crawled, snap.with_(date=None, client=None))
    measured = snap_pages.where(metrics_ok(parse_metrics("custom_metrics"))).select("client", "date", "page")
    panel = with_registrable_domain(measured, host_of_url("page"), r, out="site")
    used = usage_ops.privacy_features(usage_ops.api_usage(snap_pages, r, keep=["client", "date"]), ["client", "date"])

    def sites(df: DataFrame, site: str, *keep: str) -> DataFrame:
        return df.select("client", "date", F.lower(site).alias("site"), *keep).where("site IS NOT NULL")
    return adoption.adoption_changes(sites(panel, "site"), sites(used, "publisher", "feature"), crawled.select("client", "date"))


def feature_bundles(spark: SparkSession, data_dir: str, min_share: float = bundles.MIN_SHARE) -> DataFrame:
    """Sets of three or more features that third parties call together on a site, from earlier sightings."""
    return bundles.feature_bundles(api_sightings(spark, data_dir), min_share)
