"""Identifier-token and cookie-syncing jobs over the crawl's requests.

Snapshot defaults: date 2024-06-01, desktop, requests made by root pages;
publishers are those with a page ranked at or under 1 000 in that snapshot. Jobs that match
tokens take ``token_table``, the path of a token table to share (see ``materialise_tokenized``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlscope.functions.urls import host_of_url, request_domain
from crawlscope.operators.domains import with_registrable_domain
from crawlscope.operators import cookiesync as cs, endpoints, graph, sites, syncing, tokens as tk
from crawlscope.operators.snapshot import DEFAULT_SNAPSHOT, TOP_RANK, Snapshot, request_snapshot as select_requests
from crawlscope.plans.common import pages, request_parents, requests, rules
from crawlscope.session import new_work_path, path_exists, unsorted_writes


def request_snapshot(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Requests of one snapshot made by root pages, repeated rows kept."""
    return select_requests(requests(spark, data_dir), snap).select(
        "request_id", "date", "client", "page", "url", "request_headers", "response_headers")


def request_third_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain part each request URL points to."""
    return tk.request_third_party(requests(spark, data_dir))


def cookie_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokens_of(requests(spark, data_dir), "cookie")


def set_cookie_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokens_of(requests(spark, data_dir), "set-cookie")


def query_param_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokens_of(requests(spark, data_dir), "query-parameter")


def custom_header_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokens_of(requests(spark, data_dir), "header")


def token_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.token_encodings(requests(spark, data_dir))


def top_publisher_requests(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                           top_rank: int = TOP_RANK) -> DataFrame:
    """Snapshot requests on publishers with a top-ranked page."""
    r = rules(spark, data_dir)
    reqs = select_requests(requests(spark, data_dir), snap)
    return tk.top_publisher_requests(reqs, pages(spark, data_dir), r, snap, top_rank).select(
        "request_id", "publisher", "page", "url")


def materialise_tokenized(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                          top_rank: int = TOP_RANK, path: str | None = None) -> DataFrame:
    """Tokens of the snapshot's requests on top publishers (one row per token; requests without
    tokens as one row with NULL token fields), as a written table kept apart by date and client.

    Without ``path`` the table is a new folder under the shared checkpoint folder. The folder ``path``
    holds such tables by what they were written for. One that covers the snapshot and has the same
    rank ceiling is read; otherwise the snapshot's own is written there. So the matching jobs of all
    snapshots can share one: write it first with a snapshot whose date and client are None."""
    folder = path or new_work_path(spark, "tokenized-requests")

    def table_for(date, client) -> str:
        scope = "root-pages" if snap.root_only else "all-pages"
        return f"{folder}/top-{top_rank}-{scope}/{date or 'all'}-{client or 'all'}"

    covering = [table_for(date, client) for date in {snap.date, None} for client in {snap.client, None}]
    target = next((t for t in covering if path_exists(spark, f"{t}/_SUCCESS")), None)
    if target is None:
        target = table_for(snap.date, snap.client)
        reqs = select_requests(requests(spark, data_dir), snap)
        rows = tk.tokenized_request_rows(reqs, pages(spark, data_dir), rules(spark, data_dir), snap, top_rank)
        with unsorted_writes(spark):
            rows.write.mode("append").partitionBy("date", "client").parquet(target)
    table = spark.read.schema(tk.TOKEN_TABLE).parquet(target)
    return table.where(snap.with_(root_only=False).request_condition())


def tokenized_requests(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                       top_rank: int = TOP_RANK,
                       token_table: str | None = None) -> DataFrame:
    """Tokens of requests on top publishers with their encoded forms (written table)."""
    t = materialise_tokenized(spark, data_dir, snap, top_rank, token_table)
    return t.where(F.col("token_value").isNotNull()).select(*tk.TOKENIZED_COLUMNS)


def token_matches(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                  top_rank: int = TOP_RANK,
                  token_table: str | None = None) -> DataFrame:
    return cs.token_matches(materialise_tokenized(spark, data_dir, snap, top_rank, token_table))


def cookie_sync_chains(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                       top_rank: int = TOP_RANK,
                       token_table: str | None = None) -> DataFrame:
    """Per publisher and identifier value: domains and channels sharing it."""
    return cs.cookie_sync_chains(materialise_tokenized(spark, data_dir, snap, top_rank, token_table))


def cookie_sync_matched_only(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                             top_rank: int = TOP_RANK,
                             token_table: str | None = None) -> DataFrame:
    return cs.cookie_sync_matched_only(cs.sharing_channels(materialise_tokenized(spark, data_dir, snap, top_rank, token_table)))


def sync_domain_pairs(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                      token_table: str | None = None) -> DataFrame:
    return cs.sync_domain_pairs(materialise_tokenized(spark, data_dir, snap, path=token_table))


def sync_by_encoding(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                     token_table: str | None = None) -> DataFrame:
    return cs.sync_by_encoding(materialise_tokenized(spark, data_dir, snap, path=token_table))


def sync_prevalence_by_publisher(spark: SparkSession, data_dir: str,
                                 snap: Snapshot = DEFAULT_SNAPSHOT,
                                 token_table: str | None = None) -> DataFrame:
    carried = cs.carried_values(materialise_tokenized(spark, data_dir, snap, path=token_table))
    return cs.sync_prevalence_by_publisher(cs.synced_values(carried))


def sync_prevalence_by_third_party(spark: SparkSession, data_dir: str,
                                   snap: Snapshot = DEFAULT_SNAPSHOT,
                                   token_table: str | None = None) -> DataFrame:
    carried = cs.carried_values(materialise_tokenized(spark, data_dir, snap, path=token_table))
    return cs.sync_prevalence_by_third_party(cs.synced_values(carried))


def _top_request_tokens(spark, data_dir, snap, top_rank) -> DataFrame:
    r = rules(spark, data_dir)
    reqs = select_requests(requests(spark, data_dir), snap)
    top = tk.top_publisher_requests(reqs, pages(spark, data_dir), r, snap, top_rank)
    top = top.withColumn("third_party_domain", request_domain("url"))
    return tk.tokens_of(top, keep=["publisher", "third_party_domain"])


def token_header_names(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                       top_rank: int = TOP_RANK) -> DataFrame:
    return cs.token_header_names(_top_request_tokens(spark, data_dir, snap, top_rank))


def token_type_counts(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                      top_rank: int = TOP_RANK) -> DataFrame:
    return cs.token_type_counts(_top_request_tokens(spark, data_dir, snap, top_rank))


def approx_sync_tokens_by_domain(spark: SparkSession, data_dir: str, lg_k: int = 15) -> DataFrame:
    """Distinct identifier values per request domain, over all requests, by sketches that grow
    with what they have seen, up to 2**lg_k registers (a standard error of 0.5%)."""
    reqs = requests(spark, data_dir).withColumn("third_party_domain", request_domain("url"))
    t = tk.tokens_of(reqs, keep=["third_party_domain"]).where(F.col("third_party_domain").isNotNull())
    return (t.groupBy("third_party_domain")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("token_value", lg_k)).alias("distinct_values"),
                 F.count(F.lit(1)).alias("tokens")))


def sync_domain_components(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                           token_table: str | None = None) -> DataFrame:
    """Groups of domains linked by shared identifiers across all publishers."""
    links = cs.domain_links(cs.carried_values(materialise_tokenized(spark, data_dir, snap, path=token_table)))
    comp = graph.connected_components(links, "domain_a", "domain_b")
    return comp.select(F.col("node").alias("domain"), "component", "size")


def sync_hops_from_publisher(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                             token_table: str | None = None) -> DataFrame:
    """Per publisher: sharing steps from its first-party hosts to each domain."""
    r = rules(spark, data_dir)
    carried = cs.carried_values(materialise_tokenized(spark, data_dir, snap, path=token_table))
    start = cs.start_domains(carried, r).select("publisher", cs.domain_node(F.col("domain")).alias("node"))
    return cs.domain_hops(graph.hops_from_start(cs.sync_edges(carried), start, "publisher"))


def sync_chains(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                top_rank: int = TOP_RANK) -> DataFrame:
    """Per page visit on a top publisher: the domains an identifier value passes
    through, in the order the requests carrying it were made.

    A chain's nodes are the registrable domains of the request hosts (lower case;
    the host itself where no suffix rule applies), so a chain is bounded by the
    sites a page talks to, not by its requests."""
    r = rules(spark, data_dir)
    reqs = select_requests(requests(spark, data_dir), snap)
    top = tk.top_publisher_requests(reqs, pages(spark, data_dir), r, snap, top_rank)
    top = with_registrable_domain(top.withColumn("_host", host_of_url("url")), F.col("_host"), r, out="_site")
    top = top.withColumn("third_party_domain", F.lower(F.coalesce(F.col("_site"), F.col("_host"))))
    sightings = tk.tokens_of(top, keep=["publisher", "page", "crawled_at", "third_party_domain"])
    return cs.sync_chains(sightings)


def sync_chain_links(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                     top_rank: int = TOP_RANK) -> DataFrame:
    """Who passes identifiers to whom: directed links between consecutive domains of
    the identifier chains, with how many pages and publishers show each link."""
    return cs.sync_chain_links(sync_chains(spark, data_dir, snap, top_rank))


def cookie_sync_trend(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT,
                      token_table: str | None = None) -> DataFrame:
    """Per crawl snapshot: the share of publishers on which an identifier reaches a second domain.
    Writes one token table of all snapshots, which the other matching jobs can read too."""
    every = snap.with_(date=None, client=None)
    return cs.sync_trend(materialise_tokenized(spark, data_dir, every, path=token_table))


def _site_requests(spark: SparkSession, data_dir: str, snap: Snapshot, keep: list[str]) -> DataFrame:
    return sites.site_requests(select_requests(requests(spark, data_dir), snap), rules(spark, data_dir), keep)


def cross_site_identifiers(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Third parties that receive the same identifier on several sites."""
    reqs = _site_requests(spark, data_dir, snap, ["request_id", "url", "request_headers"])
    return sites.cross_site_identifiers(reqs)


def cookie_inventory(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Cookies that each domain sets: on how many sites, as first or third party, for how long."""
    cookies = sites.cookies_set(select_requests(requests(spark, data_dir), snap))
    return sites.cookie_inventory(sites.site_requests(cookies, rules(spark, data_dir), ["cookies"]))


def _request_tree(spark: SparkSession, data_dir: str, snap: Snapshot) -> DataFrame:
    """Each request of the snapshot once, with its page, site and domain."""
    reqs = select_requests(requests(spark, data_dir), snap).select("request_id", "page", "url")
    return sites.site_requests(reqs.dropDuplicates(["request_id"]), rules(spark, data_dir), ["request_id", "page"])


def hidden_third_parties(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Third parties that sites load only because other third parties bring them in."""
    return sites.hidden_third_parties(_request_tree(spark, data_dir, snap), request_parents(spark, data_dir))


def blocking_impact(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """What disappears from sites when a third party is blocked, with all that its requests bring in."""
    return sites.blocking_impact(_request_tree(spark, data_dir, snap), request_parents(spark, data_dir))


def smallest_blocklist(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT, percent: int = 80) -> DataFrame:
    """The shortest list of domains to block so that ``percent`` of all identifier sharing stops."""
    reqs = _site_requests(spark, data_dir, snap, ["url", "request_headers"])
    return syncing.smallest_blocklist(syncing.syncs(syncing.received_values(reqs, ["site"])), percent)


def tracking_endpoints(spark: SparkSession, data_dir: str, snap: Snapshot = DEFAULT_SNAPSHOT, most: int = 20) -> DataFrame:
    """URL patterns under which third parties are called, to write filter rules from."""
    reqs = select_requests(requests(spark, data_dir), snap).select("request_id", "page", "url", "request_headers")
    reqs = sites.site_requests(reqs.dropDuplicates(["request_id"]), rules(spark, data_dir), ["url", "request_headers"])
    return endpoints.tracking_endpoints(endpoints.third_party_paths(reqs), most)
