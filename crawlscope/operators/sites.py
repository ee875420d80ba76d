"""What third parties do across sites: identifiers they receive, cookies they set, and the
requests that bring them in.

``site`` is the registrable domain of the page that made a request and ``domain`` that of the
requested URL, both in lower case; NULL where no suffix rule gives one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from crawlscope.functions.urls import host_of_url
from crawlscope.operators.domains import SuffixRules, with_registrable_domain
from crawlscope.operators.tokens import SENT_CHANNELS, tokens_of
from crawlscope.session import shared_dir


def site_requests(requests: DataFrame, rules: SuffixRules, keep: list[str]) -> DataFrame:
    """``(keep..., site, domain)`` of each request row."""
    named = with_registrable_domain(requests, host_of_url("page"), rules, out="site")
    named = with_registrable_domain(named, host_of_url("url"), rules, out="domain")
    return named.select(*keep, F.lower("site").alias("site"), F.lower("domain").alias("domain"))


def cross_site_identifiers(requests: DataFrame) -> DataFrame:
    """Per third party: the identifiers it receives on two sites or more, and those sites.
    Repeated requests change nothing. ``requests`` has the request's url and headers."""
    received = (tokens_of(requests.where("site != domain"), keep=["site", "domain"], channels=SENT_CHANNELS)
                .select("domain", "token_value", "site").distinct())
    linking = (received.groupBy("domain", "token_value").agg(F.min("site").alias("first"), F.max("site").alias("last"))
               .where("first != last").select("domain", "token_value"))
    return (received.join(linking, ["domain", "token_value"], "left_semi").groupBy("domain")
            .agg(F.count_distinct("token_value").alias("linking_values"),
                 F.count_distinct("site").alias("linked_sites")))


def _cookie(header: Column) -> Column:
    """Name and longest Max-Age of a Set-Cookie value; the name is NULL where it sets none."""
    parts = F.split(header, ";")
    pair = F.get(parts, 0)
    name = F.when(F.contains(pair, F.lit("=")), F.nullif(F.trim(F.substring_index(pair, "=", 1)), F.lit("")))

    def seconds(attribute: Column) -> Column:
        # Digits only: a cast alone would also take signs and fractions.
        return F.regexp_extract(attribute, r"(?i)^\s*max-age\s*=\s*([0-9]+)\s*\z", 1).try_cast("long")

    ages = F.transform(F.slice(parts, F.lit(2), F.size(parts)), seconds)
    return F.struct(name.alias("name"), F.array_max(ages).alias("max_age"))


def cookies_set(requests: DataFrame) -> DataFrame:
    """``(request_id, page, url, cookies)`` once per request that sets cookies."""
    headers = F.filter("response_headers", lambda h: (F.lower(h["name"]) == "set-cookie") & h["value"].isNotNull())
    cookies = F.filter(F.transform(headers, lambda h: _cookie(h["value"])), lambda c: c["name"].isNotNull())
    return (requests.select("request_id", "page", "url", cookies.alias("cookies")).where(F.size("cookies") > 0)
            .dropDuplicates(["request_id"]))


def cookie_inventory(requests: DataFrame) -> DataFrame:
    """Per domain and cookie name: headers that set it, sites where that happens, those that aren't
    the domain's own, and the longest Max-Age in seconds. ``requests`` has site, domain and cookies."""
    per_site = (requests.where("site IS NOT NULL AND domain IS NOT NULL").select("site", "domain", F.inline("cookies"))
                .groupBy("domain", "name", "site")
                .agg(F.count(F.lit(1)).alias("headers"), F.max("max_age").alias("max_age")))
    return (per_site.groupBy("domain", F.col("name").alias("cookie_name"))
            .agg(F.sum("headers").alias("headers"), F.count(F.lit(1)).alias("sites"),
                 F.count_if(F.col("site") != F.col("domain")).alias("third_party_sites"),
                 F.max("max_age").alias("max_age")))


def _third_party() -> Column:
    """A request's domain, where that isn't the site's own."""
    return F.when(F.col("domain") != F.col("site"), F.col("domain"))


def _above(requests: DataFrame, parents: DataFrame, facts: dict[str, tuple[Column, Callable]]) -> DataFrame:
    """``(request_id, facts...)`` gathered from all requests above each one in its inclusion tree. Each
    of ``facts`` has its value for one request above, from that one's site and domain, and a function
    that joins the values of two stretches of the tree, the upper of which may be NULL.

    Each round doubles the stretch of the tree a request has seen, so a chain of n requests takes
    log2(n) rounds. Requests that have seen all above them rest."""
    upper = requests.select(F.col("request_id").alias("next"), "page", *(value.alias(name) for name, (value, _) in facts.items()))
    links = (requests.select("request_id", "page").join(parents.where("parent_id < request_id"), "request_id")
             .withColumnRenamed("parent_id", "next").join(upper, ["next", "page"]).select("request_id", "next", *facts))
    shared_dir(requests.sparkSession)
    links = links.checkpoint()
    while not (climbing := links.where("next IS NOT NULL")).isEmpty():
        further = links.select(F.col("request_id").alias("next"), F.col("next").alias("after"),
                               *(F.col(name).alias(f"{name}_above") for name in facts))
        seen = climbing.join(further, "next", "left").select(
            "request_id", F.col("after").alias("next"),
            *(joined(F.col(name), F.col(f"{name}_above")).alias(name) for name, (_, joined) in facts.items()))
        links = links.where("next IS NULL").unionByName(seen).checkpoint()
    return links.drop("next")


def hidden_third_parties(requests: DataFrame, parents: DataFrame) -> DataFrame:
    """Per third party: sites that load it, sites where another third party is above all its requests,
    and the most requests above one of them. ``requests`` has each request once, with page, site and
    domain; ``parents`` names the request that started one, which counts if it is of the same page."""
    requests = requests.where("site IS NOT NULL")
    # The first and last name of the third parties above tell whether one other than a given one is
    # there, so no list of them is kept.
    above = _above(requests, parents, {"depth": (F.lit(1), lambda near, far: near + F.coalesce(far, F.lit(0))),
                                       "low": (_third_party(), F.least), "high": (_third_party(), F.greatest)})
    known = requests.where("domain != site").join(above, "request_id", "left")
    brought_in = F.coalesce((F.col("low") != F.col("domain")) | (F.col("high") != F.col("domain")), F.lit(False))
    per_site = known.groupBy("domain", "site").agg(F.bool_and(brought_in).alias("hidden"), F.max("depth").alias("depth"))
    return per_site.groupBy("domain").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if("hidden").alias("hidden_sites"),
        F.coalesce(F.max("depth"), F.lit(0)).alias("max_depth"))


def blocking_impact(requests: DataFrame, parents: DataFrame) -> DataFrame:
    """Per third party: its sites and requests, and what goes when it is blocked on all sites but its
    own: its requests with all they bring in, each counted once, and those of them that go to the
    site's own domain. ``requests`` and ``parents`` are as in :func:`hidden_third_parties`."""
    requests = requests.where("site IS NOT NULL")

    def both(near: Column, far: Column) -> Column:
        return F.array_union(near, F.coalesce(far, F.array().cast("array<string>")))

    # Third parties at or above each request: as many as its page talks to at most.
    own = F.array_compact(F.array(_third_party()))
    above = _above(requests, parents, {"names": (own, both)})
    gone = requests.join(above, "request_id", "left").select("site", "domain", F.explode(both(own, F.col("names"))).alias("blocked"))
    per_site = gone.groupBy("blocked", "site").agg(
        F.count_if(F.col("domain") == F.col("blocked")).alias("own"), F.count(F.lit(1)).alias("removed"),
        F.count_if(F.col("domain") == F.col("site")).alias("first_party"))
    return per_site.groupBy(F.col("blocked").alias("domain")).agg(
        F.count(F.lit(1)).alias("sites"), F.sum("own").alias("own_requests"), F.sum("removed").alias("removed_requests"),
        F.sum("first_party").alias("removed_first_party"))
