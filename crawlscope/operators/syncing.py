"""Which domains share identifiers on a site: who got a value first, and whom to block.

A domain receives the values that its requests carry in cookies, query parameters and custom
headers. It shares a value with another domain that receives the same text, or the text's
base64, MD5 or SHA-1 form, on the same site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crawlscope.functions.tokens import DIGEST, base64_form, base64_origin, md5_form, sha1_form
from crawlscope.operators.tokens import SENT_CHANNELS, all_tokens
from crawlscope.session import new_work_path

# Domains that one step of the search for a blocklist compares on the driver, with the links among them.
CANDIDATES = 512


def received_values(requests: DataFrame, keys: list[str], first: Column | None = None) -> DataFrame:
    """``(keys..., domain, token_value)`` once each, with the least ``first`` as ``at`` where given.
    ``requests`` has site, domain, url and request_headers; repeated rows change nothing."""
    known = requests.where("site IS NOT NULL AND domain IS NOT NULL")
    at = (first if first is not None else F.lit(None)).alias("at")
    values = known.select(*keys, "domain", at, F.explode(F.array_distinct(F.transform(
        all_tokens(SENT_CHANNELS), lambda t: t["token_value"]))).alias("token_value")).where("token_value IS NOT NULL")
    return values.groupBy(*keys, "domain", "token_value").agg(F.min("at").alias("at"))


def carriers(received: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., token_value, as_such, domain, at...)``: for each value, the domains that receive it
    ``as_such`` and those that receive another form of it. A value may come without any row ``as_such``.

    Only digests take a join. A value's own rows are at hand, and a base64 form is decoded where it stands."""
    value = F.col("token_value")
    known = received.dropna(subset=[*keys, "token_value"])
    facts = [c for c in received.columns if c not in (*keys, "token_value")]
    readings = F.array(F.struct(value.alias("token_value"), F.lit(True).alias("as_such")),
                       F.struct(base64_origin(value).alias("token_value"), F.lit(False).alias("as_such")))
    plain = known.select(*keys, F.inline(F.filter(readings, lambda r: r["token_value"].isNotNull())), *facts)
    # Most values have no digest around, so their digests are looked up by a short hash and compared after that.
    digests = (md5_form(value), sha1_form(value))
    wanted = known.select(*keys, "token_value").distinct().select(
        *keys, "token_value", F.explode(F.array(*map(F.xxhash64, digests))).alias("hash"))
    present = known.where(value.rlike(DIGEST)).select(*keys, F.xxhash64(value).alias("hash"), value.alias("digest"), *facts)
    digested = (wanted.join(present, [*keys, "hash"]).where(F.col("digest").isin(*digests))
                .select(*keys, "token_value", F.lit(False).alias("as_such"), *facts))
    return plain.unionByName(digested)


def sync_alerts(received: DataFrame, keys: list[str]) -> DataFrame:
    """Each value that two domains or more receive under the same ``keys``, with the first two of them
    by ``at`` and then by name, and the time of the second. A column ``batch`` keeps its largest number."""
    batch = [F.max("batch").alias("batch")] if "batch" in received.columns else []
    # Dealt out by value once, which serves both steps of grouping.
    by_domain = (carriers(received, keys).repartition(*keys, "token_value").groupBy(*keys, "token_value", "domain")
                 .agg(F.min("at").alias("at"), F.bool_or("as_such").alias("as_such"), *batch))
    # As many entries as a site has domains at most.
    order = F.sort_array(F.collect_list(F.struct("at", "domain")))
    return (by_domain.groupBy(*keys, "token_value").agg(order.alias("d"), F.bool_or("as_such").alias("as_such"), *batch)
            .where((F.size("d") > 1) & F.col("as_such"))
            .select(*keys, "token_value", F.col("d")[0]["domain"].alias("first_domain"), F.col("d")[1]["domain"].alias("second_domain"),
                    F.col("d")[1]["at"].alias("second_at"), *(["batch"] if batch else [])))


def syncs(received: DataFrame) -> DataFrame:
    """``(site, a, b)``: each pair of domains, a before b, that share any value on a site."""
    found = carriers(received.select("site", "domain", "token_value").distinct(), ["site"]).groupBy("site", "token_value").agg(
        F.sort_array(F.collect_set(F.when(F.col("as_such"), F.col("domain")))).alias("plain"),
        F.sort_array(F.collect_set("domain")).alias("every"))
    # Many values go to the same domains of a site; their pairs are listed once.
    groups = found.where((F.size("every") > 1) & (F.size("plain") > 0)).select("site", "plain", "every").distinct()
    pairs = groups.select("site", "every", F.explode("plain").alias("x")).select("site", "x", F.explode("every").alias("y"))
    return pairs.where("x != y").select("site", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def smallest_blocklist(pairs: DataFrame, percent: int = 80, candidates: int = CANDIDATES) -> DataFrame:
    """Domains to block, one after another, until ``percent`` of all syncs ``(site, a, b)`` are stopped.

    Each is the one that stops most of the syncs left, the first by name among equals. Blocking a
    domain stops its syncs on all sites but its own. Returns position, domain, stopped (syncs that
    it stopped when added) and share (part of all syncs stopped so far).

    What a domain would stop only shrinks while the list grows. So one step counts it for all
    domains, takes the best ``candidates``, and goes on choosing among them for as long as the
    chosen one stops more than any other domain did at the start of the step."""
    spark = pairs.sparkSession
    stops = F.filter(F.array("a", "b"), lambda d: d != F.col("site"))
    links = _written(pairs.groupBy(stops.alias("by")).agg(F.count(F.lit(1)).alias("syncs")), "sync-links")
    total = links.agg(F.sum("syncs")).first()[0] or 0
    stopped, rows = 0, []
    while 100 * stopped < percent * total:
        gains = links.select(F.explode("by").alias("domain"), "syncs").groupBy("domain").agg(F.sum("syncs").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "domain").limit(candidates + 1).collect()
        others = best[candidates]["gain"] if len(best) > candidates else 0
        gain = {r["domain"]: r["gain"] for r in best[:candidates]}
        among = links.where(F.size("by") == 2).where(F.forall("by", lambda d: d.isin(*gain))).collect()
        shared: dict[str, dict[str, int]] = {d: {} for d in gain}
        for (x, y), n in among:
            shared[x][y] = shared[y][x] = n
        chosen = []
        while gain and 100 * stopped < percent * total:
            domain = min(gain, key=lambda d: (-gain[d], d))
            if chosen and gain[domain] <= others:
                break
            stopped += gain[domain]
            chosen.append(domain)
            rows.append((len(rows) + 1, domain, gain.pop(domain), stopped / total))
            for other, n in shared[domain].items():
                if other in gain:
                    gain[other] -= n
        links = _written(links.where(~F.exists("by", lambda d: d.isin(*chosen))), "sync-links")
    return spark.createDataFrame(rows, "position int, domain string, stopped long, share double")


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
