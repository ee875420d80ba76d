"""Jobs on made-up rows and on the test tables, checked by brute force or by bounds."""

from __future__ import annotations

import base64
import hashlib
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from crawlscope.operators import adoption, graph, health, usage as U
from crawlscope.operators.domains import SuffixRules
from crawlscope.plans import cookiesync, sandbox
from crawlscope.sources.schemas import PAGES

RULES = [("test", 0, "icann"), ("co.test", 0, "icann")]


def rules(spark):
    return SuffixRules.from_table(spark.createDataFrame(RULES, "rule string, kind int, section string"))


def pages_df(spark, metrics):
    rows = [(i, None, "desktop", f"https://p{i}.test/", True, None, 1000, None, m) for i, m in enumerate(metrics)]
    return spark.createDataFrame(rows, PAGES)


def test_usage_and_rejects(spark):
    # Made-up crawler metrics, malformed in the ways a crawl can be.
    metrics = [None, "", '{"privacy-sandbox":', '{"privacy-sandbox":{"privacySandBoxAPIUsage":"text"}}',
               '{"privacy-sandbox":{"privacySandBoxAPIUsage":{"a.test":"str","b.test":["x",1,null,"y"]}}}',
               '{"privacy-sandbox":{"privacySandBoxAPIUsage":{"c.test":["old"],"d.test":["k"],"c.test":["new"]}}}',
               '{"perf":{}}']
    df = pages_df(spark, metrics)
    usage = sorted(tuple(r) for r in U.api_usage(df, rules(spark)).select("page_id", "third_party_domain", "api")
                   .collect())
    assert usage == [(4, "b.test", "x"), (4, "b.test", "y"), (5, "c.test", "new"), (5, "d.test", "k")]
    rejects = sorted(tuple(r) for r in U.api_usage_rejects(df).collect())
    assert rejects == [(0, "null", 1), (1, "null", 1), (2, "invalid_json", 1), (3, "not_object", 1),
                       (4, "element_not_string", 2), (4, "value_not_array", 1)]


def test_usage_without_rules_keeps_rows_and_leaves_publisher_null(spark):
    # Made-up crawler metrics for the test.
    metrics = ['{"privacy-sandbox":{"privacySandBoxAPIUsage":{"a.test":["x","y"],"b.test":["accept-ch|ua"]}}}', None]
    df = pages_df(spark, metrics)
    with_rules = sorted(tuple(r) for r in U.api_usage(df, rules(spark)).select("page_id", "third_party_domain", "api")
                        .collect())
    without = U.api_usage(df, None)
    assert sorted(tuple(r) for r in without.select("page_id", "third_party_domain", "api").collect()) == with_rules
    assert {r.publisher for r in without.collect()} == {None}


def tokenized(spark, rows):
    cols = ["request_id", "rank", "publisher", "url", "third_party_domain", "token_type", "token_name",
            "token_value"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c in ('request_id', 'rank') else 'string'}"
                                              for c in cols))
    from crawlscope.operators.tokens import with_encodings
    return with_encodings(df)


def forms(v):
    raw = v.encode()
    return base64.b64encode(raw).decode(), hashlib.md5(raw).hexdigest(), hashlib.sha1(raw).hexdigest()


def test_components_and_hops_against_python(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    comp = {r["node"]: (r["component"], r["size"]) for r in graph.connected_components(df).collect()}
    assert comp == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}
    e = spark.createDataFrame([("p", s, d) for s, d in edges + [(d, s) for s, d in edges]],
                              "publisher string, src string, dst string")
    start = spark.createDataFrame([("p", "a")], "publisher string, node string")
    hops = {r["node"]: r["hops"] for r in graph.hops_from_start(e, start).collect()}
    assert hops == {"a": 0, "b": 1, "c": 1}


def test_components_of_the_test_tables(spark, sf001):
    pairs = cookiesync.sync_domain_pairs(spark, sf001).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in pairs:
        a, b = find(r["domain_a"]), find(r["domain_b"])
        parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["domain"]: (r["component"], r["size"]) for r in cookiesync.sync_domain_components(spark, sf001).collect()}
    assert got == want


def test_approx_reach_within_bounds(spark, sf001):
    exact = {r["feature"]: (r["publishers"], r["third_parties"]) for r in sandbox.feature_prevalence(spark, sf001).collect()}
    approx = {r["feature"]: (r["publishers"], r["third_parties"]) for r in
              sandbox.approx_feature_reach(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for f, (p, t) in exact.items():
        for e, a in zip((p, t), approx[f]):
            assert abs(a - e) <= (2 if e < 100 else 0.02 * e)


def test_quantiles_are_input_values_near_their_rank(spark, sf001):
    counts = sandbox.feature_counts_by_publisher(spark, sf001).where(F.col("publisher").isNotNull())
    values = defaultdict(list)
    for r in counts.collect():
        values[r["feature"]].append(r["third_party_count"])
    for r in sandbox.feature_count_quantiles(spark, sf001).collect():
        vs = sorted(values[r["feature"]])
        n = len(vs)
        assert r["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(200_000).withColumnRenamed("id", "page_id")
    a = health.sample_rows(df, "page_id", 0.01, 5)
    b = health.sample_rows(df.repartition(7), "page_id", 0.01, 5)
    n, f = 200_000, 0.01
    assert abs(a.count() - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_long_and_wide_agree(spark, sf001):
    long = {(r["publisher"], r["feature"]): r["third_party_count"]
            for r in sandbox.feature_counts_by_publisher(spark, sf001).collect()}
    wide = sandbox.adoption_by_publisher(spark, sf001).collect()
    for row in wide:
        for feature, column in adoption.wide_columns():
            assert row[column] == long.get((row["publisher"], feature), 0)


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_filters_reach_the_scan(spark, sf001):
    plan = _plan(sandbox.page_snapshot(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "LessThanOrEqual(rank,1000000)" in pushed[0] and "EqualTo(client,desktop)" in pushed[0]
    assert "EqualTo(is_root_page,true)" in pushed[0]


def domain_set(listing):
    """Domains of a ', '-joined listing; NULL lists none."""
    return set(listing.split(", ")) if listing is not None else set()


def test_matched_only_domains_lie_within_all_domains(spark, sf001):
    full = {(r.publisher, r.token_value): r for r in cookiesync.cookie_sync_chains(spark, sf001).collect()}
    matched = {(r.publisher, r.token_value): r for r in cookiesync.cookie_sync_matched_only(spark, sf001).collect()}
    assert full and set(matched) == set(full)
    for key, m in matched.items():
        f = full[key]
        assert domain_set(m.third_party_domains) <= domain_set(f.third_party_domains)
        assert m.distinct_third_party_domains <= f.distinct_third_party_domains
        assert m.token_exchange_methods == f.token_exchange_methods
        assert m.distinct_token_names == f.distinct_token_names
