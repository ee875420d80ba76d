"""Third-party behaviour clusters: profiles by brute force, clusters on separable groups."""

from __future__ import annotations

from collections import defaultdict

from crawlscope.operators import clusters

FEATURE_ROWS = "publisher string, third_party_domain string, feature string"


def groups():
    """Three made-up groups of third parties with disjoint feature habits."""
    rows = []
    for i in range(5):
        for p in range(4):
            rows.append((f"pub{p}.test", f"auction{i}.test", "runAdAuction"))
            rows.append((f"pub{p}.test", f"auction{i}.test", "joinAdInterestGroup"))
    for i in range(5):
        for p in range(3):
            rows.append((f"pub{p}.test", f"hints{i}.test", "Sec-CH-UA-Model"))
            rows.append((f"pub{p}.test", f"hints{i}.test", "Sec-CH-UA-Platform"))
    for i in range(4):
        rows.append((f"pub{i}.test", f"custom{i}.test", "someUnlistedCall"))
    # Odd rows: missing third party or publisher, and a repeated row.
    rows += [("pub0.test", None, "runAdAuction"), (None, "auction0.test", "scoreAd"), rows[0]]
    return rows


def test_profiles_match_brute_force(spark):
    rows = groups()
    dims = clusters.profile_dimensions()
    pubs, uses = defaultdict(set), defaultdict(set)
    for pub, tp, feat in rows:
        if pub is None or tp is None:
            continue
        pubs[tp].add(pub)
        uses[(tp, feat if feat in dims[:-1] else clusters.OTHER)].add(pub)
    want = {tp: tuple(round(len(uses[(tp, d)]) / len(ps), 9) for d in dims) for tp, ps in pubs.items()}
    got = {r.third_party_domain: tuple(round(x, 9) for x in r.profile)
           for r in clusters.third_party_profiles(spark.createDataFrame(rows, FEATURE_ROWS)).collect()}
    assert got == want


def test_separable_groups_are_recovered(spark):
    df = clusters.cluster_third_parties(spark.createDataFrame(groups(), FEATURE_ROWS), k=3)
    rows = df.collect()
    assert len(rows) == len({r.third_party_domain for r in rows}) == 14
    by_cluster = defaultdict(set)
    for r in rows:
        by_cluster[r.cluster].add(r.third_party_domain[:-len(".test")].rstrip("0123456789"))
        assert r.cluster_size == sum(1 for x in rows if x.cluster == r.cluster)
    assert sorted(map(sorted, by_cluster.values())) == [["auction"], ["custom"], ["hints"]]
    tops = {r.third_party_domain[:4]: r.cluster_features for r in rows}
    assert set(tops["auct"]) == {"runAdAuction", "joinAdInterestGroup"}
    assert tops["cust"] == [clusters.OTHER]


def test_more_clusters_than_third_parties(spark):
    rows = [("pub.test", "a.test", "runAdAuction"), ("pub.test", "b.test", "scoreAd")]
    df = clusters.cluster_third_parties(spark.createDataFrame(rows, FEATURE_ROWS), k=8)
    assert sorted(r.third_party_domain for r in df.collect()) == ["a.test", "b.test"]


def test_same_seed_same_clusters(spark):
    df = spark.createDataFrame(groups(), FEATURE_ROWS)
    runs = [sorted((r.third_party_domain, r.cluster) for r in clusters.cluster_third_parties(df, k=4).collect())
            for _ in range(2)]
    assert runs[0] == runs[1]


def test_every_third_party_of_the_tables_is_clustered_once(spark, sf001):
    from crawlscope.plans import sandbox
    feats = sandbox.privacy_features(spark, sf001)
    want = {r[0] for r in feats.where("publisher IS NOT NULL AND third_party_domain IS NOT NULL")
            .select("third_party_domain").distinct().collect()}
    rows = sandbox.third_party_clusters(spark, sf001).collect()
    assert sorted(r.third_party_domain for r in rows) == sorted(want)
    sizes = {r.cluster: r.cluster_size for r in rows}
    assert sum(sizes.values()) == len(rows) and 1 < len(sizes) <= clusters.DEFAULT_CLUSTERS
