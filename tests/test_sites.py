"""Third parties across sites, the suffix list file and the snapshot report."""

from __future__ import annotations

import collections
import os

from crawlscope.operators import sites
from crawlscope.operators.domains import SuffixRules
from crawlscope.operators.wellknown import attestation_check
from crawlscope.plans import cookiesync, report
from crawlscope.sources.crawl import CatalogTables
from crawlscope.sources.suffix_list import read_suffix_list

REQUEST = "request_id long, page string, url string, request_headers array<struct<name:string,value:string>>, " \
          "response_headers array<struct<name:string,value:string>>"


def rules(spark):
    return SuffixRules.from_table(spark.createDataFrame([("test", 0, "icann")], "rule string, kind int, section string"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cookie_inventory_counts_headers_sites_and_longest_age(spark):
    # Made-up requests: one delivered twice, odd attributes, a header that sets no cookie.
    def cookie(value):
        return {"name": "Set-COOKIE", "value": value}
    twice = (1, "https://a.test/", "https://x.t.test/p", None,
             [cookie(" id =1; Max-Age=60 ;max-age= 90"), cookie("id=2"), cookie("none; a=b"), cookie("=v"), cookie(None)])
    data = [twice, twice,
            (2, "https://T.test/", "https://t.TEST/p", None, [cookie("id=3;MAX-AGE=-5; max-age=99999999999999999999")]),
            (3, "https://b.test/", "https://t.test/p", None, [cookie("ID=3; Max-Age=1x"), {"name": None, "value": "id=1"}]),
            (4, "https://b.test/", "https://unknown.host/p", None, [cookie("id=3")]),
            (5, "https://b.test/", "https://t.test/p", None, None)]
    set_by = sites.cookies_set(spark.createDataFrame(data, REQUEST))
    got = sites.cookie_inventory(sites.site_requests(set_by, rules(spark), ["cookies"]))
    assert rows(got) == [("t.test", "ID", 1, 1, 1, None), ("t.test", "id", 3, 2, 1, 90)]


def test_cross_site_identifiers_need_two_sites(spark):
    def request(i, site, third, value, sent=None):
        return i, f"https://{site}.test/", f"https://{third}.test/?u={value}", sent, None
    data = [request(1, "a", "t", "identifier1"), request(2, "b", "t", "identifier1"), request(2, "b", "t", "identifier1"),
            request(3, "c", "t", "short", [{"name": "Cookie", "value": "k=identifier1; j=identifier2"}]),
            request(4, "a", "u", "identifier3"), request(5, "a", "u", "identifier3"),
            request(6, "v", "v", "identifier4"), request(7, "a", "v", "identifier4")]
    reqs = sites.site_requests(spark.createDataFrame(data, REQUEST), rules(spark), ["request_id", "url", "request_headers"])
    assert rows(sites.cross_site_identifiers(reqs)) == [("t.test", 1, 3)]


def hidden_by_climbing(requests, parents):
    """Each request's tree climbed link by link."""
    known, above = {r[0]: r for r in requests}, dict(parents)
    found = collections.defaultdict(lambda: collections.defaultdict(list))
    for number, page, site, domain in requests:
        if site is None or domain is None or domain == site:
            continue
        names, at = [], number
        while True:
            up = known.get(above.get(at))
            if up is None or up[0] >= at or up[1] != page:
                break
            names.append(up[3])
            at = up[0]
        found[domain][site].append((any(n not in (None, site, domain) for n in names), len(names)))
    return sorted((d, len(s), sum(all(h for h, _ in v) for v in s.values()), max(n for v in s.values() for _, n in v))
                  for d, s in found.items())


def test_hidden_third_parties_equal_a_climb_of_each_tree(spark):
    # Made-up inclusion trees: one long chain, links to other pages, to later and to unknown requests.
    domains = ["s", "x", "y", None, "z", "y", "y"]
    requests = [(i, f"p{i % 3 and 1}", "s" if i % 3 else "r", domains[i * i % 7]) for i in range(1, 300)]
    requests += [(i, "q", None, "x") for i in range(300, 305)]
    parents = [(i, None if i % 41 == 0 else i + 5 if i % 37 == 0 else i - (1 if i % 3 == 2 else 2 if i % 3 == 1 else 30))
               for i in range(1, 305)]
    got = sites.hidden_third_parties(
        spark.createDataFrame(requests, "request_id long, page string, site string, domain string"),
        spark.createDataFrame(parents, "request_id long, parent_id long"))
    want = hidden_by_climbing(requests, parents)
    assert rows(got) == want and max(w[3] for w in want) > 20


def test_attestation_check_keeps_users_and_attested_domains(spark):
    features = spark.createDataFrame([("P.test", "a.T.test"), ("p.test", "t.test"), (None, "u.test"), ("p.test", "nowhere")],
                                     "publisher string, third_party_domain string")
    flags = spark.createDataFrame([("www.t.test", False), ("t.test", True), ("v.test", True), ("w.test", False),
                                   ("u.test", None)], "host string, attestation boolean")
    got = {r[0]: tuple(r)[1:] for r in attestation_check(features, flags, rules(spark)).collect()}
    assert got == {"t.test": (1, True), "u.test": (0, None), "v.test": (0, True)}


def test_suffix_list_file_gives_rules_with_their_sections(spark, tmp_path):
    lines = ["\ufeff// head", "stray", "// ===BEGIN ICANN DOMAINS===", "test  // not part of the rule", "", " indented", "*.zz\r",
             "// ===END ICANN DOMAINS===", "// ===BEGIN PRIVATE DOMAINS===", "!www.zz", "test", "// comment",
             "// ===END PRIVATE DOMAINS==="]
    path = tmp_path / "list.dat"
    path.write_text("\n".join(lines), encoding="utf-8")
    got = {tuple(r) for r in read_suffix_list(spark, str(path)).collect()}
    assert got == {("stray", 0, None), ("test", 0, "icann"), ("*.zz", 1, "icann"), ("!www.zz", 2, "private")}


def test_trend_equals_each_snapshot_alone_and_shares_its_token_table(spark, sf001, tmp_path):
    shared = str(tmp_path / "tokens")
    trend = cookiesync.cookie_sync_trend(spark, sf001, token_table=shared).collect()
    assert len(trend) > 1
    for r in trend:
        snap = cookiesync.DEFAULT_SNAPSHOT.with_(date=str(r["date"]), client=r["client"])
        alone = rows(cookiesync.sync_prevalence_by_publisher(spark, sf001, snap))
        assert rows(cookiesync.sync_prevalence_by_publisher(spark, sf001, snap, token_table=shared)) == alone
        assert (r["publishers"], r["syncing_publishers"]) == (len(alone), sum(a[2] > 0 for a in alone))


def test_report_reads_the_catalog_and_replaces_only_its_snapshot(spark, sf0001, tmp_path):
    spark.sql(f"CREATE DATABASE crawl_report_test LOCATION '{tmp_path}/catalog'")
    try:
        for name in ("crawl_pages", "crawl_requests", "suffix_rules"):
            spark.catalog.createTable(f"crawl_report_test.{name}", os.path.join(sf0001, f"{name}.parquet"), "parquet")
        tables, out = CatalogTables("crawl_report_test"), str(tmp_path / "out")
        other = report.DEFAULT_SNAPSHOT.with_(client="mobile")
        first = rows(report.snapshot_report(spark, tables, out_dir=out))
        mobile = rows(report.snapshot_report(spark, tables, other, out))
        assert rows(report.snapshot_report(spark, sf0001, out_dir=out)) == first
        assert [name for name, _ in first] == sorted(report.RESULT_TABLES)
        stored = spark.read.parquet(f"{out}/wellknown_candidates").groupBy("client").count().collect()
        assert {r["client"]: r["count"] for r in stored} == {
            c: n for c, n in (("desktop", dict(first)["wellknown_candidates"]), ("mobile", dict(mobile)["wellknown_candidates"])) if n}
    finally:
        spark.sql("DROP DATABASE crawl_report_test CASCADE")


def test_a_shared_token_table_answers_for_every_snapshot(spark, sf0001, tmp_path):
    later = cookiesync.DEFAULT_SNAPSHOT
    earlier, path = later.with_(date="2024-05-01"), str(tmp_path / "tokens")
    for snap, rank in ((later, 1000), (earlier, 1000), (later, 50_000), (later.with_(date=None, client=None), 1000), (earlier, 1000)):
        shared = cookiesync.materialise_tokenized(spark, sf0001, snap, rank, path)
        alone = cookiesync.materialise_tokenized(spark, sf0001, snap, rank)
        assert sorted(map(repr, shared.collect())) == sorted(map(repr, alone.collect())), (snap, rank)
