"""Column builders on small hand-made rows, against expected values or plain Python."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

from crawlscope.functions.hints import canonical_hint, hint_parts
from crawlscope.functions.tokens import base64_form, md5_form, pair_tokens, query_tokens, sha1_form
from crawlscope.functions.urls import host_of_url, request_domain
from crawlscope.operators.domains import SuffixRules, with_registrable_domain
from crawlscope.operators.usage import api_features

# Hint spelling -> canonical feature, including junk spellings a crawler records.
HINT_VECTORS = [
    ("sec-ch-ua-arch", "Sec-CH-UA-Arch"), ("Sec-CH-UA-Architecture", "Sec-CH-UA-Arch"),
    ("Sec-CH-UA-Arc", "Sec-CH-UA-Arch"), ("UA", "Sec-CH-UA-UA"), ("ua", "UA"),
    ("Sec-CH-UA-UA", "Sec-CH-UA"), ("Sec-CH-UA-Form-Factors", "Sec-CH-UA-Form-Factor"),
    ("sec-ch-ua-wow64", "Sec-CH-UA-WoW64"), ("WoW64", "Sec-CH-UA-WoW64"), ("wow64", "WoW64"),
    ("Sec-CH-UAmodel", "Sec-CH-UA-Model"), ("Sec-CH-UA-Modal", "Sec-CH-UA-Model"),
    ("Sec-CH-UAplatform", "Sec-CH-UA-Platform"), ("Sec-CH-UAmobile", "Sec-CH-UAobile"),
    ("secch-ua-model", "Sec-CH-UA-Model"), ("Sec-CH-Width", "Sec-CH-Viewport-Width"),
    ("Width", "Width"), ("DPR", "DPR"), ("sec-ch-dpr", "Sec-CH-DPR"), ("Sec-CH-ETC", "Sec-CH-ECT"),
    ('Sec-CH-UA-Full-Version"', "Sec-CH-UA-Full-Version"), ("Sec-CH-UA-*", "Sec-CH-UA-*"),
    ("Sec-CH-UA-Platformua-Platform", "Sec-CH-UA-Platform"),
    ("Sec-CH-UA-Platformuser-Agent", "Sec-CH-UA-Platform"),
]


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_hints(spark):
    got = one_col(spark, [h for h, _ in HINT_VECTORS], canonical_hint)
    assert got == [f for _, f in HINT_VECTORS]


def test_hint_parts_split_trim_and_drop_empty(spark):
    apis = ["accept-ch|sec-ch-ua, UA,Sec-CH-UA-Architecture",
            "accept-ch|Sec-CH-UA-Modal,\u0000  \n DPR　,,",
            "Accept-CH|UA", "accept-ch|", "runAdAuction"]
    got = one_col(spark, apis, hint_parts)
    assert got == [["sec-ch-ua", "UA", "Sec-CH-UA-Architecture"], ["Sec-CH-UA-Modal", "DPR"], None, [], None]


def test_api_features(spark):
    apis = ["document.browsingTopics|true|x", "sec-browsing-topics|false", "x|topics",
            "attribution-reporting-register-source|destination=https://a.com",
            "attribution-reporting-register-source-extra|x", "accept-ch|UA,dpr", "Fenced-Frame "]
    got = one_col(spark, apis, api_features)
    assert got == [["document.browsingTopics-true"], ["sec-browsing-topics-false"], ["x|topics"],
                   ["attribution-reporting-register-source"], ["attribution-reporting-register-source-extra"],
                   ["Sec-CH-UA-UA", "DPR"], ["Fenced-Frame "]]


def test_host_of_url(spark):
    urls = ["https://user:pw@Host.Test:8080/p?q=1", "http://a.test?x=1", "https://b.test#f", "no-scheme.test/x",
            "https:///path", "https://c.test:/", None]
    assert one_col(spark, urls, host_of_url) == ["Host.Test", "a.test", "b.test", None, None, "c.test", None]


def test_request_domain(spark):
    urls = ["https://a.test?x=1", "https://u@a.test:8443/p", "wss://x.test/", "http://b.test/p", "https://"]
    assert one_col(spark, urls, request_domain) == ["a.test?x=1", "u@a.test:8443", None, "b.test", None]


RULES = [("test", 0), ("co.test", 0), ("example", 0), ("*.zz", 1), ("!www.zz", 2), ("*.cloud.test", 1),
         ("!api.cloud.test", 2), ("co.test", 0)]


def python_registrable(host):
    """Plain-Python statement of the rule semantics, for comparison."""
    if not host or all(p.isdigit() for p in host.split(".")) and host.count(".") == 3:
        return None
    labels = host.lower().split(".")
    n = len(labels)
    exact = {r for r, k in RULES if k == 0}
    wild = {r[2:] for r, k in RULES if k == 1}
    exc = {r[1:] for r, k in RULES if k == 2}
    best_exc, best = None, None
    for k in range(1, n + 1):
        suf = ".".join(labels[n - k:])
        if suf in exc:
            best_exc = max(best_exc or 0, k - 1)
        if suf in exact:
            best = max(best or 0, k)
        if k + 1 <= n and suf in wild:
            best = max(best or 0, k + 1)
    ps = best_exc if best_exc is not None else best
    if ps is None or n <= ps:
        return None
    return ".".join(host.split(".")[n - ps - 1:])


def rules_df(spark):
    return spark.createDataFrame([(r, k, "icann") for r, k in RULES], "rule string, kind int, section string")


def test_registrable_domain_examples(spark):
    rules = SuffixRules.from_table(rules_df(spark))
    hosts = ["a.b.co.test", "x.y.q.zz", "a.www.zz", "www.zz", "co.test", "zz", "10.0.0.1", "foo.unknown",
             "A.B.Co.Test", "x.api.cloud.test", "a.b.c.cloud.test", "", None]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = [r[0] for r in with_registrable_domain(df, "host", rules).select("registrable_domain").collect()]
    assert got == ["b.co.test", "y.q.zz", "www.zz", "www.zz", None, None, None, None, "B.Co.Test",
                   "api.cloud.test", "b.c.cloud.test", None, None]


def test_registrable_domain_random_hosts(spark):
    rng = random.Random(7)
    words = ["a", "www", "api", "co", "test", "zz", "cloud", "example", "x", "Q"]
    hosts = {".".join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(400)}
    rules = SuffixRules.from_table(rules_df(spark))
    df = spark.createDataFrame([(h,) for h in sorted(hosts)], "host string")
    got = {r[0]: r[1] for r in with_registrable_domain(df, "host", rules).collect()}
    assert got == {h: python_registrable(h) for h in hosts}


def tokens_of_value(spark, values, build):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(F.explode(build(F.col("v"))).alias("t")).select("t.token_name", "t.token_value").collect()
    return [tuple(r) for r in rows]


def test_pair_tokens(spark):
    # Made-up cookie strings for the test.
    got = tokens_of_value(spark, ["a=12345678; b=short; Expires=longvalue; Path=/longpath1",
                                  "k=abcdefgh=;x=12345678", "noequalsign_but_long", None],
                          lambda c: pair_tokens(c, "cookie"))
    assert got == [("a", "12345678"), ("Path", "/longpath1"), ("k", "abcdefgh")]


def test_query_tokens(spark):
    # Made-up URLs and identifiers for the test.
    got = tokens_of_value(spark, ["https://t.test/p?x=abcdefgh==&y=1", "https://t.test/p?uid=12345678#frag",
                                  "https://t.test/p", "https://t.test?a=12345678\nb=99999999"],
                          query_tokens)
    assert got == [("x", "abcdefgh"), ("uid", "12345678#frag"), ("a", "12345678")]


def test_encodings_match_python(spark):
    values = ["user-0000001", "é" * 70, "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(base64_form(F.col("v")), md5_form(F.col("v")), sha1_form(F.col("v"))).collect()
    for v, r in zip(values, rows):
        raw = v.encode("utf-8")
        assert tuple(r) == (base64.b64encode(raw).decode(), hashlib.md5(raw).hexdigest(),
                            hashlib.sha1(raw).hexdigest())


def test_shuffle_partitions_follow_input_size():
    from crawlscope.session import PARTITION_BYTES, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(10 * 1024 ** 3) == 200
    assert shuffle_partitions_for(20 * 1024 ** 4) == 20 * 1024 ** 4 // PARTITION_BYTES == 81_920
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409_600
