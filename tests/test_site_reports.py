"""Blocklists, blocking impact, endpoints, alerts and adoption changes against plain counts.

Every row is made up, and so are the sites, identifiers and paths in them."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from crawlscope.operators import endpoints, sites, syncing
from crawlscope.operators.adoption import adoption_changes


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def forms(value):
    raw = value.encode()
    return {value, base64.b64encode(raw).decode(), hashlib.md5(raw).hexdigest(), hashlib.sha1(raw).hexdigest()}


def received(draw, n):
    values = [f"identifier{i:02}" for i in range(12)]
    values += [f for v in values[:6] for f in sorted(forms(v))]
    return [(f"s{draw.randrange(5)}", draw.choice([f"d{draw.randrange(12)}", "s1"]), draw.choice(values), i % 17) for i in range(n)]


def greedy(pairs, percent):
    left, out, total, stopped = set(pairs), [], len(set(pairs)), 0
    while 100 * stopped < percent * total:
        gain = Counter(d for site, a, b in left for d in (a, b) if d != site)
        domain = min(gain, key=lambda d: (-gain[d], d))
        stopped += gain[domain]
        out.append((len(out) + 1, domain, gain[domain], stopped / total))
        left = {p for p in left if domain not in p[1:] or domain == p[0]}
    return out


@pytest.mark.parametrize("candidates", [2, 512])
def test_blocklist_equals_plain_greedy_choice(spark, candidates):
    draw = random.Random(2)
    data = received(draw, 150)
    pairs = set()
    for site, a, value, _ in data:
        for other, b, text, _ in data:
            if site == other and a != b and text in forms(value):
                pairs.add((site, *sorted((a, b))))
    found = syncing.syncs(spark.createDataFrame([r[:3] for r in data], "site string, domain string, token_value string"))
    assert set(rows(found)) == pairs and found.count() == len(pairs)
    got = syncing.smallest_blocklist(found, 90, candidates)
    assert [tuple(r) for r in got.orderBy("position").collect()] == greedy(pairs, 90)
    assert syncing.smallest_blocklist(found.limit(0)).count() == 0


def test_blocking_impact_equals_removing_each_subtree(spark):
    draw = random.Random(6)
    data = [(i, f"p{i % 4}", [None, "s", "r", "s"][i % 4], draw.choice(["s", "r", "x", "y", "z", None])) for i in range(300)]
    parents = [(i, i - 4 * draw.randint(1, 5) + (i % 29 == 0)) for i in range(300) if i % 7]
    known, above = {r[0]: r for r in data}, dict(parents)
    removed = defaultdict(set)
    for number, page, site, _ in data:
        at = number
        while site is not None and at in known and known[at][1] == page:
            if known[at][3] not in (None, site):
                removed[known[at][3]].add(number)
            at = above.get(at, -1)
    want = []
    for domain, gone in removed.items():
        own = [known[i] for i in gone if known[i][3] == domain]
        want.append((domain, len({r[2] for r in own}), len(own), len(gone), sum(known[i][3] == known[i][2] for i in gone)))
    got = sites.blocking_impact(spark.createDataFrame(data, "request_id long, page string, site string, domain string"),
                                spark.createDataFrame(parents, "request_id long, parent_id long"))
    assert rows(got) == sorted(want, key=repr)


def templates(requests, most):
    """Paths merged by following each segment, one after another."""
    done, open_ = [], [(d, (), p.split("/"), s, i) for d, p, s, i in requests]
    while open_:
        following = defaultdict(set)
        for d, t, rest, _, _ in open_:
            following[d, t].add(rest[0])
        grown = [(d, (*t, "*" if len(following[d, t]) > most else rest[0]), rest[1:], s, i) for d, t, rest, s, i in open_]
        done += [(d, "/" + "/".join(t), s, i) for d, t, rest, s, i in grown if not rest]
        open_ = [r for r in grown if r[2]]
    keys = {r[:2] for r in done}
    return sorted((*k, *(f([r for r in done if r[:2] == k]) for f in
                         (len, lambda g: len({r[2] for r in g}), lambda g: sum(r[3] for r in g)))) for k in keys)


def test_endpoints_equal_merging_segment_by_segment(spark):
    draw = random.Random(8)
    parts = lambda n: draw.choice(["", "A", "a", "*", *(f"u{i}" for i in range(n))])
    paths = ["/".join(parts(draw.choice([1, 9])) for _ in range(draw.randint(1, 5))) for _ in range(400)] + ["sync/" + "x/" * 40]
    requests = [(f"d{i % 2}.test", p, f"s{i % 3}.test", i % 2) for i, p in enumerate(paths)]
    data = [(s, d, f"https://u@{d}:80{'/' if p or i % 2 else ''}{p}" + ("?id=identifier01" if has else draw.choice(["", "?x", "#/x"])), None)
            for i, (d, p, s, has) in enumerate(requests)]
    data += [("d0.test", "d0.test", "https://d0.test/own", None), (None, "d0.test", "https://d0.test/none", None)]
    table = spark.createDataFrame(data, "site string, domain string, url string, request_headers array<struct<name:string,value:string>>")
    for most in (3, 7):
        got = endpoints.tracking_endpoints(endpoints.third_party_paths(table), most)
        assert rows(got) == sorted(templates(requests, most), key=repr)
    assert endpoints.tracking_endpoints(endpoints.third_party_paths(table.limit(0))).count() == 0


def alerts_of(data):
    """Alerts from (site, domain, value, time), read off one by one."""
    out = []
    for site, value in {(s, v) for s, _, v, _ in data}:
        first = {}
        for s, d, v, at in data:
            if s == site and v in forms(value):
                first[d] = min(at, first.get(d, at))
        if len(first) > 1:
            (_, a), (at, b) = sorted((t, d) for d, t in first.items())[:2]
            out.append((site, value, a, b, at))
    return sorted(out)


def test_alerts_with_odd_values_and_missing_times(spark):
    coded = base64.b64encode(b"identifier01").decode()
    padded, loose = base64.b64encode(b"identifier2").decode(), "aWRlbnRpZmllcjJ="
    digest = hashlib.md5("identifié".encode()).hexdigest()
    data = [("a", "x", "identifier01", 5), ("a", "x", "identifier01", 5), ("a", "y", coded, 3), ("a", "z", coded, None), ("a", "z", coded, 9),
            ("b", "x", "identifier2", None), ("b", "y", padded, 1), ("b", "z", loose, 0),
            ("c", "x", "identifié", 2), ("c", "y", digest, 2), ("c", "z", digest.upper(), 1), ("c", "y", base64.b64encode(digest.encode()).decode(), 0),
            (None, "x", "identifier01", 1), (None, "y", "identifier01", 2), ("d", "x", None, 1), ("d", "y", None, 2),
            ("d", "x", coded, 1), ("d", "y", digest, 1)]
    got = syncing.sync_alerts(spark.createDataFrame(data, "site string, domain string, token_value string, at int"), ["site"])
    # The other form itself reaches two domains in the first case only.
    assert rows(got) == [("a", coded, "y", "z", 9), ("a", "identifier01", "y", "x", 5), ("b", "identifier2", "x", "y", 1),
                         ("c", "identifié", "x", "y", 2)]


def test_alerts_take_four_shuffles_at_most(spark):
    data = [("a", "x", "identifier01", 1), ("a", "y", "identifier01", 2)]
    got = syncing.sync_alerts(spark.createDataFrame(data, "site string, domain string, token_value string, at int"), ["site"])
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4


def test_adoption_changes_compare_sites_measured_on_both_dates(spark):
    day = lambda n: dt.date(2024, n, 1)
    dates = [("desktop", day(4)), ("desktop", day(4)), ("desktop", day(6)), ("mobile", day(6)), ("desktop", day(7))]
    panel = [("desktop", day(n), s) for n, names in ((4, "abc"), (6, "abd"), (7, "d")) for s in names] + [("mobile", day(6), "a")]
    used = [("desktop", day(4), "a", "F"), ("desktop", day(4), "b", "F"), ("desktop", day(4), "c", "F"), ("desktop", day(6), "a", "F"),
            ("desktop", day(6), "a", "F"), ("desktop", day(6), "b", "G"), ("desktop", day(6), "d", "H"), ("mobile", day(6), "a", "F")]
    got = adoption_changes(spark.createDataFrame(panel, "client string, date date, site string"),
                           spark.createDataFrame(used, "client string, date date, site string, feature string"),
                           spark.createDataFrame(dates, "client string, date date"))
    assert rows(got) == [("desktop", day(6), "F", day(4), 2, 1, 0, 1), ("desktop", day(6), "G", day(4), 2, 0, 1, 0),
                         ("desktop", day(7), "H", day(6), 1, 0, 0, 1)]
