"""Feature bundles against counting every set of features."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from crawlscope.operators.bundles import feature_bundles
from crawlscope.plans import sandbox

SIGHTINGS = "sighting_id long, site string, third_party_domain string, feature string"


def counted(rows, min_share, smallest=3):
    """All sets by brute force: uses, share and lift of those that no larger set equals in uses."""
    uses = defaultdict(set)
    for _, site, third_party, feature in rows:
        if None not in (site, third_party, feature):
            uses[site.lower(), third_party.lower()].add(feature)
    sets = Counter(c for items in uses.values() for n in range(1, len(items) + 1) for c in combinations(sorted(items), n))
    often = {s: n for s, n in sets.items() if n >= math.ceil(min_share * len(uses))}
    most = Counter()
    for s, n in often.items():
        for i in range(len(s)):
            smaller = s[:i] + s[i + 1:]
            most[smaller] = max(most[smaller], n)
    return {s: (n, n / len(uses), n / len(uses) / math.prod(sets[f,] / len(uses) for f in s))
            for s, n in often.items() if len(s) >= smallest and most[s] < n}


def check(found, want):
    rows = found.collect()
    assert len(rows) == len(want) and {tuple(r.features) for r in rows} == set(want)
    for r in rows:
        assert r.n_features == len(r.features)
        assert (r.uses, r.share, r.lift) == pytest.approx(want[tuple(r.features)])


def test_bundles_equal_counting_all_sets(spark):
    # Made up: two kinds of third parties, one feature that comes with any, and odd rows.
    kinds = [["runAdAuction", "joinAdInterestGroup", "scoreAd", "generateBid"], ["login", "credentials", "storageAccess"]]
    rows = []
    for i in range(40):
        features = kinds[i % 2][:3 + i % 3 // 2] + (["topics"] if i % 5 == 0 else [])
        rows += [(len(rows) + j, f"site{i % 7}.test", f"party{i}.test", f) for j, f in enumerate(features)]
    rows += [(900, "SITE0.test", "Party0.test", "scoreAd"), (901, None, "party1.test", "scoreAd"),
             (902, "site1.test", None, "scoreAd"), (903, "site1.test", "party1.test", None), rows[0]]
    table = spark.createDataFrame(rows, SIGHTINGS)
    for min_share in (0.05, 0.3):
        want = counted(rows, min_share)
        assert want
        check(feature_bundles(table, min_share), want)
    assert feature_bundles(table.limit(0)).count() == 0


def test_bundles_of_the_sightings_table(spark, odd_dir):
    import duckdb
    rows = duckdb.sql(f"SELECT sighting_id, site, third_party_domain, feature FROM '{odd_dir}/api_sightings.parquet'").fetchall()
    check(sandbox.feature_bundles(spark, odd_dir, 0.02), counted(rows, 0.02))
