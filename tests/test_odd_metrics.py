"""Page metrics whose JSON is slightly off. All documents here are made up for the test."""

from __future__ import annotations

import pytest

from crawlscope.operators.usage import api_usage, api_usage_rejects
from crawlscope.operators.wellknown import wellknown_flags

FOUND = '"well-known": {"/.well-known/related-website-set.json": {"found": true}}'
USED = '"privacy-sandbox": {"privacySandBoxAPIUsage": {"a.test": ["x"]}}'


@pytest.fixture(scope="module")
def pages(spark):
    metrics = {
        1: "{" + USED + ", " + FOUND + "}",
        2: '{"privacy-sandbox": [], ' + FOUND + "}",
        3: "{" + USED + ', "well-known": 5}',
        4: "{" + USED + ", " + FOUND + "} trailing",
        5: '{"privacy-sandbox": {"privacySandBoxAPIUsage": "{\\"a.test\\": [\\"x\\"]}"}}',
        6: '{"privacy-sandbox": {"privacySandBoxAPIUsage": {"a.test": ["x"], "b.test": {"k": 1, "k": 2}}}}',
        7: "", 8: None, 9: '{"privacy-sandbox"', 10: "[]",
    }
    return spark.createDataFrame([(k, "https://p.test/", v) for k, v in metrics.items()],
                                 "page_id long, page string, custom_metrics string")


def test_usage_survives_a_broken_neighbour_but_not_trailing_text(pages):
    got = sorted((r.page_id, r.third_party_domain, r.api) for r in api_usage(pages, None).collect())
    assert got == [(1, "a.test", "x"), (3, "a.test", "x"), (6, "a.test", "x")]


def test_rejects_name_the_reason(pages):
    got = sorted((r.page_id, r.reason, r.n) for r in api_usage_rejects(pages).collect())
    assert got == [(4, "invalid_json", 1), (5, "not_object", 1), (6, "value_not_array", 1), (7, "null", 1),
                   (8, "null", 1), (9, "invalid_json", 1), (10, "invalid_json", 1)]


def test_flags_are_read_from_well_formed_documents_only(pages):
    got = {r.page_id: r.rws for r in wellknown_flags(pages).collect()}
    assert {k for k, v in got.items() if v} == {1, 2} and not any(v is False for v in got.values())
