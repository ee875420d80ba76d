"""Identifier tokens of requests, and the requests of top-ranked publishers.

Tokens come from four channels: ``Cookie`` request headers, ``Set-Cookie``
response headers, URL query parameters and non-standard request headers. All
extraction is array/struct expressions over the request row; the only join is
the publisher match against top-ranked pages, whose side is small and
broadcast behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from crawlscope.functions.tokens import (STANDARD_HEADERS, base64_form, header_tokens, md5_form,
                                         query_tokens, sha1_form)
from crawlscope.functions.urls import host_of_url, request_domain
from crawlscope.operators.domains import SuffixRules, with_registrable_domain
from crawlscope.operators.joins import broadcast_if_small
from crawlscope.operators.snapshot import TOP_RANK, Snapshot, DEFAULT_SNAPSHOT

TOKEN_STRUCT = "struct<token_type:string,token_name:string,token_value:string>"
CHANNELS = ("cookie", "set-cookie", "query-parameter", "header")
# Those that the requested server receives.
SENT_CHANNELS = ("cookie", "query-parameter", "header")


def _or_empty(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast(f"array<{TOKEN_STRUCT}>"))


def channel_tokens(channel: str) -> Column:
    """Token array of one channel for a request row."""
    if channel == "cookie":
        return header_tokens(F.col("request_headers"), "cookie", names=["cookie"])
    if channel == "set-cookie":
        return header_tokens(F.col("response_headers"), "set-cookie", names=["set-cookie"])
    if channel == "query-parameter":
        return query_tokens(F.col("url"))
    if channel == "header":
        return header_tokens(F.col("request_headers"), "header", exclude=STANDARD_HEADERS)
    raise ValueError(f"unknown token channel {channel!r}")


def all_tokens(channels: Sequence[str] = CHANNELS) -> Column:
    """Tokens of the given channels, by default all four, in their order."""
    return F.concat(*[_or_empty(channel_tokens(c)) for c in channels])


def tokens_of(requests: DataFrame, channel: str | None = None, keep: list[str] | None = None,
              channels: Sequence[str] = CHANNELS) -> DataFrame:
    """``(request_id, keep..., token_type, token_name, token_value)``: one row per token;
    repeated request rows give repeated tokens."""
    keep = keep or []
    arr = all_tokens(channels) if channel is None else channel_tokens(channel)
    return (requests.select("request_id", *keep, F.explode(arr).alias("t"))
            .select("request_id", *keep, "t.token_type", "t.token_name", "t.token_value"))


def with_encodings(df: DataFrame, value: str = "token_value") -> DataFrame:
    v = F.col(value)
    return (df.withColumn("base64_token", base64_form(v))
            .withColumn("md5_token", md5_form(v))
            .withColumn("sha1_token", sha1_form(v)))


def token_encodings(requests: DataFrame) -> DataFrame:
    """Base64/MD5/SHA-1 forms of every distinct non-NULL token value.
    The DISTINCT runs before hashing, so each value is hashed once."""
    values = (requests.select(F.explode(all_tokens()).alias("t"))
              .select(F.col("t.token_value").alias("token_value"))
              .where(F.col("token_value").isNotNull()).distinct())
    return with_encodings(values)


def request_third_party(requests: DataFrame) -> DataFrame:
    """``(request_id, third_party_domain)`` once per request id."""
    return (requests.select("request_id", request_domain("url").alias("third_party_domain"))
            .dropDuplicates(["request_id"]))


def top_publishers(pages: DataFrame, rules: SuffixRules, snap: Snapshot = DEFAULT_SNAPSHOT,
                   top_rank: int = TOP_RANK) -> DataFrame:
    """``(date, client, publisher, rank)`` of pages of the snapshot's date and client with rank
    at or under ``top_rank`` (root flag not tested), one row per page row."""
    cond = snap.with_(root_only=False, max_rank=top_rank).page_condition()
    top = with_registrable_domain(pages.where(cond).select("date", "client", "page", "rank"), host_of_url("page"), rules,
                                  out="publisher")
    return top.where(F.col("publisher").isNotNull()).select("date", "client", "publisher", "rank")


def requests_with_publisher(snapshot_requests: DataFrame, rules: SuffixRules) -> DataFrame:
    return with_registrable_domain(snapshot_requests, host_of_url("page"), rules, out="publisher")


def top_publisher_requests(snapshot_requests: DataFrame, pages: DataFrame, rules: SuffixRules,
                           snap: Snapshot = DEFAULT_SNAPSHOT, top_rank: int = TOP_RANK) -> DataFrame:
    """Snapshot requests whose publisher has a top-ranked page of their own date and client; each
    request row once (a semi-join), repeated input rows stay repeated."""
    on = ["date", "client", "publisher"]
    keys = broadcast_if_small(top_publishers(pages, rules, snap, top_rank).select(*on).distinct())
    reqs = requests_with_publisher(snapshot_requests, rules)
    return reqs.join(keys, on, "left_semi")


def tokenized_request_rows(snapshot_requests: DataFrame, pages: DataFrame, rules: SuffixRules,
                           snap: Snapshot = DEFAULT_SNAPSHOT, top_rank: int = TOP_RANK) -> DataFrame:
    """Requests on top publishers joined to each matching top page row of their own date and
    client (carrying its rank), with ``third_party_domain`` and the token array; a request without tokens
    keeps one row with NULL token fields, so its domain still counts."""
    top = broadcast_if_small(top_publishers(pages, rules, snap, top_rank))
    reqs = requests_with_publisher(snapshot_requests, rules)
    joined = reqs.join(top, ["date", "client", "publisher"])
    rows = joined.select("date", "client", "request_id", "rank", "publisher", "url",
                         request_domain("url").alias("third_party_domain"),
                         F.explode_outer(all_tokens()).alias("t"))
    rows = rows.select("date", "client", "request_id", "rank", "publisher", "url", "third_party_domain",
                       "t.token_type", "t.token_name", "t.token_value")
    return with_encodings(rows)


TOKENIZED_COLUMNS = ["request_id", "rank", "publisher", "url", "third_party_domain", "token_type",
                     "token_name", "token_value", "base64_token", "md5_token", "sha1_token"]
# The written token table. Declared, since a snapshot without tokens leaves no file to read it from.
TOKEN_TABLE = "date date, client string, rank long, request_id long, " + ", ".join(
    f"{c} string" for c in TOKENIZED_COLUMNS if c not in ("request_id", "rank"))
