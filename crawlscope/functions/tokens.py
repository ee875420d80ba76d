"""Identifier-token extraction from headers and query strings, and token encodings.

A token is a ``name=value`` pair whose value is at least eight characters long:
long enough to be an identifier rather than a flag or a small number.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MIN_TOKEN_LENGTH = 8
# Cookie attribute names that are never identifiers.
ATTRIBUTE_STOPLIST = ["expires", "max-age", "domain"]
# Standard request headers; every other request header is a "custom" header.
STANDARD_HEADERS = ["cookie", "set-cookie", "host", "user-agent", "accept", "accept-language",
                    "accept-encoding", "referer", "sec-ch-ua", "sec-fetch-site", "content-type",
                    "connection"]
# What the base64 form of a value looks like, and its MD5 or SHA-1 form.
BASE64 = r"^(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
DIGEST = r"^(?:[0-9a-f]{32}|[0-9a-f]{40})$"

TOKEN_FIELDS = ["token_type", "token_name", "token_value"]


def _name_value(pair: Column) -> tuple[Column, Column]:
    kv = F.split(pair, "=")
    return F.get(kv, 0), F.get(kv, 1)


def pair_tokens(value: Column, token_type: str) -> Column:
    """Tokens of a header value: split at '; ', then each pair at '='; the name is the
    text before the first '=', the value the text between the first and second '='.
    Keeps values of at least eight characters whose name is not a cookie attribute."""
    def to_token(pair):
        name, val = _name_value(pair)
        return F.struct(F.lit(token_type).alias("token_type"), name.alias("token_name"),
                        val.alias("token_value"))

    tokens = F.transform(F.split(value, "; "), to_token)
    return F.filter(tokens, lambda t: (F.length(t["token_value"]) >= MIN_TOKEN_LENGTH)
                    & ~F.lower(t["token_name"]).isin(*ATTRIBUTE_STOPLIST))


def query_string(url: Column) -> Column:
    """From the first '?' of the URL to the end or the first newline; NULL without '?'."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, F.substring_index(F.substring(url, pos, 1 << 30), "\n", 1))


def query_tokens(url: Column) -> Column:
    """Tokens of the query string: parameters split at '&' and '='; one leading '?'
    is dropped from the name; no stop-list, no decoding ('#frag' stays glued on)."""
    def to_token(param):
        name, val = _name_value(param)
        return F.struct(F.lit("query-parameter").alias("token_type"),
                        F.regexp_replace(name, r"^\?", "").alias("token_name"),
                        val.alias("token_value"))

    tokens = F.transform(F.split(query_string(url), "&"), to_token)
    return F.filter(tokens, lambda t: F.length(t["token_value"]) >= MIN_TOKEN_LENGTH)


def header_tokens(headers: Column, token_type: str, names: list[str] | None = None,
                  exclude: list[str] | None = None) -> Column:
    """Tokens of every header whose lower-cased name is in ``names`` (or, with
    ``exclude``, not in it; a NULL name never qualifies) and whose value is not NULL."""
    def keep(h):
        low = F.lower(h["name"])
        cond = low.isin(*names) if names is not None else (low.isNotNull() & ~low.isin(*exclude))
        return cond & h["value"].isNotNull()

    return F.flatten(F.transform(F.filter(headers, keep), lambda h: pair_tokens(h["value"], token_type)))


def base64_form(value: Column) -> Column:
    """Standard base64 of the UTF-8 bytes, without line breaks whatever the session's
    chunking setting."""
    return F.replace(F.base64(F.encode(value, "UTF-8")), F.lit("\r\n"), F.lit(""))


def base64_origin(text: Column) -> Column:
    """The value whose :func:`base64_form` is ``text``; NULL where there is none."""
    value = F.unbase64(text).cast("string")
    decoded = F.when(text.rlike(BASE64), F.when(F.is_valid_utf8(value), value))
    return F.when(base64_form(decoded) == text, decoded)


def md5_form(value: Column) -> Column:
    return F.md5(F.encode(value, "UTF-8"))


def sha1_form(value: Column) -> Column:
    return F.sha1(F.encode(value, "UTF-8"))
