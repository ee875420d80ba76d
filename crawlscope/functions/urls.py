"""URL parsing as built-in string expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of_url(url) -> Column:
    """Host of a URL: text after the first '//' up to the first '/', '?', '#' or the end,
    with user-info (through the last '@') and a ':digits' port removed, case kept.
    NULL when the text has no '//' or the host is empty."""
    authority = F.regexp_extract(_col(url), r"//([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"(?s)^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(F.instr(_col(url), "//") > 0, F.nullif(no_port, F.lit("")))


def host_of_text(text) -> Column:
    """Host of a URL or of bare host text: like :func:`host_of_url`, but text without
    '//' is read from its start ('shop.a.test/x' -> 'shop.a.test')."""
    c = _col(text)
    authority = F.regexp_extract(c, r"^(?:[^/]*//)?([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"(?s)^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(F.instr(c, "//") > 0, host_of_url(c)).otherwise(F.nullif(no_port, F.lit("")))


def request_domain(url) -> Column:
    """The domain part a request URL points to, as the cookie-sync analysis uses it:
    everything after 'http://' or 'https://' up to the next '/', so a port, user-info
    or a query without a path stays in it. NULL when there is no such part."""
    return F.nullif(F.regexp_extract(_col(url), r"https?://([^/]+)", 1), F.lit(""))


def is_ipv4(host) -> Column:
    return _col(host).rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
