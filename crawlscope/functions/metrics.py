"""Reading the crawler's ``custom_metrics`` JSON text.

The document is parsed once per row. Its ``privacy-sandbox`` and ``well-known``
sections are taken as text and read each by itself, so that one that isn't an object
leaves the other readable. The text is parsed as the only element of an array: what
follows the object makes it malformed, as empty, cut-off and non-object text are.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from crawlscope.functions.text import last_value_for_key

USAGE_KEY = "privacySandBoxAPIUsage"
# The two well-known files whose presence the crawler records.
RELATED_WEBSITE_SET = "/.well-known/related-website-set.json"
ATTESTATIONS = "/.well-known/privacy-sandbox-attestations.json"

METRICS_SCHEMA = "array<struct<`privacy-sandbox`: string, `well-known`: string>>"
_OPTIONS = {"allowSingleQuotes": "false"}
# The usage entry holds a text, which is no object even if it looks like one.
_USAGE_IS_TEXT = f'"{USAGE_KEY}"\\s*:\\s*"'


def parse_metrics(custom_metrics) -> Column:
    c = F.col(custom_metrics) if isinstance(custom_metrics, str) else custom_metrics
    return F.from_json(F.concat(F.lit("["), c, F.lit("]")), METRICS_SCHEMA, _OPTIONS)


def _section(parsed: Column, name: str) -> Column:
    """Keys of a section with their values as text; NULL when the section isn't an object."""
    return F.from_json(F.get(parsed, 0).getField(name), "map<string, string>", _OPTIONS)


def metrics_ok(parsed: Column) -> Column:
    """True when the text is a well-formed JSON object, false otherwise (never NULL)."""
    return F.coalesce((F.size(parsed) == 1) & F.get(parsed, 0).isNotNull(), F.lit(False))


def usage_present(parsed: Column) -> Column:
    return F.coalesce(metrics_ok(parsed)
                      & F.map_contains_key(_section(parsed, "privacy-sandbox"), F.lit(USAGE_KEY)),
                      F.lit(False))


def usage_text(parsed: Column) -> Column:
    """Raw JSON text of ``$.privacy-sandbox.privacySandBoxAPIUsage`` (last key wins)."""
    usage = last_value_for_key(_section(parsed, "privacy-sandbox"), USAGE_KEY)
    is_text = F.get(parsed, 0).getField("privacy-sandbox").rlike(_USAGE_IS_TEXT)
    return F.when(metrics_ok(parsed), F.when(is_text, F.to_json(F.array(usage))).otherwise(usage))


def usage_map(text: Column) -> Column:
    """Third-party key -> variant value; NULL unless the text is a JSON object.
    Repeated keys stay as separate entries, in document order. A value that repeats a key
    of its own can't be a variant; it is read by itself and only it becomes NULL."""
    plain = F.from_json(text, "map<string, string>", _OPTIONS)
    return F.coalesce(F.from_json(text, "map<string, variant>", _OPTIONS),
                      F.transform_values(plain, lambda _, v: F.try_parse_json(v)))


def strict_bool(text: Column) -> Column:
    """'true'/'false' in any case to a boolean, anything else NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def wellknown_flag(parsed: Column, file_name: str) -> Column:
    """``$.well-known['<file>'].found`` as true/false, NULL when absent or not a boolean."""
    entry = last_value_for_key(_section(parsed, "well-known"), file_name)
    found = F.get_json_object(entry, "$.found")
    return F.when(metrics_ok(parsed), strict_bool(found))
