"""Client-hint names: expand an ``accept-ch|...`` API string into canonical hint features."""

from __future__ import annotations

import functools

from pyspark.sql import Column, functions as F

from crawlscope.functions.text import unicode_trim

ACCEPT_CH_PREFIX = "accept-ch|"

# Bare hint names that stand for a user-agent hint: 'Model' -> 'Sec-CH-UA-Model'.
BARE_UA_HINTS = ["UA", "Arch", "Bitness", "Full-Version-List", "Mobile", "Model",
                 "Platform", "Platform-Version", "WoW64"]

# Spelling fixes applied, in this order, to every other title-cased hint; each is a
# literal replacement of all occurrences. The order matters (e.g. '-Arc' before '-Archh').
HINT_REPLACEMENTS = [
    ("Ch", "CH"), ("Ua", "UA"), ("Wow64", "WoW64"), ("Dpr", "DPR"), ("Rtt", "RTT"),
    ("Ect", "ECT"), ("Etc", "ETC"), ("-Architecture", "-Arch"), ("-Arc", "-Arch"),
    ("-Archh", "-Arch"), ("-Factors", "-Factor"), ("-ETC", "-ECT"), ("-Modal", "-Model"),
    ("-UA-UA", "-UA"), ("-UAm", "-UA"), ("UAmodel", "UA-Model"), ("UAplatform", "UA-Platform"),
    ("Secch-UA", "Sec-CH-UA"), ("CH-Width", "CH-Viewport-Width"), ("-UAodel", "-UA-Model"),
    ("-Platformua-Platform", "-Platform"), ("-Platformuser-Agent", "-Platform"),
    ("-Version\"", "-Version"),
]

# Hint lists are separated by ',', newline or NUL.
_HINT_SEPARATORS = r"[,\n\u0000]"


def hint_parts(api: Column) -> Column:
    """The listed hints of an accept-ch API string: text after the prefix, split,
    trimmed of Unicode white space, empty parts dropped. NULL for other strings."""
    rest = F.substring(api, len(ACCEPT_CH_PREFIX) + 1, 1 << 30)
    parts = F.transform(F.split(rest, _HINT_SEPARATORS), unicode_trim)
    return F.when(api.startswith(ACCEPT_CH_PREFIX), F.filter(parts, lambda p: p != F.lit("")))


def title_case_segments(part: Column) -> Column:
    """Each '-' segment gets an upper-case first character and lower-case rest."""
    segments = F.split(part, "-")
    return F.array_join(
        F.transform(segments, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))),
        "-")


def canonical_hint(part: Column) -> Column:
    """Canonical feature name of one listed hint."""
    fixed = functools.reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])),
                             HINT_REPLACEMENTS, title_case_segments(part))
    return F.when(part.isin(*BARE_UA_HINTS), F.concat(F.lit("Sec-CH-UA-"), part)).otherwise(fixed)
