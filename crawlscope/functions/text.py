"""Text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as JavaScript's String.prototype.trim removes it: ASCII blanks and
# line ends, every Unicode space separator, and the byte-order mark. Spark's own
# trim only removes the blank.
_EDGE_SPACE = r"^[\s\p{Z}\uFEFF]+|[\s\p{Z}\uFEFF]+$"


def unicode_trim(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def replace_first(c: Column, search: str, replacement: str = "") -> Column:
    """Replace only the first occurrence of a literal (JavaScript ``str.replace(lit, ..)``)."""
    pos = F.instr(c, search)
    return F.when(pos > 0, F.concat(F.substring(c, F.lit(1), pos - 1), F.lit(replacement),
                                    F.substring(c, pos + len(search), F.length(c)))
                  ).otherwise(c)


def last_value_for_key(map_col: Column, key: str) -> Column:
    """Value of ``key`` in a map parsed from JSON; when the JSON object repeats the key
    the last occurrence wins (JSON.parse semantics)."""
    values = F.map_values(F.map_filter(map_col, lambda k, v: k == F.lit(key)))
    return F.when(F.size(values) > 0, F.element_at(values, -1))
