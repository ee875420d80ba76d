"""The public-suffix list, from its standard text file to the rule table that domain jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from crawlscope.operators.domains import EXACT, EXCEPTION, WILDCARD

SECTION_MARKER = r"^// ===(BEGIN|END) (ICANN|PRIVATE) DOMAINS==="


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """``(rule, kind, section)``: one row per distinct rule of the UTF-8 text file at ``path``.

    A line counts up to its first white space; blank lines and comments hold no rule. The section
    is that of the markers around the rule: ``icann``, ``private``, or NULL outside them. A rule
    listed twice keeps its first section. The list is one file of about ten thousand lines that
    doesn't grow with a crawl, so it is read as one text to keep the order of its lines."""
    text = F.regexp_replace("value", "^\ufeff", "")
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    opened = F.when(F.regexp_extract("line", SECTION_MARKER, 1) == "BEGIN",
                    F.lower(F.regexp_extract("line", SECTION_MARKER, 2)))
    marker = F.when(F.col("line").rlike(SECTION_MARKER), F.coalesce(opened, F.lit("")))
    section = F.nullif(F.last(marker, ignorenulls=True).over(Window.orderBy("pos")), F.lit(""))
    rule = F.get(F.split("line", r"\s"), 0)
    kind = F.when(rule.startswith("*."), WILDCARD).when(rule.startswith("!"), EXCEPTION).otherwise(EXACT)
    return (lines.select("pos", rule.alias("rule"), kind.alias("kind"), section.alias("section"))
            .where((F.col("rule") != "") & ~F.col("rule").startswith("//"))
            .groupBy("rule", "kind").agg(F.min_by("section", "pos").alias("section")))
