"""Identifier sharing on publishers with very many domains: sizes, and results against token pairs."""

import os
import random

from pyspark.sql import DataFrameWriter
from crawlscope.plans import cookiesync
from tests.test_jobs import tokenized


def made_up_tokens(spark):
    """Tokens of three publishers, made up for the test: few values and their encoded forms on many domains."""
    from tests.test_jobs import forms

    rng = random.Random(11)
    ids = [f"id-{i:06d}xy" for i in range(9)]
    domains = [f"{x}.test" for x in "abcdefgh"] + ["www.p.test", "shop.q.test", None]
    rows = []
    for k in range(70):
        value = rng.choice(ids)
        rows.append((k, 1000, rng.choice(["p.test", "q.test", "r.test"]), "u", rng.choice(domains), "cookie",
                     "n", rng.choice([value, *forms(value)])))
    return tokenized(spark, rows)


def test_token_table_is_written_without_sorting_its_rows(spark, sf0001, tmp_path, monkeypatch):
    spark.sql(f"CREATE TABLE sorted_or_not (id long, part string) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/t'")
    insert = "EXPLAIN INSERT INTO sorted_or_not SELECT id, string(id % 3) FROM range(9)"
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        plans.append(spark.sql(insert).first()[0])
        write(writer, *args, **options)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    try:
        every = cookiesync.DEFAULT_SNAPSHOT.with_(date=None, client=None)
        table = cookiesync.materialise_tokenized(spark, sf0001, every, path=str(tmp_path / "tokens"))
        assert table.select("date", "client").distinct().count() > 1
        assert len(plans) == 1 and "Sort" not in plans[0]
        assert "Sort" in spark.sql(insert).first()[0]  # the session is as before
    finally:
        spark.sql("DROP TABLE sorted_or_not")
