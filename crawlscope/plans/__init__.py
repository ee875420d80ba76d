"""Named end-to-end jobs. Each takes ``(spark, data_dir)`` plus keyword parameters
and returns a DataFrame; ``data_dir`` holds ``crawl_pages``, ``crawl_requests`` and
``suffix_rules`` as Parquet. Files ending in ``.sql`` beside the jobs state some of
the same results in DuckDB SQL over those tables; the tests compare both."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name``, if the library ships one."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
