"""Small made-up corpora. All texts, numbers and addresses in these tests are invented."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, id string, n int, items string"


def words_of(text: str | None) -> list[str]:
    import re
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, passage = text(120), text(60)
    texts = [" ".join(text(draw.randint(1, 200))) for _ in range(40)]
    for k in range(25):
        near = list(base)
        for _ in range(draw.randint(0, 5)):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        texts.append(" ".join(near))
        texts.append(" ".join(text(draw.randint(0, 50)) + passage[draw.randint(0, 20):] + text(draw.randint(0, 50))))
    texts += [texts[0], texts[0], "a b", "A  B\n", "", "  \n", None, " ".join(["again"] * 90), "é " * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in corpus], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows without id or text, and a row that is there twice."""
    long = " ".join(f"v{i}" for i in range(100))
    return spark.createDataFrame([(None, "some text", "x", 1, "y"), (1, None, "x", 1, "y"), (2, long, "x", 1, "y"),
                                  (2, long, "x", 1, "y"), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
