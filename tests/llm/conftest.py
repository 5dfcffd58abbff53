"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \t\n", "one", "a" * 5000, "é ñ \U0001f600 x", "\n\n\n", " "]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts with shared passages, near and exact copies, and odd rows."""
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (12, 13, 40, 120, 200)]
    rows: list[str | None] = []
    for i in range(120):
        parts = [prose(rng, rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 30)
            parts += [passage[cut:], prose(rng, rng.randint(0, 60))]
        rows.append(" ".join(parts))
    for copy in rng.sample(rows[:120], 20):
        words = copy.split(" ")
        if len(words) > 4 and rng.random() < 0.6:
            words[rng.randrange(len(words))] = "edited"
        rows.append(" ".join(words))
    rows += ODD_TEXTS + ODD_TEXTS[:5] + ["loop " * 400, "x y " * 300]
    ids = rng.sample(range(-50, 5000), len(rows))
    return dict(zip(ids, rows, strict=True))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose further columns clash with result names."""
    rows = [(i, t, "x", 1, None) for i, t in texts.items()]
    schema = "doc_id long, text string, kept string, n_words int, key string"
    return spark.createDataFrame(rows, schema).repartition(5)
