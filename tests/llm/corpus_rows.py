"""Small documents made up for the tests, with odd ones among them."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ö", "ve") for b in ("ra", "ned", "sto", "l", "pim", "gu")]


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def texts() -> list[str | None]:
    base, line = sentence(1, 120), sentence(2, 30)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), base.upper(), f"{sentence(3, 40)}\n{line}", f"{line} more\n{sentence(4, 40)}",
            None, "", " \n\t ", "one", "One", "two words", sentence(5, 30_000), "a  b   c \n\n d ", "x" * 3000,
            "漢字 😀 é́ <|endoftext|> 's", (sentence(6, 9) + "\n") * 5, *[sentence(s, 50) for s in range(10, 40)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, near copies, null and empty texts, a null id, a repeated row and clashing names."""
    rows = [(i, text, f"host{i % 3}" if i % 7 else None, "x", 1) for i, text in enumerate(texts())]
    rows += [rows[-1], (None, "a row without id", "host1", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, quality int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)
