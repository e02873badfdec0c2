"""Made-up documents for the tests, with the odd rows that every operator has to stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, tile string, row string"


def sentence(seed: int, words: int = 30) -> str:
    """Words that depend on ``seed`` alone."""
    at_random = random.Random(seed)
    return " ".join("".join(at_random.choices("abcdefghijklmnop", k=at_random.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, blanks, a missing id, a repeated row, other scripts and a very long text."""
    return [
        (900, None), (901, ""), (902, " \n\t "), (None, sentence(1)), (903, sentence(2)), (903, sentence(2)),
        (904, "Größe  naïve   会话 x \n\n  y "), (905, " ".join(sentence(i, 100) for i in range(200))), (906, "a" * 3000),
    ]


def documents(spark, rows: list[tuple]):
    """Rows ``(doc_id, text)`` with two more columns, whose names the operators use inside."""
    return spark.createDataFrame([(*row, "t", "r") for row in rows], SCHEMA)
