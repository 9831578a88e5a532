"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "the old river turns slowly past grey stone houses where people sell bread and quiet songs at dawn".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words without long repeats."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{chr(97 + (seed + i) % 26)}{chr(97 + (i // 26 + seed) % 26)}" for i in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated and non-Latin texts."""
    return [None, "", " \n\t", "a", "é漢字 😀 text", prose(1, 300), prose(1, 300), prose(2, 300), "x" * 5000, "ab " * 2000, "line one\nline one\n\nline two", prose(3, 4000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The odd texts as documents, with a repeated row, a row without id and columns named like results."""
    rows = [(i, t, "s1" if i % 3 else None, 7, "old") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", "s2", 7, "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int, kept string")
