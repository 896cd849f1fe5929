from __future__ import annotations

import pytest

TEXT_COLUMNS = "doc_id long, text string, source string, lang string, words string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents made up for the tests, with null, empty, repeated and long texts."""
    shared = "A line that many of the documents repeat, word for word, for the test"
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(6000))
    texts = [f"own words number {i} here\n{'  ' if i % 2 else ''}{shared.upper() if i % 3 else shared}\t\nend {i}" for i in range(9)]
    texts += [None, "", "\n\n", long_text, long_text + " more", "same text twice", "same text twice", "é" * 50, "one", " \x0b "]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en" if i % 2 else None, "clash", "clash") for i, t in enumerate(texts)]
    rows += [(3, "another text under a used id", "s1", "en", "", ""), (None, "a text without an id", "s2", "de", None, None), rows[0]]
    return spark.createDataFrame(rows, TEXT_COLUMNS)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], TEXT_COLUMNS)
