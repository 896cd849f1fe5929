"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ticksmith.llm import spelling


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in alphabet} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}


def expected(n: dict[str, int], alphabet: str) -> set[tuple]:
    near = {w: sorted((edits(w, alphabet) - {w}) & n.keys(), key=lambda x: (-n[x], x)) for w in n}
    form = {w: (near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None) for w in n}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.mark.parametrize(("cell", "block"), [(20_000, 50_000), (40, 25)])
def test_variants_equal_a_plain_search(spark, monkeypatch, cell, block):
    """Made-up words over few letters, so that many are near, some with letters three times."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng, alphabet = random.Random(5), "aeltéß÷"
    words = {"".join(rng.choices(alphabet, k=rng.choice([5, 5, 6, 6, 7, 40]))): rng.choice([3, 4, 6, 9, 20, 50]) for _ in range(1500)}
    long_word = "abcdefghij" * 900
    words |= {long_word: 5, long_word[:-1]: 11, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {tuple(r) for r in spelling.variants(spark, table).collect()}
    assert got == expected(words, alphabet + "abcdefghij")


def test_words_are_counted_over_whole_texts(spark, documents, nothing):
    table = spark.createDataFrame([(1, "Hello, hello HELLO wörld"), (2, "wörld-WÖRLD wörld abcd abcd abcd"), (3, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.word_counts(table).collect()} == {("hello", 3), ("wörld", 3)}
    got = {r.word: r.n for r in spelling.word_counts(documents).collect()}
    runs = Counter(w.lower() for r in documents.collect() for w in re.findall("[A-Za-z]+", r.text or "") if len(w) >= 5)
    assert got == {w: n for w, n in runs.items() if n >= 3}
    assert spelling.variants(spark, spelling.word_counts(nothing)).count() == 0


def test_one_edit():
    pair = lambda a, b: bool(spelling.one_edit(*(np.frombuffer(w.encode(), np.uint8)[None] for w in (a, b)))[0])
    assert pair("abcd", "abxd") and pair("abcd", "abcde") and pair("abcd", "xabcd") and pair("abcd", "acd")
    assert not pair("abcd", "abcd") and not pair("abcd", "abdc") and not pair("abcd", "bcdae") and not pair("aabb", "abbb"[:3] + "cc")
