"""Grouping spelling variants: words one edit apart, led by their most frequent form.

One edit changes the letter counts of a word by two at most: a replaced letter takes one away
and adds another, an inserted letter only adds one. Near words are therefore near points in the
space of letter counts, where k-d trees find them, for each word length apart:

1. A tree over a bounded sample cuts the space of each length into cells. A word lies in one cell
   of its own length, and visits every cell of its own length and of the two beside it whose box
   one edit can reach.
2. In a cell, a k-d tree over its words leads the visitors down all branches whose box is in reach.
3. For words with fitting counts, the order of the letters decides.

A visit returns one row: the number of near words found, and the most frequent of them.

Letter counts are held as bits, one for each of the first two of every letter a to z. What a word
lacks or has beyond a box is then counted in two steps. Rarer letters share bits, which may lead a
visitor to more words than needed, never to fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.groups import whole_groups
from ticksmith.llm.line_dedup import folded
from ticksmith.session import new_run_dir

#: A to Z and the letters of Latin-1.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: Words that the cells are fitted on, and words that a cell should hold.
SAMPLE_WORDS, CELL_WORDS = 200_000, 20_000
#: Words of a cell that are searched at once; a larger cell is searched in parts.
BLOCK_WORDS = 50_000
LEAF_WORDS = 24
#: Letters that one step compares, over all pairs.
STEP_LETTERS = 1 << 24
NONE, ALL = np.uint64(0), np.uint64(2**64 - 1)


class Node(NamedTuple):
    """Words that have all letters in ``low`` and none outside ``high``."""

    low: np.uint64
    high: np.uint64
    branches: tuple[Node, Node] | None
    members: np.ndarray


def letters(words: list[str], length: int) -> np.ndarray:
    """The words' letters, a row each; all have ``length`` letters of Latin-1."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_bits(codes: np.ndarray) -> np.ndarray:
    """Bits 2k and 2k + 1 for one and for two or more of the k-th letter; the last 12 for all others."""
    bits = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        plain = (column >= 97) & (column <= 122)
        first = np.uint64(1) << np.where(plain, 2 * (column.astype(np.int64) - 97), 52 + column % 12).astype(np.uint64)
        again = np.where(plain & (bits & first != 0), first << np.uint64(1), 0).astype(np.uint64)
        bits |= first | again
    return bits


def grow(bits: np.ndarray, members: np.ndarray, most: int, low: np.uint64 = NONE, high: np.uint64 = ALL, tight: bool = True) -> Node:
    """A k-d tree with up to ``most`` words a leaf, split where a letter count halves them best.

    With ``tight``, boxes enclose just the members; otherwise they fill the whole space.
    """
    own = bits[members]
    if tight and len(own):
        low, high = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
    if len(own) > most:
        held = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        best = int(np.argmin(np.abs(2 * held - len(own))))
        if 0 < held[best] < len(own):
            bit = np.uint64(1 << best)
            has = own & bit != 0
            without = grow(bits, members[~has], most, low, high & ~bit, tight)
            return Node(low, high, (without, grow(bits, members[has], most, low | bit, high, tight)), members[:0])
    return Node(low, high, None, members)


def in_reach(node: Node, bits: np.ndarray, at: np.ndarray, more: int, fewer: int) -> Iterator[tuple[Node, np.ndarray]]:
    """(leaf, words of ``at``) for all leaves that adding ``more`` letters and taking ``fewer`` can reach."""
    own = bits[at]
    at = at[(np.bitwise_count(node.low & ~own) <= more) & (np.bitwise_count(own & ~node.high) <= fewer)]
    if len(at) and node.branches:
        for branch in node.branches:
            yield from in_reach(branch, bits, at, more, fewer)
    elif len(at):
        yield node, at


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of ``a`` and ``b`` differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


def near_pairs(points: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (visitor, point) one edit apart, as row numbers; lengths differ by one at most."""
    more = min(1, 1 + points.shape[1] - visitors.shape[1])
    fewer = min(1, 1 + visitors.shape[1] - points.shape[1])
    bits, own = letter_bits(points), letter_bits(visitors)
    tree = grow(bits, np.arange(len(points)), LEAF_WORDS)
    step = max(1, STEP_LETTERS // points.shape[1])
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def checked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if held:
            v, p = (np.concatenate(side) for side in zip(*held, strict=True))
            held.clear()
            for i in range(0, len(v), step):
                near = one_edit(visitors[v[i : i + step]], points[p[i : i + step]])
                yield v[i : i + step][near], p[i : i + step][near]

    waiting = 0
    for leaf, at in in_reach(tree, own, np.arange(len(visitors)), more, fewer):
        here, there = own[at][:, None], bits[leaf.members][None]
        v, p = np.nonzero((np.bitwise_count(there & ~here) <= more) & (np.bitwise_count(here & ~there) <= fewer))
        held.append((at[v], leaf.members[p]))
        waiting += len(v)
        if waiting > step:
            yield from checked()
            waiting = 0
    yield from checked()


def fit_cells(words: DataFrame, total: int) -> dict[int, Node]:
    """For each word length in a sample drawn by a hash, a tree whose leaves are the cells."""
    keep = -(-total // SAMPLE_WORDS) or 1
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(keep)) == 0).select("word").limit(2 * SAMPLE_WORDS).toPandas()["word"]
    trees = {}
    for length, own in drawn.groupby(drawn.map(len)):
        bits = letter_bits(letters(own.to_list(), length))
        trees[int(length)] = grow(bits, np.arange(len(own)), max(1, CELL_WORDS // keep), tight=False)
    return trees


def _leaves(tree: Node) -> Iterator[Node]:
    if tree.branches:
        for branch in tree.branches:
            yield from _leaves(branch)
    else:
        yield tree


def visits(words: DataFrame, trees: dict[int, Node]) -> DataFrame:
    """(length, cell, home, word, n): each word once in its home cell, and where else it must look."""
    numbers = {length: {(leaf.low, leaf.high): i for i, leaf in enumerate(_leaves(tree))} for length, tree in trees.items()}
    whole = Node(NONE, ALL, None, np.zeros(0, np.int64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].map(len)):
                bits = letter_bits(letters(own["word"].to_list(), length))
                for other in (length - 1, length, length + 1):
                    more, fewer = min(1, 1 + other - length), min(1, 1 + length - other)
                    for leaf, at in in_reach(trees.get(other, whole), bits, np.arange(len(own)), more, fewer):
                        home = (leaf.low & ~bits[at] == 0) & (bits[at] & ~leaf.high == 0) & (other == length)
                        cell = numbers[other][leaf.low, leaf.high] if other in trees else 0
                        yield own.iloc[at].assign(length=other, cell=cell, home=home)

    return words.mapInPandas(run, "word string, n long, length int, cell int, home boolean")


def search_cells(looking: DataFrame) -> DataFrame:
    """(word, near, best_n, best): what each visit of (length, cell, block, home, word, n) found."""
    key = ["length", "cell", "block"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, key):
            points = group[group["home"].to_numpy()]
            if not len(points):
                continue
            stored = letters(points["word"].to_list(), int(points["length"].iloc[0]))
            for length, own in group.groupby(group["word"].map(len)):
                pairs = list(near_pairs(stored, letters(own["word"].to_list(), length)))
                v, p = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2
                found = pd.DataFrame({"word": own["word"].to_numpy()[v], "best_n": points["n"].to_numpy()[p], "best": points["word"].to_numpy()[p]})
                found = found.sort_values(["word", "best_n", "best"], ascending=[True, False, True])
                first = found.drop_duplicates("word")
                yield first.assign(near=found.groupby("word").size().to_numpy())

    together = looking.repartition(*key).sortWithinPartitions(*key)
    return together.mapInPandas(run, "word string, near long, best_n long, best string")


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters in all texts, A to Z lower-cased; null texts hold none."""
    words = docs.select(F.explode(F.regexp_extract_all(folded(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def follow(spark: SparkSession, forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) for each word with a form: the last one on the way from form to form.

    Every round follows twice as many forms as the one before. A form has at least twice its
    word's count, so the way has an end.
    """
    at, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        at.write.parquet(f"{folder}/roots-{turn}")
        at = spark.read.parquet(f"{folder}/roots-{turn}")
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not at.join(further, "root", "left_semi").limit(1).count():
            return at
        at, turn = at.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), turn + 1


def variants(spark: SparkSession, words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of distinct ``words`` (word, n).

    Words are near if exactly one inserted, deleted or replaced letter tells them apart. A word's
    ``form`` is its most frequent near word, the first in order of letters among equals, if that has
    at least ``times`` the word's count; ``root`` is where the forms of forms end. Words may hold
    letters of Latin-1 only. No words give no rows.
    """
    folder = new_run_dir(spark, "spelling")
    words.select("word", F.col("n").cast("long").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    visits(words, fit_cells(words, words.count())).write.parquet(f"{folder}/visits")
    looking = spark.read.parquet(f"{folder}/visits")
    sizes = looking.where("home").groupBy("length", "cell").agg(F.expr(f"(count(*) + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}").alias("blocks"))
    own = looking.join(sizes, ["length", "cell"]).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    blocks = own.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("home", F.expr("home and block = own"))
    found = search_cells(blocks.select("length", "cell", "block", "home", "word", "n"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best"))
    found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).write.parquet(f"{folder}/near")
    near = words.join(spark.read.parquet(f"{folder}/near"), "word", "left")
    leads = -F.col("best.n") >= times * F.col("n")
    described = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.best")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n"))
    roots = follow(spark, described.where("form is not null"), folder)
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
