"""Quality rules, and an isolation forest over their statistics.

Plain rules reject texts of too few words or with too much repetition. What they let
through is judged by an isolation forest: trees of random splits over the rule statistics,
grown on labelled good documents. Odd documents are split off early, so a short mean path
marks them. The path length below which a document goes is calibrated on labelled rows,
such that almost no good one is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import wordhash

#: Labelled rows that the forest and its threshold are fitted on, at most.
SAMPLE_ROWS = 4000
TREES, TREE_ROWS = 100, 256
#: Share of labelled good documents that may fall below the threshold.
GOOD_LOST = 0.003
MIN_WORDS, REPEAT_WIDTH, REPEAT_PERCENT = 20, 8, 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?;:=/_@{}[]()\"'"))


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WIDTH) -> int:
    """Words in runs of ``width`` words that are found twice or more, the first time included."""
    runs = wordhash.windows(hashes, width)
    if len(runs) < 2:
        return 0
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    steps = np.zeros(len(hashes) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + width, -1)
    return int((np.cumsum(steps) > 0).sum())


def count_all(texts: list[str | None]) -> np.ndarray:
    """The COUNTS of each text."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for rows, data in wordhash.chunks(texts):
        flat, starts, ends, firsts = wordhash.words(data)
        hashes = wordhash.hash_words(flat, starts, ends)
        begins = np.cumsum([0, *(len(d) + 1 for d in data)])[:-1]
        per_byte = [
            ((flat & 0xC0) != 0x80) & ~np.isin(flat, list(wordhash.BLANKS)),
            _SYMBOL[flat],
            (flat >= 65) & (flat <= 90),
            (flat >= 48) & (flat <= 57),
            _MARK[flat],
        ]
        chars, symbols, upper, digits, marks = (np.add.reduceat(x.astype(np.int64), begins) for x in per_byte)
        for i, text in enumerate(data):
            own = hashes[firsts[i] : firsts[i + 1]]
            lines = [line for line in text.split(b"\n") if line.strip(wordhash.BLANKS)]
            out[rows.start + i] = (
                len(own), chars[i], symbols[i], len(lines) - len(set(lines)), repeated_words(own),
                len(lines), upper[i], digits[i], marks[i], len(np.unique(own)),
            )
    return out


def base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, repeats = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * repeats > REPEAT_PERCENT * n_words)


def shares(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: the counts as shares, so that length alone is not odd."""
    words, chars, symbols, dups, repeats, lines, upper, digits, marks, _ = np.maximum(counts, 0).T.astype(float)
    word, char, line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    rates = [symbols / word, dups / line, repeats / word, upper / char, digits / char, marks / word]
    return np.stack([np.log(np.maximum(chars / word, 0.5)), *np.sqrt(rates)], 1)


@dataclass
class Forest:
    """Trees as arrays of nodes; ``least_path`` is the calibrated threshold."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    depth: np.ndarray
    least_path: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, cut, below, depth in zip(self.feature, self.cut, self.below, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := below[node] > 0).any():
                right = rows[np.arange(len(rows)), feature[node]] >= cut[node]
                node = np.where(inner, below[node] + right, node)
            total += depth[node]
        return total / len(self.feature)


def _usual_path(n: int) -> float:
    """Mean depth of a random search tree of ``n`` rows: what a leaf stands for."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 5) -> Forest:
    """Isolation trees over random samples of ``rows``, split at random between ``low`` and ``high``.

    The bounds reach beyond the rows, so that what lies outside their mass is soon cut off.
    """
    rng = np.random.default_rng(seed)
    n = min(tree_rows, len(rows))
    limit = int(np.ceil(np.log2(max(2, n)))) + 2
    varied = np.flatnonzero(high > low)
    size = 2 ** (limit + 1)
    feature, below = np.zeros((trees, size), np.int64), np.zeros((trees, size), np.int64)
    cut, depth = np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo, used = [(0, rows[rng.choice(len(rows), n, replace=False)], low, high, 0)], 1
        while todo:
            node, own, least, most, level = todo.pop()
            if level == limit or len(own) <= 1 or not len(varied):
                depth[t, node] = level + _usual_path(len(own))
                continue
            f = rng.choice(varied)
            at = rng.uniform(least[f], most[f])
            feature[t, node], cut[t, node], below[t, node] = f, at, used
            right = own[:, f] >= at
            until, since = most.copy(), least.copy()
            until[f] = since[f] = at
            todo += [(used, own[~right], least, until, level + 1), (used + 1, own[right], since, most, level + 1)]
            used += 2
    return Forest(feature, cut, below, depth)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest | None:
    """A forest grown and calibrated on up to ``sample_rows`` labelled documents.

    None without labelled good documents: then the plain rules decide alone.
    """
    drawn = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), "quality")
    drawn = drawn.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    texts = docs.select("doc_id", "text")
    found = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled")).select("quality", rule_counts("text").alias("c"))
    sample = found.select("quality", *[f"c.{c}" for c in COUNTS]).toPandas()
    counts, good = sample[COUNTS].to_numpy(np.int64), sample["quality"].to_numpy() == 1
    passed = ~base_failed(counts) if len(counts) else good
    if (good & passed).sum() < 2:
        return None
    every, usual = shares(counts[passed]), shares(counts[good & passed])
    usual = usual[np.lexsort(usual.T)]
    forest = grow(usual, every.min(0), every.max(0))
    paths = np.sort(forest.path_lengths(usual))
    forest.least_path = float(paths[int(GOOD_LOST * len(paths))])
    return forest


def _rules(forest: Forest | None) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = count_all(list(texts))
            out = pd.DataFrame(counts, columns=COUNTS)
            out["base_failed"] = base_failed(counts)
            out["path"] = forest.path_lengths(shares(counts)) if forest else np.inf
            out["kept"] = ~out["base_failed"] & (out["path"] >= (forest.least_path if forest else 0))
            yield out

    return run


def rule_counts(text: str, forest: Forest | None = None) -> Column:
    """A struct of the COUNTS of a text column, ``base_failed``, ``path`` and ``kept``.

    A null text counts as an empty one, and fails.
    """
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, path double, kept boolean"
    return F.pandas_udf(_rules(forest), schema)(F.col(text))
