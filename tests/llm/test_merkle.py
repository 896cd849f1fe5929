"""The Merkle manifest against a plain tree in one process."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ticksmith.llm import merkle


def plain(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text: str | None) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return plain("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root, and for each leaf the (place, run) of every level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((i % 3, nodes[i - i % 3 : i - i % 3 + 3]))
        nodes = [plain("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def expected(rows: list) -> list[tuple]:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text))) for s in sources}
    trees = {s: tree([leaf_of(r, r.text) for r in own[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops, strict=True):
        for row, path in zip(own[s], trees[s][1], strict=True):
            folded, proof = leaf_of(row, row.received), ""
            for place, run in path + top:
                proof += "".join(run[:place] + run[place + 1 :])
                folded = plain("".join(run[:place] + [folded] + run[place + 1 :]))
            out.append((row.doc_id, leaf_of(row, row.text), trees[s][0], root, plain(proof), folded, folded == root))
    return out


@pytest.mark.parametrize("block_levels", [0, 1, merkle.BLOCK_LEVELS])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    """Sources of 1 to 29 rows, so that last runs are cut short at every level."""
    rows = [(i, f"text {i}\n" if i % 3 else None, f"s{i % 7}" if i < 40 else "ö", "en", i) for i in range(69)]
    rows += [(2**53 + 1, "", None, None, None), (2**53 + 2, "\n", None, "de", 1), (None, "no id", None, "en", 5), (None, "no id", None, "en", 5), (4, "again", "s4", "en", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    docs = docs.withColumn("received", F.translate("text", "\n", "")).withColumn("leaf", F.lit("clash")).withColumn("tree", F.lit("clash"))
    got = merkle.manifest(spark, docs, "received", block_levels).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(expected(docs.collect()), key=key)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars int")
    assert merkle.manifest(spark, docs).count() == 0
