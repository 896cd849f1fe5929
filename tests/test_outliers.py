"""Jump replacement and spike suppression on short hand-made sequences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.outliers import price_runs, replace_jumps, suppress_spikes

JUMPS = [
    ([100, 100, 110, 100, 100], [100, 110, 100, 100, 100]),
    ([100, 100, 90, 100, 100], [100, 100, 100, 100, 100]),
    ([100, 100, 110, 110], [100, 110, 110, 110]),
]

SPIKES = [
    ([100, 110, 101], [100, 100, 101]),
    ([100, 110, 111, 112], [100, 100, 100, 100]),
    ([100, 103, 106, 109], [100, 103, 106, 109]),
    ([100, 104], [100, 104]),
    ([100, None, 200], [100, None, 200]),
    ([0, 5, 6], [0, 0, 0]),
]


def test_a_huge_file_is_filtered_by_many_tasks(spark):
    """No task reads more than one block of the only file, and its runs are few."""
    lines = spark.range(40_000).selectExpr("'one' as series", "id as pos", "if(id % 1000 = 7, 150.0D, if(id > 20000, 120.0D, 100.0D)) as price")
    out = suppress_spikes(lines, ["series"], "pos", "price", block_rows=2500)
    assert {r.clean_price for r in out.collect()} == {100.0}
    blocks = lines.withColumn("_blk", F.expr("pos div 2500"))
    runs = price_runs(blocks, ["series", "_blk"], "pos", "price", 0.04)
    assert runs.select("_blk", "_run").distinct().count() < 120


def _frame(spark, cases):
    rows = [(f"s{i}", j, None if v is None else float(v)) for i, (seq, _) in enumerate(cases) for j, v in enumerate(seq)]
    return spark.createDataFrame(rows, "series string, pos long, price double")


def _series(rows, col):
    out = {}
    for r in rows:
        out.setdefault(r.series, []).append(r[col])
    return out


def test_replace_jumps(spark):
    df = replace_jumps(_frame(spark, JUMPS), ["series"], "pos", ["price"])
    got = _series(df.orderBy("series", "pos").collect(), "price")
    for i, (_, want) in enumerate(JUMPS):
        assert got[f"s{i}"] == [float(v) for v in want]


def test_suppress_spikes(spark):
    df = suppress_spikes(_frame(spark, SPIKES), ["series"], "pos", "price", 0.04)
    got = _series(df.orderBy("series", "pos").collect(), "clean_price")
    for i, (_, want) in enumerate(SPIKES):
        assert got[f"s{i}"] == [None if v is None else float(v) for v in want]


@pytest.mark.parametrize(("parts", "block_rows"), [(1, 1 << 16), (3, 16), (7, 1)])
def test_suppress_spikes_independent_of_partitioning(spark, parts, block_rows):
    import random

    rnd = random.Random(5)
    rows = []
    for s in range(6):
        p = 100.0
        for j in range(400):
            p = p * (1 + rnd.uniform(-0.06, 0.06)) if rnd.random() > 0.02 else None
            rows.append((f"s{s}", j, p))
            p = p or 100.0
    # Prices that move for good, bad prints, zeros and a negative price.
    moved = [100.0] * 40 + [120.0 + i % 3 for i in range(90)] + [99.0, 140.0] + [97.0] * 20 + [0.0, 0.0, 96.0, -5.0, -5.1, 95.0, None, None, 50.0, 49.0, float("nan"), 90.0]
    rows += [("moved", j, p) for j, p in enumerate(moved)] + [("from zero", j, p) for j, p in enumerate([0.0, 5.0, None, -3.0, 7.0, 7.1])]
    df = spark.createDataFrame(rows, "series string, pos long, price double").repartition(parts)

    def brute(seq):
        out, prev = [], None
        for v in seq:
            if v is None or v != v:
                out.append(None)
                prev = None
                continue
            if prev is not None and (v > prev * 1.04 or v < prev * 0.96):
                v = prev
            out.append(v)
            prev = v
        return out

    got = _series(suppress_spikes(df, ["series"], "pos", "price", block_rows=block_rows).orderBy("series", "pos").collect(), "clean_price")
    by_series = {}
    for s, j, p in rows:
        by_series.setdefault(s, []).append(p)
    for s, seq in by_series.items():
        assert got[s] == brute(seq)
