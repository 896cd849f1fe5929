"""Block-wise running totals against a sequential brute force."""

from __future__ import annotations

import random

from tests.ticks_fixture import EDGE_FILES, MAIN_FILE, raw_frame
from ticksmith.operators import ticks as tk
from ticksmith.operators.running import running_sum
from ticksmith.plans.snapshots import TickCleaning


def test_running_sum_across_blocks(spark):
    rnd = random.Random(11)
    rows = []
    for s in range(4):
        for pos in range(300):
            rows.append((f"s{s}", pos, None if rnd.random() < 0.1 else rnd.randrange(-5, 50)))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "series string, pos long, v long")
    got = {(r.series, r.pos): r.total for r in running_sum(df, ["series"], "pos", "v", "total", block_rows=16).collect()}
    for s in range(4):
        acc = 0
        for pos in range(300):
            v = next(x[2] for x in rows if x[0] == f"s{s}" and x[1] == pos)
            if v is None:
                assert got[(f"s{s}", pos)] is None
            else:
                acc += v
                assert got[(f"s{s}", pos)] == acc


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    raw = raw_frame(spark, {"AAA": MAIN_FILE, **EDGE_FILES})
    monkeypatch.setattr(tk, "LINES_PER_TASK", 1)
    assert raw.count() > spark.sparkContext.defaultParallelism
    assert tk.staged_lines(raw).rdd.getNumPartitions() == raw.count()
    assert TickCleaning(raw).stretches().rdd.getNumPartitions() == raw.count()
