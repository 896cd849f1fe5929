"""Whole-batch acceptance in arrival order against a sequential brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.batches import resolve


def brute(batches, stored=()):
    """batches: list of (batch id, order, [keys]) in any order; keys may be None."""
    table = set(stored)
    out = {}
    for bid, _, keys in sorted(batches, key=lambda b: (b[1], b[0])):
        if any(k is None for k in keys):
            out[bid] = False
        elif len(set(keys)) < len(keys) or any(k in table for k in keys):
            out[bid] = False
        else:
            out[bid] = True
            table.update(keys)
    return out


def run(spark, batches, stored=()):
    rows = [(bid, order, k) for bid, order, keys in batches for k in keys]
    df = spark.createDataFrame(rows, "bid string, ord long, k long")
    st = spark.createDataFrame([(k,) for k in stored], "k long") if stored else None
    got = resolve(df, ["bid"], ["ord"], ["k"], stored_keys=st).collect()
    return {r.bid: r.accepted for r in got}


def test_redelivery_and_chain(spark):
    # b2 repeats b1's key (rejected); b3 collides only with rejected b2 (accepted);
    # b4 repeats a key inside itself; b5 holds a null key; b6 collides with stored 99.
    batches = [
        ("b1", 1, [1, 2]),
        ("b2", 2, [2, 3]),
        ("b3", 3, [3, 4]),
        ("b4", 4, [5, 5]),
        ("b5", 5, [6, None]),
        ("b6", 6, [7, 99]),
        ("b7", 7, [8]),
    ]
    assert run(spark, batches, stored=[99]) == brute(batches, stored=[99])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    batches = []
    for i in range(40):
        keys = [rnd.randrange(60) for _ in range(rnd.randrange(1, 4))]
        batches.append((f"b{i:02d}", rnd.randrange(1000), keys))
    assert run(spark, batches) == brute(batches)


@pytest.mark.parametrize("seed", [4, 5])
def test_range_prefilter_against_brute_force(spark, seed):
    """Keys are (group, position); stored keys and many batches per group."""
    rnd = random.Random(seed)
    batches = []
    for i in range(50):
        g = rnd.randrange(4)
        start = rnd.randrange(100)
        keys = [(g, p) for p in range(start, start + rnd.randrange(1, 6))]
        batches.append((f"b{i:02d}", rnd.randrange(1000), keys))
    stored = [(0, 5), (2, 50)]
    rows = [(bid, order, g, p) for bid, order, keys in batches for g, p in keys]
    df = spark.createDataFrame(rows, "bid string, ord long, g long, p long")
    st = spark.createDataFrame(stored, "g long, p long")
    got = resolve(df, ["bid"], ["ord"], ["g", "p"], stored_keys=st, group="g", position="p", stored_position=F.col("p"))
    got = {r.bid: r.accepted for r in got.collect()}
    assert got == brute(batches, stored=stored)
