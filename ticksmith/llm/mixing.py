"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of about ``block_bytes``. With a target share w, block k
of a source is released at slot floor(k / w) and due by slot ceil((k + 1) / w). Filling
one slot after another with the released block that is due earliest meets every window,
so at any time each source is less than one block away from its exact share.

The schedule is laid out block by block from the exact weights, never from the rows: it needs
only each source's number of blocks. Blocks grow with the corpus, so that laying out the schedule
takes the same time however large the corpus is. It is stored as a table of the run, and every row
finds the slot of its block by a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.ranks import BUCKETS, hash_bucket, number_rows
from ticksmith.llm.sharding import stratum_key
from ticksmith.session import new_run_dir

BLOCK_BYTES = 1 << 16
#: A larger corpus is cut into larger blocks, about so many.
MOST_BLOCKS = 1 << 20
#: Blocks of the schedule that are held and written at once.
PLAN_ROWS = 1 << 19
PLAN = pa.schema([("lane", pa.string()), *((name, pa.int64()) for name in ("block", "release", "deadline", "slot", "turn"))])


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, int, int, int]]:
    """(source, block, release, deadline, slot) for all ``blocks`` of each source, by slot.

    Shares are those of the sources that have blocks, in whole numbers without rounding.
    """
    exact = {s: Fraction(weights[s]) for s, n in sorted(blocks.items()) if n}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    whole, slot, done = sum(parts.values()), 0, dict.fromkeys(parts, 0)
    waiting, released = [(0, s) for s in parts], []
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source = heappop(waiting)
            heappush(released, (-(-(done[source] + 1) * whole // parts[source]), source, release))
        deadline, source, release = heappop(released)
        yield source, done[source], release, deadline, slot
        done[source] += 1
        if done[source] < blocks[source]:
            heappush(waiting, (done[source] * whole // parts[source], source))
        slot += 1


def _stored_schedule(spark: SparkSession, weights: dict[str, float], blocks: dict[str, int]) -> DataFrame:
    """The schedule as a table, with each block's ``turn`` among all blocks."""
    path = f"{new_run_dir(spark, 'mixing')}/schedule"
    rows = ((*row, turn) for turn, row in enumerate(schedule(weights, blocks)))
    piece = list(islice(rows, PLAN_ROWS))
    while True:
        columns = list(zip(*piece, strict=True)) or [()] * len(PLAN)
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, PLAN, strict=True)], schema=PLAN)
        spark.createDataFrame(table).write.mode("append").parquet(path)
        piece = list(islice(rows, PLAN_ROWS))
        if not piece:
            return spark.read.parquet(path)


def mix(spark: SparkSession, rows: DataFrame, targets: dict[str, float], size: str, source: str = "source", key: str = "doc_id", block_bytes: int = BLOCK_BYTES, seed: int = 29) -> DataFrame:
    """Add ``block`` (of its source), ``release``, ``deadline``, ``slot`` and ``position``.

    ``position`` is gapless from 0 over all rows; nothing is dropped or repeated. When a
    source runs out, its slots fall away and the others keep their shares among each other.
    ``targets`` maps a source to its weight; sources without one, null included, share the
    weight at key "" (by default the smallest weight given) as a single source.
    """
    if not targets or min(targets.values()) <= 0:
        raise ValueError("every source needs a target weight above 0")
    weights = {"": min(targets.values()), **{f"={s}": w for s, w in targets.items() if s != ""}, **({"": targets[""]} if "" in targets else {})}
    lanes = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(list(weights))), "array<string>")).alias("known"))
    light = rows.select(
        F.struct(*[F.col(c) for c in rows.columns]).alias("row"),
        stratum_key(F.col(source)).alias("own"),
        F.col(size).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"),
        F.xxhash64(*rows.columns).alias("tie"),
    )
    named = light.join(F.broadcast(lanes), F.col("own") == F.col("known"), "left").select(
        "row", F.coalesce("known", F.lit("")).alias("lane"), "size", "shuffled", "tie"
    )
    ordered = number_rows(named, ["lane"], hash_bucket(F.col("shuffled")), ["shuffled", "tie"], size="size")
    sizes = named.groupBy("lane").agg(F.sum("size").alias("size")).collect()
    block_bytes = max(block_bytes, sum(r["size"] or 0 for r in sizes) // MOST_BLOCKS)
    blocks = {r["lane"]: (r["size"] or 0) // block_bytes + 1 for r in sizes}
    plan = _stored_schedule(spark, weights, blocks)
    cut = ordered.drop("position", "group_rows").withColumn("block", F.expr(f"size_before div {block_bytes}"))
    everything = cut.join(plan, ["lane", "block"]).withColumn("all", F.lit(0))
    turns = max(1, sum(blocks.values()))
    out = number_rows(everything, ["all"], F.expr(f"turn * {BUCKETS} div {turns}"), ["slot", "size_before", "tie"])
    return out.select("row.*", "block", "release", "deadline", "slot", "position")
