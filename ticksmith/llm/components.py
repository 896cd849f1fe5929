"""Connected components of a link table, as a few joins a round.

Every round hangs each node's larger neighbours, then each node's smaller ones, on the
smallest node in sight. Paths halve each time, so the rounds grow with the logarithm of
the longest chain of links. Each round is a written table, so a lost executor costs only
the tasks it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.session import new_run_dir


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to the smallest one."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionAll(flipped) if larger else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("at", "least").alias("least"))
    seen = near.join(least, near["a"] == least["at"])
    if larger:
        return seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    others = seen.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(least.select(F.col("at").alias("a"), F.col("least").alias("b"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) that isn't its component's smallest."""
    folder = new_run_dir(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, turn = now, turn + 1
        edges = _hang(_hang(edges, larger=True), larger=False)
