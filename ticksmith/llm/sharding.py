"""Proportional stratified interleaving: shards that all match the mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional
rank, (rank + 1/2) / rows of its source, spreads every source evenly over 0 to 1, so
sorting all rows by it interleaves the sources in proportion. Cutting that order into
equal runs gives shards whose row counts differ by one at most and whose share of each
source matches the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.ranks import BUCKETS, hash_bucket, number_rows


def stratum_key(column: Column) -> Column:
    """The column as text that is never null; null is a stratum of its own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def interleave(rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` should be light: keys and sizes, not texts. Equal rows, null keys and null
    strata each get a place of their own; an empty table gives an empty result.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    light = rows.select(
        payload.alias("row"),
        stratum_key(F.col(stratum)).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"),
        F.xxhash64(*rows.columns).alias("tie"),
    )
    ranked = number_rows(light, ["stratum"], hash_bucket(F.col("shuffled")), ["shuffled", "tie"])
    spread = ranked.select(
        "row", "stratum", "tie", F.lit(0).alias("all"), ((F.col("position") + 0.5) / F.col("group_rows")).alias("fraction")
    )
    ordered = number_rows(spread, ["all"], F.floor(F.col("fraction") * BUCKETS), ["fraction", "stratum", "tie"])
    cut = ordered.withColumn("shard", F.expr(f"position * {shards} div group_rows"))
    first = F.expr(f"(shard * group_rows + {shards} - 1) div {shards}")
    return cut.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))
