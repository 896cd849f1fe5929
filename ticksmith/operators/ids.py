"""Consecutive ids in a sort order, computed in parallel.

A global ``row_number()`` puts every row in one task. Instead rows are range
partitioned on the order, sorted inside each partition, numbered there and written
once. Partition counts and rows are both read from that table, so they always agree.
The counts (one row per partition, so bounded by the partition count) are turned
into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.session import new_run_dir

_LOCAL_BITS = 33


def consecutive_index(df: DataFrame, order: Sequence[str], out: str, start: int = 0) -> DataFrame:
    """Add ``out`` = ``start`` + the row's position in ascending ``order``.

    ``order`` must be unique per row for the numbering to be deterministic.
    """
    order = list(order)
    path = new_run_dir(df.sparkSession, "numbered")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .write.parquet(path)
    )
    staged = df.sparkSession.read.parquet(path)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select("_pid", "_off")
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_mid", "_pid", "_local", "_off")
    )


def max_id(df: DataFrame, id_col: str, default: int) -> int:
    """Largest stored id, or ``default`` for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])
