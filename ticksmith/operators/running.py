"""Running totals that stay parallel when one series is very large.

A plain ``sum(...).over(partitionBy(series).orderBy(pos))`` sends a whole series
to one task. Here each series is cut into fixed-size blocks of positions: a
window runs inside each block, block totals are summed into per-block offsets on
a table with one row per block, and the offset is joined back. No task holds
more than ``block_rows`` rows of one series, whatever the series' size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` whose
    ``order`` is at most this row's (``order`` must be unique within ``keys``).

    Null values add nothing, and ``out`` is null on a row whose own value is null;
    the total carries on after it.
    """
    keys = list(keys)
    blk = "_blk"
    staged = df.withColumn(blk, F.expr(f"`{order}` div {int(block_rows)}")).repartition(*keys, blk)

    inside = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = staged.withColumn("_within", F.sum(value).over(inside))

    earlier_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy(*keys, blk)
        .agg(F.sum(value).alias("_tot"))
        .withColumn("_off", F.coalesce(F.sum("_tot").over(earlier_blocks), F.lit(0)).cast("long"))
        .drop("_tot")
    )
    return (
        within.join(offsets, [*keys, blk])
        .withColumn(out, F.when(F.col(value).isNotNull(), F.col("_off") + F.col("_within")))
        .drop(blk, "_within", "_off")
    )
