"""Right-closed bucketing of side lines and the bounds of each side's series.

Buckets are formed with one hash aggregation keyed on (delivery, label), so
partial aggregation on the map side reduces a large file to at most one row per
label before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timefmt import ceil_label
from ticksmith.operators.ticks import DELIVERY

SNAPSHOT_STEP_SECONDS = 10

# Wide snapshot columns: (output column, side, line column it takes the last value of).
SIDE_COLUMNS = [
    ("price", "last", "value"),
    ("volume", "last", "running"),
    ("ask", "ask", "value"),
    ("ask_size", "ask", "running"),
    ("bid", "bid", "value"),
    ("bid_size", "bid", "running"),
]
VALUE_COLUMNS = [c for c, _, _ in SIDE_COLUMNS]
SIDES = ["last", "ask", "bid"]


def _last_non_null(col: str, side: str | None = None) -> F.Column:
    """Value of ``col`` on the last line by (ts, line_no) among lines where it is not null."""
    cond = F.col(col).isNotNull()
    if side is not None:
        cond = cond & (F.col("side") == side)
    return F.max_by(F.col(col), F.when(cond, F.col("_order")))


def label_lines(lines: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Add ``label`` and ``_order``, a line's place by (ts, line_no) among those of its label.

    The place is one long, time within the bucket above and line number below, which
    lets the buckets be formed by hash; ordering by a struct would sort all lines.
    """
    step = int(step_seconds) * 1_000_000
    line_bits = 62 - step.bit_length()
    label = ceil_label(F.col("ts"), step_seconds)
    since_start = F.lit(step) - F.timestamp_diff("MICROSECOND", F.col("ts"), label)
    line_no = F.when(F.col("line_no").between(0, (1 << line_bits) - 1), F.col("line_no")).otherwise(
        F.raise_error(F.lit("line_no is too large to order lines by")).cast("long")
    )
    return lines.withColumn("label", label).withColumn("_order", F.shiftleft(since_start, line_bits) + line_no)


def resample_last(lines: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Long form: one row per delivery, side and label holding a line; last non-null
    price and running size, each chosen separately."""
    return (
        label_lines(lines, step_seconds)
        .groupBy(*DELIVERY, "side", "label")
        .agg(_last_non_null("value").alias("price"), _last_non_null("running").alias("size"))
    )


def wide_buckets(lines: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Wide form: one row per delivery and label, the six side columns side by side.

    This is the full outer alignment of the three resampled sides done as a single
    conditional aggregation instead of two joins.
    """
    aggs = [_last_non_null(src, side).alias(out) for out, side, src in SIDE_COLUMNS]
    aggs += [F.max(F.col("side") == s).alias(f"has_{s}") for s in SIDES]
    return label_lines(lines, step_seconds).groupBy(*DELIVERY, "label").agg(*aggs)


def series_bounds_wide(buckets: DataFrame) -> DataFrame:
    """Per delivery: first and last label of each side (null for an absent side)."""
    aggs = []
    for s in SIDES:
        lab = F.when(F.col(f"has_{s}"), F.col("label"))
        aggs += [F.min(lab).alias(f"lo_{s}"), F.max(lab).alias(f"hi_{s}")]
    return buckets.groupBy(*DELIVERY).agg(*aggs)


def series_bounds_long(bounds: DataFrame) -> DataFrame:
    """One row per delivery and side present: (side, lo, hi)."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("side"), F.col(f"lo_{s}").alias("lo"), F.col(f"hi_{s}").alias("hi"))
                for s in SIDES
            ]
        )
    )
    return bounds.select(*DELIVERY, rows.alias("b")).select(*DELIVERY, "b.*").where(F.col("lo").isNotNull())
