"""Price outlier filters.

``replace_jumps`` is two chained projections of ``lead`` over a series;
``replace_jumps_in_stretches`` does the same to the stretches of equal values that a
delivery's snapshot grid is made of. ``suppress_spikes`` is a recurrence (each decision uses the
previous *corrected* price), so ``lag`` cannot express it. A file's lines are cut
into blocks, and each block into runs of prices that follow each other closely.
Only the runs, a few for every thousand lines, are gone through in file order; the
lines themselves are compared block by block, however large their file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.running import DEFAULT_BLOCK_ROWS

JUMP_UP = 1.01
JUMP_DOWN = 0.99
SPIKE_CUTOFF = 0.04


def replace_jumps(
    snaps: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] = ("price", "ask", "bid"),
    up: float = JUMP_UP,
    down: float = JUMP_DOWN,
) -> DataFrame:
    """Two ordered passes per column: take the next value where it is more than
    ``up`` times this one; then, on that output, where it is less than ``down``
    times. The last row never changes; comparisons with null are false."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = snaps
    for c in columns:
        nxt = F.lead(c).over(w)
        out = out.withColumn(c, F.when(nxt > F.col(c) * F.lit(float(up)), nxt).otherwise(F.col(c)))
        nxt2 = F.lead(c).over(w)
        out = out.withColumn(c, F.when(nxt2 < F.col(c) * F.lit(float(down)), nxt2).otherwise(F.col(c)))
    return out


def replace_jumps_in_stretches(
    stretches: DataFrame,
    keys: Sequence[str],
    step_seconds: int,
    columns: Sequence[str] = ("price", "ask", "bid"),
    up: float = JUMP_UP,
    down: float = JUMP_DOWN,
) -> DataFrame:
    """``replace_jumps`` on rows that each stand for all labels from ``start`` to ``end``; returns such rows.

    Inside a stretch the next value is the same one, so only its last two labels can change. They
    are worked out from the stretches that follow and cut off where they did change, so that the
    rows of the grid are neither made, sorted nor shuffled."""
    w = Window.partitionBy(*keys).orderBy("start")
    start, end = F.col("start"), F.col("end")
    next_is_longer = F.lead(end > start).over(w)
    out = stretches
    for c in columns:
        nxt = F.lead(c).over(w)
        out = out.withColumn(f"_next_{c}", nxt).withColumn(f"_end_{c}", F.when(nxt > F.col(c) * F.lit(float(up)), nxt).otherwise(F.col(c)))
    own, before, last = ([], [], [])
    for c in columns:
        value, final = F.col(c), F.col(f"_end_{c}")
        following = F.when(next_is_longer, F.col(f"_next_{c}")).otherwise(F.lead(final).over(w))
        own.append(value.alias(c))
        before.append(F.when(final < value * F.lit(float(down)), final).otherwise(value).alias(c))
        last.append(F.when(following < final * F.lit(float(down)), following).otherwise(final).alias(c))
    out = out.withColumns({"_own": F.struct(*own), "_before": F.struct(*before), "_last": F.struct(*last)})

    def piece(first: Column, final: Column, values: str) -> Column:
        return F.struct(first.alias("start"), final.alias("end"), *[F.col(values)[c].alias(c) for c in columns])

    def earlier(steps: int) -> Column:
        return F.timestamp_add("SECOND", F.lit(-int(step_seconds) * steps), end)

    whole = F.array(piece(start, end, "_own"))
    one = F.array(piece(end, end, "_last"))
    two = F.concat(F.array(piece(earlier(1), earlier(1), "_before")), one)
    more = F.concat(F.array(piece(start, earlier(2), "_own")), two)
    unchanged = F.col("_last").eqNullSafe(F.col("_own")) & (F.col("_before").eqNullSafe(F.col("_own")) | (start == end))
    pieces = F.when(unchanged, whole).when(start == end, one).when(start == earlier(1), two).otherwise(more)
    cut = out.select(*[c for c in stretches.columns if c not in ("start", "end", *columns)], F.explode(pieces).alias("_p"))
    return cut.select("*", "_p.*").drop("_p").select(*stretches.columns)


def _in_band(price: Column, around: Column, cutoff: float) -> Column:
    return (price <= around * F.lit(1.0 + float(cutoff))) & (price >= around * F.lit(1.0 - float(cutoff)))


def price_runs(lines: DataFrame, within: Sequence[str], order: str, price: str, cutoff: float) -> DataFrame:
    """Number the runs of ``within``, from 1: a run ends where a price leaves the band around the one
    before it. ``_run_from`` is the ``order`` of its first line. A null price is a run of its own."""
    inside = Window.partitionBy(*within).orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = F.coalesce(_in_band(F.col("_price"), F.lag("_price").over(inside), cutoff), F.lit(False))
    return (
        lines.withColumn("_price", F.nullif(F.col(price), F.lit(float("nan"))))
        .withColumn("_starts", ~linked)
        .withColumn("_run", F.sum(F.col("_starts").cast("int")).over(upto))
        .withColumn("_run_from", F.max(F.when(F.col("_starts"), F.col(order))).over(upto))
        .drop("_starts")
    )


def held_prices(runs: DataFrame, keys: Sequence[str], block: str, order: str, cutoff: float) -> DataFrame:
    """(keys, block, held): for each run of a block, the price held when it begins, or null.

    Inside a run each price is in the band of the one before, so a run that reaches from one side
    of a held price's band to the other has a price in it. Its lowest and highest price therefore
    tell whether it is accepted, and its last price is then held. Only a file's runs, not its
    lines, are gone through in order, and a block that stays outside the band is passed at once.
    """
    keys = list(keys)
    spans = runs.groupBy(*keys, block, "_run").agg(F.min("_price").alias("low"), F.max("_price").alias("high"), F.max_by("_price", order).alias("last"))
    listed = F.sort_array(F.collect_list(F.struct("_run", "low", "high", "last")))
    blocks = spans.groupBy(*keys, block).agg(listed.alias("r")).select(*keys, block, *[F.col("r")[c].alias(c) for c in ("low", "high", "last")])
    types = blocks.select(*keys, block).schema
    above, below = 1.0 + float(cutoff), 1.0 - float(cutoff)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, price = None, None
        for batch in batches:
            found = []
            for key, lows, highs, lasts in zip(batch[keys].itertuples(index=False, name=None), batch["low"], batch["high"], batch["last"], strict=True):
                if key != at:
                    at, price = key, None
                low, high = np.array(lows, float), np.array(highs, float)
                if price is not None and (np.all(low > price * above) or np.all(high < price * below)):
                    found.append(np.full(len(low), price))
                    continue
                held = np.full(len(low), np.nan)
                for i, last in enumerate(np.array(lasts, float)):
                    if price is not None:
                        held[i] = price
                    if last != last:
                        price = None
                    elif price is None or (high[i] >= price * below and low[i] <= price * above):
                        price = float(last)
                found.append(held)
            yield batch[[*keys, block]].assign(held=found)

    ordered = blocks.repartition(*keys).sortWithinPartitions(*keys, block)
    return ordered.mapInPandas(scan, T.StructType([*types.fields, T.StructField("held", T.ArrayType(T.DoubleType()))]))


def accepted_price(within: Sequence[str], order: str, cutoff: float) -> Column:
    """A line's price once its run has reached the band of the price held before, else that price."""
    held = F.nullif(F.get("held", F.col("_run").cast("int") - 1), F.lit(float("nan")))
    upto = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(_in_band(F.col("_price"), held, cutoff), F.col(order))).over(upto) >= F.col("_run_from")
    return F.when(F.col("_price").isNull() | held.isNull() | F.coalesce(reached, F.lit(False)), F.col("_price")).otherwise(held)


def suppress_spikes(
    trades: DataFrame,
    keys: Sequence[str],
    order: str = "line_no",
    price: str = "value",
    cutoff: float = SPIKE_CUTOFF,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``keys``, ``order``, ``price`` and ``clean_price`` for every trade line.

    clean_1 = price_1; later, a price strictly outside ``prev * (1 ± cutoff)``
    becomes ``prev``, the previous corrected price. A null price stays null and
    lets the next price through. ``cutoff`` lies between 0 and 1.
    """
    within = [*keys, "_blk"]
    lines = trades.select(*keys, order, price).withColumn("_blk", F.expr(f"`{order}` div {int(block_rows)}")).repartition(*within)
    runs = price_runs(lines, within, order, price, cutoff)
    held = held_prices(runs, keys, "_blk", order, cutoff)
    joined = runs.join(held.hint("shuffle_hash"), within)
    return joined.select(*keys, order, price, accepted_price(within, order, cutoff).alias("clean_price"))
