"""Right-closed OHLC bars from 10-second snapshots.

A bar labelled ``t`` covers ``(t - width, t]``. Bars run every ``width`` from the
first to the last snapshot's bar label; a bar with no snapshot (a hole between
grid ranges) copies the nearest earlier bar. Bar values come from the
snapshots, so a high or low inside a 10-second bucket is not seen; volume is the
running total of the last snapshot.

Within one file a snapshot column is either null throughout or never null (the
snapshots are filled both ways), so copying the previous bar whole is the same
as filling each column from the nearest earlier bar that has a value.

Snapshots come as stretches, rows that stand for all labels from ``start`` to ``end``
with the same values. Only a stretch's first and last bar can hold other snapshots
too; the bars between them are made of its own values, without a row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.timefmt import ceil_label, grid

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _own_bars(stretches: DataFrame, keys: list[str], width_seconds: int) -> DataFrame:
    """Bars in which a stretch begins or ends. ``_next`` is the label of the next such bar, and
    ``_held`` tells whether the last stretch of this one goes on until there."""
    price = F.col("price")
    priced_at = F.when(price.isNotNull(), F.col("start"))
    first, last = ceil_label(F.col("start"), width_seconds), ceil_label(F.col("end"), width_seconds)
    ends = stretches.select(*keys, "start", "price", "volume", first.alias("_from"), last.alias("_to"))
    bars = (
        ends.withColumn("_bar", F.explode(F.when(F.col("_from") == F.col("_to"), F.array("_to")).otherwise(F.array("_from", "_to"))))
        .groupBy(*keys, "_bar")
        .agg(
            F.min_by(price, priced_at).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, priced_at).alias("close"),
            F.max_by("volume", F.when(F.col("volume").isNotNull(), F.col("start"))).alias("volume"),
            F.max("_to").alias("_to"),
        )
    )
    following = F.lead("_bar").over(Window.partitionBy(*keys).orderBy("_bar"))
    return bars.withColumn("_next", following).withColumn("_held", F.col("_to") > F.col("_bar")).drop("_to")


def _labels_until_next(width_seconds: int) -> F.Column:
    """Labels between a bar of ``_own_bars`` and the next one; null if there are none."""
    first = F.timestamp_add("SECOND", F.lit(int(width_seconds)), F.col("_bar"))
    last = F.timestamp_add("SECOND", F.lit(-int(width_seconds)), F.col("_next"))
    return F.when(last >= first, grid(first, last, width_seconds))


def ohlc(stretches: DataFrame, keys: list[str], width_seconds: int = 60) -> DataFrame:
    """``stretches`` has ``keys``, ``start``, ``end``, ``price``, ``volume``; returns ``keys``,
    ``label`` (the bar label) and the five bar columns, holes filled forward.

    The aggregation keeps the stretches' partitioning by file, so neither it nor
    the hole-filling window shuffles them.
    """
    bars = _own_bars(stretches, keys, width_seconds)
    own = F.array(F.col("_bar"))
    labels = F.coalesce(F.concat(own, _labels_until_next(width_seconds)), own)
    rows = bars.select(*keys, *BAR_COLUMNS, "_held", F.posexplode(labels).alias("_at", "label"))
    inside = F.col("_held") & (F.col("_at") > 0)
    values = {c: F.when(inside, F.col("close")).otherwise(F.col(c)) for c in ("open", "high", "low")}
    return rows.select(*keys, "label", *[values.get(c, F.col(c)).alias(c) for c in BAR_COLUMNS])


def gaps(stretches: DataFrame, keys: list[str], width_seconds: int = 60) -> DataFrame:
    """The bars of ``ohlc`` that only copy an earlier one, with the labels of the nearest
    bars that hold a snapshot: ``gap_after`` before them and ``gap_before`` after them."""
    bars = _own_bars(stretches, keys, width_seconds).where(~F.col("_held"))
    return bars.select(
        *keys,
        F.explode(_labels_until_next(width_seconds)).alias("label"),
        *BAR_COLUMNS,
        F.col("_bar").alias("gap_after"),
        F.col("_next").alias("gap_before"),
    )
