"""The regular 10-second grid of each delivery and the fills over it.

The grid is the padded trade range (widened to the session open and close on the
date of the first trade bucket, never trimmed) united with each quote side's own
range. Fills run as windows over one delivery's grid, which is bounded by the
length of a day, not by the number of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.timefmt import (
    SESSION_CLOSE,
    SESSION_OPEN,
    at_time_of_day,
    clock_text,
    date_text,
    grid,
    seconds_since_epoch,
    steps_between,
)
from ticksmith.operators.resample import SIDE_COLUMNS, SNAPSHOT_STEP_SECONDS, VALUE_COLUMNS
from ticksmith.functions.paths import file_name_from_path, ticker_from_path
from ticksmith.operators.spans import merged
from ticksmith.operators.ticks import DELIVERY


#: Files of one name are dealt to at most so many tasks.
TASKS_PER_NAME = 16


def pad_session(
    bounds: DataFrame,
    open_time: str = SESSION_OPEN,
    close_time: str = SESSION_CLOSE,
    step_seconds: int = SNAPSHOT_STEP_SECONDS,
) -> DataFrame:
    """Deliveries with trades, with ``grid_start``/``grid_end`` of the trade grid and
    the number of rows padding adds before and after the trade series."""
    lo, hi = F.col("lo_last"), F.col("hi_last")
    open_ts = at_time_of_day(lo, open_time)
    close_ts = at_time_of_day(lo, close_time)
    return (
        bounds.where(lo.isNotNull())
        .withColumn("grid_start", F.least(lo, open_ts))
        .withColumn("grid_end", F.greatest(hi, close_ts))
        .withColumn("pad_open_rows", F.greatest(steps_between(open_ts, lo, step_seconds), F.lit(0)))
        .withColumn("pad_close_rows", F.greatest(steps_between(hi, close_ts, step_seconds), F.lit(0)))
        .withColumn("open_steps", steps_between(open_ts, lo, step_seconds))
        .withColumn("close_steps", steps_between(hi, close_ts, step_seconds))
    )


def _has_hole(step_seconds: int) -> F.Column:
    """Whether the trade grid and the quote sides' ranges leave a gap: fewer than two of their
    three pairs touch. An absent side counts as the trade grid once more."""
    lo = [F.coalesce(c, "grid_start") for c in ("grid_start", "lo_ask", "lo_bid")]
    hi = [F.coalesce(c, "grid_end") for c in ("grid_end", "hi_ask", "hi_bid")]
    after = [F.timestamp_add("SECOND", F.lit(int(step_seconds)), h) for h in hi]

    def touch(i: int, j: int) -> F.Column:
        return (lo[i] <= after[j]) & (lo[j] <= after[i])

    return touch(0, 1).cast("int") + touch(0, 2).cast("int") + touch(1, 2).cast("int") < 2


def _separate_ranges(step_seconds: int) -> F.Column:
    return merged([("grid_start", "grid_end"), ("lo_ask", "hi_ask"), ("lo_bid", "hi_bid")], step_seconds)


def grid_stretches(
    buckets: DataFrame,
    open_time: str = SESSION_OPEN,
    close_time: str = SESSION_CLOSE,
    step_seconds: int = SNAPSHOT_STEP_SECONDS,
    near: str | None = None,
    tasks: int = 1,
) -> DataFrame:
    """The grid of every delivery with trades, as stretches of labels over which no value changes.

    A stretch runs from ``start`` to ``end``, ``step_seconds`` apart, and is led by the bucket
    ``label``. Per value column ``c`` it has ``ff_c`` (last non-null so far, null before the first
    bucket) and ``bf_c`` (first non-null of the delivery), besides the sides' own ranges.

    Everything is computed on the sparse bucket rows, in one window pass per delivery. Labels in a
    hole between ranges are in no stretch. Rows for single labels are made from the stretches at the
    very end, and are never shuffled or sorted. ``near`` names a column that is the same throughout
    a delivery: deliveries close in it are then laid out next to each other, in its order.
    Buckets are dealt to at least ``tasks`` tasks, which should grow with the lines.
    """
    # The grid is some 200 times larger than the buckets. Adaptive execution sizes
    # partitions by shuffled bytes and would pack the buckets into one task, so
    # the partition count of this exchange is fixed: to the session's setting, and
    # for more lines to what a task can sort in memory.
    parts = max(tasks, int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [near, *DELIVERY] if near else DELIVERY
    b = buckets.repartitionByRange(parts, *keys) if near else buckets.repartition(parts, *keys)
    order = Window.partitionBy(*keys).orderBy("label")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = []
    for side in ("last", "ask", "bid"):
        lab = F.when(F.col(f"has_{side}"), F.col("label"))
        cols += [F.min(lab).over(whole).alias(f"lo_{side}"), F.max(lab).over(whole).alias(f"hi_{side}")]
    for c in VALUE_COLUMNS:
        cols.append(F.last(c, ignorenulls=True).over(upto).alias(f"ff_{c}"))
        cols.append(F.first(c, ignorenulls=True).over(whole).alias(f"bf_{c}"))
    cols += [F.lead("label").over(order).alias("_next"), F.lag("label").over(order).isNull().alias("_first")]
    w = b.select(*keys, "label", *cols).where(F.col("lo_last").isNotNull())

    lo, label = F.col("lo_last"), F.col("label")
    w = w.withColumn("grid_start", F.least(lo, at_time_of_day(lo, open_time))).withColumn(
        "grid_end", F.greatest(F.col("hi_last"), at_time_of_day(lo, close_time))
    )
    w = w.withColumn("_hole", _has_hole(step_seconds))
    grid_lo = F.least("grid_start", "lo_ask", "lo_bid")
    grid_hi = F.greatest("grid_end", "hi_ask", "hi_bid")

    def before(ts: F.Column) -> F.Column:
        return F.timestamp_add("SECOND", F.lit(-int(step_seconds)), ts)

    def stretch(start: F.Column, end: F.Column) -> F.Column:
        return F.struct(start.alias("start"), end.alias("end"))

    own = F.array(stretch(label, F.coalesce(before(F.col("_next")), grid_hi)))
    leading = F.array(stretch(grid_lo, before(label)))
    held = F.when(F.col("_first") & (grid_lo < label), F.concat(leading, own)).otherwise(own)

    def on_grid(s: F.Column) -> F.Column:
        met = F.filter(_separate_ranges(step_seconds), lambda r: (r["lo"] <= s["end"]) & (r["hi"] >= s["start"]))
        return F.transform(met, lambda r: stretch(F.greatest(r["lo"], s["start"]), F.least(r["hi"], s["end"])))

    pieces = F.when(F.col("_hole"), F.flatten(F.transform(held, on_grid))).otherwise(held)
    bounds = [f"{end}_{side}" for side in ("last", "ask", "bid") for end in ("lo", "hi")]
    values = [f"{p}_{c}" for c in VALUE_COLUMNS for p in ("ff", "bf")]
    found = w.select(*keys, "label", *bounds, *values, F.explode(pieces).alias("_s")).select("*", "_s.start", "_s.end").drop("_s")
    led = F.col("start") >= label
    return found.withColumns({f"ff_{c}": F.when(led, F.col(f"ff_{c}")) for c in VALUE_COLUMNS})


def per_label(stretches: DataFrame, *columns: str | F.Column, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """``columns`` of each stretch, once for each of its labels."""
    return stretches.select(*columns, F.explode(grid(F.col("start"), F.col("end"), step_seconds)).alias("_label")).withColumnRenamed("_label", "label")


def per_label_with_text(stretches: DataFrame, *columns: str, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """``columns`` of each stretch, once for each of its labels, with their ``date`` and ``time``."""
    first, last = seconds_since_epoch(F.col("start")), seconds_since_epoch(F.col("end"))
    one_day = F.when(F.to_date("start") == F.to_date("end"), date_text(F.col("start")))
    rows = stretches.select(*columns, one_day.alias("_day"), F.explode(F.sequence(first, last, F.lit(int(step_seconds)).cast("long"))).alias("_at"))
    other_day = F.date_from_unix_date(F.floor(F.col("_at") / 86400).cast("int")).cast("string")
    return rows.select(*columns, F.coalesce("_day", other_day).alias("date"), clock_text(F.col("_at")).alias("time"))


def aligned(stretches: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Each side's columns only inside that side's own range; null elsewhere."""
    label, start, end = F.col("label"), F.col("start"), F.col("end")
    # A range ends at a bucket, so only the bucket's own label may still lie in it.
    after = F.timestamp_add("SECOND", F.lit(int(step_seconds)), label)
    parts = F.array(F.struct(label.alias("start"), label.alias("end")), F.struct(after.alias("start"), end.alias("end")))
    cut = F.when((start == label) & (end > label), parts).otherwise(F.array(F.struct("start", "end")))
    halves = stretches.withColumn("_s", F.explode(cut)).withColumns({"start": F.col("_s.start"), "end": F.col("_s.end")})
    columns = [F.when(start.between(F.col(f"lo_{side}"), F.col(f"hi_{side}")), F.col(f"ff_{c}")).alias(c) for c, side, _ in SIDE_COLUMNS]
    return per_label(halves, *DELIVERY, *columns, step_seconds=step_seconds)


def forward_filled(stretches: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    return per_label(stretches, *DELIVERY, *[F.col(f"ff_{c}").alias(c) for c in VALUE_COLUMNS], step_seconds=step_seconds)


def back_filled(stretches: DataFrame) -> DataFrame:
    """Forward fill, then leading gaps from the first later value of the delivery; still in stretches."""
    own = [c for c in stretches.columns if c == "label" or c.split("_")[0] in ("lo", "hi", "ff", "bf")]
    values = [F.coalesce(f"ff_{c}", f"bf_{c}").alias(c) for c in VALUE_COLUMNS]
    return stretches.select(*[c for c in stretches.columns if c not in own], ticker_from_path(F.col("src_path")).alias("ticker"), *values)


def backfill_changes(stretches: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Rows where the backward fill changed at least one column, after the fill."""
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | (F.col(f"ff_{c}").isNull() & F.col(f"bf_{c}").isNotNull())
    return per_label(back_filled(stretches.where(changed)), *DELIVERY, *VALUE_COLUMNS, step_seconds=step_seconds)


def fill_grid_long(resampled: DataFrame, step_seconds: int = SNAPSHOT_STEP_SECONDS) -> DataFrame:
    """Per delivery and side: every label from its first to its last bucket, with
    the bucket's values where it has one and nulls elsewhere (nothing filled).

    Each bucket emits its own label and the empty labels up to the next bucket,
    so the rows are generated after a window over the buckets, with no join. Files of
    one name hold one day. They are dealt to few tasks, so that a task's labels repeat
    and are stored in a fraction of the space that labels of all days would take.
    """
    parts = int(resampled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = [file_name_from_path(F.col("src_path")).alias("_name"), F.pmod(F.hash("src_path"), F.lit(TASKS_PER_NAME)).alias("_share")]
    near = ["_name", "_share"]
    w = Window.partitionBy(*near, *DELIVERY, "side").orderBy("label")
    spans = resampled.select("*", *day).repartition(parts, *near).withColumn("_next", F.lead("label").over(w))
    own = spans.select("src_path", "arrived_at", "side", "price", "size", F.col("label").alias("_own"), "_next")
    end = F.coalesce(F.timestamp_add("SECOND", F.lit(-int(step_seconds)), F.col("_next")), F.col("_own"))
    rows = own.select(*DELIVERY, "side", "price", "size", F.posexplode(grid(F.col("_own"), end, step_seconds)).alias("_at", "label"))
    here = F.col("_at") == 0
    return rows.select(*DELIVERY, "side", "label", F.when(here, F.col("price")).alias("price"), F.when(here, F.col("size")).alias("size"))
