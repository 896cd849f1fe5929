"""Gap-filled 10-second market snapshots and one-minute OHLC bars from raw ticks.

The whole cleaning of every file is one lazy plan:

1. type the lines, choose deliveries, apply the one-hour clock rule;
2. keep the trade, ask and bid sides; running sizes in file order;
3. bucket into right-closed 10-second labels with one conditional aggregation;
4. per delivery, the trade range padded to the session plus the quote ranges
   form the grid; a single window pass fills forward and backward, and keeps the
   grid as stretches of labels over which no value changes;
5. snapshots are made from the stretches last; bars come from the stretches too,
   holes filled from the previous bar.

``which="earliest"`` cleans each path's first delivery (the stored view);
``which="all"`` cleans every delivery separately (what each append batch holds).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.paths import ticker_from_path
from ticksmith.functions.timefmt import SESSION_CLOSE, SESSION_OPEN, date_text, time_text
from ticksmith.operators import bars as bar_ops
from ticksmith.operators import grid as grid_ops
from ticksmith.operators import outliers
from ticksmith.operators import resample as rs
from ticksmith.operators import ticks as tk
from ticksmith.operators.running import DEFAULT_BLOCK_ROWS

SNAPSHOT_COLUMNS = ["ticker", "date", "time", "price", "volume", "ask", "ask_size", "bid", "bid_size"]
BAR_COLUMNS = ["ticker", "date", "time", "open", "high", "low", "close", "volume"]


@dataclass
class CleaningOptions:
    which: str = "earliest"
    open_time: str = SESSION_OPEN
    close_time: str = SESSION_CLOSE
    step_seconds: int = rs.SNAPSHOT_STEP_SECONDS
    clock_rule: bool = True
    spike_cutoff: float | None = None
    block_rows: int = DEFAULT_BLOCK_ROWS
    lines: int | None = None  # an upper bound of the lines to clean; counted when None


class TickCleaning:
    """The stages of one cleaning run, each a lazy DataFrame built on the previous."""

    def __init__(self, raw: DataFrame, options: CleaningOptions | None = None):
        self.raw = raw
        self.opt = options or CleaningOptions()

    @cached_property
    def tasks(self) -> int:
        """How many tasks lines are dealt to."""
        lines = self.raw.count() if self.opt.lines is None else self.opt.lines
        return tk.tasks_for(lines, self.raw.sparkSession)

    def corrected(self) -> DataFrame:
        o = self.opt
        return tk.corrected_lines(self.raw, o.which, o.open_time, o.clock_rule, o.block_rows, self.tasks)

    def sides(self) -> DataFrame:
        return tk.split_sides(self.corrected())

    def running(self) -> DataFrame:
        """Side lines with running sizes, and trade prices spike-filtered when asked."""
        lines = tk.with_running_size(self.sides())
        if self.opt.spike_cutoff is None:
            return lines
        block, cutoff = [*tk.DELIVERY, "_blk"], self.opt.spike_cutoff
        within = [*block, "side"]
        runs = outliers.price_runs(lines, within, "line_no", "value", cutoff)
        held = outliers.held_prices(runs.where("side = 'last'"), tk.DELIVERY, "_blk", "line_no", cutoff)
        joined = runs.join(held.hint("shuffle_hash"), block, "left")
        clean = F.when(F.col("side") == "last", outliers.accepted_price(within, "line_no", cutoff))
        return joined.withColumn("value", clean.otherwise(F.col("value"))).drop("_price", "_run", "_run_from", "held")

    def buckets(self) -> DataFrame:
        return rs.wide_buckets(self.running(), self.opt.step_seconds)

    def padded(self, buckets: DataFrame | None = None) -> DataFrame:
        b = self.buckets() if buckets is None else buckets
        o = self.opt
        bounds = rs.series_bounds_wide(b).withColumn("ticker", ticker_from_path(F.col("src_path")))
        return grid_ops.pad_session(bounds, o.open_time, o.close_time, o.step_seconds)

    def stretches(self, buckets: DataFrame | None = None, near: str | None = None) -> DataFrame:
        """The grid of every delivery, in stretches of labels with the same values."""
        o = self.opt
        return grid_ops.grid_stretches(self.buckets() if buckets is None else buckets, o.open_time, o.close_time, o.step_seconds, near, self.tasks)

    def held(self, buckets: DataFrame | None = None, near: str | None = None) -> DataFrame:
        """The snapshots in stretches, with the ticker."""
        return grid_ops.back_filled(self.stretches(buckets, near))

    def keyed_snapshots(self) -> DataFrame:
        """Snapshots keyed by delivery and label, with the ticker."""
        return grid_ops.per_label(self.held(), *tk.DELIVERY, "ticker", *rs.VALUE_COLUMNS, step_seconds=self.opt.step_seconds)

    def held_without_jumps(self) -> DataFrame:
        """``held`` after one-step price, ask and bid jumps are replaced."""
        return outliers.replace_jumps_in_stretches(self.held(), tk.DELIVERY, self.opt.step_seconds)

    def snapshots(self, held: DataFrame | None = None) -> DataFrame:
        """The rows stored in market_tick, one for each label."""
        known = self.held() if held is None else held
        return grid_ops.per_label_with_text(known, "ticker", *rs.VALUE_COLUMNS, step_seconds=self.opt.step_seconds).select(*SNAPSHOT_COLUMNS)

    def keyed_bars(self, width_seconds: int = 60, held: DataFrame | None = None) -> DataFrame:
        return bar_ops.ohlc(self.held() if held is None else held, [*tk.DELIVERY, "ticker"], width_seconds)


def with_date_time(df: DataFrame, ts: str = "label") -> DataFrame:
    return df.withColumn("date", date_text(F.col(ts))).withColumn("time", time_text(F.col(ts)))


def market_snapshots(raw: DataFrame, options: CleaningOptions | None = None) -> DataFrame:
    """One row per file and 10-second label: last trade price, cumulative volume,
    last ask and bid with cumulative sizes; leading gaps take the first later value."""
    return TickCleaning(raw, options).snapshots()


def ohlc_bars(raw: DataFrame, options: CleaningOptions | None = None, width_seconds: int = 60) -> DataFrame:
    """Right-closed bars of ``width_seconds`` from the snapshots of every file."""
    bars = TickCleaning(raw, options).keyed_bars(width_seconds)
    return with_date_time(bars).select(*BAR_COLUMNS)
