"""Each step of tick cleaning as its own result, for inspection and auditing.

All steps read each path's earliest delivery unless they say otherwise, and are
the same lazy stages the snapshot job runs (``TickCleaning``), projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.paths import ticker_from_path
from ticksmith.functions.timefmt import date_text, parse_tick_time, time_text
from ticksmith.operators import grid as grid_ops
from ticksmith.operators import outliers
from ticksmith.operators import resample as rs
from ticksmith.operators import ticks as tk
from ticksmith.plans.snapshots import (
    BAR_COLUMNS,
    CleaningOptions,
    TickCleaning,
    with_date_time,
)

GRID_COLUMNS = ["src_path", "label", *rs.VALUE_COLUMNS]


def earliest(raw: DataFrame) -> TickCleaning:
    return TickCleaning(raw, CleaningOptions(which="earliest"))


def scan_tick_files(raw: DataFrame) -> DataFrame:
    """Every line of each path's earliest delivery, typed; nothing dropped."""
    first = raw.groupBy("src_path").agg(F.min("arrived_at").alias("arrived_at"))
    lines = raw.join(first, ["src_path", "arrived_at"], "left_semi")
    return lines.select(
        "src_path",
        ticker_from_path(F.col("src_path")).alias("ticker"),
        F.col("line_no").alias("seq"),
        parse_tick_time(F.col("times")).alias("ts"),
        "type",
        F.col("value").alias("price"),
        "size",
    )


def recode_type(raw: DataFrame) -> DataFrame:
    return raw.select("src_path", "arrived_at", "line_no", tk.recode_type(F.col("type")).alias("type"))


def parse_timestamp(raw: DataFrame) -> DataFrame:
    texts = raw.select("times").where(F.col("times").isNotNull()).distinct()
    return texts.select("times", parse_tick_time(F.col("times")).alias("ts"))


def correct_clock(raw: DataFrame) -> DataFrame:
    c = earliest(raw).corrected().where(F.col("ts").isNotNull())
    return c.select("src_path", "line_no", "ts", "shifted")


def shifted_files(raw: DataFrame) -> DataFrame:
    d = tk.deliveries(tk.typed_lines(raw), "earliest").where(F.col("shifted"))
    return d.select("src_path", ticker_from_path(F.col("src_path")).alias("ticker"), "first_time")


def split_date_time(raw: DataFrame) -> DataFrame:
    c = earliest(raw).corrected().where(F.col("ts").isNotNull())
    return c.select("src_path", "line_no", date_text(F.col("ts")).alias("date"), time_text(F.col("ts")).alias("time"))


def split_sides(raw: DataFrame) -> DataFrame:
    s = earliest(raw).sides()
    return s.select("side", "src_path", "line_no", "ts", F.col("value").alias("price"), "size")


def cumulative_size(raw: DataFrame) -> DataFrame:
    r = earliest(raw).running()
    return r.select("side", "src_path", "line_no", "running")


def resample_last(raw: DataFrame) -> DataFrame:
    r = rs.resample_last(earliest(raw).running())
    return r.select("src_path", "side", "label", "price", "size")


def series_bounds(raw: DataFrame) -> DataFrame:
    b = rs.series_bounds_long(rs.series_bounds_wide(earliest(raw).buckets()))
    return b.select("src_path", "side", "lo", "hi")


def fill_grid(raw: DataFrame) -> DataFrame:
    resampled = rs.resample_last(earliest(raw).running())
    return grid_ops.fill_grid_long(resampled).select("src_path", "side", "label", "price", "size")


def pad_to_open(raw: DataFrame) -> DataFrame:
    p = earliest(raw).padded()
    return p.select("src_path", "grid_start", F.col("pad_open_rows").alias("pad_rows"))


def pad_to_close(raw: DataFrame) -> DataFrame:
    p = earliest(raw).padded()
    return p.select("src_path", "grid_end", F.col("pad_close_rows").alias("pad_rows"))


def session_offsets(raw: DataFrame) -> DataFrame:
    return earliest(raw).padded().select("src_path", "open_steps", "close_steps")


def align_sides(raw: DataFrame) -> DataFrame:
    return grid_ops.aligned(earliest(raw).stretches()).select(*GRID_COLUMNS)


def forward_fill(raw: DataFrame) -> DataFrame:
    return grid_ops.forward_filled(earliest(raw).stretches()).select(*GRID_COLUMNS)


def backward_fill(raw: DataFrame) -> DataFrame:
    return grid_ops.backfill_changes(earliest(raw).stretches()).select(*GRID_COLUMNS)


def _valid_lines_of_earliest(raw: DataFrame) -> DataFrame:
    return earliest(raw).corrected().where(F.col("ts").isNotNull())


def skip_tradeless_files(raw: DataFrame) -> DataFrame:
    lines = _valid_lines_of_earliest(raw).where(F.col("type") == "TRADE")
    return lines.groupBy("src_path").agg(F.first("ticker").alias("ticker"))


def quote_only_files(raw: DataFrame) -> DataFrame:
    """Files with quotes but no trade. Lines are counted as they are read, so only a row per delivery is shuffled."""
    valid = parse_tick_time(F.col("times")).isNotNull() & F.col("line_no").isNotNull()
    per = raw.groupBy(*tk.DELIVERY).agg(
        F.count(F.when(F.col("type").isin("ASK", "BID") & valid, 1)).alias("quote_lines"),
        F.count(F.when((F.col("type") == "TRADE") & valid, 1)).alias("trades"),
    )
    first = per.groupBy("src_path").agg(F.min_by(F.struct("quote_lines", "trades"), "arrived_at").alias("first"))
    found = first.where("first.quote_lines > 0 and first.trades = 0")
    return found.select("src_path", ticker_from_path(F.col("src_path")).alias("ticker"), "first.quote_lines")


def quarantine_tick_lines(raw: DataFrame) -> DataFrame:
    q = tk.quarantine(earliest(raw).corrected())
    return q.select("src_path", "line_no", "times", "type", "value", "size", "reason")


def file_profile(raw: DataFrame) -> DataFrame:
    """One row per path: line counts by kind, clock shift, first/last trade, final volume, deliveries."""
    c = earliest(raw).corrected()
    valid = F.col("ts").isNotNull()
    trade = valid & (F.col("type") == "TRADE")
    per = c.groupBy("src_path").agg(
        F.first("ticker").alias("ticker"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~valid, 1)).alias("bad_time_lines"),
        F.count(F.when(trade, 1)).alias("trade_lines"),
        F.count(F.when(valid & (F.col("type") == "ASK"), 1)).alias("ask_lines"),
        F.count(F.when(valid & (F.col("type") == "BID"), 1)).alias("bid_lines"),
        F.count(F.when(valid & (F.col("type").isNull() | ~F.col("type").isin("TRADE", "ASK", "BID")), 1)).alias(
            "other_lines"
        ),
        F.first("shifted").alias("shifted"),
        F.min(F.when(trade, F.col("ts"))).alias("first_trade"),
        F.max(F.when(trade, F.col("ts"))).alias("last_trade"),
        F.coalesce(F.sum(F.when(trade, F.col("size"))), F.lit(0)).cast("long").alias("final_volume"),
    )
    deliveries = raw.groupBy("src_path").agg(F.countDistinct("arrived_at").alias("deliveries"))
    return per.join(deliveries, "src_path")


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Paths landed more than once; ``identical`` compares each later delivery's
    multiset of line contents with the earliest's, exactly, by grouping."""
    content = ["line_no", "times", "type", "value", "size", "condcode"]
    per_path = raw.groupBy("src_path").agg(
        F.countDistinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    multi = per_path.where(F.col("deliveries") > 1)
    lines = raw.join(multi.select("src_path", "first_arrival", "deliveries"), "src_path")
    counts = lines.groupBy("src_path", "first_arrival", "deliveries", "arrived_at", *content).count()
    is_first = F.col("arrived_at") == F.col("first_arrival")
    later = F.when(~is_first, F.col("count"))
    per_content = counts.groupBy("src_path", "deliveries", *content).agg(
        F.sum(F.when(is_first, F.col("count")).otherwise(0)).alias("c0"),
        F.count(later).alias("n_later"),
        F.min(later).alias("min_later"),
        F.max(later).alias("max_later"),
    )
    ok = (
        (F.col("c0") > 0)
        & (F.col("n_later") == F.col("deliveries") - 1)
        & (F.col("min_later") == F.col("c0"))
        & (F.col("max_later") == F.col("c0"))
    )
    verdict = per_content.groupBy("src_path").agg(F.bool_and(ok).alias("identical"))
    return multi.join(verdict, "src_path", "left").select(
        "src_path",
        ticker_from_path(F.col("src_path")).alias("ticker"),
        "deliveries",
        "first_arrival",
        "last_arrival",
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
    )


def market_snapshots(raw: DataFrame) -> DataFrame:
    return earliest(raw).snapshots()


def ohlc_bars(raw: DataFrame, width_seconds: int = 60) -> DataFrame:
    return with_date_time(earliest(raw).keyed_bars(width_seconds)).select(*BAR_COLUMNS)


def replace_jumps_keyed(raw: DataFrame) -> DataFrame:
    return grid_ops.per_label(earliest(raw).held_without_jumps(), *tk.DELIVERY, "ticker", *rs.VALUE_COLUMNS)


def replace_jumps(raw: DataFrame) -> DataFrame:
    cleaning = earliest(raw)
    return cleaning.snapshots(cleaning.held_without_jumps())


def bars_with_jump_filter(raw: DataFrame) -> DataFrame:
    cleaning = earliest(raw)
    return with_date_time(cleaning.keyed_bars(held=cleaning.held_without_jumps())).select(*BAR_COLUMNS)


def suppress_spikes(raw: DataFrame, cutoff: float = outliers.SPIKE_CUTOFF) -> DataFrame:
    trades = earliest(raw).sides().where(F.col("side") == "last")
    out = outliers.suppress_spikes(trades, tk.DELIVERY, "line_no", "value", cutoff)
    return out.select("src_path", "line_no", F.col("value").alias("price"), "clean_price")


def _spike_run(raw: DataFrame, cutoff: float) -> TickCleaning:
    return TickCleaning(raw, CleaningOptions(which="earliest", spike_cutoff=cutoff))


def snapshots_with_spike_filter(raw: DataFrame, cutoff: float = outliers.SPIKE_CUTOFF) -> DataFrame:
    return _spike_run(raw, cutoff).snapshots()


def bars_with_spike_filter(raw: DataFrame, cutoff: float = outliers.SPIKE_CUTOFF) -> DataFrame:
    return with_date_time(_spike_run(raw, cutoff).keyed_bars(60)).select(*BAR_COLUMNS)


def normalize_columns(raw: DataFrame) -> DataFrame:
    return tk.normalize_columns(raw)


def tag_ticker(raw: DataFrame) -> DataFrame:
    return tk.tag_ticker(raw)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "Window", "F"}]
