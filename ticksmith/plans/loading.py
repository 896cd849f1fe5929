"""Loading cleaned ticks into the store, one delivery per batch.

Each delivery (path, arrival) is one batch for each target table; batches are
taken in arrival order and accepted or rejected whole (see
``ticksmith.operators.batches``). Results are the tables as stored, plus the
rejected batches with their reasons.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.paths import ticker_from_path
from ticksmith.functions.timefmt import ceil_label, date_text
from ticksmith.operators import bars, batches, spans
from ticksmith.operators import ticks as tk
from ticksmith.plans.snapshots import (
    BAR_COLUMNS,
    SNAPSHOT_COLUMNS,
    CleaningOptions,
    TickCleaning,
    with_date_time,
)
from ticksmith.plans.store import TickStore

KEY = ["ticker", "date", "time"]
ORDER = ["arrived_at", "src_path"]
BAR_SECONDS = 60


def only_tickers(raw: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Restrict landed lines to the given ticker folders (all folders when None)."""
    if tickers is None:
        return raw
    return raw.where(ticker_from_path(F.col("src_path")).isin(list(tickers)))


def _stage(df: DataFrame, store: TickStore, name: str) -> DataFrame:
    """Write ``df`` once as a table under the store's run folder and read it back."""
    path = f"{store.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Deliveries:
    """Landed deliveries, ready to be appended to market_tick and ohlc.

    Only the 10-second buckets that hold a line are stored. They tell which labels a delivery's
    snapshots and bars will have, so every append is decided first, and the rows of accepted
    deliveries are generated once, as they are written.
    """

    def __init__(self, raw: DataFrame, store: TickStore, options: CleaningOptions | None = None):
        self.store = store
        self.run = TickCleaning(raw, options or CleaningOptions(which="all"))
        self.buckets = _stage(self.run.buckets(), store, "buckets")
        step = self.run.opt.step_seconds
        ranges = [("grid_start", "grid_end"), ("lo_ask", "hi_ask"), ("lo_bid", "hi_bid")]
        snapshots = spans.merged(ranges, step)
        self.ranges = _stage(self.run.padded(self.buckets).select(*tk.DELIVERY, "ticker", snapshots.alias("spans")), store, "ranges")

    def step(self, table: str) -> int:
        return self.run.opt.step_seconds if table == "market_tick" else BAR_SECONDS

    def labels(self, table: str) -> DataFrame:
        """(delivery, ticker, spans) of the rows that ``table`` would get; bars have no holes."""
        if table == "market_tick":
            return self.ranges
        first, last = F.array_min("spans.lo"), F.array_max("spans.hi")
        whole = F.struct(ceil_label(first, BAR_SECONDS).alias("lo"), ceil_label(last, BAR_SECONDS).alias("hi"))
        return self.ranges.withColumn("spans", F.array(whole))

    def rows(self, table: str, chosen: DataFrame | None = None) -> DataFrame:
        """The rows of ``chosen`` deliveries (all when None) as stored, laid out by date, ticker and time."""
        days = self.ranges.select(*tk.DELIVERY, F.to_date(F.array_min("spans.lo")).alias("_day"))
        if chosen is not None:
            days = days.join(chosen, tk.DELIVERY, "left_semi")
        held = self.run.held(self.buckets.join(days, tk.DELIVERY), near="_day")
        if table == "market_tick":
            return self.run.snapshots(held)
        return with_date_time(bars.ohlc(held, ["_day", *tk.DELIVERY, "ticker"], BAR_SECONDS)).select(*BAR_COLUMNS)

    def decide(self, table: str, tickers: DataFrame | None = None) -> DataFrame:
        """(delivery, accepted, reason) for each delivery with trades, in order of arrival.

        A delivery is rejected whole if its ticker is not in ``tickers`` or if any of its keys is
        stored already or held by an accepted earlier one."""
        labels = self.labels(table)
        listed, refused = labels, []
        if tickers is not None:
            names = tickers.select(F.col("ticker_name").alias("ticker"))
            listed = labels.join(names, "ticker", "left_semi")
            refused.append(labels.join(names, "ticker", "left_anti").select(*tk.DELIVERY, F.lit(batches.UNLISTED).alias("reason")))
        # Only the stored dates that the deliveries touch: a partition filter on the table.
        dates = labels.agg(date_text(F.min(F.array_min("spans.lo"))), date_text(F.max(F.array_max("spans.hi")))).first()
        stored = self.store.read(table).where(F.col("date").between(*dates)).select(*KEY)
        known = spans.holding_stored(listed, tk.DELIVERY, "ticker", stored)
        refused.append(known.withColumn("reason", F.lit(batches.STORED_KEY)))
        rejected = _stage(reduce(DataFrame.unionByName, refused), self.store, f"refused-{table}")
        parts = spans.parts(labels, tk.DELIVERY, "ticker", self.step(table))
        return batches.resolve(parts, tk.DELIVERY, ORDER, ["ticker", "part"], prechecked=rejected, unique_in_batch=True)

    def append(self, table: str, tickers: DataFrame | None = None) -> DataFrame:
        """Append the accepted deliveries to ``table``; returns the decisions."""
        decisions = self.decide(table, tickers)
        self.store.write(self.rows(table, decisions.where("accepted").select(*tk.DELIVERY)), table, laid_out=True)
        return decisions


def store_files(raw: DataFrame, store: TickStore, table: str) -> None:
    """Replace ``table`` (market_tick or ohlc) by the rows of each path's earliest delivery."""
    earliest = Deliveries(raw, store, CleaningOptions(which="earliest"))
    store.write(earliest.rows(table), table, "overwrite", laid_out=True)


def append_snapshots(raw: DataFrame, tickers: DataFrame, store: TickStore) -> DataFrame:
    """Append every delivery's snapshots to market_tick; returns the decisions."""
    return Deliveries(raw, store).append("market_tick", tickers)


def append_bars(raw: DataFrame, store: TickStore) -> DataFrame:
    """Append every delivery's one-minute bars to ohlc; returns the decisions."""
    return Deliveries(raw, store).append("ohlc")


def store_tick_data(raw: DataFrame, store: TickStore, stream: str | None = None, batch: int | None = None) -> DataFrame:
    """Append the normalised ticks of each path's earliest delivery to tick_data; returns the rows added.

    Files are told apart by path. One that is stored already adds nothing, while another file of
    a stored ticker and date does. A micro-batch (``stream``, ``batch``) that was stored before
    a restart is left as it is."""
    log = store.loads("tick_data")
    if batch is not None:
        done = log.where((F.col("stream") == stream) & (F.col("batch") == batch)).select("load").first()
        if done:
            return store.read("tick_data", done["load"])
    fresh = raw.join(log.where("src_path is not null").select("src_path"), "src_path", "left_anti")
    rows = tk.tick_rows(TickCleaning(fresh, CleaningOptions(which="earliest", lines=raw.count())).corrected())
    return store.read("tick_data", store.append_load(rows, "tick_data", fresh.select("src_path"), stream, batch))


def dropped_lines(raw: DataFrame) -> DataFrame:
    """Per delivery: lines with an invalid time or a type other than TRADE, ASK, BID."""
    lines = tk.typed_lines(raw)
    bad = F.col("ts_raw").isNull() | tk.side_of(F.col("type")).isNull()
    return lines.groupBy(*tk.DELIVERY).agg(
        F.count(F.when(bad, 1)).alias("dropped_lines"),
        F.coalesce(F.max(F.coalesce(F.col("type") == "TRADE", F.lit(False)) & F.col("ts_raw").isNotNull()), F.lit(False)).alias("_has_trade"),
    )


@dataclass
class Load:
    """One run over a store: its deliveries and what became of them."""

    deliveries: Deliveries
    snapshot_decisions: DataFrame
    bar_decisions: DataFrame

    def per_delivery(self, raw: DataFrame) -> DataFrame:
        """One row per delivery in ``raw``: row counts, acceptance and reasons of both batches,
        null where a delivery has no rows, and its dropped lines."""
        out = dropped_lines(raw)
        for name, table, decisions in (
            ("snapshot", "market_tick", self.snapshot_decisions),
            ("bar", "ohlc", self.bar_decisions),
        ):
            count = spans.label_count("spans", self.deliveries.step(table))
            counts = self.deliveries.labels(table).select(*tk.DELIVERY, count.alias(f"{name}_rows"))
            verdicts = decisions.select(
                *tk.DELIVERY, F.col("accepted").alias(f"{name}_stored"), F.col("reason").alias(f"{name}_reason")
            )
            out = out.join(counts, tk.DELIVERY, "left").join(verdicts, tk.DELIVERY, "left")
        return out.withColumn("ticker", ticker_from_path(F.col("src_path")))


def load_deliveries(raw: DataFrame, tickers_table: DataFrame | None, store: TickStore) -> Load:
    """Append every delivery's snapshots to market_tick and its bars to ohlc.

    The two tables are judged apart, so a run that stopped between the writes is completed
    when it is repeated, and a repeated run adds nothing."""
    deliveries = Deliveries(raw, store)
    return Load(deliveries, deliveries.append("market_tick", tickers_table), deliveries.append("ohlc"))


def extend_store(raw: DataFrame, tickers_table: DataFrame, store: TickStore) -> DataFrame:
    """Add newly landed deliveries to a store; returns the snapshots that this added."""
    load = load_deliveries(raw, tickers_table, store)
    accepted = load.snapshot_decisions.where("accepted").select(*tk.DELIVERY)
    return load.deliveries.rows("market_tick", accepted).select(*SNAPSHOT_COLUMNS)


def delivery_outcomes(raw: DataFrame, tickers_table: DataFrame, store: TickStore) -> DataFrame:
    """Load ``raw`` and tell for each delivery what became of its snapshots and of its bars."""

    def outcome(name: str) -> F.Column:
        unlisted = F.col(f"{name}_reason") == batches.UNLISTED
        return (
            F.when(F.col(f"{name}_rows").isNull(), F.lit("no_trades"))
            .when(F.col(f"{name}_stored"), F.lit("stored"))
            .when(unlisted, F.lit("unlisted"))
            .otherwise(F.col(f"{name}_reason"))
        )

    per = load_deliveries(raw, tickers_table, store).per_delivery(raw)
    return per.select(
        *tk.DELIVERY,
        "ticker",
        outcome("snapshot").alias("snapshots"),
        F.coalesce("snapshot_rows", F.lit(0)).alias("snapshot_rows"),
        outcome("bar").alias("bars"),
        F.coalesce("bar_rows", F.lit(0)).alias("bar_rows"),
    )


def quarantine_lines(raw: DataFrame, path: str) -> None:
    """Write the lines that cleaning drops, with the reason; deliveries already there are left alone."""
    columns = ["src_path", "arrived_at", "line_no", "times", "type", "value", "size", "reason"]
    lines = tk.quarantine(tk.typed_lines(raw)).select(*columns)
    lines.limit(0).write.mode("ignore").parquet(path)
    known = raw.sparkSession.read.schema(lines.schema).parquet(path).select(*tk.DELIVERY).distinct()
    lines.join(known, tk.DELIVERY, "left_anti").write.mode("append").parquet(path)


def clean_ticks(
    raw: DataFrame,
    tickers_table: DataFrame,
    store: TickStore,
    tickers: Sequence[str] | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The whole tick job: every delivery's snapshots into market_tick and bars
    into ohlc, whole batches in arrival order; one outcome row per delivery."""
    raw = only_tickers(raw, tickers)
    if quarantine_path is not None:
        quarantine_lines(raw, quarantine_path)
    per = load_deliveries(raw, tickers_table, store).per_delivery(raw)
    s_ok, b_ok = (F.coalesce(F.col(f"{name}_stored"), F.lit(False)) for name in ("snapshot", "bar"))
    outcome = (
        F.when(~F.col("_has_trade"), F.lit("no_trades"))
        .when(~b_ok, F.lit("duplicate"))
        .when(~s_ok, F.lit("unlisted"))
        .otherwise(F.lit("stored"))
    )
    return per.select(
        *tk.DELIVERY,
        "ticker",
        outcome.alias("outcome"),
        F.when(s_ok, F.col("snapshot_rows")).otherwise(0).cast("long").alias("snapshot_rows"),
        F.when(b_ok, F.col("bar_rows")).otherwise(0).cast("long").alias("bar_rows"),
        F.col("dropped_lines").cast("long"),
    )


def check_snapshot_keys(raw: DataFrame) -> DataFrame:
    """Deliveries whose snapshots hold keys that an earlier delivery of the ticker holds too
    ('stored_key'), and how many. Told from the ranges of labels; no snapshot is generated."""
    run = TickCleaning(raw, CleaningOptions(which="all"))
    step = run.opt.step_seconds
    ranges = spans.merged([("grid_start", "grid_end"), ("lo_ask", "hi_ask"), ("lo_bid", "hi_bid")], step)
    held = spans.parts(run.padded().select(*tk.DELIVERY, "ticker", ranges.alias("spans")), tk.DELIVERY, "ticker", step)
    first = F.min(F.struct(*ORDER)).over(Window.partitionBy("ticker", "part"))
    later = held.withColumn("_first", first).where(F.struct(*ORDER) != F.col("_first"))
    shared = later.groupBy(*tk.DELIVERY).agg(F.sum("labels").alias("keys"))
    return shared.select(*tk.DELIVERY, F.lit(batches.STORED_KEY).alias("reason"), "keys")
