"""Store and lookup jobs.

Each job writes into a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), builds the tables it needs from the landed tables,
and returns its result. Lookup targets default to the busiest ticker and date of
the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.plans import catalog, loading, lookups, market
from ticksmith.plans import store as store_mod
from ticksmith.plans import tick_steps as steps
from ticksmith.plans.orders import export_csv
from ticksmith.plans.snapshots import SNAPSHOT_COLUMNS
from ticksmith.plans.store import TickStore
from ticksmith.schemas import LANDED_NAME
from ticksmith.session import new_run_dir
from ticksmith.sources.tables import read_table, read_ticks
from ticksmith.sources.tick_csv import read_tick_csv


def _store(spark: SparkSession, name: str, *tables: str) -> TickStore:
    store = TickStore(spark, new_run_dir(spark, name))
    for t in tables:
        store.create(t)
    return store


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_mod.create_tables(spark, tables_dir, new_run_dir(spark, "store"))


def load_store(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Fill a new catalog database with the reference and order tables; returns the rows it refused."""
    folder = new_run_dir(spark, "orders")
    database = database or folder.rsplit("/", 1)[-1].replace("-", "_")
    catalog.create_database(spark, database, f"{folder}/tables")
    landed = {table: read_table(spark, tables_dir, name) for table, name in LANDED_NAME.items()}
    return catalog.load(spark, landed, database, folder)


def store_tick_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "tick-data", "tick_data")
    loading.store_tick_data(read_ticks(spark, tables_dir), store)
    return store.read("tick_data")


def _stored_tick_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_tick_data(spark, tables_dir)


def _stored_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "market-tick")
    loading.store_files(read_ticks(spark, tables_dir), store, "market_tick")
    return store.read("market_tick")


def _stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "ohlc")
    loading.store_files(read_ticks(spark, tables_dir), store, "ohlc")
    return store.read("ohlc")


def append_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "append-snapshots", "market_tick")
    raw = read_ticks(spark, tables_dir)
    decisions = loading.append_snapshots(raw, read_table(spark, tables_dir, "tickers"), store)
    decisions.where(~F.col("accepted")).write.parquet(f"{store.root}/rejected_batches")
    return store.read("market_tick").select(*SNAPSHOT_COLUMNS)


def append_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "append-bars", "ohlc")
    decisions = loading.append_bars(read_ticks(spark, tables_dir), store)
    decisions.where(~F.col("accepted")).write.parquet(f"{store.root}/rejected_batches")
    return store.read("ohlc")


def _opened(spark: SparkSession, root: str | None, name: str, *tables: str) -> TickStore:
    """The store at ``root``, made if need be; a new one when None."""
    store = TickStore(spark, root or new_run_dir(spark, name))
    for t in tables:
        store.open(t)
    return store


def clean_ticks(
    spark: SparkSession, tables_dir: str, tickers: list[str] | None = None, store_root: str | None = None
) -> DataFrame:
    """Load every landed delivery; on an existing store, only what it lacks is added."""
    store = _opened(spark, store_root, "clean-ticks", "market_tick", "ohlc")
    outcomes = loading.clean_ticks(
        read_ticks(spark, tables_dir),
        read_table(spark, tables_dir, "tickers"),
        store,
        tickers,
        quarantine_path=f"{store.root}/quarantine",
    )
    path = new_run_dir(spark, "outcomes")
    outcomes.write.parquet(path)
    return spark.read.parquet(path)


def clean_tick_folder(
    spark: SparkSession, folder: str, tickers: list[str] | None = None, store_root: str | None = None
) -> DataFrame:
    """Clean the CSV files ``<folder>/<ticker>/<date>.csv`` into market_tick and ohlc; returns ohlc."""
    store = _opened(spark, store_root, "tick-folder", "market_tick", "ohlc")
    loading.load_deliveries(read_tick_csv(spark, folder, tickers), None, store)
    return store.read("ohlc")


def delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each delivery's snapshots and bars when loaded into an empty store."""
    store = _store(spark, "delivery-outcomes", "market_tick", "ohlc")
    return loading.delivery_outcomes(read_ticks(spark, tables_dir), read_table(spark, tables_dir, "tickers"), store)


def extend_store(spark: SparkSession, tables_dir: str, since: str = "2023-12-01 00:00:00") -> DataFrame:
    """Load what landed before ``since``, then extend that store by the rest; returns the snapshots added."""
    raw, tickers = read_ticks(spark, tables_dir), read_table(spark, tables_dir, "tickers")
    landed_later = F.col("arrived_at") >= F.lit(since).cast("timestamp_ntz")
    root = _store(spark, "extended", "market_tick", "ohlc").root
    loading.load_deliveries(raw.where(~landed_later), tickers, TickStore(spark, root))
    return loading.extend_store(raw.where(landed_later), tickers, _opened(spark, root, "extended", "market_tick", "ohlc"))


def _loaded_snapshots(spark: SparkSession, tables_dir: str) -> TickStore:
    store = _store(spark, "market-tick", "market_tick")
    loading.append_snapshots(read_ticks(spark, tables_dir), read_table(spark, tables_dir, "tickers"), store)
    return store


def orders_at_market(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every stored order with the market snapshot in force when it was placed.

    ``store_root`` names a store that holds market_tick; without it, one is loaded first."""
    store = TickStore(spark, store_root) if store_root else _loaded_snapshots(spark, tables_dir)
    found = market.with_market(read_table(spark, tables_dir, "trades"), store.read("market_tick"))
    return found.select("trade_id", *market.MARKET_COLUMNS)


def revalue_portfolios(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write every strategy's profit and every portfolio's value from orders and market prices."""
    store = TickStore(spark, store_root) if store_root else _loaded_snapshots(spark, tables_dir)
    algorithms, portfolios = (read_table(spark, tables_dir, t) for t in ("algorithms", "portfolios"))
    profits, values = market.revalued(
        read_table(spark, tables_dir, "trades"), algorithms, portfolios, store.read("market_tick")
    )
    folder = new_run_dir(spark, "revalued")
    values.write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    updated = TickStore(spark, folder)
    updated.write(algorithms.drop("total_profit").join(profits, "algorithm_id"), "algorithm")
    updated.write(portfolios.drop("current_value").join(values.select("portfolio_id", "current_value"), "portfolio_id"), "portfolio")
    return values.select("portfolio_id", "filled_orders", "unfilled_orders", "total_profit", "current_value")


def portfolio_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every portfolio's value at the end of each stored date, with its highest value so far.

    ``store_root`` names a store that holds market_tick; without it, one is loaded first."""
    store = TickStore(spark, store_root) if store_root else _loaded_snapshots(spark, tables_dir)
    orders, algorithms, portfolios = (read_table(spark, tables_dir, t) for t in ("trades", "algorithms", "portfolios"))
    return market.portfolio_history(orders, algorithms, portfolios, store.read("market_tick"))


def sector_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return of each sector between open and close on every date."""
    return market.sector_returns(append_bars(spark, tables_dir), read_table(spark, tables_dir, "tickers"))


def fill_orders(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """When and at what price every stored order would have been filled on its day.

    ``store_root`` names a store that holds market_tick; without it, one is loaded first."""
    store = TickStore(spark, store_root) if store_root else _loaded_snapshots(spark, tables_dir)
    return market.fill_orders(read_table(spark, tables_dir, "trades"), store.read("market_tick"))


SESSION_COLUMNS = ["pos", "ticker", "date", "time", "price", "volume", "ask", "ask_size", "bid", "bid_size"]


def stored_session(spark: SparkSession, store_root: str, table: str, ticker: str, date: str) -> DataFrame:
    """One ticker's session on one date, in time order, from a table of an existing store:
    market_tick, ohlc, tick_data or trades."""
    return lookups.session_rows(TickStore(spark, store_root).read(table), ticker, date)


def order_sessions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The session snapshots of every ticker and date that orders were placed on.

    ``store_root`` names a store that holds market_tick; without it, one is loaded first."""
    store = TickStore(spark, store_root) if store_root else _loaded_snapshots(spark, tables_dir)
    return lookups.sessions_of(store.read("market_tick"), read_table(spark, tables_dir, "trades")).select(*SESSION_COLUMNS)


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of trading dates on which a ticker has no stored ticks."""
    return lookups.missing_days(_stored_tick_data(spark, tables_dir))


def quarantine_tick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that cleaning drops, each with its reason, to a table of their own."""
    path = new_run_dir(spark, "quarantine")
    steps.quarantine_tick_lines(read_ticks(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def check_snapshot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.check_snapshot_keys(read_ticks(spark, tables_dir))


def session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _stored_snapshots(spark, tables_dir).select(*SNAPSHOT_COLUMNS)
    ticker, date = lookups.busiest(table, ["ticker", "date"])
    out = lookups.session_rows(table, ticker, date)
    return out.select("pos", "ticker", "date", "time", "price", "volume", "ask", "ask_size", "bid", "bid_size")


def bars_session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _stored_bars(spark, tables_dir)
    ticker, date = lookups.busiest(table, ["ticker", "date"])
    out = lookups.session_rows(table, ticker, date)
    return out.select("pos", "ticker", "date", "time", "open", "high", "low", "close", "volume")


def session_bars_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.session_all(_stored_bars(spark, tables_dir))


def tick_data_session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _stored_tick_data(spark, tables_dir)
    ticker, date = lookups.busiest(table, ["ticker", "date"])
    out = lookups.session_rows(table, ticker, date)
    return out.select("pos", "ticker", "date", "time", "type", "price", "size")


def trades_session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = read_table(spark, tables_dir, "trades")
    ticker, date = lookups.busiest(trades.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()), ["ticker", "date"])
    out = lookups.session_rows(trades, ticker, date)
    return out.select("pos", "trade_id", "trader_id", "algorithm_id", "ticker", "order_type", "price", "size", "date", "time")


def tickers_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _stored_tick_data(spark, tables_dir)
    (date,) = lookups.busiest(table, ["date"])
    return lookups.tickers_on_date(table, date)


def tickers_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.tickers_per_date(_stored_tick_data(spark, tables_dir))


def approx_tickers_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.approx_tickers_per_date(_stored_tick_data(spark, tables_dir))


def export_orders_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv(read_table(spark, tables_dir, "trades"), new_run_dir(spark, "orders-csv"))
