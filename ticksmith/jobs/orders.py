"""Order jobs over the landed order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators.ids import max_id
from ticksmith.plans import orders
from ticksmith.plans.store import TickStore
from ticksmith.session import new_run_dir
from ticksmith.sources.tables import read_table


def calendar_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.calendar_slots(spark)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many generated orders as there are stored trades."""
    n = read_table(spark, tables_dir, "trades").count()
    return orders.generate_orders(spark, n)


def uniform_draw(spark: SparkSession, tables_dir: str, count: int = 100_000) -> DataFrame:
    """Draws from the listed ticker symbols."""
    return orders.uniform_draw_from_column(read_table(spark, tables_dir, "tickers"), "ticker_name", count)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = orders.assign_ids(read_table(spark, tables_dir, "order_requests"), read_table(spark, tables_dir, "trades"))
    return out.select("request_no", "trade_id")


def _order_store(spark: SparkSession, tables_dir: str, name: str) -> TickStore:
    store = TickStore(spark, new_run_dir(spark, name))
    store.write(read_table(spark, tables_dir, "trades"), "trades", mode="overwrite")
    return store


def append_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _order_store(spark, tables_dir, "append-trades")
    status, rows = orders.append_trades(
        read_table(spark, tables_dir, "order_requests"),
        store.read("trades"),
        read_table(spark, tables_dir, "traders"),
        read_table(spark, tables_dir, "algorithms"),
    )
    if rows is not None:
        store.write(rows, "trades")
    status.write.parquet(f"{store.root}/request_status")
    return spark.read.parquet(f"{store.root}/request_status")


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TickStore(spark, new_run_dir(spark, "apply-defaults"))
    algorithms = read_table(spark, tables_dir, "algorithms")
    store.write(algorithms, "algorithm", mode="overwrite")
    new = orders.apply_defaults(algorithms, store.read("algorithm"))
    new.write.parquet(f"{store.root}/inserted")
    inserted = spark.read.parquet(f"{store.root}/inserted")
    store.write(inserted, "algorithm")
    return inserted


def seed_trades(spark: SparkSession, tables_dir: str, count: int | None = None, seed: int = orders.DEFAULT_SEED,
                output_name: str | None = None) -> DataFrame:
    """Generate orders and append them to trades with new ids (as many as stored trades by default)."""
    traders = read_table(spark, tables_dir, "traders")
    algorithms = read_table(spark, tables_dir, "algorithms")
    if traders.where(F.col("trader_id") == orders.DEFAULT_TRADER).limit(1).count() == 0:
        raise ValueError(f"trader {orders.DEFAULT_TRADER} does not exist")
    if algorithms.where(F.col("algorithm_id") == orders.DEFAULT_ALGORITHM).limit(1).count() == 0:
        raise ValueError(f"algorithm {orders.DEFAULT_ALGORITHM} does not exist")
    store = _order_store(spark, tables_dir, "seed-trades")
    stored = store.read("trades")
    n = stored.count() if count is None else count
    start = max_id(stored, "trade_id", 0) + 1
    new = orders.generate_orders(spark, n, seed)
    rows = new.withColumn("trade_id", F.col("row_id") + F.lit(start)).select(*orders.TRADE_COLUMNS)
    if output_name:
        orders.write_csv(rows, output_name)
    rows.write.parquet(f"{store.root}/seeded")
    seeded = spark.read.parquet(f"{store.root}/seeded")
    store.write(seeded, "trades")
    return seeded
