"""Integrity jobs over the landed reference, order and tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.paths import ticker_from_path
from ticksmith.operators.integrity import _union, key_violations, missing_references, overlong_values
from ticksmith.schemas import TEXT_LIMITS, TICKER_LIMIT
from ticksmith.sources.tables import read_table, read_ticks

# Keyed tables and their key column.
PRIMARY_KEY_COLUMNS = [
    ("tickers", "ticker_name"),
    ("traders", "trader_id"),
    ("portfolios", "portfolio_id"),
    ("algorithms", "algorithm_id"),
    ("trades", "trade_id"),
]

# (relation name, child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("trades.trader_id", "trades", "trader_id", "traders", "trader_id"),
    ("order_requests.trader_id", "order_requests", "trader_id", "traders", "trader_id"),
    ("trades.algorithm_id", "trades", "algorithm_id", "algorithms", "algorithm_id"),
    ("order_requests.algorithm_id", "order_requests", "algorithm_id", "algorithms", "algorithm_id"),
    ("algorithms.portfolio_id", "algorithms", "portfolio_id", "portfolios", "portfolio_id"),
]


def _raw_with_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_ticks(spark, tables_dir)
    return raw.select("src_path", ticker_from_path(F.col("src_path")).alias("ticker"))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(key_violations(read_table(spark, tables_dir, t), t, k) for t, k in PRIMARY_KEY_COLUMNS)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        missing_references(read_table(spark, tables_dir, c), cc, read_table(spark, tables_dir, p), pc, rel)
        for rel, c, cc, p, pc in FOREIGN_KEYS
    ]
    parts.append(
        missing_references(
            _raw_with_ticker(spark, tables_dir), "ticker", read_table(spark, tables_dir, "tickers"), "ticker_name",
            "raw_ticks.ticker", count_distinct="src_path",
        )
    )
    return _union(parts)


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [overlong_values(read_table(spark, tables_dir, t), t, limits) for t, limits in TEXT_LIMITS.items()]
    parts.append(
        overlong_values(_raw_with_ticker(spark, tables_dir), "raw_ticks", {"ticker": TICKER_LIMIT}, count_distinct="src_path")
    )
    return _union(parts)
