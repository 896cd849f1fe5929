"""Declared schemas of the landed lines and of the eight stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# One row per data line of a landed tick file.
RAW_LINES = _struct(
    ("src_path", S), ("line_no", L), ("times", S), ("type", S), ("value", D), ("size", L),
    ("condcode", S), ("arrived_at", TS),
)

# Columns of a tick CSV file as written by the exchange feed (the first is an unnamed counter).
TICK_CSV_COLUMNS = ["", "times", "type", "value", "size", "condcode"]

TABLES = {
    "tickers": _struct(
        ("ticker_name", S), ("sector_name", S), ("industry_name", S), ("industry_group_name", S),
        ("sub_industry_name", S),
    ),
    "tick_data": _struct(("ticker", S), ("date", S), ("time", S), ("type", S), ("price", D), ("size", L)),
    "market_tick": _struct(
        ("ticker", S), ("date", S), ("time", S), ("price", D), ("ask", D), ("bid", D), ("volume", L),
        ("ask_size", L), ("bid_size", L),
    ),
    "ohlc": _struct(
        ("ticker", S), ("date", S), ("time", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L)
    ),
    "trades": _struct(
        ("trade_id", L), ("trader_id", L), ("algorithm_id", L), ("ticker", S), ("order_type", S), ("price", D),
        ("size", L), ("date", S), ("time", S),
    ),
    "traders": _struct(("trader_id", L), ("fname", S), ("lname", S), ("date_created", TS), ("password", S)),
    "algorithm": _struct(
        ("algorithm_id", L), ("portfolio_id", L), ("algorithm_name", S), ("date_created", TS), ("date_stopped", TS),
        ("total_profit", D), ("update_on", TS), ("is_deleted", I),
    ),
    "portfolio": _struct(
        ("portfolio_id", L), ("pname", S), ("starting_value", D), ("current_value", D), ("date_created", TS),
        ("updated_on", TS),
    ),
}

# Primary keys in key order; tick_data has none.
PRIMARY_KEYS = {
    "tickers": ["ticker_name"],
    "market_tick": ["ticker", "date", "time"],
    "ohlc": ["ticker", "date", "time"],
    "trades": ["trade_id"],
    "traders": ["trader_id"],
    "algorithm": ["algorithm_id"],
    "portfolio": ["portfolio_id"],
}

# Fact tables are partitioned by trading date and sorted by ticker and time inside it.
PARTITIONED_BY_DATE = {"tick_data", "market_tick", "ohlc", "trades"}

# Declared text lengths, in characters.
TEXT_LIMITS = {
    "tickers": {"ticker_name": 6, "sector_name": 50, "industry_name": 50, "industry_group_name": 50,
                "sub_industry_name": 50},
    "traders": {"fname": 25, "lname": 25},
    "portfolios": {"pname": 25},
    "algorithms": {"algorithm_name": 50},
    "trades": {"ticker": 6, "order_type": 5, "date": 25, "time": 25},
    "order_requests": {"ticker": 6, "order_type": 5, "date": 25, "time": 25},
}
TICKER_LIMIT = 6

# Landed table names of the stored tables that are loaded as given.
LANDED_NAME = {"tickers": "tickers", "traders": "traders", "portfolio": "portfolios", "algorithm": "algorithms",
               "trades": "trades"}
