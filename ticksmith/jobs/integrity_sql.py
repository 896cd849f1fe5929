"""Reference SQL (DuckDB dialect) for the integrity jobs over views named after
the landed tables; used by the test suite as an oracle."""

_KEYS = [("tickers", "ticker_name"), ("traders", "trader_id"), ("portfolios", "portfolio_id"),
         ("algorithms", "algorithm_id"), ("trades", "trade_id")]

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k}::VARCHAR AS key_value, count(*) AS rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _KEYS
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'trades.trader_id' AS relation, trader_id::VARCHAR AS missing_value, count(*) AS child_rows FROM trades
  WHERE trader_id IS NOT NULL AND trader_id NOT IN (SELECT trader_id FROM traders WHERE trader_id IS NOT NULL) GROUP BY trader_id
UNION ALL SELECT 'order_requests.trader_id', trader_id::VARCHAR, count(*) FROM order_requests
  WHERE trader_id IS NOT NULL AND trader_id NOT IN (SELECT trader_id FROM traders WHERE trader_id IS NOT NULL) GROUP BY trader_id
UNION ALL SELECT 'trades.algorithm_id', algorithm_id::VARCHAR, count(*) FROM trades
  WHERE algorithm_id IS NOT NULL AND algorithm_id NOT IN (SELECT algorithm_id FROM algorithms WHERE algorithm_id IS NOT NULL) GROUP BY algorithm_id
UNION ALL SELECT 'order_requests.algorithm_id', algorithm_id::VARCHAR, count(*) FROM order_requests
  WHERE algorithm_id IS NOT NULL AND algorithm_id NOT IN (SELECT algorithm_id FROM algorithms WHERE algorithm_id IS NOT NULL) GROUP BY algorithm_id
UNION ALL SELECT 'algorithms.portfolio_id', portfolio_id::VARCHAR, count(*) FROM algorithms
  WHERE portfolio_id IS NOT NULL AND portfolio_id NOT IN (SELECT portfolio_id FROM portfolios WHERE portfolio_id IS NOT NULL) GROUP BY portfolio_id
UNION ALL SELECT 'raw_ticks.ticker', t, count(DISTINCT src_path) FROM (
  SELECT src_path, regexp_extract(src_path, '(?:^|/)data/([^/]*)/', 1) AS t FROM raw_ticks)
  WHERE t NOT IN (SELECT ticker_name FROM tickers WHERE ticker_name IS NOT NULL) GROUP BY t
"""

_LIMITS = [
    ("tickers", "ticker_name", 6), ("tickers", "sector_name", 50), ("tickers", "industry_name", 50),
    ("tickers", "industry_group_name", 50), ("tickers", "sub_industry_name", 50),
    ("traders", "fname", 25), ("traders", "lname", 25), ("portfolios", "pname", 25),
    ("algorithms", "algorithm_name", 50),
    ("trades", "ticker", 6), ("trades", "order_type", 5), ("trades", "date", 25), ("trades", "time", 25),
    ("order_requests", "ticker", 6), ("order_requests", "order_type", 5), ("order_requests", "date", 25),
    ("order_requests", "time", 25),
]

CONFORM_TYPES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, length({c})::INT AS length, count(*) AS rows "
    f"FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
    for t, c, n in _LIMITS
) + """
UNION ALL SELECT 'raw_ticks', 'ticker', t, length(t)::INT, count(DISTINCT src_path) FROM (
  SELECT src_path, regexp_extract(src_path, '(?:^|/)data/([^/]*)/', 1) AS t FROM raw_ticks) WHERE length(t) > 6 GROUP BY t
"""
