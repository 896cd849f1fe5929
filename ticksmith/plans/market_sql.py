"""Reference SQL (DuckDB dialect) for the market studies, used by the test suite."""

from ticksmith.plans.snapshots_sql import CLEAN_LINES_SQL, KEYED_SNAPSHOTS_SQL

VWAP_BARS_SQL = CLEAN_LINES_SQL + """
, t AS (
  SELECT *, make_timestamp(((epoch_us(ts) + 59999999) // 60000000) * 60000000) AS bar
  FROM lines WHERE side = 'last' AND value IS NOT NULL AND size >= 1
)
SELECT src_path, ticker, strftime(bar, '%Y-%m-%d') AS date, strftime(bar, '%H:%M:%S') AS time,
       arg_min(value, ord) AS open, max(value) AS high, min(value) AS low, arg_max(value, ord) AS close,
       sum(value * size) / sum(size) AS vwap, sum(size)::BIGINT AS volume, count(*) AS trades
FROM t GROUP BY src_path, ticker, bar
"""

TRADE_QUOTES_SQL = CLEAN_LINES_SQL + """
, quoted AS (
  SELECT *,
         last_value(CASE WHEN side = 'bid' THEN value END IGNORE NULLS) OVER w AS bid,
         last_value(CASE WHEN side = 'ask' THEN value END IGNORE NULLS) OVER w AS ask
  FROM lines
  WINDOW w AS (PARTITION BY src_path ORDER BY ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT src_path, line_no, ts, value AS price, size, bid, ask FROM quoted WHERE side = 'last'
"""

BAR_GAPS_SQL = f"""
WITH s AS ({KEYED_SNAPSHOTS_SQL}),
m AS (
  SELECT src_path, ticker, make_timestamp(((epoch_us(label) + 59999999) // 60000000) * 60000000) AS bar,
         arg_min(price, label) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, label) AS close, arg_max(volume, label) AS volume
  FROM s GROUP BY ALL
),
n AS (SELECT *, lead(bar) OVER (PARTITION BY src_path ORDER BY bar) AS nxt FROM m),
e AS (
  SELECT *, unnest(generate_series(bar + INTERVAL 1 MINUTE, nxt - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS t
  FROM n WHERE nxt > bar + INTERVAL 1 MINUTE
)
SELECT src_path, ticker, strftime(t, '%Y-%m-%d') AS date, strftime(t, '%H:%M:%S') AS time,
       open, high, low, close, volume, bar AS gap_after, nxt AS gap_before
FROM e
"""
