"""Reference SQL (DuckDB dialect) for the per-step cleaning results over a
``raw_ticks`` view, used by the test suite as an independent oracle."""

# A valid tick time text: the exact shape, a real time of day, and a real date.
VALID_TIME = r"""(regexp_full_match(times, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  AND CAST(substr(times, 12, 2) AS INT) < 24 AND CAST(substr(times, 15, 2) AS INT) < 60
  AND CAST(substr(times, 18, 2) AS INT) < 60 AND try_cast(times AS TIMESTAMP) IS NOT NULL)"""

_EARLIEST = r"""
WITH earliest AS (SELECT src_path, min(arrived_at) AS arrived_at FROM raw_ticks GROUP BY src_path),
lines AS (
  SELECT r.*, regexp_extract(r.src_path, '(?:^|/)data/([^/]*)/', 1) AS ticker,
         CASE WHEN """ + VALID_TIME + r""" THEN CAST(times AS TIMESTAMP) END AS ts_raw
  FROM raw_ticks r JOIN earliest USING (src_path, arrived_at)
),
clock AS (
  SELECT src_path, arg_min(ts_raw, line_no) FILTER (WHERE ts_raw IS NOT NULL) AS first_time FROM lines GROUP BY src_path
),
corrected AS (
  SELECT l.*, c.first_time,
         coalesce(c.first_time < date_trunc('day', c.first_time) + INTERVAL 9 HOUR + INTERVAL 30 MINUTE, false) AS shifted,
         CASE WHEN coalesce(c.first_time < date_trunc('day', c.first_time) + INTERVAL 9 HOUR + INTERVAL 30 MINUTE, false)
              THEN ts_raw + INTERVAL 1 HOUR ELSE ts_raw END AS ts
  FROM lines l JOIN clock c USING (src_path)
)
"""

TAG_TICKER_SQL = r"""
SELECT DISTINCT src_path, regexp_extract(src_path, '(?:^|/)data/([^/]*)/', 1) AS ticker,
       regexp_extract(src_path, '[^/]*$', 0) AS file_name
FROM raw_ticks
"""

RECODE_TYPE_SQL = """
SELECT src_path, arrived_at, line_no,
       CASE WHEN type = 'TRADE' THEN 'last' WHEN type = 'ASK' THEN 'ask' WHEN type = 'BID' THEN 'bid' ELSE type END AS type
FROM raw_ticks
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT DISTINCT times, CASE WHEN {VALID_TIME} THEN CAST(times AS TIMESTAMP) END AS ts
FROM raw_ticks WHERE times IS NOT NULL
"""

CORRECT_CLOCK_SQL = _EARLIEST + "SELECT src_path, line_no, ts, shifted FROM corrected WHERE ts IS NOT NULL"

SHIFTED_FILES_SQL = _EARLIEST + "SELECT DISTINCT src_path, ticker, first_time FROM corrected WHERE shifted"

SPLIT_SIDES_SQL = _EARLIEST + """
SELECT CASE type WHEN 'TRADE' THEN 'last' WHEN 'ASK' THEN 'ask' ELSE 'bid' END AS side,
       src_path, line_no, ts, value AS price, size
FROM corrected WHERE ts IS NOT NULL AND type IN ('TRADE', 'ASK', 'BID')
"""

CUMULATIVE_SIZE_SQL = f"""
WITH s AS ({SPLIT_SIDES_SQL})
SELECT side, src_path, line_no,
       CASE WHEN size IS NOT NULL THEN
         (sum(size) OVER (PARTITION BY src_path, side ORDER BY line_no ROWS UNBOUNDED PRECEDING))::BIGINT END AS running
FROM s
"""

QUARANTINE_TICK_LINES_SQL = _EARLIEST + """
SELECT src_path, line_no, times, type, value, size,
       CASE WHEN ts_raw IS NULL THEN 'bad_time' ELSE 'unknown_type' END AS reason
FROM corrected WHERE ts_raw IS NULL OR type IS NULL OR type NOT IN ('TRADE', 'ASK', 'BID')
"""

SKIP_TRADELESS_FILES_SQL = _EARLIEST + """
SELECT DISTINCT src_path, ticker FROM corrected WHERE ts IS NOT NULL AND type = 'TRADE'
"""

QUOTE_ONLY_FILES_SQL = _EARLIEST + """
SELECT src_path, any_value(ticker) AS ticker, count(*) FILTER (WHERE type IN ('ASK', 'BID')) AS quote_lines
FROM corrected WHERE ts IS NOT NULL GROUP BY src_path
HAVING count(*) FILTER (WHERE type IN ('ASK', 'BID')) > 0 AND count(*) FILTER (WHERE type = 'TRADE') = 0
"""

FILE_PROFILE_SQL = _EARLIEST + """
, d AS (SELECT src_path, count(DISTINCT arrived_at) AS deliveries FROM raw_ticks GROUP BY src_path)
SELECT c.src_path, any_value(ticker) AS ticker, count(*) AS lines,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time_lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND type = 'TRADE') AS trade_lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND type = 'ASK') AS ask_lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND type = 'BID') AS bid_lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND (type IS NULL OR type NOT IN ('TRADE', 'ASK', 'BID'))) AS other_lines,
       bool_or(shifted) AS shifted,
       min(ts) FILTER (WHERE type = 'TRADE') AS first_trade,
       max(ts) FILTER (WHERE type = 'TRADE') AS last_trade,
       coalesce(sum(size) FILTER (WHERE ts IS NOT NULL AND type = 'TRADE'), 0)::BIGINT AS final_volume,
       any_value(d.deliveries) AS deliveries
FROM corrected c JOIN d USING (src_path) GROUP BY c.src_path
"""

REDELIVERED_FILES_SQL = """
WITH per AS (
  SELECT src_path, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM raw_ticks GROUP BY src_path HAVING count(DISTINCT arrived_at) > 1
),
firsts AS (
  SELECT line_no, times, type, value, size, condcode, r.src_path FROM raw_ticks r JOIN per p
  ON r.src_path = p.src_path AND r.arrived_at = p.first_arrival
),
laters AS (
  SELECT r.src_path, r.arrived_at FROM raw_ticks r JOIN per p ON r.src_path = p.src_path AND r.arrived_at <> p.first_arrival
  GROUP BY ALL
),
diff AS (
  SELECT DISTINCT l.src_path FROM laters l
  WHERE EXISTS (
    (SELECT line_no, times, type, value, size, condcode FROM raw_ticks r WHERE r.src_path = l.src_path AND r.arrived_at = l.arrived_at
     EXCEPT ALL SELECT line_no, times, type, value, size, condcode FROM firsts f WHERE f.src_path = l.src_path)
    UNION ALL
    (SELECT line_no, times, type, value, size, condcode FROM firsts f WHERE f.src_path = l.src_path
     EXCEPT ALL SELECT line_no, times, type, value, size, condcode FROM raw_ticks r WHERE r.src_path = l.src_path AND r.arrived_at = l.arrived_at)
  )
)
SELECT p.src_path, regexp_extract(p.src_path, '(?:^|/)data/([^/]*)/', 1) AS ticker, deliveries, first_arrival, last_arrival,
       p.src_path NOT IN (SELECT src_path FROM diff) AS identical
FROM per p
"""
