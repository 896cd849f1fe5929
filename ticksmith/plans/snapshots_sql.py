"""Reference SQL (DuckDB dialect) for the snapshot and bar jobs over a ``raw_ticks`` view.

Built differently from the Spark plan on purpose: the grid is filled with one
as-of join per column instead of a window pass, so the two agree only if both
read the rules the same way. Used by the test suite as an oracle.
"""

# Lines of each path's earliest delivery with a valid time, clock rule applied,
# sides, running sizes in file order and 10-second labels.
CLEAN_LINES_SQL = r"""
WITH typed AS (
  SELECT src_path, arrived_at, line_no, type, value, size,
         regexp_extract(src_path, '(?:^|/)data/([^/]*)/', 1) AS ticker,
         CASE WHEN regexp_full_match(times, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(times AS TIMESTAMP) END AS ts_raw
  FROM raw_ticks
),
earliest AS (SELECT src_path, min(arrived_at) AS arrived_at FROM raw_ticks GROUP BY src_path),
valid AS (SELECT t.* FROM typed t JOIN earliest e USING (src_path, arrived_at) WHERE ts_raw IS NOT NULL),
clock AS (SELECT src_path, arg_min(ts_raw, line_no) AS first_time FROM valid GROUP BY src_path),
corrected AS (
  SELECT v.*,
         CASE WHEN first_time < date_trunc('day', first_time) + INTERVAL 9 HOUR + INTERVAL 30 MINUTE
              THEN ts_raw + INTERVAL 1 HOUR ELSE ts_raw END AS ts
  FROM valid v JOIN clock USING (src_path)
),
sides AS (
  SELECT *, CASE type WHEN 'TRADE' THEN 'last' WHEN 'ASK' THEN 'ask' ELSE 'bid' END AS side
  FROM corrected WHERE type IN ('TRADE', 'ASK', 'BID')
),
lines AS (
  SELECT *,
         CASE WHEN size IS NOT NULL THEN
           (sum(size) OVER (PARTITION BY src_path, side ORDER BY line_no ROWS UNBOUNDED PRECEDING))::BIGINT
         END AS running,
         make_timestamp(((epoch_us(ts) + 9999999) // 10000000) * 10000000) AS label,
         epoch_us(ts)::HUGEINT * 10000000000 + line_no AS ord
  FROM sides
)
"""

KEYED_SNAPSHOTS_SQL = CLEAN_LINES_SQL + r"""
, bounds AS (
  SELECT src_path, any_value(ticker) AS ticker,
         min(label) FILTER (WHERE side = 'last') AS lo_last, max(label) FILTER (WHERE side = 'last') AS hi_last,
         min(label) FILTER (WHERE side = 'ask') AS lo_ask, max(label) FILTER (WHERE side = 'ask') AS hi_ask,
         min(label) FILTER (WHERE side = 'bid') AS lo_bid, max(label) FILTER (WHERE side = 'bid') AS hi_bid
  FROM lines GROUP BY src_path
),
padded AS (
  SELECT *, least(lo_last, date_trunc('day', lo_last) + INTERVAL 9 HOUR + INTERVAL 30 MINUTE) AS gs,
            greatest(hi_last, date_trunc('day', lo_last) + INTERVAL 16 HOUR) AS ge
  FROM bounds WHERE lo_last IS NOT NULL
),
grid AS (
  SELECT DISTINCT src_path, ticker, label FROM (
    SELECT src_path, ticker, unnest(generate_series(gs, ge, INTERVAL 10 SECOND)) AS label FROM padded
    UNION ALL
    SELECT src_path, ticker, unnest(generate_series(lo_ask, hi_ask, INTERVAL 10 SECOND)) FROM padded WHERE lo_ask IS NOT NULL
    UNION ALL
    SELECT src_path, ticker, unnest(generate_series(lo_bid, hi_bid, INTERVAL 10 SECOND)) FROM padded WHERE lo_bid IS NOT NULL
  )
),
b_price AS (SELECT src_path, label, arg_max(value, ord) AS v FROM lines WHERE side = 'last' AND value IS NOT NULL GROUP BY ALL),
b_volume AS (SELECT src_path, label, arg_max(running, ord) AS v FROM lines WHERE side = 'last' AND running IS NOT NULL GROUP BY ALL),
b_ask AS (SELECT src_path, label, arg_max(value, ord) AS v FROM lines WHERE side = 'ask' AND value IS NOT NULL GROUP BY ALL),
b_ask_size AS (SELECT src_path, label, arg_max(running, ord) AS v FROM lines WHERE side = 'ask' AND running IS NOT NULL GROUP BY ALL),
b_bid AS (SELECT src_path, label, arg_max(value, ord) AS v FROM lines WHERE side = 'bid' AND value IS NOT NULL GROUP BY ALL),
b_bid_size AS (SELECT src_path, label, arg_max(running, ord) AS v FROM lines WHERE side = 'bid' AND running IS NOT NULL GROUP BY ALL),
f_price AS (SELECT src_path, arg_min(v, label) AS v FROM b_price GROUP BY ALL),
f_volume AS (SELECT src_path, arg_min(v, label) AS v FROM b_volume GROUP BY ALL),
f_ask AS (SELECT src_path, arg_min(v, label) AS v FROM b_ask GROUP BY ALL),
f_ask_size AS (SELECT src_path, arg_min(v, label) AS v FROM b_ask_size GROUP BY ALL),
f_bid AS (SELECT src_path, arg_min(v, label) AS v FROM b_bid GROUP BY ALL),
f_bid_size AS (SELECT src_path, arg_min(v, label) AS v FROM b_bid_size GROUP BY ALL)
SELECT g.src_path, g.label, g.ticker,
       coalesce(p.v, fp.v) AS price, coalesce(vo.v, fv.v) AS volume,
       coalesce(a.v, fa.v) AS ask, coalesce(az.v, faz.v) AS ask_size,
       coalesce(bi.v, fb.v) AS bid, coalesce(bz.v, fbz.v) AS bid_size
FROM grid g
ASOF LEFT JOIN b_price p ON g.src_path = p.src_path AND g.label >= p.label
ASOF LEFT JOIN b_volume vo ON g.src_path = vo.src_path AND g.label >= vo.label
ASOF LEFT JOIN b_ask a ON g.src_path = a.src_path AND g.label >= a.label
ASOF LEFT JOIN b_ask_size az ON g.src_path = az.src_path AND g.label >= az.label
ASOF LEFT JOIN b_bid bi ON g.src_path = bi.src_path AND g.label >= bi.label
ASOF LEFT JOIN b_bid_size bz ON g.src_path = bz.src_path AND g.label >= bz.label
LEFT JOIN f_price fp ON g.src_path = fp.src_path
LEFT JOIN f_volume fv ON g.src_path = fv.src_path
LEFT JOIN f_ask fa ON g.src_path = fa.src_path
LEFT JOIN f_ask_size faz ON g.src_path = faz.src_path
LEFT JOIN f_bid fb ON g.src_path = fb.src_path
LEFT JOIN f_bid_size fbz ON g.src_path = fbz.src_path
"""

# Snapshots as stored in market_tick.
MARKET_SNAPSHOTS_SQL = f"""
SELECT ticker, strftime(label, '%Y-%m-%d') AS date, strftime(label, '%H:%M:%S') AS time,
       price, volume, ask, ask_size, bid, bid_size
FROM ({KEYED_SNAPSHOTS_SQL})
"""


def bars_sql(width_seconds: int = 60) -> str:
    """Right-closed bars of ``width_seconds`` over the snapshots of each file."""
    w = int(width_seconds) * 1_000_000
    return f"""
WITH s AS ({KEYED_SNAPSHOTS_SQL}),
m AS (
  SELECT *, make_timestamp(((epoch_us(label) + {w - 1}) // {w}) * {w}) AS bar FROM s
),
agg AS (
  SELECT src_path, any_value(ticker) AS ticker, bar,
         arg_min(price, label) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         arg_max(price, label) FILTER (WHERE price IS NOT NULL) AS close,
         arg_max(volume, label) FILTER (WHERE volume IS NOT NULL) AS volume
  FROM m GROUP BY src_path, bar
),
span AS (SELECT src_path, any_value(ticker) AS ticker, min(bar) AS lo, max(bar) AS hi FROM agg GROUP BY ALL),
bar_grid AS (
  SELECT src_path, ticker, unnest(generate_series(lo, hi, INTERVAL {int(width_seconds)} SECOND)) AS bar FROM span
),
joined AS (
  SELECT g.src_path, g.ticker, g.bar, a.open, a.high, a.low, a.close, a.volume
  FROM bar_grid g LEFT JOIN agg a ON a.src_path = g.src_path AND a.bar = g.bar
)
SELECT ticker, strftime(bar, '%Y-%m-%d') AS date, strftime(bar, '%H:%M:%S') AS time,
       last_value(open IGNORE NULLS) OVER w AS open,
       last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM joined
WINDOW w AS (PARTITION BY src_path ORDER BY bar ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# One-minute bars as stored in ohlc.
OHLC_BARS_SQL = bars_sql(60)

# Five-minute bars.
BARS_5MIN_SQL = bars_sql(300)
