"""Reference SQL (DuckDB dialect) for the order jobs over views named after the
landed tables; used by the test suite as an oracle."""

CALENDAR_SLOTS_SQL = """
SELECT 'date' AS kind, (row_number() OVER (ORDER BY d) - 1)::INT AS pos, strftime(d, '%Y-%m-%d') AS value
FROM (SELECT unnest(generate_series(DATE '2019-10-08', DATE '2020-04-24', INTERVAL 1 DAY)) AS d)
UNION ALL
SELECT 'time', (row_number() OVER (ORDER BY t) - 1)::INT, strftime(t, '%H:%M:%S')
FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01 09:30:00', TIMESTAMP '2000-01-01 16:00:00', INTERVAL 10 SECOND)) AS t)
"""


def _draw(field: str, n: int, seed: int = 42) -> str:
    return f"(('0x' || substr(md5('{seed}:' || i::VARCHAR || ':{field}'), 1, 8))::BIGINT % {n})"


GENERATE_ORDERS_SQL = f"""
SELECT i AS row_id, 1000::BIGINT AS trader_id, 1000::BIGINT AS algorithm_id,
       ['AAPL', 'MSFT', 'ADBE', 'BIIB', 'MMM', 'COST', 'CVS'][{_draw('ticker', 7)} + 1] AS ticker,
       ['MKT', 'LMT'][{_draw('order_type', 2)} + 1] AS order_type,
       (100 + {_draw('price', 300)})::DOUBLE AS price,
       [50, 100, 150, 200, -50, -100, -150, -200][{_draw('size', 8)} + 1]::BIGINT AS size,
       strftime(DATE '2019-10-08' + {_draw('date', 200)}::INT, '%Y-%m-%d') AS date,
       strftime(TIMESTAMP '2000-01-01 09:30:00' + to_seconds({_draw('time', 2341)} * 10), '%H:%M:%S') AS time
FROM (SELECT unnest(range((SELECT count(*) FROM trades))) AS i)
"""

ASSIGN_IDS_SQL = """
SELECT request_no, (coalesce((SELECT max(trade_id) FROM trades), 0) + row_number() OVER (ORDER BY request_no))::BIGINT AS trade_id
FROM (SELECT DISTINCT request_no FROM order_requests)
"""

EXPORT_ORDERS_CSV_SQL = "SELECT * FROM trades"
