"""ticksmith: market tick cleaning, storage and order seeding as Spark DataFrame jobs.

Raw trade and quote lines become gap-filled 10-second snapshots and right-closed
one-minute OHLC bars, with the one-hour clock rule and optional price filters;
results are validated and appended to partitioned tables that serve ticker and
session lookups; reproducible synthetic orders are generated as a distributed
source. Every operator is a ``DataFrame -> DataFrame`` function that runs over
all tickers and days at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
