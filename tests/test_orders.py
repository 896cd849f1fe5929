"""Order generation, ids, validation and CSV round trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.ids import consecutive_index
from ticksmith.plans import orders

TRADES = (
    "trade_id bigint, trader_id bigint, algorithm_id bigint, ticker string, order_type string, "
    "price double, size bigint, date string, time string"
)
REQUESTS = (
    "request_no bigint, submitted_at timestamp_ntz, trader_id bigint, algorithm_id bigint, ticker string, "
    "order_type string, price double, size bigint, date string, time string"
)
T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def test_generated_orders_do_not_depend_on_partitioning(spark):
    a = orders.generate_orders(spark, 5000, seed=7)
    b = orders.generate_orders(spark, 5000, seed=7).repartition(13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    row = a.where("row_id = 0").first()
    assert row.ticker in orders.ORDER_TICKERS and row.size in orders.ORDER_SIZES
    assert 100 <= row.price <= 399 and row.date >= "2019-10-08" and "09:30:00" <= row.time <= "16:00:00"


def test_draws_are_uniform_within_five_standard_errors(spark):
    n = 100_000
    df = orders.generate_orders(spark, n, seed=3)
    for field, k in [("ticker", 7), ("order_type", 2), ("size", 8), ("date", 200), ("time", 2341)]:
        counts = [r["count"] for r in df.groupBy(field).count().collect()]
        assert len(counts) == k, field
        p = 1 / k
        sd = math.sqrt(n * p * (1 - p))
        assert all(abs(c - n * p) <= 5 * sd for c in counts), field
    pairs = [r["count"] for r in df.groupBy("ticker", "size").count().collect()]
    p = 1 / 56
    assert len(pairs) == 56 and all(abs(c - n * p) <= 5 * math.sqrt(n * p * (1 - p)) for c in pairs)


def test_uniform_draw_from_table_column(spark):
    # Made-up symbols with a null and a repeated value.
    names = spark.createDataFrame([("AA",), ("BB",), ("BB",), (None,), ("cc",)], "ticker_name string")
    got = orders.uniform_draw_from_column(names, "ticker_name", 30_000, seed=1)
    counts = {r.value: r["count"] for r in got.groupBy("value").count().collect()}
    assert set(counts) == {"AA", "BB", "cc"}
    assert all(abs(c - 10_000) <= 5 * math.sqrt(30_000 * (1 / 3) * (2 / 3)) for c in counts.values())


def test_calendar_slots(spark):
    rows = orders.calendar_slots(spark).collect()
    dates = [r.value for r in rows if r.kind == "date"]
    times = [r.value for r in rows if r.kind == "time"]
    assert (len(dates), dates[0], dates[-1]) == (200, "2019-10-08", "2020-04-24")
    assert (len(times), times[0], times[1], times[-1]) == (2341, "09:30:00", "09:30:10", "16:00:00")


def test_consecutive_index_matches_sorted_order(spark):
    df = spark.range(0, 10_000, 3).select((F.col("id") * 7 % 10_001).alias("k")).repartition(9)
    got = consecutive_index(df, ["k"], "i", start=5).orderBy("k").collect()
    assert [r.i for r in got] == list(range(5, 5 + len(got)))


def _request(no, trader, algo, ticker="AAA"):
    return (no, T0 + dt.timedelta(seconds=no), trader, algo, ticker, "MKT", 100.0, 50, "2023-01-03", "10:00:00")


def test_append_trades_rejects_whole_batch_on_missing_reference(spark):
    traders = spark.createDataFrame([(1000,)], "trader_id bigint")
    algos = spark.createDataFrame([(1000,)], "algorithm_id bigint")
    trades = spark.createDataFrame([(7, 1000, 1000, "AAA", "MKT", 1.0, 1, "2023-01-01", "10:00:00")], TRADES)
    good = spark.createDataFrame([_request(2, 1000, None), _request(1, None, 1000, "UNLISTED")], REQUESTS)
    status, rows = orders.append_trades(good.unionByName(good), trades, traders, algos)
    assert sorted((r.request_no, r.trade_id, r.status) for r in status.collect()) == [(1, 8, "stored"), (2, 9, "stored")]
    assert rows.count() == 2
    bad = spark.createDataFrame([_request(1, 9999, 1000), _request(2, 1000, 1000), _request(3, 9999, 9999)], REQUESTS)
    status, rows = orders.append_trades(bad, trades, traders, algos)
    got = {r.request_no: (r.trade_id, r.status, r.reason) for r in status.collect()}
    assert rows is None
    assert got == {
        1: (None, "violation", "missing_trader"),
        2: (None, "batch_rejected", None),
        3: (None, "violation", "missing_trader,missing_algorithm"),
    }


def test_assign_ids_start_at_one_when_empty(spark):
    trades = spark.createDataFrame([], TRADES)
    reqs = spark.createDataFrame([_request(5, 1, 1), _request(3, 1, 1), _request(5, 1, 1)], REQUESTS)
    got = sorted((r.request_no, r.trade_id) for r in orders.assign_ids(reqs, trades).collect())
    assert got == [(3, 1), (5, 2)]


def test_apply_defaults(spark):
    names = spark.createDataFrame([(1003, 1000, "b"), (1001, None, None)], "algorithm_id bigint, portfolio_id bigint, algorithm_name string")
    stored = spark.createDataFrame([(1005,)], "algorithm_id bigint")
    got = {r.algorithm_id: r for r in orders.apply_defaults(names, stored).collect()}
    assert set(got) == {1006, 1007}
    assert got[1006].algorithm_name is None and got[1007].algorithm_name == "b"
    r = got[1007]
    assert (r.total_profit, r.is_deleted, r.date_stopped) == (0.0, 0, None)
    assert r.date_created == r.update_on == got[1006].date_created
    empty = spark.createDataFrame([], "algorithm_id bigint")
    assert {x.algorithm_id for x in orders.apply_defaults(names, empty).collect()} == {1000, 1001}


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up orders with awkward text: spaces, commas, quotes, line breaks, empty and null.
    rows = [
        (1, None, 2, " AAA ", 'L"MT', 1.5, -50, "2023-01-03", "9:30:00"),
        (2, 3, None, "B,B", "MK\nT", None, None, "", None),
        (3, 4, 5, None, "", 0.0, 0, "2023-01-04", "16:00:00"),
    ]
    df = spark.createDataFrame(rows, TRADES)
    back = orders.export_csv(df, str(tmp_path / "out"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ids_are_complete_on_wide_rows(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("a"), F.lit("text").alias("b"))
        got = consecutive_index(rows, ["k"], "i", start=1)
        assert got.agg(F.count("i"), F.countDistinct("i"), F.min("i"), F.max("i")).first() == (1_000_000, 1_000_000, 1, 1_000_000)
        assert got.select("i", "b").distinct().count() == 1_000_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
