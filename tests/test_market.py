"""Orders at market, portfolio values, sector returns and store extension on small tables."""

from __future__ import annotations

import datetime as dt

from tests.ticks_fixture import EDGE_FILES, MAIN_FILE, raw_frame
from ticksmith.plans import loading
from ticksmith.plans import tick_steps as steps
from ticksmith.plans.store import TickStore

SNAPSHOTS = "ticker string, date string, time string, price double, ask double, bid double"
DAY, NEXT_DAY = "2020-04-13", "2020-04-14"


def _market(spark):
    return spark.createDataFrame(
        [
            ("AAA", DAY, "09:30:00", 10.0, 11.0, 9.0),
            ("AAA", DAY, "09:30:10", 12.0, None, 9.5),
            ("AAA", DAY, "17:05:00", None, 14.0, 13.0),
            ("AAA", NEXT_DAY, "09:30:00", 20.0, None, None),
        ],
        SNAPSHOTS,
    )


def _store(spark, path):
    store = TickStore(spark, str(path))
    for table in ("market_tick", "ohlc"):
        store.open(table)
    return store


def test_extending_a_store_adds_what_it_lacks_once(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    tickers = spark.createDataFrame([("AAA",), ("BBB",)], "ticker_name string")
    first = raw_frame(spark, {"AAA": MAIN_FILE})
    later = raw_frame(spark, {"AAA": MAIN_FILE, "BBB": MAIN_FILE}, arrival=dt.datetime(2020, 4, 15))
    # A run that stopped after its first write: snapshots are stored, bars are not.
    loading.append_snapshots(first, tickers, store)
    loading.extend_store(first, tickers, store)
    assert (store.read("market_tick").count(), store.read("ohlc").count()) == (2341, 391)
    added = loading.extend_store(later, tickers, _store(spark, tmp_path / "store"))
    assert {r.ticker for r in added.select("ticker").distinct().collect()} == {"BBB"} and added.count() == 2341
    assert loading.extend_store(later, tickers, store).count() == 0
    assert (store.read("market_tick").count(), store.read("ohlc").count()) == (2 * 2341, 2 * 391)


def test_a_repeated_job_stores_and_quarantines_nothing_twice(spark, tmp_path):
    store, bad = _store(spark, tmp_path / "store"), str(tmp_path / "bad")
    tickers = spark.createDataFrame([("AAA",)], "ticker_name string")
    raw = raw_frame(spark, {"AAA": MAIN_FILE, "BBB": EDGE_FILES["BBB"], "DDD": EDGE_FILES["DDD"]})
    first = {r.ticker: (r.outcome, r.snapshot_rows, r.dropped_lines) for r in loading.clean_ticks(raw, tickers, store, None, bad).collect()}
    assert first == {"AAA": ("stored", 2341, 1), "BBB": ("unlisted", 0, 0), "DDD": ("no_trades", 0, 0)}
    again = {r.ticker: r.outcome for r in loading.clean_ticks(raw, tickers, store, None, bad).collect()}
    assert again == {"AAA": "duplicate", "BBB": "duplicate", "DDD": "no_trades"}
    assert (spark.read.parquet(bad).count(), store.read("market_tick").count()) == (1, 2341)


def test_outcomes_judge_snapshots_and_bars_apart(spark, tmp_path):
    raw = raw_frame(spark, {"AAA": MAIN_FILE, "BBB": MAIN_FILE, "DDD": EDGE_FILES["DDD"]})
    raw = raw.unionByName(raw_frame(spark, {"AAA": MAIN_FILE}, arrival=dt.datetime(2020, 4, 15)))
    found = loading.delivery_outcomes(raw, spark.createDataFrame([("AAA",)], "ticker_name string"), _store(spark, tmp_path / "store"))
    assert {(r.ticker, r.arrived_at.day, r.snapshots, r.snapshot_rows, r.bars, r.bar_rows) for r in found.collect()} == {
        ("AAA", 13, "stored", 2341, "stored", 391),
        ("AAA", 15, "stored_key", 2341, "stored_key", 391),
        ("BBB", 13, "unlisted", 2341, "stored", 391),
        ("DDD", 13, "no_trades", 0, "no_trades", 0),
    }


def test_align_and_fill_steps(spark):
    raw = raw_frame(spark, {"AAA": MAIN_FILE})
    at = {r.label.time(): r for r in steps.align_sides(raw).collect()}
    assert (at[dt.time(9, 30, 20)].price, at[dt.time(9, 30, 20)].ask, at[dt.time(9, 30, 20)].bid) == (101.0, 101.5, None)
    # Asks end at 09:31:00; alignment leaves later labels empty, the forward fill carries on.
    assert at[dt.time(9, 31, 10)].ask is None
    filled = {r.label.time(): r for r in steps.forward_fill(raw).collect()}
    assert filled[dt.time(9, 31, 10)].ask == 100.0 and filled[dt.time(9, 30)].price is None
    changed = {r.label.time(): r.price for r in steps.backward_fill(raw).collect()}
    assert changed == {dt.time(9, 30): 101.0, dt.time(9, 30, 10): 101.0, dt.time(9, 30, 20): 101.0}
