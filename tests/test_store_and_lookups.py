"""Store layout, whole-batch appends and session lookups on hand-made files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.ticks_fixture import MAIN_FILE, raw_frame
from ticksmith.plans import loading
from ticksmith.plans import tick_steps as steps
from ticksmith.plans.snapshots import CleaningOptions
from ticksmith.plans.store import TickStore


def _store(spark, tmp_path, *tables):
    store = TickStore(spark, str(tmp_path / "store"))
    for t in tables:
        store.create(t)
    return store


def test_append_twice_keeps_one_copy(spark, tmp_path):
    store = _store(spark, tmp_path, "market_tick", "ohlc")
    first = raw_frame(spark, {"AAA": MAIN_FILE})
    later = raw_frame(spark, {"AAA": MAIN_FILE}, arrival=dt.datetime(2020, 4, 14, 8, 0, 0))
    tickers = spark.createDataFrame([("AAA",)], "ticker_name string")
    dec = loading.append_snapshots(first.unionByName(later), tickers, store)
    got = {(r.arrived_at.day, r.accepted, r.reason) for r in dec.collect()}
    assert got == {(13, True, None), (14, False, "stored_key")}
    assert store.read("market_tick").count() == 2341
    # A rerun adds nothing: every key is already stored.
    loading.append_snapshots(first, tickers, store)
    assert store.read("market_tick").count() == 2341


def test_only_earliest_deliveries_are_laid_out_when_asked(spark, tmp_path):
    store = _store(spark, tmp_path, "ohlc")
    first = raw_frame(spark, {"AAA": MAIN_FILE})
    later = raw_frame(spark, {"AAA": MAIN_FILE[:2], "BBB": MAIN_FILE}, arrival=dt.datetime(2020, 4, 14, 8, 0, 0))
    landed = first.unionByName(later)
    chosen = loading.Deliveries(landed, store, CleaningOptions(which="earliest")).ranges
    assert {(r.ticker, r.arrived_at.day) for r in chosen.collect()} == {("AAA", 13), ("BBB", 14)}
    loading.store_files(landed, store, "ohlc")
    assert sorted(store.read("ohlc").collect()) == sorted(steps.ohlc_bars(landed).select(*store.read("ohlc").columns).collect())


def test_unlisted_ticker_is_rejected(spark, tmp_path):
    store = _store(spark, tmp_path, "market_tick")
    raw = raw_frame(spark, {"AAA": MAIN_FILE, "BBB": MAIN_FILE})
    tickers = spark.createDataFrame([("AAA",), ("bbb",)], "ticker_name string")
    dec = {r.src_path: r.reason for r in loading.append_snapshots(raw, tickers, store).collect()}
    assert dec == {"data/AAA/2020-04-13.csv": None, "data/BBB/2020-04-13.csv": "unlisted_ticker"}
    assert {r.ticker for r in store.read("market_tick").select("ticker").distinct().collect()} == {"AAA"}


def test_store_tick_data_replay_adds_nothing(spark, tmp_path):
    store = _store(spark, tmp_path, "tick_data")
    raw = raw_frame(spark, {"AAA": MAIN_FILE})
    loading.store_tick_data(raw, store)
    loading.store_tick_data(raw, store)
    t = store.read("tick_data")
    assert t.count() == 9  # the OTHER line is not stored
    assert t.where(F.col("type") == "last").count() == 6
