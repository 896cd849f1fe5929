"""Reading landed lines, the first cleaning steps, and the store's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.ticks_fixture import MAIN_FILE, day, raw_frame
from ticksmith.jobs import orders, storage
from ticksmith.plans import loading
from ticksmith.plans import tick_steps as steps
from ticksmith.plans.store import TickStore
from ticksmith.sources.tables import read_table, read_ticks

# Made up for the test: a clock one hour slow, an impossible time and a missing type.
SLOW_FILE = [
    (day("08:30:05.25"), "TRADE", 50.0, 1),
    (day("24:00:00"), "TRADE", 51.0, 2),
    (day("15:00:00"), None, None, None),
]


def test_lines_are_bound_by_name(spark, tmp_path):
    raw = raw_frame(spark, {"AAA": MAIN_FILE})
    shuffled = raw.select(*reversed(raw.columns)).withColumn("note", F.lit("x"))
    shuffled.write.parquet(f"{tmp_path}/raw_ticks.parquet")
    got = read_ticks(spark, str(tmp_path))
    assert got.columns == raw.columns
    assert got.exceptAll(raw).count() == 0 and got.count() == len(MAIN_FILE)


def test_scan_takes_the_first_delivery_and_drops_no_line(spark):
    later = raw_frame(spark, {"BBB": MAIN_FILE}, arrival=dt.datetime(2020, 4, 14, 8, 0, 0))
    rows = steps.scan_tick_files(raw_frame(spark, {"BBB": SLOW_FILE}).unionByName(later)).orderBy("seq").collect()
    path = "data/BBB/2020-04-13.csv"
    assert [tuple(r) for r in rows] == [
        (path, "BBB", 0, dt.datetime(2020, 4, 13, 8, 30, 5, 250_000), "TRADE", 50.0, 1),
        (path, "BBB", 1, None, "TRADE", 51.0, 2),
        (path, "BBB", 2, dt.datetime(2020, 4, 13, 15, 0, 0), None, None, None),
    ]


def test_columns_are_renamed_and_no_line_is_dropped(spark):
    got = steps.normalize_columns(raw_frame(spark, {"BBB": SLOW_FILE}))
    assert got.columns == ["src_path", "arrived_at", "seq", "timestamp", "type", "price", "size"]
    rows = [tuple(r)[2:] for r in got.orderBy("seq").collect()]
    assert rows == [(i, *line) for i, line in enumerate(SLOW_FILE)]


def test_date_and_time_texts_follow_the_clock_rule(spark):
    rows = steps.split_date_time(raw_frame(spark, {"BBB": SLOW_FILE})).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "2020-04-13", "09:30:05"), (2, "2020-04-13", "16:00:00")]


def test_a_replay_of_ticks_adds_nothing(spark, tmp_path):
    store = TickStore(spark, str(tmp_path / "store"))
    store.create("tick_data")
    slow, main = raw_frame(spark, {"BBB": SLOW_FILE}), raw_frame(spark, {"AAA": MAIN_FILE})
    for raw, total in ((slow, 1), (slow, 1), (main, 10), (main.unionByName(slow), 10)):
        loading.store_tick_data(raw, store)
        assert store.read("tick_data").count() == total
    # A clock that the rule moves past midnight still finds the date it was stored under.
    night = [(day("08:00:00"), "TRADE", 1.0, 1), (day("23:30:00"), "TRADE", 2.0, 1)]
    for _ in range(2):
        loading.store_tick_data(raw_frame(spark, {"CCC": night}), store)
        dates = store.read("tick_data").where("ticker = 'CCC'").orderBy("date").collect()
        assert [r.date for r in dates] == ["2020-04-13", "2020-04-14"]


def test_tables_are_listed_as_stored(spark, small_dir):
    rows = storage.create_tables(spark, small_dir).collect()
    assert len({r.table_name for r in rows}) == 8
    keys = {(r.table_name, r.column_name): r.key_position for r in rows if r.key_position}
    assert [keys["market_tick", c] for c in ("ticker", "date", "time")] == [1, 2, 3]
    assert keys["trades", "trade_id"] == 1 and not any(table == "tick_data" for table, _ in keys)
    assert {(r.table_name, r.column_name) for r in rows if r.partitioned} == {
        (t, "date") for t in ("tick_data", "market_tick", "ohlc", "trades")
    }


def test_seeded_orders_continue_the_stored_ids(spark, small_dir):
    last = read_table(spark, small_dir, "trades").agg(F.max("trade_id")).first()[0]
    got = orders.seed_trades(spark, small_dir, count=500, seed=3)
    assert sorted(r.trade_id for r in got.select("trade_id").collect()) == list(range(last + 1, last + 501))
