"""Overlaps of deliveries told from label ranges, against sets of labels."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.ticks_fixture import MAIN_FILE, day, raw_frame
from ticksmith.operators import spans
from ticksmith.plans import loading
from ticksmith.plans.store import TickStore
from ticksmith.session import new_run_dir

START = dt.datetime(2023, 1, 2, 23, 58)


def at(i: int) -> dt.datetime:
    return START + dt.timedelta(seconds=10 * i)


def test_parts_and_counts_equal_sets_of_labels(spark):
    """Three ranges a batch, some absent, some apart, so that spans have holes; they cross midnight."""
    rng, rows, labels = random.Random(8), [], {}
    for i in range(60):
        ranges = [(a, a + rng.randrange(6)) if rng.random() < 0.7 or j == 0 else None for j, a in enumerate(rng.choices(range(40), k=3))]
        labels[i] = (f"g{i % 3}", {x for r in ranges if r for x in range(r[0], r[1] + 1)})
        rows.append((i, f"g{i % 3}", *[at(x) if r else None for r in ranges for x in (r or (0, 0))]))
    table = spark.createDataFrame(rows, "id int, g string, " + ", ".join(f"{e}{j} timestamp_ntz" for j in range(3) for e in ("lo", "hi")))
    batches = table.select("id", "g", spans.merged([(f"lo{j}", f"hi{j}") for j in range(3)], 10).alias("spans"))
    counts = {r.id: r.n for r in batches.select("id", spans.label_count("spans", 10).alias("n")).collect()}
    assert counts == {i: len(own) for i, (_, own) in labels.items()}
    held = defaultdict(dict)
    for r in spans.parts(batches, ["id"], "g", 10).collect():
        held[r.id][r.part] = r.labels
    for a, (group, own) in labels.items():
        for b, (other, theirs) in labels.items():
            shared = len(own & theirs) if group == other else 0
            common = held[a].keys() & held[b].keys() if group == other else ()
            assert sum(held[a][part] for part in common) == shared
    stored = spark.createDataFrame([("g0", at(12)), ("g2", at(20))], "g string, t timestamp_ntz")
    keys = stored.select("g", F.date_format("t", "yyyy-MM-dd").alias("date"), F.date_format("t", "HH:mm:ss").alias("time"))
    known = {r.id for r in spans.holding_stored(batches, ["id"], "g", keys).collect()}
    assert known == {i for i, (g, own) in labels.items() if (g == "g0" and 12 in own) or (g == "g2" and 20 in own)}


def test_shared_snapshot_keys_are_counted(spark):
    """The second delivery has one more stretch of quotes after the close, apart from the rest."""
    late = [*MAIN_FILE, (day("17:00:00"), "BID", 100.0, 1), (day("17:01:00"), "BID", 100.0, 1)]
    first = raw_frame(spark, {"AAA": MAIN_FILE, "BBB": MAIN_FILE})
    again = raw_frame(spark, {"AAA": late}, arrival=dt.datetime(2020, 4, 14))
    third = raw_frame(spark, {"AAA": late}, arrival=dt.datetime(2020, 4, 15))
    found = loading.check_snapshot_keys(first.unionByName(again).unionByName(third)).collect()
    longer = loading.Deliveries(third, TickStore(spark, new_run_dir(spark, "spans"))).ranges.select(spans.label_count("spans", 10)).first()[0]
    assert sorted((r.arrived_at.day, r.reason, r["keys"]) for r in found) == [(14, "stored_key", 2341), (15, "stored_key", longer)]


def test_rows_stored_equal_the_ranges_and_a_rerun_adds_nothing(spark):
    """Quotes long after the trades leave a hole in the grid, in which bars copy the last one."""
    store = TickStore(spark, new_run_dir(spark, "hole"))
    store.create("market_tick")
    store.create("ohlc")
    raw = raw_frame(spark, {"AAA": [(day("10:00:00"), "TRADE", 5.0, 1), (day("17:00:00"), "ASK", 5.0, 1), (day("17:00:10"), "ASK", 5.1, 1)]})
    tickers = spark.createDataFrame([("AAA",)], "ticker_name string")
    for _ in range(2):
        outcome = loading.clean_ticks(raw, tickers, store).first()
        assert store.read("market_tick").count() == 2341 + 2 and store.read("ohlc").count() == 391 + 61
    assert outcome.outcome == "duplicate"
