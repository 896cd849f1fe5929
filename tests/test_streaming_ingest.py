"""The streaming sinks on micro-batches built by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ticksmith.plans import loading
from ticksmith.plans.store import TickStore
from ticksmith.session import new_run_dir
from ticksmith.sources.tables import read_table

LINES = "src_path string, line_no long, times string, type string, value double, size long, condcode string, arrived_at timestamp_ntz"


def lines_of(path: str, arrived: int, *times: str) -> list[tuple]:
    return [(path, i, t, "TRADE", 10.0 + i, 5, None, dt.datetime(2023, 2, arrived)) for i, t in enumerate(times)]


def test_a_batch_reads_only_the_stored_dates_it_touches(spark, small_dir, monkeypatch):
    store = TickStore(spark, new_run_dir(spark, "prune-test"))
    store.create("market_tick")
    seen = []
    known = loading.spans.holding_stored
    monkeypatch.setattr(loading.spans, "holding_stored", lambda *a: seen.append(a[-1]) or known(*a))
    for month in ("01", "02"):
        raw = read_table(spark, small_dir, "raw_ticks").where(f"src_path like '%/2023-{month}-0%'")
        loading.append_snapshots(raw, read_table(spark, small_dir, "tickers"), store)
    plan = seen[1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
