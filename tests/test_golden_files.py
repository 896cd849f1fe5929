"""Hand-derived expectations for small tick files: boundaries, ties, nulls, clock rule."""

from __future__ import annotations

import pytest

from tests.ticks_fixture import EDGE_FILES, MAIN_FILE, raw_frame
from ticksmith.plans import tick_steps as steps

SNAP = ["price", "volume", "ask", "ask_size", "bid", "bid_size"]
BAR = ["open", "high", "low", "close", "volume"]


def _by_time(df, ticker):
    return {r["time"]: r for r in df.where(df.ticker == ticker).collect()}


@pytest.fixture(scope="module")
def golden(spark):
    raw = raw_frame(spark, {"AAA": MAIN_FILE, **EDGE_FILES})
    snaps = steps.market_snapshots(raw).cache()
    bars = steps.ohlc_bars(raw).cache()
    return raw, snaps, bars


def test_main_file_snapshots(golden):
    _, snaps, _ = golden
    s = _by_time(snaps, "AAA")
    assert len(s) == 2341
    expect = {
        "09:30:00": (101.0, 35, 101.5, 3, 100.5, 4),
        "09:30:40": (101.0, 35, 101.5, 3, 100.5, 4),
        "09:30:50": (99.5, 60, 101.5, 3, 100.5, 4),
        "09:31:00": (99.5, 60, 100.0, 5, 100.5, 4),
        "09:31:10": (102.0, 100, 100.0, 5, 100.5, 4),
        "16:00:00": (102.0, 100, 100.0, 5, 100.5, 4),
    }
    for t, vals in expect.items():
        assert tuple(s[t][c] for c in SNAP) == vals, t


def test_main_file_bars(golden):
    _, _, bars = golden
    b = _by_time(bars, "AAA")
    assert len(b) == 391
    assert tuple(b["09:30:00"][c] for c in BAR) == (101.0, 101.0, 101.0, 101.0, 35)
    assert tuple(b["09:31:00"][c] for c in BAR) == (101.0, 101.0, 99.5, 99.5, 60)
    assert tuple(b["09:32:00"][c] for c in BAR) == (102.0, 102.0, 102.0, 102.0, 100)
    assert tuple(b["16:00:00"][c] for c in BAR) == (102.0, 102.0, 102.0, 102.0, 100)


def test_clock_shift(golden):
    _, snaps, bars = golden
    s, b = _by_time(snaps, "BBB"), _by_time(bars, "BBB")
    assert (len(s), len(b)) == (2341, 391)
    assert tuple(b["16:00:00"][c] for c in BAR) == (50.0, 51.0, 50.0, 51.0, 3)
    assert s["10:00:00"]["ask"] is None and s["10:00:00"]["bid"] is None


def test_no_shift_at_open_and_no_trim(golden):
    _, snaps, bars = golden
    s, b = _by_time(snaps, "CCC"), _by_time(bars, "CCC")
    assert (len(s), len(b)) == (2344, 392)
    assert tuple(b["16:01:00"][c] for c in BAR) == (20.0, 21.0, 20.0, 21.0, 2)


def test_quote_only_and_header_only_files_give_nothing(golden):
    _, snaps, bars = golden
    assert snaps.where("ticker = 'DDD'").count() == 0
    assert bars.where("ticker = 'DDD'").count() == 0


def test_hole_in_grid(golden):
    _, snaps, bars = golden
    s, b = _by_time(snaps, "EEE"), _by_time(bars, "EEE")
    assert (len(s), len(b)) == (2342, 394)
    for t in ("16:00:00", "16:01:00", "16:02:00"):
        assert tuple(b[t][c] for c in BAR) == (10.0, 12.0, 10.0, 12.0, 2), t
    assert tuple(b["16:03:00"][c] for c in BAR) == (12.0, 12.0, 12.0, 12.0, 2)


def test_still_early_after_one_shift(golden):
    _, snaps, bars = golden
    s = _by_time(snaps, "FFF")
    assert (len(s), bars.where("ticker = 'FFF'").count()) == (2521, 421)
    assert min(s) == "09:00:00"


def test_last_non_null_per_column(golden):
    _, snaps, _ = golden
    s = _by_time(snaps, "HHH")
    assert len(s) == 2341
    assert (s["09:30:10"]["price"], s["09:30:10"]["volume"]) == (31.0, 3)


def test_out_of_time_order(golden):
    _, snaps, _ = golden
    s = _by_time(snaps, "III")
    assert len(s) == 2341
    assert (s["09:30:10"]["price"], s["09:30:10"]["volume"]) == (40.0, 3)
    assert (s["09:30:20"]["price"], s["09:30:20"]["volume"]) == (40.0, 3)
    assert (s["09:30:30"]["price"], s["09:30:30"]["volume"]) == (41.0, 1)


def test_intermediate_steps_agree_with_snapshots(golden):
    raw, snaps, _ = golden
    pad = {r.src_path: r for r in steps.pad_to_open(raw).collect()}
    assert pad["data/AAA/2020-04-13.csv"].pad_rows == 2
    close = {r.src_path: r for r in steps.pad_to_close(raw).collect()}
    assert close["data/CCC/2020-04-13.csv"].pad_rows == 0
    offs = {r.src_path: r for r in steps.session_offsets(raw).collect()}
    assert offs["data/CCC/2020-04-13.csv"].close_steps == -3
    skipped = {r.src_path for r in steps.quote_only_files(raw).collect()}
    assert skipped == {"data/DDD/2020-04-13.csv"}
    shifted = {r.src_path for r in steps.shifted_files(raw).collect()}
    assert shifted == {"data/BBB/2020-04-13.csv", "data/FFF/2020-04-13.csv"}


def test_quote_only_files_are_found_without_shuffling_lines(golden, capsys):
    steps.quote_only_files(golden[0]).explain()
    assert "REPARTITION_BY_COL" not in capsys.readouterr().out
