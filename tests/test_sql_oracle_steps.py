"""Per-step cleaning, integrity and order results against DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from ticksmith.jobs import cleaning, integrity, integrity_sql, orders, storage
from ticksmith.plans import market_sql, orders_sql, tick_steps_sql
from tests.conftest import data_dir

TABLES = ["raw_ticks", "tickers", "traders", "portfolios", "algorithms", "trades", "order_requests"]

CASES = [
    ("tag_ticker", cleaning.tag_ticker, tick_steps_sql.TAG_TICKER_SQL),
    ("recode_type", cleaning.recode_type, tick_steps_sql.RECODE_TYPE_SQL),
    ("parse_timestamp", cleaning.parse_timestamp, tick_steps_sql.PARSE_TIMESTAMP_SQL),
    ("correct_clock", cleaning.correct_clock, tick_steps_sql.CORRECT_CLOCK_SQL),
    ("shifted_files", cleaning.shifted_files, tick_steps_sql.SHIFTED_FILES_SQL),
    ("split_sides", cleaning.split_sides, tick_steps_sql.SPLIT_SIDES_SQL),
    ("cumulative_size", cleaning.cumulative_size, tick_steps_sql.CUMULATIVE_SIZE_SQL),
    ("quarantine_tick_lines", storage.quarantine_tick_lines, tick_steps_sql.QUARANTINE_TICK_LINES_SQL),
    ("skip_tradeless_files", cleaning.skip_tradeless_files, tick_steps_sql.SKIP_TRADELESS_FILES_SQL),
    ("quote_only_files", cleaning.quote_only_files, tick_steps_sql.QUOTE_ONLY_FILES_SQL),
    ("file_profile", cleaning.file_profile, tick_steps_sql.FILE_PROFILE_SQL),
    ("redelivered_files", cleaning.redelivered_files, tick_steps_sql.REDELIVERED_FILES_SQL),
    ("vwap_bars", cleaning.vwap_bars, market_sql.VWAP_BARS_SQL),
    ("trade_quotes", cleaning.trade_quotes, market_sql.TRADE_QUOTES_SQL),
    ("bar_gaps", cleaning.bar_gaps, market_sql.BAR_GAPS_SQL),
    ("check_primary_keys", integrity.check_primary_keys, integrity_sql.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    ("conform_types", integrity.conform_types, integrity_sql.CONFORM_TYPES_SQL),
    ("calendar_slots", orders.calendar_slots, orders_sql.CALENDAR_SLOTS_SQL),
    ("generate_orders", orders.generate_orders, orders_sql.GENERATE_ORDERS_SQL),
    ("assign_ids", orders.assign_ids, orders_sql.ASSIGN_IDS_SQL),
]


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str)
        elif pd.api.types.is_bool_dtype(out[c]) or out[c].dtype == object:
            out[c] = out[c].astype(object).where(out[c].notna(), None).astype(str)
        else:
            out[c] = out[c].astype("float64").round(9).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    want = con.execute(sql).df()
    got = job(spark, d).toPandas()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_normal(got), _normal(want))
