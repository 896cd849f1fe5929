"""Snapshots and bars against an independent DuckDB formulation on the landed tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from ticksmith.plans import snapshots_sql as S
from ticksmith.plans import tick_steps as steps
from ticksmith.sources.tables import read_table

KEYS = ["ticker", "date", "time"]


def _same(spark_df, sql, tables_dir, keys):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_ticks AS SELECT * FROM '{tables_dir}/raw_ticks.parquet'")
    want = con.execute(sql).df()
    got = spark_df.toPandas()
    assert len(got) == len(want)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want[got.columns].sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        if c in keys:
            assert (got[c] == want[c]).all(), c
        else:
            pd.testing.assert_series_equal(got[c].astype("float64"), want[c].astype("float64"), check_names=False)


@pytest.mark.parametrize("scale", ["small_dir"])
def test_snapshots_match_sql(spark, request, scale):
    d = request.getfixturevalue(scale)
    _same(steps.market_snapshots(read_table(spark, d, "raw_ticks")), S.MARKET_SNAPSHOTS_SQL, d, KEYS)


def test_bars_match_sql(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_ticks")
    _same(steps.ohlc_bars(raw), S.OHLC_BARS_SQL, small_dir, KEYS)
    _same(steps.ohlc_bars(raw, 300), S.BARS_5MIN_SQL, small_dir, KEYS)
