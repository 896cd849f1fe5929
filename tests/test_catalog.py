"""Catalog tables that refuse long text and fill in defaults, and what loading sets aside."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ticksmith.plans import catalog
from ticksmith.schemas import LANDED_NAME, TABLES


def landed(spark, **rows):
    """Every table, with the given columns of the given rows and nulls elsewhere."""
    tables = {}
    for table in LANDED_NAME:
        schema = TABLES[table]
        tables[table] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(table, [])], schema)
    return tables


def test_refused_parents_take_their_children_along(spark, tmp_path):
    tables = landed(
        spark,
        tickers=[{"ticker_name": "AAA"}, {"ticker_name": "TOOLONG"}, {"ticker_name": None}],
        traders=[{"trader_id": 1, "password": "x" * 20}, {"trader_id": 2, "password": "x" * 21}],
        portfolio=[{"portfolio_id": 1, "pname": "é" * 25}, {"portfolio_id": 2, "pname": "p" * 25 + " "}],
        algorithm=[{"algorithm_id": 1, "portfolio_id": 1}, {"algorithm_id": 2, "portfolio_id": 2}, {"algorithm_id": 3}],
        trades=[
            {"trade_id": 1, "trader_id": 1, "algorithm_id": 1, "ticker": "gone", "date": ""},
            {"trade_id": 2, "trader_id": 2, "algorithm_id": 1},
            {"trade_id": 3, "trader_id": 1, "algorithm_id": 2},
            {"trade_id": 4, "trader_id": 9, "order_type": "MARKET"},
            {"trade_id": 5, "algorithm_id": 3},
            {"trade_id": 5, "algorithm_id": 9, "trader_id": 9},
        ],
    )
    catalog.create_database(spark, "refusals", f"{tmp_path}/tables")
    got = sorted(map(tuple, catalog.load(spark, tables, "refusals", f"{tmp_path}/scratch").collect()))
    assert got == [
        ("algorithms", "2", "missing_parent"),
        ("portfolios", "2", "too_long"),
        ("tickers", "TOOLONG", "too_long"),
        ("traders", "2", "too_long"),
        ("trades", "2", "missing_parent"),
        ("trades", "3", "missing_parent"),
        ("trades", "4", "too_long"),
        ("trades", "5", "missing_parent"),
    ]
    stored = spark.table("refusals.trades")
    assert sorted((r.trade_id, r.ticker, r.date) for r in stored.collect()) == [(1, "gone", ""), (5, None, None)]
    assert spark.table("refusals.tickers").count() == 2


def test_the_tables_keep_lengths_and_defaults_themselves(spark, tmp_path):
    catalog.create_database(spark, "rules", f"{tmp_path}/tables")
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO rules.traders (trader_id, fname) VALUES (1, '{'n' * 26}')")
    spark.sql("INSERT INTO rules.algorithm (algorithm_id, algorithm_name) VALUES (1, 'given a name only')")
    spark.sql("INSERT INTO rules.algorithm (algorithm_id, total_profit, is_deleted) VALUES (2, NULL, NULL)")
    omitted, null = spark.table("rules.algorithm").orderBy("algorithm_id").collect()
    assert (omitted.total_profit, omitted.is_deleted, omitted.date_stopped) == (0.0, 0, None)
    assert abs(omitted.date_created - omitted.update_on) < dt.timedelta(seconds=10)
    assert (null.total_profit, null.is_deleted) == (None, None)
