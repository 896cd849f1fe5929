"""Tick cleaning jobs over the landed ``raw_ticks`` table.

Each function reads ``{tables_dir}/raw_ticks.parquet`` and returns one result of
the cleaning job (see ``ticksmith.plans.tick_steps`` for what each holds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.plans import market
from ticksmith.plans import tick_steps as steps
from ticksmith.sources.tables import read_ticks


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ticks(spark, tables_dir)


def market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.market_snapshots(_raw(spark, tables_dir))


def ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.ohlc_bars(_raw(spark, tables_dir))


def bars_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.ohlc_bars(_raw(spark, tables_dir), width_seconds=300)


def scan_tick_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.scan_tick_files(_raw(spark, tables_dir))


def tag_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.tag_ticker(_raw(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.normalize_columns(_raw(spark, tables_dir))


def recode_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.recode_type(_raw(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.parse_timestamp(_raw(spark, tables_dir))


def correct_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.correct_clock(_raw(spark, tables_dir))


def shifted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.shifted_files(_raw(spark, tables_dir))


def split_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.split_date_time(_raw(spark, tables_dir))


def split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.split_sides(_raw(spark, tables_dir))


def cumulative_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.cumulative_size(_raw(spark, tables_dir))


def resample_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.resample_last(_raw(spark, tables_dir))


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.series_bounds(_raw(spark, tables_dir))


def fill_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.fill_grid(_raw(spark, tables_dir))


def pad_to_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.pad_to_open(_raw(spark, tables_dir))


def pad_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.pad_to_close(_raw(spark, tables_dir))


def session_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.session_offsets(_raw(spark, tables_dir))


def align_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.align_sides(_raw(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.forward_fill(_raw(spark, tables_dir))


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.backward_fill(_raw(spark, tables_dir))


def skip_tradeless_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.skip_tradeless_files(_raw(spark, tables_dir))


def quote_only_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.quote_only_files(_raw(spark, tables_dir))


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.file_profile(_raw(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.redelivered_files(_raw(spark, tables_dir))


def replace_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.replace_jumps(_raw(spark, tables_dir))


def bars_with_jump_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.bars_with_jump_filter(_raw(spark, tables_dir))


def suppress_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.suppress_spikes(_raw(spark, tables_dir))


def snapshots_with_spike_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.snapshots_with_spike_filter(_raw(spark, tables_dir))


def bars_with_spike_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.bars_with_spike_filter(_raw(spark, tables_dir))


def vwap_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.vwap_bars(_raw(spark, tables_dir))


def trade_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.trade_quotes(_raw(spark, tables_dir))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bar_gaps(_raw(spark, tables_dir))
