"""Reading the landed Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.schemas import RAW_LINES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` as a DataFrame (filters and columns push down)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed tick lines with their declared columns, found by name in every file."""
    return spark.read.schema(RAW_LINES).parquet(f"{tables_dir.rstrip('/')}/raw_ticks.parquet")
