"""Reference and order tables in Spark's catalog, with the rules that they keep by themselves.

Text columns are declared with their length, so an insert of longer text fails, and columns
with their defaults, so an insert that leaves a column out gets them. References between tables
have no such declaration: ``load`` checks them and sets aside every row that it must refuse.

Tables aren't partitioned: a partition would turn an order's empty date into null.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.plans.store import conform
from ticksmith.schemas import LANDED_NAME, TABLES, TEXT_LIMITS

PASSWORD_LIMIT = 20
#: Column defaults. Spark takes the time for each column by itself, so two of a row may be milliseconds apart.
DEFAULTS = {
    "traders": {"date_created": "localtimestamp()"},
    "portfolio": {"date_created": "localtimestamp()", "updated_on": "localtimestamp()"},
    "algorithm": {"date_created": "localtimestamp()", "total_profit": "0.0D", "update_on": "localtimestamp()", "is_deleted": "0"},
}
#: Tables in loading order, each with its references: column to parent table and key.
REFERENCES = {
    "tickers": {},
    "traders": {},
    "portfolio": {},
    "algorithm": {"portfolio_id": ("portfolio", "portfolio_id")},
    "trades": {"trader_id": ("traders", "trader_id"), "algorithm_id": ("algorithm", "algorithm_id")},
}
REFUSED = "table_name string, key_value string, reason string"


def text_limits(table: str) -> dict[str, int]:
    limits = TEXT_LIMITS[LANDED_NAME[table]]
    return {**limits, "password": PASSWORD_LIMIT} if table == "traders" else limits


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """A new ``database`` below the folder ``root``, with every table empty."""
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    for table in REFERENCES:
        columns = []
        for field in TABLES[table].fields:
            limit, default = text_limits(table).get(field.name), DEFAULTS.get(table, {}).get(field.name)
            kind = f"varchar({limit})" if limit else field.dataType.simpleString()
            columns.append(f"{field.name} {kind}" + (f" DEFAULT {default}" if default else ""))
        spark.sql(f"CREATE TABLE {database}.{table} ({', '.join(columns)}) USING parquet")


def _missing_parents(spark: SparkSession, rows: DataFrame, database: str, table: str, scratch: str) -> Iterator[tuple[str, DataFrame]]:
    """Each reference column with those of its values that no stored parent has.

    They are written first, so that Spark knows their size and joins the rows without a shuffle
    when they are few."""
    for column, (parent, key) in REFERENCES[table].items():
        known = spark.table(f"{database}.{parent}").select(F.col(key).alias(column))
        missing = rows.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
        path = f"{scratch}/missing/{table}-{column}"
        missing.write.parquet(path)
        yield column, spark.read.schema(missing.schema).parquet(path)


def load(spark: SparkSession, landed: dict[str, DataFrame], database: str, scratch: str) -> DataFrame:
    """Fill the empty tables of ``database`` from ``landed`` and return the refused rows.

    Tables are loaded parents first. A row with text beyond its column's length is refused as
    'too_long', any other whose parent isn't stored as 'missing_parent', so the children of
    refused rows are refused in turn. Nulls refuse nothing. All other rows are stored unchanged.
    Returns (table_name, key_value, reason), one row for each refused row.
    """
    for table in REFERENCES:
        rows = conform(landed[table], table)
        too_long, orphan = F.lit(False), F.lit(False)
        for column, limit in text_limits(table).items():
            too_long |= F.coalesce(F.char_length(column) > limit, F.lit(False))
        judged = rows
        for column, missing in _missing_parents(spark, rows, database, table, scratch):
            judged = judged.join(missing.withColumn(f"no_{column}", F.lit(True)), column, "left")
            orphan |= F.col(f"no_{column}").isNotNull()
        judged = judged.withColumn("reason", F.when(too_long, "too_long").when(orphan, "missing_parent"))
        judged.where("reason is null").select(*rows.columns).write.insertInto(f"{database}.{table}")
        key = F.col(rows.columns[0]).cast("string").alias("key_value")
        refused = judged.where("reason is not null").select(F.lit(LANDED_NAME[table]).alias("table_name"), key, "reason")
        refused.write.mode("append").parquet(f"{scratch}/refused")
    return spark.read.schema(REFUSED).parquet(f"{scratch}/refused")
