"""The tick and order store: typed Parquet tables under one root folder.

Fact tables (tick_data, market_tick, ohlc, trades) are partitioned by ``date``
and, inside each date, written sorted by ticker and time so that Parquet min/max
statistics let a ticker lookup skip row groups. Writes rebalance on date, so each day lands in
few files, and adaptive execution splits a very large day instead of one task
writing it. Snapshots and bars are laid out while they are still few rows and written as
they are made, without a shuffle of their own.

tick_data has no key that would show a row to be stored already. It is therefore
appended in loads: a load's rows go to a folder of their own, and one file in the
table of loads, written last, makes them part of the table. A load that stopped
before is never seen, and the paths logged with each load tell which files are in.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.schemas import LANDED_NAME, PARTITIONED_BY_DATE, PRIMARY_KEYS, TABLES
from ticksmith.session import settings


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared columns of ``table``, by name, in table order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table].fields])


#: Tables appended in loads, and what is logged of each: its name, the micro-batch it came from, its files.
IN_LOADS = {"tick_data"}
LOADS = "load string, stream string, batch long, src_path string"


#: So many dates may a task that writes laid-out rows have open; further ones are sorted.
OPEN_FILES = 64


def _open_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let writes keep a file open for each date, so that Spark doesn't sort their rows by date first."""
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES})


class TickStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _loads_path(self, table: str) -> str:
        return f"{self.root}/_loads/{table}"

    def write(self, df: DataFrame, table: str, mode: str = "append", laid_out: bool = False) -> None:
        """Write ``df`` to ``table``. ``laid_out`` rows come by date, ticker and time and are written as they come."""
        if table in IN_LOADS and mode == "append":
            self.append_load(df, table)
        else:
            self._write(df, table, self.path(table), mode, laid_out)

    def _write(self, df: DataFrame, table: str, path: str, mode: str, laid_out: bool = False) -> None:
        df = conform(df, table)
        if laid_out:
            with _open_files(df.sparkSession):
                df.write.mode(mode).partitionBy("date").parquet(path)
        elif table in PARTITIONED_BY_DATE:
            df = df.hint("rebalance", "date").sortWithinPartitions("date", "ticker", "time")
            df.write.mode(mode).partitionBy("date").parquet(path)
        else:
            df.write.mode(mode).parquet(path)

    def append_load(self, df: DataFrame, table: str, paths: DataFrame | None = None, stream: str | None = None, batch: int | None = None) -> str:
        """Append ``df`` as one load, with the ``src_path`` of the files it holds; returns its name."""
        load = f"l{uuid.uuid4().hex}"
        self._write(df, table, f"{self.path(table)}/load={load}", "errorifexists")
        self._commit(table, load, paths, stream, batch)
        return load

    def _commit(self, table: str, load: str, paths: DataFrame | None, stream: str | None, batch: int | None) -> None:
        """Log the load in a single file, so that it is there whole or not at all."""
        log = self.spark.createDataFrame([(load, stream, batch, None)], LOADS)
        if paths is not None:
            log = log.unionByName(paths.select("src_path").distinct().withColumns({"load": F.lit(load), "stream": F.lit(stream), "batch": F.lit(batch).cast("long")}))
        log.coalesce(1).write.mode("append").parquet(self._loads_path(table))

    def loads(self, table: str) -> DataFrame:
        return self.spark.read.schema(LOADS).parquet(self._loads_path(table))

    def create(self, table: str) -> None:
        """Create (or replace) an empty table with its declared layout."""
        self._lay_out(table, "overwrite")

    def open(self, table: str) -> None:
        """Create ``table`` empty unless it is there already."""
        self._lay_out(table, "ignore")

    def _lay_out(self, table: str, mode: str) -> None:
        self._write(self.spark.createDataFrame([], TABLES[table]), table, self.path(table), mode)
        if table in IN_LOADS:
            self.spark.createDataFrame([], LOADS).write.mode(mode).parquet(self._loads_path(table))

    def read(self, table: str, load: str | None = None) -> DataFrame:
        """The whole table, or the rows of one load."""
        schema, reader = TABLES[table], self.spark.read
        if table in PARTITIONED_BY_DATE:
            reader = reader.option("basePath", self.path(table))
        if table not in IN_LOADS:
            return reader.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
        stored = reader.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(self.path(table))
        known = self.loads(table).select("load").distinct()
        kept = stored.join(known, "load", "left_semi") if load is None else stored.where(F.col("load") == load)
        return kept.select(*schema.fieldNames())


def create_tables(spark: SparkSession, tables_dir: str, store_root: str) -> DataFrame:
    """Create the eight typed tables (replacing any of the same names), load the
    given reference and order tables into them, and list each table's columns,
    key positions and partitioning as the store reports them."""
    from ticksmith.sources.tables import read_table

    store = TickStore(spark, store_root)
    for table in TABLES:
        store.create(table)
    for table, landed in LANDED_NAME.items():
        store.write(read_table(spark, tables_dir, landed), table, mode="overwrite")
    rows = []
    for table in TABLES:
        schema = store.read(table).schema
        key = PRIMARY_KEYS.get(table, [])
        for pos, field in enumerate(schema.fields, start=1):
            rows.append(
                (
                    table,
                    field.name,
                    pos,
                    field.dataType.simpleString(),
                    key.index(field.name) + 1 if field.name in key else None,
                    table in PARTITIONED_BY_DATE and field.name == "date",
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, position int, data_type string, key_position int, partitioned boolean",
    )
