"""Synthetic orders and the order store.

Orders are generated on the executors as a projection over ``spark.range``:
every field is an independent hashed draw from a fixed domain, so the same seed
and count give the same rows on any cluster. New trade and strategy ids continue
after the largest stored id, numbered in parallel (``consecutive_index``).
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.draws import draw_from, draw_int, hash_index
from ticksmith.functions.timefmt import SESSION_CLOSE, SESSION_OPEN, seconds_of_day
from ticksmith.operators.ids import consecutive_index, max_id
from ticksmith.schemas import TABLES

# Value domains of generated orders.
ORDER_TICKERS = ["AAPL", "MSFT", "ADBE", "BIIB", "MMM", "COST", "CVS"]
ORDER_SIZES = [50, 100, 150, 200, -50, -100, -150, -200]
ORDER_TYPES = ["MKT", "LMT"]
PRICE_LOW, PRICE_HIGH = 100, 400  # whole prices in [100, 400)
FIRST_DAY, LAST_DAY = "2019-10-08", "2020-04-24"  # calendar days, weekends included
SLOT_SECONDS = 10  # order times every 10 s from the open to the close
DEFAULT_TRADER = 1000
DEFAULT_ALGORITHM = 1000
DEFAULT_SEED = 42

TRADE_COLUMNS = [f.name for f in TABLES["trades"].fields]
ORDER_COLUMNS = TRADE_COLUMNS[1:]


def _day_count() -> int:
    return (dt.date.fromisoformat(LAST_DAY) - dt.date.fromisoformat(FIRST_DAY)).days + 1


def _slot_count() -> int:
    return (seconds_of_day(SESSION_CLOSE) - seconds_of_day(SESSION_OPEN)) // SLOT_SECONDS + 1


def day_text(index: F.Column) -> F.Column:
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), index.cast("int")), "yyyy-MM-dd")


def slot_text(index: F.Column) -> F.Column:
    start = seconds_of_day(SESSION_OPEN)
    secs = F.lit(start) + index * F.lit(SLOT_SECONDS)
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60)


def calendar_slots(spark: SparkSession) -> DataFrame:
    """The calendar days and 10-second session times orders are drawn from, as text."""
    days = spark.range(_day_count()).select(
        F.lit("date").alias("kind"), F.col("id").cast("int").alias("pos"), day_text(F.col("id")).alias("value")
    )
    times = spark.range(_slot_count()).select(
        F.lit("time").alias("kind"), F.col("id").cast("int").alias("pos"), slot_text(F.col("id")).alias("value")
    )
    return days.unionByName(times)


def generate_orders(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``count`` orders, one per row id, every field an independent uniform draw."""
    rid = F.col("id")
    return spark.range(int(count)).select(
        rid.alias("row_id"),
        F.lit(DEFAULT_TRADER).cast("long").alias("trader_id"),
        F.lit(DEFAULT_ALGORITHM).cast("long").alias("algorithm_id"),
        draw_from(ORDER_TICKERS, seed, rid, "ticker").alias("ticker"),
        draw_from(ORDER_TYPES, seed, rid, "order_type").alias("order_type"),
        draw_int(PRICE_LOW, PRICE_HIGH, seed, rid, "price").cast("double").alias("price"),
        draw_from(ORDER_SIZES, seed, rid, "size").cast("long").alias("size"),
        day_text(hash_index(seed, rid, "date", _day_count())).alias("date"),
        slot_text(hash_index(seed, rid, "time", _slot_count())).alias("time"),
    )


def uniform_draw_from_column(values: DataFrame, column: str, count: int, seed: int = DEFAULT_SEED,
                             field: str = "value") -> DataFrame:
    """``count`` draws from the distinct non-null values of ``column``.

    The distinct values are numbered in parallel and joined to the draws on their
    number, so the list never passes through the driver."""
    spark = values.sparkSession
    domain = values.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    indexed = consecutive_index(domain, ["value"], "_idx")
    k = indexed.count()
    if k == 0:
        return spark.createDataFrame([], "row_id bigint, value string")
    draws = spark.range(int(count)).select(
        F.col("id").alias("row_id"), hash_index(seed, F.col("id"), field, k).alias("_idx")
    )
    return draws.join(indexed, "_idx").select("row_id", "value")


def uniform_draw_range(spark: SparkSession, count: int, low: int, high: int, seed: int = DEFAULT_SEED,
                       field: str = "value") -> DataFrame:
    """``count`` draws of integers in [low, high), as text."""
    return spark.range(int(count)).select(
        F.col("id").alias("row_id"), draw_int(low, high, seed, F.col("id"), field).cast("string").alias("value")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Rows repeating a request number are the same request: keep one."""
    return requests.dropDuplicates(["request_no"])


def assign_ids(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """New trade ids for waiting requests: after the largest stored id, in request order."""
    start = max_id(trades, "trade_id", 0) + 1
    return consecutive_index(distinct_requests(requests), ["request_no"], "trade_id", start)


def append_trades(requests: DataFrame, trades: DataFrame, traders: DataFrame, algorithms: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Validate the batch of distinct requests against traders and algorithms.

    Returns (status per request, rows to store or None when the batch is rejected).
    A non-null id missing from its parent breaks the batch; nulls pass.
    """
    batch = distinct_requests(requests)
    missing_t = (
        batch.where(F.col("trader_id").isNotNull()).select("trader_id").distinct()
        .join(traders.select("trader_id"), "trader_id", "left_anti").withColumn("_mt", F.lit("missing_trader"))
    )
    missing_a = (
        batch.where(F.col("algorithm_id").isNotNull()).select("algorithm_id").distinct()
        .join(algorithms.select("algorithm_id"), "algorithm_id", "left_anti").withColumn("_ma", F.lit("missing_algorithm"))
    )
    checked = (
        batch.join(missing_t, "trader_id", "left")
        .join(missing_a, "algorithm_id", "left")
        .withColumn("reason", F.concat_ws(",", F.col("_mt"), F.col("_ma")))
        .withColumn("reason", F.when(F.col("reason") != "", F.col("reason")))
        .drop("_mt", "_ma")
    ).checkpoint()
    violations = checked.where(F.col("reason").isNotNull()).limit(1).count()
    if violations:
        status = checked.select(
            "request_no",
            F.lit(None).cast("long").alias("trade_id"),
            F.when(F.col("reason").isNotNull(), F.lit("violation")).otherwise(F.lit("batch_rejected")).alias("status"),
            "reason",
        )
        return status, None
    start = max_id(trades, "trade_id", 0) + 1
    stored = consecutive_index(checked.drop("reason"), ["request_no"], "trade_id", start)
    status = stored.select(
        "request_no", "trade_id", F.lit("stored").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    return status, stored.select(*TRADE_COLUMNS)


def apply_defaults(names: DataFrame, stored: DataFrame, order: str = "algorithm_id") -> DataFrame:
    """New strategy rows from (algorithm_name, portfolio_id) only: ids continue
    after the largest stored id (1000 when empty) in ``order``; omitted columns get
    the table defaults, with one insert time for the whole insert."""
    start = max_id(stored, "algorithm_id", 999) + 1
    batch = names.select(F.col(order).alias("_src"), "algorithm_name", "portfolio_id")
    numbered = consecutive_index(batch, ["_src"], "algorithm_id", start)
    now = F.localtimestamp()
    return numbered.select(
        "algorithm_id",
        F.col("portfolio_id").cast("long"),
        "algorithm_name",
        now.alias("date_created"),
        F.lit(None).cast("timestamp_ntz").alias("date_stopped"),
        F.lit(0.0).alias("total_profit"),
        now.alias("update_on"),
        F.lit(0).cast("int").alias("is_deleted"),
    )


CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def write_csv(df: DataFrame, folder: str) -> None:
    """CSV files with a header line; nulls are empty fields, text is quoted when needed."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)


def read_csv_as(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read CSV files with a header and cast each column by name to ``table``'s types.

    Quoted empty fields are read as a mark that is new for each read, so that no stored
    text can equal it; they stay empty strings, while unquoted ones are null."""
    mark = f"empty-{uuid.uuid4().hex}"
    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", mark).csv(folder)
    cols = []
    for f in TABLES[table].fields:
        c = F.when(F.col(f.name) == F.lit(mark), F.lit("")).otherwise(F.col(f.name))
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def export_csv(trades: DataFrame, folder: str) -> DataFrame:
    """Write stored orders as CSV (no index column) and read them back typed."""
    write_csv(trades.select(*TRADE_COLUMNS), folder)
    return read_csv_as(trades.sparkSession, folder, "trades")
