"""Exact positions in an order, without sorting a whole group in one task.

Every group is cut into buckets that follow the order. One small table holds what
lies before each bucket (at most ``BUCKETS`` rows a group), and rows are numbered
inside their bucket, so a source with a third of all rows is spread evenly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.session import new_run_dir

BUCKETS = 4096


def hash_bucket(hashed: Column) -> Column:
    """Bucket of a 64-bit hash such that buckets follow the hash's signed order."""
    return F.shiftright(hashed, 52) + F.lit(BUCKETS // 2)


def number_rows(rows: DataFrame, group: list[str], bucket: Column, order: list[str], size: str | None = None) -> DataFrame:
    """Add ``position`` (from 0) in ``order`` within ``group``, and ``group_rows``.

    ``bucket`` must rise with ``order`` and take few values; group columns must not be
    null. With ``size``, also add ``size_before``, the sum of that column over all
    earlier rows. Rows equal in every column of ``order`` take their positions in any way.
    """
    rows = rows.withColumn("bucket_", bucket)
    amount = F.col(size) if size else F.lit(0)
    buckets = rows.groupBy(*group, "bucket_").agg(F.count(F.lit(1)).alias("n_"), F.sum(amount).alias("s_"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(
        *group,
        "bucket_",
        F.coalesce(F.sum("n_").over(earlier), F.lit(0)).alias("first_"),
        F.coalesce(F.sum("s_").over(earlier), F.lit(0)).alias("sum_"),
        F.sum("n_").over(whole).alias("group_rows"),
    )
    inside = Window.partitionBy(*group, "bucket_").orderBy(*order)
    numbered = rows.withColumn("position", F.row_number().over(inside) - 1)
    if size:
        numbered = numbered.withColumn("size_before", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
    placed = numbered.join(starts, [*group, "bucket_"]).withColumn("position", F.col("first_") + F.col("position"))
    if size:
        placed = placed.withColumn("size_before", F.col("sum_") + F.col("size_before"))
    return placed.drop("bucket_", "first_", "sum_")


def number_in_ranges(rows: DataFrame, group: list[str], order: list[str], size: str | None = None) -> DataFrame:
    """As ``number_rows``, for orders that no bucket can be told of beforehand.

    Rows are range-partitioned and written once; what lies before each range comes from that
    table, one row per range and group. A group with most of the rows spans many ranges.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "ranges")
    ranged = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ranged.withColumn("row_", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("range_", F.shiftright("row_", 33))
    amount = F.col(size) if size else F.lit(0)
    ranges = stored.groupBy("range_", *group).agg(F.count(F.lit(1)).alias("n_"), F.sum(amount).alias("s_"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "range_",
        *group,
        F.coalesce(F.sum("n_").over(earlier), F.lit(0)).alias("first_"),
        F.coalesce(F.sum("s_").over(earlier), F.lit(0)).alias("sum_"),
        F.sum("n_").over(whole).alias("group_rows"),
    )
    inside = Window.partitionBy("range_", *group).orderBy("row_")
    numbered = stored.withColumn("position", F.row_number().over(inside) - 1)
    if size:
        numbered = numbered.withColumn("size_before", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
    placed = numbered.join(starts, ["range_", *group]).withColumn("position", F.col("first_") + F.col("position"))
    if size:
        placed = placed.withColumn("size_before", F.col("sum_") + F.col("size_before"))
    return placed.drop("range_", "row_", "first_", "sum_")


def in_stored_order(rows: DataFrame) -> DataFrame:
    """Add ``position``, which rises from 0 in the order in which ``rows`` were written as Parquet.

    Files are named in the order of what was written, and each knows its rows' places, so only one
    row per file is counted. Rows that come from no file are written first.
    """
    places = [F.col("_metadata.file_name").alias("file_"), F.col("_metadata.row_index").alias("row_")]
    try:
        named = rows.select("*", *places)
    except AnalysisException:
        path = new_run_dir(rows.sparkSession, "in-order")
        rows.write.parquet(path)
        named = rows.sparkSession.read.parquet(path).select("*", *places)
    files = named.groupBy("file_").agg(F.max("row_").alias("last_"))
    earlier = Window.orderBy(F.length("file_"), "file_").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_", F.coalesce(F.sum(F.col("last_") + 1).over(earlier), F.lit(0)).alias("first_"))
    placed = named.join(F.broadcast(starts), "file_")
    return placed.select(*rows.columns, (F.col("first_") + F.col("row_")).alias("position"))
