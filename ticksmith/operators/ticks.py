"""Line-level tick operators: typing, delivery choice, the clock rule and sides.

The unit of cleaning is one delivery of one file, keyed ``(src_path, arrived_at)``.
No sum, fill or shift crosses a delivery. Per-delivery facts (its first stamped
time, whether it is the earliest delivery of its path) are computed by
aggregation and joined back, so no step needs a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.functions.paths import file_name_from_path, ticker_from_path
from ticksmith.functions.timefmt import SESSION_OPEN, at_time_of_day, date_text, parse_tick_time, time_text
from ticksmith.operators.running import DEFAULT_BLOCK_ROWS

DELIVERY = ["src_path", "arrived_at"]

# Raw tick types and the cleaning label of each side (exact, case-sensitive match).
SIDE_OF_TYPE = {"TRADE": "last", "ASK": "ask", "BID": "bid"}

CLOCK_SHIFT_HOURS = 1

#: So many lines of a large table are dealt to one task.
LINES_PER_TASK = 200_000


def recode_type(type_col) -> F.Column:
    """TRADE -> last, ASK -> ask, BID -> bid; any other value, null included, unchanged."""
    out = type_col
    for raw, label in SIDE_OF_TYPE.items():
        out = F.when(type_col == F.lit(raw), F.lit(label)).otherwise(out)
    return out


def side_of(type_col) -> F.Column:
    """The side a raw type feeds, or null for any other type."""
    out = F.lit(None).cast("string")
    for raw, label in SIDE_OF_TYPE.items():
        out = F.when(type_col == F.lit(raw), F.lit(label)).otherwise(out)
    return out


def typed_lines(raw: DataFrame) -> DataFrame:
    """Landed lines with ``ticker`` (folder name) and ``ts_raw`` (strictly parsed time or null)."""
    return raw.select(
        "src_path",
        "arrived_at",
        "line_no",
        "times",
        "type",
        "value",
        "size",
        ticker_from_path(F.col("src_path")).alias("ticker"),
        parse_tick_time(F.col("times")).alias("ts_raw"),
    )


def tag_ticker(raw: DataFrame) -> DataFrame:
    """One row per distinct path with its ticker folder and file name."""
    paths = raw.select("src_path").distinct()
    return paths.select(
        "src_path",
        ticker_from_path(F.col("src_path")).alias("ticker"),
        file_name_from_path(F.col("src_path")).alias("file_name"),
    )


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Drop condition codes and rename to the cleaning names; no row is filtered."""
    return raw.select(
        "src_path",
        "arrived_at",
        F.col("line_no").alias("seq"),
        F.col("times").alias("timestamp"),
        "type",
        F.col("value").alias("price"),
        "size",
    )


def deliveries(lines: DataFrame, which: str = "earliest", open_time: str = SESSION_OPEN) -> DataFrame:
    """One row per chosen delivery: its first stamped time and the clock flag.

    ``first_time`` is the time of the lowest ``line_no`` with a valid time, of any
    type. ``shifted`` is true when that time is strictly before ``open_time`` on
    its own date: the whole delivery then moves one hour later, once.
    ``which`` is ``"earliest"`` (first delivery of each path) or ``"all"``.
    """
    per = lines.groupBy(*DELIVERY).agg(
        F.min_by("ts_raw", F.when(F.col("ts_raw").isNotNull(), F.col("line_no"))).alias("first_time")
    )
    return choose(per, which, open_time)


def choose(per: DataFrame, which: str = "earliest", open_time: str = SESSION_OPEN) -> DataFrame:
    """Keep the rows of the chosen deliveries and add ``shifted``."""
    if which == "earliest":
        first_arrival = F.min("arrived_at").over(Window.partitionBy("src_path"))
        per = per.withColumn("_first", first_arrival).where(F.col("arrived_at") == F.col("_first")).drop("_first")
    elif which != "all":
        raise ValueError(f"unknown delivery choice: {which}")
    shifted = F.coalesce(F.col("first_time") < at_time_of_day(F.col("first_time"), open_time), F.lit(False))
    return per.withColumn("shifted", shifted)


def on_exchange_clock(time: str) -> F.Column:
    """``time`` one hour later where the delivery is ``shifted``."""
    return F.when(F.col("shifted"), F.timestamp_add("HOUR", F.lit(CLOCK_SHIFT_HOURS), F.col(time))).otherwise(F.col(time))


SIDE_SUMS = {s: f"_sum_{s}" for s in SIDE_OF_TYPE.values()}
SIDE_OFFSETS = {s: f"_off_{s}" for s in SIDE_OF_TYPE.values()}


def _block(block_rows: int) -> F.Column:
    return F.expr(f"line_no div {int(block_rows)}")


def tasks_for(lines: int, spark: SparkSession) -> int:
    """Into how many tasks to deal so many lines: one for each core, more once they would hold too many."""
    return max(spark.sparkContext.defaultParallelism, -(-lines // LINES_PER_TASK))


def staged_lines(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, tasks: int | None = None) -> DataFrame:
    """Landed lines clustered by (delivery, block of ``block_rows`` line numbers).

    This is the one shuffle of raw lines. A very large file spreads over many
    blocks, which are dealt to ``tasks`` tasks. Times are parsed after the shuffle,
    where the work is spread over all partitions.

    Lines take some twenty times more memory than shuffled bytes. Left to adaptive
    execution, which packs tasks by bytes, they would have to be sorted on disk.
    """
    tasks = tasks or tasks_for(raw.count(), raw.sparkSession)
    lines = raw.select(*DELIVERY, "line_no", "times", "type", "value", "size").withColumn("_blk", _block(block_rows))
    return lines.repartition(tasks, *DELIVERY, "_blk").withColumn("ts_raw", parse_tick_time(F.col("times")))


def block_facts(raw: DataFrame, which: str = "earliest", open_time: str = SESSION_OPEN,
                clock_rule: bool = True, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per block of a chosen delivery: the delivery's first stamped time,
    clock flag and ticker, and per side the sizes of all earlier blocks.

    Aggregated straight from the scan, so one row per block is shuffled, not the lines.
    """
    lines = raw.select(*DELIVERY, "line_no", "type", "size", _block(block_rows).alias("_blk"),
                       parse_tick_time(F.col("times")).alias("ts_raw"))
    valid = F.col("ts_raw").isNotNull()
    side = side_of(F.col("type"))
    aggs = [F.min_by("ts_raw", F.when(valid, F.col("line_no"))).alias("_first_ts")]
    aggs += [F.sum(F.when(valid & (side == s), F.col("size"))).alias(c) for s, c in SIDE_SUMS.items()]
    blocks = lines.groupBy(*DELIVERY, "_blk").agg(*aggs).repartition("src_path")

    in_order = Window.partitionBy(*DELIVERY).orderBy("_blk")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    facts = blocks.select(
        *DELIVERY,
        "_blk",
        F.first("_first_ts", ignorenulls=True).over(whole).alias("first_time"),
        *[F.coalesce(F.sum(SIDE_SUMS[s]).over(earlier), F.lit(0)).cast("long").alias(c) for s, c in SIDE_OFFSETS.items()],
    )
    chosen = choose(facts, which, open_time)
    if not clock_rule:
        chosen = chosen.withColumn("shifted", F.lit(False))
    return chosen.withColumn("ticker", ticker_from_path(F.col("src_path")))


def corrected_lines(
    raw: DataFrame,
    which: str = "earliest",
    open_time: str = SESSION_OPEN,
    clock_rule: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Every line of the chosen deliveries with ``ts``, its time after the clock rule,
    and ``ticker``. Lines whose time text is invalid keep ``ts`` null; nothing is
    dropped here. The block columns are kept for the running sizes."""
    staged = staged_lines(raw, block_rows, tasks)
    facts = block_facts(raw, which, open_time, clock_rule, block_rows)
    # The staged lines are already clustered by (delivery, block); a hash join
    # built on the small facts side keeps them where they are: no broadcast of
    # the lines, no sort, no second shuffle.
    return staged.join(facts.hint("shuffle_hash"), [*DELIVERY, "_blk"]).withColumn("ts", on_exchange_clock("ts_raw"))


def split_sides(corrected: DataFrame) -> DataFrame:
    """Lines with a valid time whose type is exactly TRADE, ASK or BID, tagged with their side."""
    return corrected.withColumn("side", side_of(F.col("type"))).where(
        F.col("side").isNotNull() & F.col("ts").isNotNull()
    )


def with_running_size(sides: DataFrame) -> DataFrame:
    """Add ``running``: cumulative size per delivery and side in file order (line_no).

    The earlier blocks' total comes from the block facts; inside the block a
    window runs over the lines already clustered there.
    """
    inside = Window.partitionBy(*DELIVERY, "_blk", "side").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = F.lit(None).cast("long")
    for s, c in SIDE_OFFSETS.items():
        offset = F.when(F.col("side") == s, F.col(c)).otherwise(offset)
    running = F.when(F.col("size").isNotNull(), offset + F.sum("size").over(inside))
    return sides.withColumn("running", running.cast("long"))


def quarantine(corrected: DataFrame) -> DataFrame:
    """Lines cleaning drops, with the reason: 'bad_time' first, else 'unknown_type'."""
    reason = (
        F.when(F.col("ts_raw").isNull(), F.lit("bad_time"))
        .when(side_of(F.col("type")).isNull(), F.lit("unknown_type"))
    )
    return corrected.withColumn("reason", reason).where(F.col("reason").isNotNull())


def tick_rows(corrected: DataFrame) -> DataFrame:
    """Normalised ticks as stored in tick_data: one row per kept line, own size."""
    kept = split_sides(corrected)
    return kept.select(
        "ticker",
        date_text(F.col("ts")).alias("date"),
        time_text(F.col("ts")).alias("time"),
        F.col("side").alias("type"),
        F.col("value").alias("price"),
        F.col("size").cast("long").alias("size"),
    )
