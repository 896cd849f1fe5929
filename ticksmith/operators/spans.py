"""Which regular time series overlap, told from their ranges before any of their rows exist.

A batch's labels are given as ``spans``: its separate stretches of labels, ``step`` seconds
apart. Spans of one group that overlap form a cluster. Cut at every place where one of them
begins or ends, a cluster falls into parts that each span holds wholly or not at all, so that
two batches share a label exactly if they share a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged(ranges: list[tuple[str, str]], step: int) -> Column:
    """The separate spans (lo, hi) of several ranges of labels; absent ranges are null."""
    present = F.filter(F.array(*[F.struct(F.col(a).alias("lo"), F.col(b).alias("hi")) for a, b in ranges]), lambda r: r["lo"].isNotNull())

    def join(spans: Column, r: Column) -> Column:
        last = F.get(spans, F.size(spans) - 1)
        longer = F.struct(last["lo"].alias("lo"), F.greatest(last["hi"], r["hi"]).alias("hi"))
        joins = r["lo"] <= F.timestamp_add("SECOND", F.lit(int(step)), last["hi"])
        return F.when(joins, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(F.concat(spans, F.array(r)))

    ordered = F.array_sort(present)
    return F.aggregate(F.slice(ordered, 2, len(ranges)), F.slice(ordered, 1, 1), join)


def labels_in(lo: Column, hi: Column, step: int) -> Column:
    """How many labels lie between two, both included."""
    return (F.timestamp_diff("SECOND", lo, hi) / F.lit(int(step))).cast("long") + 1


def label_count(spans: str, step: int) -> Column:
    """How many labels all spans hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + labels_in(s["lo"], s["hi"], step))


def parts(batches: DataFrame, batch: list[str], group: str, step: int) -> DataFrame:
    """(batch, group, part, labels): the parts of its cluster that each batch holds, by first label."""
    each = batches.select(*batch, group, F.explode("spans").alias("s")).select(*batch, group, "s.lo", "s.hi")
    by_start = Window.partitionBy(group).orderBy("lo", "hi")
    furthest = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("lo") > furthest, F.lit(True)).cast("int")
    clustered = each.withColumn("_begins", begins).withColumn("_cluster", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    after = F.timestamp_add("SECOND", F.lit(int(step)), F.col("hi"))
    cuts = clustered.select(group, "_cluster", F.explode(F.array("lo", after)).alias("part")).distinct()
    nearest = F.lead("part").over(Window.partitionBy(group, "_cluster").orderBy("part"))
    lengths = cuts.withColumn("labels", (F.timestamp_diff("SECOND", "part", nearest) / F.lit(int(step))).cast("long"))
    held = clustered.join(lengths, [group, "_cluster"]).where(F.col("part").between(F.col("lo"), F.col("hi")))
    return held.select(*batch, group, "part", "labels")


def holding_stored(batches: DataFrame, batch: list[str], group: str, stored: DataFrame) -> DataFrame:
    """Batches with a label that ``stored`` (group, date, time) holds already."""
    each = batches.select(*batch, group, F.explode("spans").alias("s"))
    days = F.sequence(F.to_date("s.lo"), F.to_date("s.hi"))
    daily = each.withColumn("date", F.explode(F.transform(days, lambda d: d.cast("string"))))
    labels = stored.select(group, "date", F.concat_ws(" ", "date", "time").try_cast("timestamp_ntz").alias("_at"))
    return daily.join(labels, [group, "date"]).where("_at between s.lo and s.hi").select(*batch).distinct()
