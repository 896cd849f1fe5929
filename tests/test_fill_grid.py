"""The long-form grid against a brute-force build from bounds and a join."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.ticks_fixture import EDGE_FILES, MAIN_FILE, raw_frame
from ticksmith.functions.timefmt import grid
from ticksmith.operators import resample as rs
from ticksmith.plans import tick_steps as steps


def test_fill_grid_equals_bounds_join(spark):
    raw = raw_frame(spark, {"AAA": MAIN_FILE, **EDGE_FILES})
    res = rs.resample_last(steps.earliest(raw).running())
    b = res.groupBy("src_path", "arrived_at", "side").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    brute = (
        b.select("src_path", "arrived_at", "side", F.explode(grid(F.col("lo"), F.col("hi"), 10)).alias("label"))
        .join(res, ["src_path", "arrived_at", "side", "label"], "left")
        .select("src_path", "side", "label", "price", "size")
    )
    got = steps.fill_grid(raw)
    assert got.count() == brute.count()
    assert got.exceptAll(brute).count() == 0
    # EEE trades at 09:30:00 and 15:59:55 (label 16:00:00): every 10 s between, inclusive.
    assert got.where("src_path = 'data/EEE/2020-04-13.csv' AND side = 'last'").count() == 2341
