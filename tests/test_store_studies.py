"""Order fills, order sessions and missing days against plain loops over small tables."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ticksmith.operators.outliers import replace_jumps
from ticksmith.plans import tick_steps as steps
from ticksmith.plans.snapshots import TickCleaning
from ticksmith.sources.tables import read_ticks


def clock(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def test_jumps_in_spans_equal_jumps_in_rows(spark, small_dir):
    raw = read_ticks(spark, small_dir)
    # Prices shaken by up to 3% either way, so that jumps follow each other; some below zero.
    shaken = raw.withColumn("value", F.col("value") * (F.lit(1.0) + F.pmod(F.hash("src_path", "line_no"), F.lit(7)) / 100.0 - 0.03) * F.when(F.hash("line_no") % 50 == 0, -1).otherwise(1))
    keys = ["src_path", "arrived_at"]
    plain = replace_jumps(TickCleaning(shaken).keyed_snapshots(), keys, "label")
    got = steps.replace_jumps_keyed(shaken).select(*plain.columns)
    assert plain.exceptAll(got).count() == 0 and got.exceptAll(plain).count() == 0
