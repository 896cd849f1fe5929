"""Snapshots kept as stretches of equal rows, in cleaning and when read from the store."""

from __future__ import annotations

from tests.ticks_fixture import MAIN_FILE, raw_frame
from ticksmith.plans import tick_steps as steps


def test_a_grid_takes_few_stretches(spark):
    cleaning = steps.earliest(raw_frame(spark, {"AAA": MAIN_FILE}))
    held = cleaning.held().count()
    assert held <= cleaning.buckets().count() + 3 < cleaning.keyed_snapshots().count()
