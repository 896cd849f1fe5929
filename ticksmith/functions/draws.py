"""Reproducible uniform draws that do not depend on partitioning.

A draw for (seed, row, field) is the first eight hex digits of
md5('<seed>:<row>:<field>') read as an integer, modulo the domain size. It is a
pure function of its inputs, so any partitioning, retry or re-run gives the same
rows (``rand(seed)`` does not: it depends on the partition layout).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_index(seed: int, row_id: Column, field: str, n: int | Column) -> Column:
    """Uniform integer in [0, n) for this seed, row and field."""
    text = F.concat_ws(":", F.lit(str(seed)), row_id.cast("string"), F.lit(field))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    size = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(h, size.cast("long"))


def draw_from(values: Sequence, seed: int, row_id: Column, field: str) -> Column:
    """One element of a fixed literal list."""
    idx = hash_index(seed, row_id, field, len(values)).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def draw_int(low: int, high: int, seed: int, row_id: Column, field: str) -> Column:
    """Uniform integer in [low, high)."""
    return F.lit(int(low)) + hash_index(seed, row_id, field, int(high) - int(low))
