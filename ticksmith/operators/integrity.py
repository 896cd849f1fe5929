"""Key, reference and length checks done as jobs, since Parquet tables enforce none.

Every check aggregates the child side first (partial aggregation collapses a hot
key such as a dominant trader to one row per task) and only then joins the much
smaller distinct values against the parent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null or repeated key values: (table_name, key_value as text, rows)."""
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.col("rows").cast("long")
    )


def missing_references(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str, count_distinct: str | None = None
) -> DataFrame:
    """Non-null child values absent from the parent: (relation, missing_value, child_rows).

    ``child_rows`` counts rows, or distinct values of ``count_distinct`` when given.
    """
    present = child.where(F.col(fk).isNotNull())
    if count_distinct is None:
        per_value = present.groupBy(fk).agg(F.count(F.lit(1)).alias("child_rows"))
    else:
        per_value = present.select(fk, count_distinct).distinct().groupBy(fk).agg(F.count(F.lit(1)).alias("child_rows"))
    parent_keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    missing = per_value.join(parent_keys, fk, "left_anti")
    return missing.select(
        F.lit(relation).alias("relation"),
        F.col(fk).cast("string").alias("missing_value"),
        F.col("child_rows").cast("long"),
    )


def overlong_values(
    table: DataFrame, table_name: str, limits: dict[str, int], count_distinct: str | None = None
) -> DataFrame:
    """Values longer than their column's limit in characters:
    (table_name, column_name, value, length, rows)."""
    parts = []
    for column, limit in limits.items():
        long_vals = table.where(F.length(F.col(column)) > F.lit(int(limit)))
        if count_distinct is None:
            agg = long_vals.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        else:
            agg = long_vals.select(column, count_distinct).distinct().groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            agg.select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
                F.length(F.col(column)).alias("length"),
                F.col("rows").cast("long"),
            )
        )
    return _union(parts)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out
