"""Whole-batch acceptance in arrival order, resolved set-wise.

A batch is appended whole or rejected whole: rejected if a key is null, repeats
inside the batch, fails an extra check (such as an unlisted ticker), or is
already stored by an earlier accepted batch. Taken literally this is a loop over
batches. Here it is a fixpoint over *contested* keys only:

* self-invalid batches are rejected up front (aggregations per batch);
* keys held by one candidate batch only cannot conflict; a batch whose keys are
  all uncontested is accepted at once;
* over the contested keys, each round accepts the batches that come first on
  every key they hold, and rejects those sharing a key with an accepted batch.
  The earliest undecided batch is always decided, so the loop ends, usually in
  one or two rounds. No pairs of batches are ever formed.

Keys already in the target table (from earlier runs) count as stored before all
batches, which makes a rerun store nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
STORED_KEY = "stored_key"
UNLISTED = "unlisted_ticker"


def contested_by_range(ranges: DataFrame, batch: list[str], group: str) -> DataFrame:
    """Batches whose [lo, hi] overlaps another batch's range in the same group.

    Sorted by start within a group, a range overlaps an earlier one iff it starts
    at or before the largest end so far, and a later one iff the next range
    starts at or before its own end. One window over one row per batch; no pairs.
    """
    w = Window.partitionBy(group).orderBy("_lo", "_hi", *batch)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranges.withColumn("_prev_hi", F.max("_hi").over(before)).withColumn("_next_lo", F.lead("_lo").over(w))
    overlap = F.coalesce(F.col("_lo") <= F.col("_prev_hi"), F.lit(False)) | F.coalesce(
        F.col("_next_lo") <= F.col("_hi"), F.lit(False)
    )
    return flagged.where(overlap).select(*batch)


def resolve(
    rows: DataFrame,
    batch: Sequence[str],
    order: Sequence[str],
    key: Sequence[str],
    prechecked: DataFrame | None = None,
    stored_keys: DataFrame | None = None,
    group: str | None = None,
    position: str | None = None,
    stored_position: F.Column | None = None,
    listed: tuple[DataFrame, str] | None = None,
    unique_in_batch: bool = False,
    max_rounds: int | None = None,
) -> DataFrame:
    """Decide every batch that holds rows.

    ``rows`` holds the batch columns, the order columns (constant per batch) and
    the key columns. ``prechecked`` lists batches already rejected, with a
    ``reason``. ``stored_keys`` holds keys stored before any of these batches.
    ``listed`` = (table, column) rejects batches whose ``group`` value is not in
    that column. ``unique_in_batch`` is the caller's guarantee that no batch holds
    a key twice (true when keys are built from unique labels), which saves a
    shuffle of every row. Returns one row per batch: ``batch`` columns,
    ``accepted`` and ``reason`` (null when accepted).

    When ``group`` and ``position`` are given (two rows can share a key only if
    they share ``group`` and ``position``, e.g. ticker and label), batches whose
    position ranges overlap no other batch's (nor a stored range) skip the
    key-level work. The remaining rows, and stored keys ranked before every
    batch, are clustered by key and ordered by batch order; one window pass
    finds keys already stored and keys held by several batches.
    """
    batch, order, key = list(batch), list(order), list(key)

    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    aggs = [F.max(null_key).alias("_has_null"), F.count(F.lit(1)).alias("_n")]
    if group is not None and position is not None:
        aggs += [F.first(group).alias(group), F.min(position).alias("_lo"), F.max(position).alias("_hi")]
    summary = rows.groupBy(*batch).agg(*aggs).persist()
    reason = F.when(F.col("_has_null"), F.lit(NULL_KEY))
    if not unique_in_batch:
        distinct_keys = rows.where(~null_key).select(*batch, *key).distinct().groupBy(*batch).agg(
            F.count(F.lit(1)).alias("_nk")
        )
        summary = summary.join(distinct_keys, batch, "left")
        reason = reason.when(F.col("_n") > F.coalesce(F.col("_nk"), F.lit(0)), F.lit(REPEATED_KEY))
    rejected = summary.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*batch, "reason")
    if listed is not None:
        table, column = listed
        names = table.select(F.col(column).alias(group)).where(F.col(group).isNotNull()).distinct()
        rejected = rejected.unionByName(
            summary.join(names, group, "left_anti").select(*batch).withColumn("reason", F.lit(UNLISTED))
        )
    if prechecked is not None:
        rejected = prechecked.select(*batch, "reason").unionByName(rejected)
    rejected = rejected.groupBy(*batch).agg(F.min("reason").alias("reason")).persist()
    held = [summary, rejected]

    valid_rows = rows.join(rejected.select(*batch), batch, "left_anti")
    all_batches = summary.select(*batch).join(rejected.select(*batch), batch, "left_anti")

    stored = None
    if stored_keys is not None:
        stored = stored_keys.select(*key)
    if group is not None and position is not None:
        ranges = summary.join(rejected.select(*batch), batch, "left_anti").select(*batch, group, "_lo", "_hi")
        if stored is not None:
            assert stored_position is not None, "stored_position is needed with stored keys"
            st = stored_keys.select(*key, stored_position.alias("_pos"))
            st_ranges = st.groupBy(*key[:-1]).agg(F.min("_pos").alias("_lo"), F.max("_pos").alias("_hi"))
            pseudo = st_ranges.select(
                *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in batch],
                F.col(group),
                "_lo",
                "_hi",
            )
            ranges = ranges.unionByName(pseudo)
        in_contest = contested_by_range(ranges, batch, group).where(F.col(batch[0]).isNotNull()).persist()
        held.append(in_contest)
        contest_rows = valid_rows.join(in_contest, batch, "left_semi")
        clear = all_batches.join(in_contest, batch, "left_anti")
        if stored is not None:
            groups = ranges.where(F.col(batch[0]).isNotNull()).join(in_contest, batch, "left_semi").select(group).distinct()
            stored = stored.join(groups, group, "left_semi")
    else:
        contest_rows = valid_rows
        clear = None

    rank = F.struct(F.lit(1).alias("_r"), *[F.col(c) for c in order])
    keyed = contest_rows.select(*batch, *key, rank.alias("_o"))
    if stored is not None:
        stored_rank = F.struct(F.lit(0).alias("_r"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order])
        keyed = keyed.unionByName(
            stored.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in batch], *key, stored_rank.alias("_o"))
        )
    whole_key = Window.partitionBy(*key).orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        keyed.withColumn("_mn", F.min("_o").over(whole_key))
        .withColumn("_mx", F.max("_o").over(whole_key))
        .where(F.col("_o._r") == 1)
        .select(
            *batch,
            *key,
            "_o",
            (F.col("_mn._r") == 0).alias("_stored"),
            (F.col("_mn") != F.col("_mx")).alias("_contested"),
        )
        .persist()
    )
    per_batch = marked.groupBy(*batch).agg(F.max("_stored").alias("_stored"), F.max("_contested").alias("_contested"))
    blocked = per_batch.where("_stored").select(*batch).withColumn("reason", F.lit(STORED_KEY))
    rejected = rejected.unionByName(blocked)
    candidates = per_batch.where(~F.col("_stored"))
    accepted = candidates.where(~F.col("_contested")).select(*batch)
    if clear is not None:
        accepted = accepted.unionByName(clear)
    contested = (
        marked.where("_contested")
        .join(candidates.where("_contested").select(*batch), batch, "left_semi")
        .select(*batch, *key, "_o")
        .checkpoint()
    )

    alive = contested.withColumn("_state", F.lit("alive"))
    decided_reject = None
    rounds = 0
    while alive.where(F.col("_state") == "alive").limit(1).count() > 0:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError("batch resolution did not converge")
        live = F.col("_state") == "alive"
        acc = F.col("_state") == "accepted"
        per_key = Window.partitionBy(*key)
        marked_round = alive.withColumn("_alive_min", F.min(F.when(live, F.col("_o"))).over(per_key)).withColumn(
            "_acc_any", F.max(acc).over(per_key)
        )
        verdict = (
            marked_round.where(live)
            .groupBy(*batch)
            .agg(
                F.max("_acc_any").alias("_blocked"),
                F.min(F.col("_alive_min") == F.col("_o")).alias("_first_everywhere"),
            )
            .withColumn(
                "_new",
                F.when(F.col("_blocked"), F.lit("rejected")).when(F.col("_first_everywhere"), F.lit("accepted")),
            )
            .where(F.col("_new").isNotNull())
            .select(*batch, "_new")
            .checkpoint()
        )
        alive = (
            alive.join(verdict, batch, "left")
            .withColumn("_state", F.coalesce(F.col("_new"), F.col("_state")))
            .drop("_new")
            .where(F.col("_state") != "rejected")
            .checkpoint()
        )
        newly_rej = verdict.where(F.col("_new") == "rejected").select(*batch)
        decided_reject = newly_rej if decided_reject is None else decided_reject.unionByName(newly_rej)
    accepted = accepted.unionByName(alive.where(F.col("_state") == "accepted").select(*batch).distinct())
    if decided_reject is not None:
        rejected = rejected.unionByName(decided_reject.withColumn("reason", F.lit(STORED_KEY)))
    out = accepted.withColumn("accepted", F.lit(True)).withColumn("reason", F.lit(None).cast("string")).unionByName(
        rejected.withColumn("accepted", F.lit(False))
    )
    out = out.checkpoint()
    for frame in (marked, *held):
        frame.unpersist()
    return out
