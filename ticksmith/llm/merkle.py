"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

A row's leaf is the digest of its fields. The leaves of each source, in order of doc_id, are
hashed in runs of FANOUT, level by level, to the source's subroot; the subroots, in order of
source, give the root in the same way. The last run of a level may be shorter.

Leaves lie in blocks of FANOUT ** BLOCK_LEVELS, each an aligned subtree that one task hashes.
From there on the blocks climb together by a butterfly exchange: in each round, FANOUT blocks
whose subtrees are siblings swap their nodes, and each of them hashes the common parent for
itself. After the last round every block holds the root and all siblings on its way there, so
no pass back down the tree is needed. Only nodes travel, a few for each block and round.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.ranks import number_in_ranges
from ticksmith.llm.sharding import stratum_key
from ticksmith.session import new_run_dir

FANOUT = 3
BLOCK_LEVELS = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Siblings to the left and to the right of a node, as joined digests, from the leaf upwards.
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its byte count, a colon and its text, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_over(leaves: int) -> int:
    """Levels of hashing until one node is left."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level over ``leaves``, the leaves first."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return nodes


def path_of(nodes: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Siblings of leaf ``place`` and of the nodes above it, up to the subtree's own root."""
    path = []
    for level in nodes[:-1]:
        first = place - place % FANOUT
        path.append(("".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])))
        place //= FANOUT
    return path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` and its siblings lead to."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def _own_nodes(leaves: pd.DataFrame, block_levels: int) -> list[list[str]]:
    """The nodes under a block's root; a tree of one block ends at the tree's root."""
    return subtree(leaves["leaf"].to_list(), min(block_levels, levels_over(int(leaves["tree_leaves"].iloc[0]))))


def exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round among blocks (tree, block, blocks, node, above) whose nodes cover ``span`` blocks.

    Blocks at the same place of sibling subtrees meet. Where the last subtree is cut short, its
    last block stands in for the missing ones. Trees that have reached their root stay as they are.
    """
    at = blocks.withColumns({"run": F.expr(f"block div {FANOUT * span}"), "turn": F.expr(f"block div {span} % {FANOUT}"), "lane": F.expr(f"block % {span}")})
    last = F.expr(f"if(block = blocks - 1 and turn > 0, {span - 1}L, lane)")
    met = at.withColumn("meets", F.explode(F.sequence("lane", last)))
    own = F.when(F.col("meets") == F.col("lane"), F.struct("block", "blocks", "turn", "above"))
    groups = met.groupBy("tree", "run", "meets").agg(F.sort_array(F.collect_list(F.struct("turn", "node"))).alias("nodes"), F.collect_list(own).alias("members"))
    each = groups.select("tree", "nodes", F.explode("members").alias("m")).select("tree", "nodes", "m.*")

    def joined(keep: str) -> Column:
        return F.expr(f"array_join(transform(filter(nodes, x -> {keep}), x -> x.node), '')")

    climbs = F.col("blocks") > span
    siblings = F.struct(joined("x.turn < turn").alias("left"), joined("x.turn > turn").alias("right"))
    return each.select(
        "tree",
        "block",
        "blocks",
        F.when(climbs, F.sha2(joined("true"), 256)).otherwise(F.col("nodes")[0]["node"]).alias("node"),
        F.when(climbs, F.concat("above", F.array(siblings))).otherwise(F.col("above")).alias("above"),
    )


def climb(spark: SparkSession, leaves: DataFrame, block_levels: int) -> DataFrame:
    """(tree, block, root, above) for each block of leaves (tree, position, tree_leaves, block, leaf)."""

    def block_root(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        blocks = -(-int(own["tree_leaves"].iloc[0]) // FANOUT**block_levels)
        root = _own_nodes(own.sort_values("position"), block_levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "blocks": [blocks], "node": [root]})

    folder = new_run_dir(spark, "merkle")
    light = leaves.select("tree", "block", "position", "tree_leaves", "leaf")
    light.groupBy("tree", "block").applyInPandas(block_root, "tree string, block long, blocks long, node string").write.parquet(f"{folder}/0")
    blocks = spark.read.parquet(f"{folder}/0").withColumn("above", F.array().cast(PATH))
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    for turn in range(levels_over(most)):
        exchange(blocks, FANOUT**turn).write.parquet(f"{folder}/{turn + 1}")
        blocks = spark.read.parquet(f"{folder}/{turn + 1}")
    return blocks.select("tree", "block", F.col("node").alias("root"), "above")


def _in_order(leaves: DataFrame, order: list[str], block_levels: int) -> DataFrame:
    numbered = number_in_ranges(leaves, ["tree"], order).withColumnRenamed("group_rows", "tree_leaves")
    return numbered.withColumn("block", F.expr(f"position div {FANOUT**block_levels}"))


def _paths(own: pd.DataFrame, above: list[dict], block_levels: int) -> list[list[tuple[str, str]]]:
    """Each leaf's siblings, inside its block and ``above`` it."""
    nodes, upper = _own_nodes(own, block_levels), [(x["left"], x["right"]) for x in above]
    return [path_of(nodes, i) + upper for i in range(len(own))]


def source_paths(spark: SparkSession, blocks: DataFrame, block_levels: int) -> DataFrame:
    """(tree, root, path): the way of each source's subroot to the root of all."""

    def run(key: tuple, own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        paths = [[{"left": a, "right": b} for a, b in path] for path in _paths(own, block["above"].iloc[0], block_levels)]
        return pd.DataFrame({"tree": own["name"], "root": block["root"].iloc[0], "path": paths})

    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"))
    tops = _in_order(subroots, ["name"], block_levels)
    above = climb(spark, tops, block_levels)
    return tops.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(run, f"tree string, root string, path {PATH}")


def manifest(spark: SparkSession, docs: DataFrame, received: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``proof_sha256`` is the digest of all siblings on the way to the root. ``received`` names the
    column with each text as it arrived elsewhere: ``folded_root`` is the root that this copy and
    the original siblings lead to, and ``verified`` tells whether it is the true one.

    Null fields differ from empty ones. Rows with a null doc_id come first in their source, rows
    without a source form the first source, and repeated rows are leaves of their own. An empty
    table has no rows and no root. Other columns are ignored.
    """
    fields = [F.col(name) for name in FIELDS]
    folder = new_run_dir(spark, "manifest")
    copy = leaf_digest([*fields[:-1], F.col(received)])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), stratum_key(F.col("source")).alias("tree"), leaf_digest(fields).alias("leaf"), copy.alias("copy"))
    rows.write.parquet(f"{folder}/rows")
    _in_order(spark.read.parquet(f"{folder}/rows"), ["doc_id", "leaf"], block_levels).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    blocks = climb(spark, leaves, block_levels)
    upper = source_paths(spark, blocks, block_levels).withColumnRenamed("root", "top")
    proofs = blocks.join(upper, "tree").select("tree", "block", F.col("root").alias("subroot"), "top", F.concat("above", "path").alias("above"))

    def prove(key: tuple, own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own, top = own.sort_values("position"), block["top"].iloc[0]
        paths = _paths(own, block["above"].iloc[0], block_levels)
        folded = [fold(leaf, path) for leaf, path in zip(own["copy"], paths, strict=True)]
        proofs = [digest("".join(a + b for a, b in path)) for path in paths]
        found = own[["id", "leaf"]].assign(subroot=block["subroot"].iloc[0], root=top, proof_sha256=proofs, folded_root=folded)
        return found.assign(verified=found["folded_root"] == top)

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    named = leaves.withColumn("id", F.col("doc_id").cast("string")).drop("doc_id")
    proved = named.groupBy("tree", "block").cogroup(proofs.groupBy("tree", "block")).applyInPandas(prove, schema)
    return proved.select(F.col("id").cast("long").alias("doc_id"), *proved.columns[1:])
