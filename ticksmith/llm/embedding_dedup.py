"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Cell centres are fitted on a bounded sample. Every vector goes to the cell of its nearest
centre and to those nearly as near, so that close vectors meet in one cell even at its edge.
Of each close pair one vector lies in the other's home cell, so a cell's home vectors are
compared with all its members, and its visitors not with each other. Cells are cut into blocks
of bounded size, compared by matrix products. A pair that meets in two home cells counts in the
first only. Blocks return link counts and the edges of a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.components import components
from ticksmith.llm.groups import whole_groups
from ticksmith.session import new_run_dir

#: Vectors that the centres are fitted on, and how many stand behind each centre at least.
SAMPLE_VECTORS, SAMPLE_PER_CELL = 20_000, 50
#: Vectors that a cell should be home to.
HOME_VECTORS = 256
ROUNDS = 8
#: Allowance for rounding when a vector's centres are compared.
ROUNDING = 1e-9
BLOCK = 1024


def centres(vectors: np.ndarray, cells: int, seed: int = 11) -> np.ndarray:
    """Unit centres of spherical k-means over unit ``vectors``."""
    middle = vectors[np.random.default_rng(seed).choice(len(vectors), cells, replace=False)]
    for _ in range(ROUNDS):
        nearest = (vectors @ middle.T).argmax(1)
        total = np.zeros_like(middle)
        np.add.at(total, nearest, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        middle = np.where(length > 1e-9, total / np.maximum(length, 1e-9), middle)
    return middle


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_list()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_cells(vectors: DataFrame, rows: int) -> dict[int, np.ndarray]:
    """Centres for each vector length in a sample of at most SAMPLE_VECTORS drawn by a hash."""
    keep = max(1, rows // SAMPLE_VECTORS + (rows % SAMPLE_VECTORS > 0))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(keep)) == 0).select("vec_id", "embedding").limit(2 * SAMPLE_VECTORS).toPandas()
    drawn = drawn.sort_values("vec_id")
    found = {}
    for size, own in drawn.groupby(drawn["embedding"].map(len)):
        cells = min(-(-rows // HOME_VECTORS), len(own) // SAMPLE_PER_CELL) or 1
        found[int(size)] = centres(_unit(own["embedding"]), cells)
    return found


def near_cells(x: np.ndarray, middle: np.ndarray, least: float) -> np.ndarray:
    """Which cells each unit vector joins, so that of all pairs of cosine ``least`` one joins the other's home.

    Such vectors are at most sqrt(2 - 2 * least) apart. On the line between their nearest
    centres, one of them is therefore within half of that of the edge, and joins both cells.
    """
    near = x @ middle.T
    apart = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle.T))
    return near >= near.max(1, keepdims=True) - np.sqrt(max(0, 2 - 2 * least)) / 2 * apart[near.argmax(1)] - ROUNDING


def _assign(vectors: DataFrame, middles: dict[int, np.ndarray], least: float) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["embedding"].map(len)):
                if size in middles:
                    x = _unit(own["embedding"])
                    home, joins = (x @ middles[size].T).argmax(1), near_cells(x, middles[size], least)
                else:
                    home, joins = 0, np.ones((len(own), 1), bool)
                yield own.assign(size=size, home=home, cells=[np.flatnonzero(j).astype(np.int32) for j in joins])

    return vectors.mapInPandas(run, "vec_id long, label int, embedding array<double>, size int, home int, cells array<int>")


def _met_before(a: pd.DataFrame, b: pd.DataFrame, cell: int) -> np.ndarray:
    """Which pairs of ``a``, at home in ``cell``, and ``b`` already met in b's home cell, row by row."""
    before = np.zeros((len(a), len(b)), bool)
    home = b["home"].to_numpy()
    earlier = np.unique(home[home < cell])
    if len(earlier):
        cells = np.concatenate(a["cells"].to_list())
        row = np.repeat(np.arange(len(a)), a["cells"].map(len))
        place = np.minimum(np.searchsorted(earlier, cells), len(earlier) - 1)
        known = earlier[place] == cells
        joined = np.zeros((len(a), len(earlier)), bool)
        joined[row[known], place[known]] = True
        late = np.flatnonzero(home < cell)
        before[:, late] = joined[:, np.searchsorted(earlier, home[late])]
    return before


def _star(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first member, member) for each connected part of a symmetric link matrix."""
    todo = links.any(1)
    while todo.any():
        root = int(np.argmax(todo))
        reached = np.zeros(len(links), bool)
        edge = reached.copy()
        edge[root] = True
        while edge.any():
            reached |= edge
            edge = links[edge].any(0) & ~reached
        todo &= ~reached
        for member in np.flatnonzero(reached):
            if member != root:
                yield root, int(member)


def compare_cells(members: DataFrame, least: float) -> DataFrame:
    """(a, b, links): link counts of vector a (b null), and links a - b that join groups."""
    key = ["label", "size", "cell", "i", "j"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, key):
            if len(group) < 2:
                continue
            i, j, cell = (int(group[c].iloc[0]) for c in ("i", "j", "cell"))
            own = (group["own"] == i).to_numpy()
            at_home = np.flatnonzero(group["home"].to_numpy() == cell)
            x, ids = _unit(group["embedding"]), group["vec_id"].to_numpy()
            near = x[at_home] @ x.T >= least
            if i != j:
                near &= own[at_home][:, None] != own[None]
            linked = np.flatnonzero(near.any(0))
            near[:, linked] &= ~_met_before(group.iloc[at_home], group.iloc[linked], cell)
            links = np.zeros((len(x), len(x)), bool)
            links[at_home] = near
            links |= links.T
            np.fill_diagonal(links, False)
            count = links.sum(1)
            some = count > 0
            if some.any():
                yield pd.DataFrame({"a": ids[some], "b": pd.array([None] * int(some.sum()), "Int64"), "links": count[some]})
                joined = [(ids[a], ids[b], 0) for a, b in _star(links)]
                yield pd.DataFrame(joined, columns=["a", "b", "links"]).astype({"b": "Int64"})

    together = members.repartition(*key).sortWithinPartitions(*key, "vec_id")
    return together.mapInPandas(run, "a long, b long, links long")


def similar_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least ``least``; the
    smallest vec_id of a group is kept. Null, empty and zero vectors, those with null or
    non-finite parts, and those without a label or vec_id link with nothing. Of rows that
    share a vec_id, the first by label and numbers is compared and all get its result.
    """
    folder = new_run_dir(spark, "embeddings")
    wide = F.col("embedding").cast("array<double>")
    bad = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    real = vectors.select("vec_id", F.col("label").cast("int").alias("label"), wide.alias("embedding")).where(
        f"vec_id is not null and label is not null and size(embedding) > 0 and not {bad} and exists(embedding, x -> x != 0)"
    )
    first = real.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    _assign(first, fit_cells(real, real.count()), least).write.parquet(f"{folder}/cells")
    each = spark.read.parquet(f"{folder}/cells").withColumn("cell", F.explode("cells"))
    sizes = each.groupBy("label", "size", "cell").agg(F.expr(f"(count(*) + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    own = each.join(sizes, ["label", "size", "cell"]).withColumn("own", F.expr("pmod(xxhash64(vec_id), blocks)"))
    other = own.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    blocks = other.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks")
    compare_cells(blocks, least).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.where("b is null").groupBy(F.col("a").alias("counted")).agg(F.sum("links").alias("n"))
    roots = components(spark, links.where("b is not null").select("a", "b"))
    found = vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("counted"), "left").join(roots, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("root", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
