"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document of n shingles can only reach similarity t with one that holds T of them. Of two such
documents, one of the few rarest shingles of either is always shared, so only the short inverted
lists of rare shingles are built and gone through. Frequent shingles have no lists: what the short
ones found is checked on the texts themselves.

1. A first pass over the texts keeps each document's shingle count, a fingerprint of its set,
   a parity bitmap of the set, and the counts of all shingles in a table of fixed size.
   Documents with equal sets are one class from here on.
2. A second pass emits the rarest shingles of each document. Lists are handled in blocks of
   bounded size. The bits in which two bitmaps differ are never more than the shingles in
   which the sets differ, so most false candidates end here. Of the rest, a block passes on a
   spanning forest, not all pairs.
3. The passed links are checked exactly on the texts. Where one fails and its ends stay apart,
   its lists are gone through again: first for the nearest pairs between any two parts, which
   mostly join them, then for all pairs between those that are still apart. No link is lost.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import wordhash
from ticksmith.llm.components import components
from ticksmith.llm.groups import whole_groups
from ticksmith.llm.line_dedup import document_key
from ticksmith.session import new_run_dir

#: Shingle counts are kept in so many buckets, in slices of SLICE.
COUNT_BUCKETS, SLICE = 1 << 20, 1 << 12
#: Members of a list that one step compares.
BLOCK = 1024
LEAST_BITS = 256
#: Pairs of a list that are tried between two parts before all of them are.
NEAREST_PAIRS = 8


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased."""
    for _, data in wordhash.chunks(texts, lower=True):
        flat, starts, ends, firsts = wordhash.words(data)
        hashes = wordhash.hash_words(flat, starts, ends)
        for a, b in zip(firsts, firsts[1:], strict=False):
            yield np.unique(wordhash.windows(hashes[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)


def fingerprint(shingles: np.ndarray) -> int:
    return int(wordhash.mixed(np.array([wordhash.mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def bitmap_class(n: int) -> int:
    """Bitmaps have 2 ** class bits, at least 2 for each shingle."""
    return max(LEAST_BITS.bit_length() - 1, (2 * n - 1).bit_length())


def parity_bitmap(shingles: np.ndarray) -> bytes:
    bits = 1 << bitmap_class(len(shingles))
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8).tobytes()


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - COUNT_BUCKETS.bit_length())).astype(np.int64)


def profile(docs: DataFrame, width: int) -> DataFrame:
    """A row per document, and rows that hold slices of the shingle counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            n, prints, bits = [], [], []
            for s in shingle_sets(list(batch["text"]), width):
                n.append(len(s))
                prints.append(fingerprint(s))
                bits.append(parity_bitmap(s) if len(s) else None)
                np.add.at(counts, _bucket(s), 1)
            yield pd.DataFrame({"at_id": batch["at_id"], "at_text": batch["at_text"], "n": n, "print": prints, "bits": bits, "slice": None, "counts": None})
        filled = [i for i in range(0, COUNT_BUCKETS, SLICE) if counts[i : i + SLICE].any()]
        yield pd.DataFrame({"at_id": None, "at_text": None, "n": None, "print": None, "bits": None, "slice": [i // SLICE for i in filled], "counts": [counts[i : i + SLICE].tobytes() for i in filled]})

    schema = "at_id long, at_text long, n long, print long, bits binary, slice int, counts binary"
    return docs.select(*document_key(), "text").mapInPandas(run, schema)


def shingle_counts(profiled: DataFrame) -> np.ndarray:
    """The summed count table: COUNT_BUCKETS numbers, however large the corpus."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch["slice"], batch["counts"], strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(part, np.int64)
        yield pd.DataFrame({"slice": list(total), "counts": [np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for x in total.values()]})

    slices = profiled.where("slice is not null").select("slice", "counts").repartition("slice")
    counts = np.zeros(COUNT_BUCKETS, np.int32)
    for row in slices.mapInPandas(add, "slice int, counts binary").collect():
        counts[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.counts, np.int32)
    return counts


def rare_shingles(docs: DataFrame, counts: DataFrame, width: int, percent: int) -> DataFrame:
    """(shingle, class, print) for the shingles whose lists must be merged, rarest first."""
    table = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles, classes, prints = [], [], []
            for s in shingle_sets(list(batch["text"]), width):
                if not len(s):
                    continue
                short = len(s) - -(-percent * len(s) // 100) + 1
                rare = s[np.lexsort((s, table.value[_bucket(s)]))[:short]].view(np.int64)
                own = bitmap_class(len(s))
                for size in {own, bitmap_class(-(-percent * len(s) // 100))}:
                    shingles.append(rare)
                    classes.append(np.full(short, size, np.int32))
                    prints.append(np.full(short, fingerprint(s)))
            if shingles:
                yield pd.DataFrame({"shingle": np.concatenate(shingles), "class": np.concatenate(classes), "print": np.concatenate(prints)})

    return docs.select("text").mapInPandas(run, "shingle long, class int, print long").distinct()


def _folded(bits: bytes, size: int) -> np.ndarray:
    """A parity bitmap brought down to 2 ** size bits."""
    out = np.frombuffer(bits, np.uint64)
    while len(out) * 64 > 1 << size:
        out = out[: len(out) // 2] ^ out[len(out) // 2 :]
    return out


def _forest(bits: np.ndarray, n: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest over the pairs that may reach ``percent``, nearest first."""
    far = np.iinfo(np.int64).max
    gap, parent, todo, at = np.full(len(n), far), np.zeros(len(n), np.int64), np.ones(len(n), bool), 0
    for _ in range(len(n) - 1):
        todo[at] = False
        apart = np.bitwise_count(bits ^ bits[at]).sum(1, dtype=np.int64)
        nearer = todo & (apart <= (100 - percent) * (n + n[at]) // (100 + percent)) & (apart < gap)
        gap[nearer], parent[nearer] = apart[nearer], at
        at = int(np.argmin(np.where(todo, gap, far)))
        if gap[at] == far:
            at = int(np.argmax(todo))
        else:
            yield int(parent[at]), at


def _between_parts(bits: np.ndarray, n: np.ndarray, part: np.ndarray, percent: int, most: int | None) -> Iterator[tuple[int, int]]:
    """Pairs of different parts that may reach ``percent``: the ``most`` nearest of any two parts, or all."""
    found = []
    for at in range(len(n) - 1):
        apart = np.bitwise_count(bits[at + 1 :] ^ bits[at]).sum(1, dtype=np.int64)
        near = (apart <= (100 - percent) * (n[at + 1 :] + n[at]) // (100 + percent)) & (part[at + 1 :] != part[at])
        others = np.flatnonzero(near)
        found.append(np.stack([np.full(len(others), at), at + 1 + others, apart[others]]))
    a, b, apart = np.concatenate(found, axis=1)
    if most is not None and len(a):
        ends = np.sort(np.stack([part[a], part[b]]), axis=0)
        order = np.lexsort((b, a, apart, ends[1], ends[0]))
        new = np.append(True, (np.diff(ends[:, order]) != 0).any(0))
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        a, b = a[order[place < most]], b[order[place < most]]
    yield from zip(a.tolist(), b.tolist(), strict=True)


def candidate_links(lists: DataFrame, percent: int, between: bool = False, most: int | None = None) -> DataFrame:
    """Links (a, b) that may hold in lists (shingle, class, i, j, print, n, bits, part).

    They are a spanning forest of each list or, with ``between``, pairs of different parts.
    """
    key = ["shingle", "class", "i", "j"]

    def links(group: pd.DataFrame) -> list[tuple[int, int]]:
        size = int(group["class"].iloc[0])
        bits = np.stack([_folded(b, size) for b in group["bits"]])
        n, prints = group["n"].to_numpy(), group["print"].to_numpy()
        found = _between_parts(bits, n, group["part"].to_numpy(), percent, most) if between else _forest(bits, n, percent)
        return [(int(prints[a]), int(prints[b])) for a, b in found]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: set[tuple[int, int]] = set()
        for group in whole_groups(batches, key):
            if len(group) > 1:
                found.update(links(group))
            if len(found) > 100_000:
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
                found = set()
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    together = lists.repartition(*key).sortWithinPartitions(*key, "n", "print")
    return together.mapInPandas(run, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _in_blocks(lists: DataFrame) -> DataFrame:
    """Lists of two members and more; long ones as all pairs of their blocks."""
    sizes = lists.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sized = lists.join(sizes, ["shingle", "class"]).withColumn("blocks", F.expr(f"(members + {BLOCK - 1}) div {BLOCK}"))
    own = sized.withColumn("own", F.expr("pmod(xxhash64(print), blocks)"))
    other = own.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where("blocks = 1 or own != other")
    return other.select("shingle", "class", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")


def exact_links(links: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``links`` with ``holds``: whether the two texts' shingle sets reach ``percent``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            holds = []
            sets = zip(shingle_sets(list(batch["text_a"]), width), shingle_sets(list(batch["text_b"]), width), strict=True)
            for x, y in sets:
                x, y = (x, y) if len(x) < len(y) else (y, x)
                place = np.searchsorted(y, x)
                shared = int((y[np.minimum(place, len(y) - 1)] == x).sum())
                holds.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "holds": holds})

    one = links.join(texts.select(F.col("print").alias("a"), F.col("text").alias("text_a")), "a")
    both = one.join(texts.select(F.col("print").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long, holds boolean")


def similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(at_id, at_text, n_shingles, component_id, first) for every document.

    Two documents link if they share at least ``percent`` of the distinct ``width``-word
    shingles of both; ``component_id`` is the smallest doc_id reachable by links. Texts of
    fewer words are one shingle; those without a word link with nothing. Rows that share a
    doc_id are documents of their own. A null doc_id counts as the smallest id. ``first``
    marks one document of each group, or all rows equal to it.
    """
    folder = new_run_dir(spark, "ngram-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiled = stored(profile(docs, width), "profile")
    rows = profiled.where("slice is null")
    classes = rows.where("n > 0").groupBy("print").agg(F.min(F.struct("at_id", "at_text", "n")).alias("first"), F.first("bits").alias("bits"))
    heads = stored(classes.select("print", "first.*", "bits"), "classes")
    lists = stored(_in_blocks(rare_shingles(docs, shingle_counts(profiled), width, percent)), "lists")
    described = heads.select("print", "n", "bits")
    links = stored(candidate_links(lists.join(described, "print").withColumn("part", F.col("print")), percent), "links")

    # Every document that may link with another is an end of a first link, so these texts serve all checks.
    ends = links.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    at = heads.join(ends, "print").select("print", "at_id", "at_text")
    found = docs.select(*document_key(), "text").join(at.hint("shuffle_hash"), ["at_id", "at_text"])
    texts = stored(found.dropDuplicates(["at_id", "at_text"]).select("print", "text"), "texts")

    tried = stored(exact_links(links, texts, width, percent), "checked")
    roots = components(spark, tried.where("holds").select("a", "b"))
    for most in (NEAREST_PAIRS, None):
        parts = roots.select("node", "root")
        ends = [parts.select(F.col("node").alias(c), F.col("root").alias(f"part_{c}")) for c in ("a", "b")]
        failed = tried.where("not holds").join(ends[0], "a", "left").join(ends[1], "b", "left")
        apart = stored(failed.where("coalesce(part_a, a) != coalesce(part_b, b)").select("a", "b"), f"apart-{most}")
        if apart.isEmpty():
            break
        doubtful = apart.select(F.explode(F.array("a", "b")).alias("print")).distinct()
        again = lists.join(lists.join(doubtful, "print").select("shingle", "class", "i", "j").distinct(), ["shingle", "class", "i", "j"])
        part = F.coalesce("root", F.col("print")).alias("part")
        parted = again.join(described, "print").join(parts, F.col("print") == F.col("node"), "left").select(*again.columns, "n", "bits", part)
        more = stored(candidate_links(parted, percent, True, most).join(tried.select("a", "b"), ["a", "b"], "left_anti"), f"links-{most}")
        tried = tried.unionAll(stored(exact_links(more, texts, width, percent), f"checked-{most}"))
        roots = components(spark, tried.where("holds").select("a", "b"))
    group = F.coalesce("root", F.col("print"))
    rooted = heads.join(roots, F.col("print") == F.col("node"), "left").select("print", F.struct("at_id", "at_text").alias("own"), group.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("own").alias("smallest"))
    known = rooted.select("print", "root").join(smallest, "root").select("print", "smallest")
    own = F.struct("at_id", "at_text")
    return rows.join(known, "print", "left").select(
        "at_id",
        "at_text",
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest.at_id", "at_id").alias("component_id"),
        F.coalesce(F.col("smallest") == own, F.lit(True)).alias("first"),
    )
