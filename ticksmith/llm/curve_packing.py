"""Packing related documents into one training sequence, along a space-filling curve.

Each document's token counts, hashed to a fixed number of places, are projected to DIMENSIONS
numbers. Their place on a Hilbert curve through that space is the document's key: documents
that follow each other there use similar words. In this order the documents' ids form one long
row, which is cut at every multiple of the sequence length. Where a document starts in that row
is a running sum, so each document finds its sequences by itself, and only the very end of the
row is not a full sequence. That rest is cut at powers of two, so no padding is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.packing import encoder
from ticksmith.llm.ranks import number_in_ranges
from ticksmith.session import new_run_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
HASHED_PLACES = 4096
#: The curve runs through 2 ** BITS steps in each dimension.
DIMENSIONS, BITS = 5, 12
#: Steps per standard deviation; what lies more than four of them off is at the edge.
STEPS = (1 << BITS) / 8
ENCODED = 2_000_000


def projection(seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((HASHED_PLACES, DIMENSIONS))


def document_vector(ids: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Damped counts of the hashed ids, scaled to length 1 and projected."""
    places = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASHED_PLACES.bit_length() + 1)
    place, count = np.unique(places.astype(np.int64), return_counts=True)
    weight = 1 + np.log(count)
    return weight @ onto[place] / np.linalg.norm(weight)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (rows) with whole coordinates below 2 ** ``bits``.

    From the highest bit down, each half of the cube is turned and mirrored into the position in
    which the curve runs through it; the bits of all coordinates, read as a Gray code, are then
    the place.
    """
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0]) ^ swap
            x[i] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            gray = gray << 1 | (row >> bit & 1)
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


def encode(docs: DataFrame, tokenizer: str, end: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, ids, doc_tokens, at): a document's ids with ``end``, and its projected vector.

    ``ids`` are little-endian unsigned 32-bit numbers. A null or empty text is ``end`` alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, onto = encoder(tokenizer), projection()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(to_ids(text or ""), np.uint32(end)).astype("<u4")
                rows.append((doc_id, ids.tobytes(), len(ids), document_vector(ids, onto)))
                held += len(ids)
                if held > ENCODED:
                    yield pd.DataFrame(rows, columns=["doc_id", "ids", "doc_tokens", "at"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "ids", "doc_tokens", "at"])

    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = named.mapInPandas(run, "doc_id string, ids binary, doc_tokens long, at array<double>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def curve_key(encoded: DataFrame, at: str = "at") -> Column:
    """The documents' places on the curve, laid over the mean and spread of all of them."""
    parts = [F.col(at)[i] for i in range(DIMENSIONS)]
    total = encoded.agg(*[F.avg(p) for p in parts], *[F.stddev_pop(p) for p in parts]).first()
    mean, spread = (np.array([v or 0.0 for v in half]) for half in (total[:DIMENSIONS], total[DIMENSIONS:]))
    spread[spread == 0] = 1

    @F.pandas_udf("long")
    def key(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int64")
        scaled = (np.stack(vectors.to_list()) - mean) / spread * STEPS + (1 << BITS - 1)
        return pd.Series(hilbert_index(np.clip(scaled, 0, (1 << BITS) - 1).astype(np.int64), BITS))

    return key(at)


def rest_of(total: int, capacity: int) -> list[tuple[int, int, int]]:
    """(sequence, begin, length) of the sequences after the last full one: powers of two."""
    begin, found = total - total % capacity, []
    while begin < total:
        length = 1 << (total - begin).bit_length() - 1
        found.append((total // capacity + len(found), begin, length))
        begin += length
    return found


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): a row per piece of a document.

    ``start`` counts the document's ids before the piece, ``offset`` those of its sequence. Every
    sequence is full or, at the very end, as long as a power of two. Null and empty texts are one
    id long; equal rows and rows without a doc_id are documents of their own; an empty table gives
    no pieces. Other columns are ignored.
    """
    folder = new_run_dir(spark, "curve-packing")
    encode(docs, tokenizer).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    light = encoded.select("row", "doc_tokens", F.lit(0).alias("all"), curve_key(encoded).alias("key"))
    placed = number_in_ranges(light, ["all"], ["key", "row"], size="doc_tokens").select("row", F.col("size_before").alias("first"))
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    rest = [F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(("q", "b", "n"), r, strict=True)]) for r in rest_of(total, capacity)]
    full = f"transform(filter(sequence(first div {capacity}, (last - 1) div {capacity}), q -> q < {total // capacity}), q -> struct(q, q * {capacity} as b, {capacity}L as n))"
    short = F.filter(F.array(*rest), lambda r: (r["b"] < F.col("last")) & (r["b"] + r["n"] > F.col("first"))) if rest else F.array()
    joined = encoded.join(placed.hint("shuffle_hash"), "row").withColumn("last", F.col("first") + F.col("doc_tokens"))
    spans = joined.withColumn("own", F.concat(F.expr(full), short.cast("array<struct<q: bigint, b: bigint, n: bigint>>")))
    inside = "transform(own, s -> struct(s.q as sequence_id, greatest(s.b, first) - s.b as offset, greatest(s.b, first) - first as start, least(s.b + s.n, last) - greatest(s.b, first) as length))"
    part = "struct(s.sequence_id, s.offset, s.start, s.length, substring(ids, cast(4 * s.start + 1 as int), cast(4 * s.length as int)) as ids)"
    pieces = spans.withColumn("own", F.expr(inside)).select("doc_id", "doc_tokens", F.expr(f"explode(transform(own, s -> {part}))").alias("s"))
    return pieces.select("doc_id", "s.start", "s.length", "s.ids", "doc_tokens", "s.sequence_id", "s.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the sequences themselves."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))
