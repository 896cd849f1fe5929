"""Packing tokenized documents into training sequences by best-fit decreasing.

Documents are tokenized once and cut into pieces that fit a sequence. Pieces are dealt
evenly over blocks by a hash. Each block is packed on its own: longest piece first, each
into the open sequence with the least room that still holds it. A segment tree over the
possible remaining capacities counts the open sequences of each, so that the tightest one
is found in steps logarithmic in the sequence length. A block leaves a few sequences part
empty, which is little beside the thousands it fills.

Documents that have a place in an order are packed with those near them instead, and the
sequences are numbered along that order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.session import new_run_dir

SEQUENCE_TOKENS = 1024
#: Pieces that one task packs together.
BLOCK_PIECES = 5000
END_OF_TEXT = 2

_ENCODERS: dict = {}
SPLIT_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond Latin letters the two libraries' character tables may differ.
_UNUSUAL = re.compile(r"[^\x00-ɏ‐-‧]|<\|")


class Encoder:
    """Token ids of ``<name>.json``, by the faster library wherever both agree.

    The rank file ``<name>.tiktoken`` beside it holds the same vocabulary. Texts that may
    hold special tokens or characters beyond Latin go through the JSON file itself.
    """

    def __init__(self, json_path: str):
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = tokenizers.Tokenizer.from_file(json_path)
        ranks = os.path.splitext(json_path)[0] + ".tiktoken"
        self.fast = None
        if os.path.exists(ranks):
            import tiktoken

            with open(ranks, "rb") as lines:
                table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_WORDS, mergeable_ranks=table, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is None or _UNUSUAL.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def encoder(json_path: str) -> Encoder:
    if json_path not in _ENCODERS:
        _ENCODERS[json_path] = Encoder(json_path)
    return _ENCODERS[json_path]


def tokenize(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT, order: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids): a document's ids and ``end``, cut into pieces.
    ``order`` names a column of whole numbers, without nulls, that each piece keeps.

    ``ids`` are little-endian unsigned 32-bit numbers. All pieces but the first hold
    ``most`` ids. A null or empty text is the ``end`` id alone.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, *kept in batch.itertuples(index=False, name=None):
                ids = np.append(encode(text or ""), np.uint32(end)).astype("<u4")
                first = (len(ids) - 1) % most + 1
                cuts = [0, *range(first, len(ids) + 1, most)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, i, a, b - a, ids[a:b].tobytes(), *kept))
                held += len(ids)
                if held > 2_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    own = [order] if order else []
    columns = ["doc_id", "piece", "start", "length", "ids", *own]
    # Ids travel as text: beside a null, pandas would round whole numbers.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", *own)
    found = named.mapInPandas(pieces, ", ".join(["doc_id string, piece int, start long, length long, ids binary", *[f"`{c}` long" for c in own]]))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of their counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of ``length`` or more."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, packed by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, chosen = found
        sequence[i], offset[i] = chosen, capacity - room
        if room > length:
            tree.add(room - length, chosen)
    return sequence, offset


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, order: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, start, length, ids_crc32).

    The pieces are read twice, so they should be stored. Equal rows are packed one by one.
    With ``order``, a column of places from 0 on, blocks are stretches of that order, and sequences
    rise with the first place in them.
    """
    last = F.max(order) if order else F.lit(0)
    n, places = pieces.agg(F.count(F.lit(1)), last + 1).first()
    blocks = -(-n // BLOCK_PIECES) or 1

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        if order:
            first = group[order].groupby(sequence).min().to_numpy()
            sequence = np.argsort(np.argsort(first, kind="stable"), kind="stable")[sequence]
            group = group.drop(columns=order)
        return group.assign(sequence_id=sequence + (key[0] << 32), offset=offset).drop(columns="block")

    block = F.expr(f"`{order}` * {blocks} div {places}") if order else F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks))
    dealt = pieces.withColumn("block", block).withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("block").applyInPandas(fill, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, order: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and place every piece: one row per piece, as ``pack`` returns it."""
    path = new_run_dir(spark, "pieces")
    own = [order] if order else []
    tokenize(docs, tokenizer, capacity, order=order).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *own).write.parquet(path)
    return pack(spark, spark.read.parquet(path), capacity, order)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences themselves: (sequence_id, ids), from ``tokenize``'s pieces and their places."""
    ids = pieces.select("doc_id", "piece", F.crc32("ids").alias("ids_crc32"), "ids").dropDuplicates(["doc_id", "piece", "ids_crc32"])
    same = "p.doc_id <=> i.doc_id and p.piece = i.piece and p.ids_crc32 = i.ids_crc32"
    whole = placed.alias("p").join(ids.alias("i"), F.expr(same)).select("sequence_id", "offset", "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return whole.groupBy("sequence_id").agg(joined.alias("ids"))
