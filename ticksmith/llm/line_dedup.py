"""Removing lines that many documents repeat, without moving any text.

A line's key is the line without white space at either end and with A-Z lower-cased.
Long keys are hashed to 64 bits, and the hashes are range-partitioned and sorted by
document and position, so that each document's first occurrence of a key streams by once
and is counted once. Keys held by enough documents keep their lines only in the largest
doc_id that holds them. The verdict returns to the documents as a compressed bitmap:
64 lines to a word, and only words in which a line goes.

Rows with a null doc_id count as the smallest id. Each row is a document of its own; rows
equal in doc_id and text share their verdict. A null text is one empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.session import new_run_dir

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A key in very many documents is counted, and its lines are found again, in so many parts.
SPLITS = 16
NO_ID = -(1 << 63)


def folded(text: Column) -> Column:
    """Text with A-Z, and nothing else, lower-cased."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def document_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("at_id"), F.xxhash64(text).alias("at_text")]


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line hash, document, position) of every line whose key has ``min_chars`` code points."""
    keys = F.transform(F.split(folded(F.col("text")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashed = F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))
    return docs.select(*document_key(), F.posexplode(hashed).alias("line", "hash")).where("hash is not null")


def repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines that go: (at_id, at_text, words map of line/64 to bits)."""
    path = new_run_dir(spark, "line-occurrences")
    line_occurrences(docs, min_chars).write.parquet(path)
    lines = spark.read.parquet(path).withColumn("part", F.pmod(F.xxhash64("at_id"), F.lit(SPLITS)).cast("int"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(parts, "hash", "part")
    stream = Window.partitionBy("hash", "part").orderBy(F.desc("at_id"), "at_text", "line")
    here = F.struct("at_id", "at_text")
    firsts = ranged.withColumn("again", F.coalesce(F.lag(here).over(stream) == here, F.lit(False))).where("not again")
    counts = firsts.groupBy("hash", "part").agg(F.count(F.lit(1)).alias("docs"), F.max("at_id").alias("newest"))
    repeated = counts.groupBy("hash").agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest")).where(F.col("docs") >= min_docs)
    in_parts = repeated.select("hash", "newest", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("part"))
    going = lines.join(in_parts, ["hash", "part"]).where("at_id < newest")
    words = going.groupBy("at_id", "at_text", F.shiftright("line", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("bits")
    )
    return words.groupBy("at_id", "at_text").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """For each document: ``row`` (as it came), ``kept_text``, ``n_lines`` (before), ``n_dropped``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), text.alias("whole"), *document_key())
    joined = keyed.join(bitmaps.hint("shuffle_hash"), ["at_id", "at_text"], "left")
    left = F.expr(
        "array_join(filter(split(whole, '\\n'),"
        " (x, i) -> (shiftright(coalesce(element_at(words, shiftright(i, 6)), 0L), i & 63) & 1) = 0), '\n')"
    )
    gone = F.expr("aggregate(map_values(words), 0L, (n, bits) -> n + bit_count(bits))")
    return joined.select(
        "row",
        F.when(F.col("words").isNull(), F.col("whole")).otherwise(left).alias("kept_text"),
        F.size(F.split("whole", "\n")).cast("long").alias("n_lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"),
    )
