"""Runnable jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package with production parameters to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import curve_packing, embedding_dedup, html_text, line_dedup, mixing, ngram_join, packing, quality_rules, secret_scan, sharding, toxicity
from ticksmith.session import new_run_dir
from ticksmith.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.7


def _size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop long lines that five documents or more share, except in the newest of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.repeated_lines(spark, docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to shards that match the mixture of sources."""
    docs = read_table(spark, tables_dir, "documents")
    light = docs.select("doc_id", (_size() + 8).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "source")
    placed = sharding.interleave(light, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document, scanning each distinct text once."""
    ledger = secret_scan.open_ledger(spark, new_run_dir(spark, "secret-ledger"))
    files = secret_scan.addressed(read_table(spark, tables_dir, "documents"), "doc_id")
    secret_scan.update_ledger(spark, files, ledger)
    found = secret_scan.findings(spark, files, ledger)
    of_kind = [F.expr(f"cast(size(filter(found, s -> s.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in secret_scan.RULES]
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("path").alias("doc_id"), *of_kind, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; ``tokenizer`` defaults to a file in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, read_table(spark, tables_dir, "documents"), tokenizer)


def related_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack related documents together into sequences that need no padding."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = curve_packing.pack_documents(spark, read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the labels, drawn by doc_id, is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"), toxicity.language_threshold("lang", model).alias("lang_threshold")
    )
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "lang_threshold", (F.col("score") >= F.col("lang_threshold")).alias("flagged")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by plain rules and an isolation forest."""
    docs = read_table(spark, tables_dir, "documents")
    forest = quality_rules.fit(docs, read_table(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", quality_rules.rule_counts("text", forest).alias("rules"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path"]
    return judged.select("doc_id", *[f"rules.{name}" for name in names])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    found = html_text.extract(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 90% of their three-word shingles."""
    found = ngram_join.similar_documents(spark, read_table(spark, tables_dir, "documents"), width=3, percent=90)
    no_id = F.lit(line_dedup.NO_ID)
    return found.select(F.nullif("at_id", no_id).alias("doc_id"), "n_shingles", F.nullif("component_id", no_id).alias("component_id"))


def source_weights(docs: DataFrame) -> dict[str, float]:
    """Target weights by the square root of each source's bytes: large sources are toned down."""
    sizes = docs.where("source is not null").groupBy("source").agg(F.sum(_size()).alias("size")).where("size > 0")
    return {row["source"]: float(row["size"]) ** 0.5 for row in sizes.collect()} or {"": 1.0}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order all documents so that the sources keep to their target weights throughout."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(spark, docs.select("doc_id", "source", _size().alias("size")), source_weights(docs), "size")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.98 or more, and keep one of each group."""
    return embedding_dedup.similar_vectors(spark, read_table(spark, tables_dir, "embeddings"))
