"""Incremental secret scans over every version of every file.

Texts are addressed by the SHA-256 of their content. A ledger table records which blob was
scanned under which rule version and what was found. A run scans a blob only for the rule
versions that the ledger lacks, one copy of each blob, and then joins the findings back to
every path that holds the blob. Raising a rule's version scans all blobs for it again.

The scan runs in Spark's own expressions. A pattern's matches and the texts between them
alternate, so running totals of their lengths give each match its place in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER = "blob binary, rule string, version int, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A finding is a match whose ``value`` group has at least ``least`` code points."""

    kind: str
    pattern: str
    least: int
    value: int = 0
    version: int = 1


#: In the order in which findings with one start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, value=2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)


def open_ledger(spark: SparkSession, path: str) -> str:
    """Create an empty ledger in a new folder."""
    spark.range(0).select(F.from_json(F.lit("{}"), LEDGER).alias("row")).select("row.*").write.parquet(path)
    return path


def _lengths(rule: Rule) -> Column:
    """For each match in ``text``: code points before it since the last one, in it, and in its value."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern), F.char_length)
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length)
    value = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value)), F.char_length)
    hits = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    return F.when(F.col("text").rlike(rule.pattern), hits)


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``texts`` (blob, text, due: the kinds to scan for)."""
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.kind).alias("rule"),
                F.lit(r.version).alias("version"),
                F.when(F.array_contains("due", r.kind), _lengths(r)).alias("hits"),
            )
            for r in rules
        ]
    )
    least = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.least)])
    each = texts.select("blob", "due", F.explode(per_rule).alias("found")).where("array_contains(due, found.rule)")
    rows = each.select("blob", "found.rule", "found.version", F.posexplode_outer("found.hits").alias("i", "hit"))
    so_far = Window.partitionBy("blob", "rule", "version").orderBy("i")
    end = F.sum(F.col("hit.gap") + F.col("hit.whole")).over(so_far)
    spans = rows.select(
        "blob",
        "rule",
        "version",
        F.when(
            F.col("hit.value") >= least[F.col("rule")], F.struct((end - F.col("hit.whole")).alias("start"), end.alias("end"))
        ).alias("span"),
    )
    real = spans.withColumn("span", F.when(F.col("span.start").isNotNull(), F.col("span")))
    return real.groupBy("blob", "rule", "version").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def update_ledger(spark: SparkSession, files: DataFrame, ledger: str, path: str = "path", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what ``files`` (``path``, blob, text) hold that the ledger lacks, and append it.

    One copy of each blob is scanned, that of the smallest path, also if rows repeat both. A
    run stopped before its append leaves the ledger as it was.
    """
    wanted = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules]))
    own = F.struct(F.col(path).alias("path"))
    chosen = files.groupBy("blob").agg(F.min(own).alias("at")).select("blob", "at", wanted.alias("r")).select("blob", "at", "r.*")
    known = spark.read.schema(LEDGER).parquet(ledger).select("blob", "rule", "version")
    due = chosen.join(known, ["blob", "rule", "version"], "left_anti").groupBy("blob", "at").agg(F.collect_set("rule").alias("due"))
    due = due.withColumnRenamed("blob", "due_blob").hint("shuffle_hash")
    copies = files.select("blob", "text", own.alias("own")).join(due, F.expr("blob = due_blob and own = at"))
    texts = copies.select("blob", "own", "text", "due").dropDuplicates(["blob", "own"])
    scan(texts, rules).write.mode("append").parquet(ledger)


def addressed(versions: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """(path, blob, text); a null text is an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.unhex(F.sha2(whole, 256)).alias("blob"), whole.alias("text"))


def findings(spark: SparkSession, files: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every path with its findings: (path, found: array of start, rank of kind, end, kind), in order.

    Rows that repeat a path and text each get their own result.
    """
    current = F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    named = F.transform(
        "spans",
        lambda s: F.struct(s["start"].alias("start"), rank[F.col("rule")].alias("rank"), s["end"].alias("end"), F.col("rule").alias("kind")),
    )
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.array_contains(current, F.struct("rule", "version")))
    per_blob = known.where(F.size("spans") > 0).groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(named))).alias("found"))
    return files.select("path", "blob").join(per_blob, "blob", "left").select(
        "path", F.coalesce("found", F.array().cast(per_blob.schema["found"].dataType)).alias("found")
    )
