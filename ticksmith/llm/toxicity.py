"""A convolutional text classifier for toxicity, trained here in numpy.

Each word is the sum of hashed embeddings of the whole word and of its first letters, so
that unseen endings of a known stem still count. Filters of several widths slide over the
words, the largest response of each filter over the whole text is kept, and a logistic layer
turns these into a score. A threshold per language is calibrated on the training rows; the
language never enters a score.

All labelled texts are learnt from, each whole. They are counted together, which gives the
embeddings to start from. Then they are dealt to parts that learn side by side from the same
start, and what the parts changed is averaged. No task or driver holds more than a part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import wordhash
from ticksmith.session import new_run_dir, settings

#: Texts that learn together, and how many of each label they need at least.
PART_ROWS, PART_LABELS = 6000, 20
#: Changes are added up as whole multiples of 1 / SCALE, so that their order makes no difference.
SCALE = 1 << 24
BUCKET_BITS = 22
DIMENSIONS, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
STEMS = (4, 5)
#: Gradient steps at least, texts in each (half of them toxic), and the first step size.
STEPS, BATCH, RATE = 500, 32, 0.15
#: Bits for each labelled document in the filter that picks their texts, and its size in bits at most.
FILTER_BITS, MOST_FILTER_BITS = 16, 1 << 26
#: A language's own threshold needs so many toxic training rows; others share one.
LANGUAGE_ROWS = 20

_NO_LETTER = np.array([not (b >= 128 or 65 <= b <= 90 or 97 <= b <= 122) for b in range(256)])


def word_buckets(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(texts, buckets: a row of whole word and stems per word, first word of each text)."""
    for rows, data in wordhash.chunks(texts, lower=True):
        flat, starts, ends, firsts = wordhash.words(data, _NO_LETTER)
        parts = [wordhash.hash_words(flat, starts, ends)]
        parts += [wordhash.hash_words(flat, starts, np.minimum(ends, starts + stem)) * np.uint64(2 * stem + 1) for stem in STEMS]
        yield rows, np.stack([(wordhash.mixed(p) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for p in parts], 1), firsts


@dataclass
class Classifier:
    """``known`` maps a bucket to its row of ``embeddings``; row 0, all zeros, is for unseen ones."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(largest responses of each text, padded word rows, first padded row of each text)."""
        n, pad = len(firsts) - 1, max(WIDTHS)
        begins = firsts[:-1] + pad * np.arange(n)
        rows = np.zeros((len(words) + pad * n + pad, 1 + len(STEMS)), np.int32)
        rows[np.arange(len(words)) + pad * np.repeat(np.arange(n), np.diff(firsts))] = words
        x = self.embeddings[rows].sum(1)
        size = len(words) + pad * n
        answers = [sum(x[j : j + size] @ w[j] for j in range(len(w))) for w in self.filters]
        return np.concatenate(answers, 1), rows, begins

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        for rows, buckets, firsts in word_buckets(texts):
            answers, _, begins = self.pooled(self.known[buckets], firsts)
            hidden = np.maximum(np.maximum.reduceat(answers, begins) + self.bias, 0)
            out[rows] = 1 / (1 + np.exp(-(hidden @ self.out + self.out_bias)))
        return out


def count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(bucket, bad, texts): how many toxic texts, and how many in all, hold each bucket."""
    bad, all_ = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        toxic = batch["toxic"].to_numpy() == 1
        for rows, buckets, firsts in word_buckets(list(batch["text"])):
            for x, a, z in zip(toxic[rows], firsts, firsts[1:], strict=False):
                held = np.unique(buckets[a:z])
                all_[held] += 1
                bad[held] += x
    found = np.flatnonzero(all_)
    yield pd.DataFrame({"bucket": found, "bad": bad[found], "texts": all_[found]})


def _start(counts: pd.DataFrame, n_toxic: int, n_other: int, rng: np.random.Generator) -> Classifier:
    """Embeddings start along one direction by how much more often toxic texts hold the bucket."""
    often = counts[counts["texts"] >= 3].sort_values("bucket")
    bad, all_ = often["bad"].to_numpy(), often["texts"].to_numpy()
    lean = np.log((bad + 1) / (n_toxic + 2)) - np.log((all_ - bad + 1) / (n_other + 2))
    known = np.zeros(1 << BUCKET_BITS, np.int32)
    known[often["bucket"].to_numpy()] = np.arange(1, len(often) + 1)
    axis = np.ones(DIMENSIONS) / np.sqrt(DIMENSIONS)
    embeddings = np.concatenate([np.zeros((1, DIMENSIONS)), lean[:, None] * axis + rng.normal(0, 0.02, (len(often), DIMENSIONS))])
    filters = [np.abs(rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS))).astype(np.float32) / w for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    return Classifier(known, embeddings.astype(np.float32), filters, np.full(size, -0.5, np.float32), np.full(size, 0.1), -1.0)


def _learn(model: Classifier, texts: list[str | None], toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Take gradient steps until every text was in one; only the words that gave a largest response learn from it."""
    words = [model.known[b[a:z]] for _, b, f in word_buckets(texts) for a, z in zip(f, f[1:], strict=False)]
    sides, half = [np.flatnonzero(toxic), np.flatnonzero(~toxic)], BATCH // 2
    steps = max(STEPS, *(-(-len(side) // half) for side in sides))
    turns = [np.concatenate([rng.permutation(side) for _ in range(-(-steps * half // len(side)))]) for side in sides]
    for step in range(steps):
        batch = np.concatenate([turn[step * half : (step + 1) * half] for turn in turns])
        _step(model, [words[i] for i in batch], toxic[batch], RATE * (1 - step / steps))


def train(texts: list[str], toxic: np.ndarray, seed: int = 3) -> Classifier:
    """Train on texts at hand."""
    rng = np.random.default_rng(seed)
    counts = pd.concat(count_buckets(iter([pd.DataFrame({"text": texts, "toxic": toxic.astype(int)})])))
    model = _start(counts, int(toxic.sum()), int((~toxic).sum()), rng)
    _learn(model, texts, toxic, rng)
    return model


def _step(model: Classifier, words: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    firsts = np.cumsum([0, *map(len, words)])
    answers, rows, begins = model.pooled(np.concatenate(words), firsts)
    ends = np.append(begins[1:], len(answers))
    best = np.stack([a + answers[a:z].argmax(0) for a, z in zip(begins, ends, strict=True)])
    raw = np.take_along_axis(answers, best, 0) + model.bias
    hidden = np.maximum(raw, 0)
    miss = 1 / (1 + np.exp(-(hidden @ model.out + model.out_bias))) - toxic
    back = miss[:, None] * model.out * (raw > 0)
    n = len(words)
    model.out = model.out - rate * (hidden.T @ miss) / n
    model.out_bias -= rate * miss.mean()
    model.bias -= (rate * back.mean(0)).astype(np.float32)
    for k, w in enumerate(model.filters):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        for j in range(len(w)):
            at = rows[best[:, own] + j]
            x = model.embeddings[at].sum(2)
            change = back[:, own, None] * w[j].T[None]
            w[j] -= (rate * np.einsum("nf,nfd->df", back[:, own], x) / n).astype(np.float32)
            for part in range(at.shape[2]):
                np.add.at(model.embeddings, at[..., part], (-rate * change / n).astype(np.float32))
    model.embeddings[0] = 0


def _layers(model: Classifier) -> np.ndarray:
    """All numbers of the model but the embeddings, in rows as long as an embedding."""
    flat = np.concatenate([*[w.ravel() for w in model.filters], model.bias, model.out, [model.out_bias]])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _with_changes(model: Classifier, layers: np.ndarray, embeddings: np.ndarray) -> Classifier:
    sizes = [*[w.size for w in model.filters], model.bias.size, model.out.size, 1]
    *filters, bias, out, out_bias, _ = np.split((_layers(model) + layers).ravel(), np.cumsum(sizes))
    shaped = [new.reshape(w.shape).astype(np.float32) for new, w in zip(filters, model.filters, strict=True)]
    return Classifier(model.known, (model.embeddings + embeddings).astype(np.float32), shaped, bias.astype(np.float32), out, float(out_bias[0]))


def _trained_in_parts(texts: DataFrame, start: Classifier, parts: int, seed: int) -> Classifier:
    """``start`` after each part of ``texts`` has learnt from it on its own; their changes are averaged."""
    changes = [f"c{i}" for i in range(DIMENSIONS)]

    def learn(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["labelled", "text"], ignore_index=True)
        model = _with_changes(start, np.zeros(1), np.zeros(1))
        _learn(model, list(group["text"]), group["toxic"].to_numpy() == 1, np.random.default_rng([seed, key[0]]))
        layers, words = _layers(model) - _layers(start), model.embeddings - start.embeddings
        changed = np.flatnonzero(words.any(1))
        at = np.concatenate([-1 - np.arange(len(layers)), changed])
        whole = np.rint(np.concatenate([layers, words[changed]]) * SCALE).astype(np.int64)
        return pd.DataFrame(whole, columns=changes).assign(at=at)

    part = F.pmod(F.xxhash64("labelled", "text"), F.lit(parts)).alias("part")
    learnt = texts.select("labelled", "toxic", "text", part).groupBy("part").applyInPandas(learn, ", ".join(f"{c} long" for c in [*changes, "at"]))
    mean = learnt.groupBy("at").agg(*[(F.sum(c) / F.count(c) / SCALE).alias(c) for c in changes]).toPandas()
    at, values = mean["at"].to_numpy(), mean[changes].to_numpy()
    layers, words = np.zeros(_layers(start).shape), np.zeros(start.embeddings.shape)
    layers[-1 - at[at < 0]], words[at[at >= 0]] = values[at < 0], values[at >= 0]
    return _with_changes(start, layers, words)


def _threshold(scores: np.ndarray, bad: np.ndarray, good: np.ndarray) -> float:
    """The score that parts ``bad`` from ``good`` texts with the fewest mistakes, in the middle of its gap.
    ``scores`` rise, each with its number of texts of either label."""
    mistakes = np.concatenate([[0], np.cumsum(bad)]) + np.concatenate([np.cumsum(good[::-1])[::-1], [0]])
    at = int(np.argmin(mistakes))
    edges = np.concatenate([[0], scores, [1]])
    return float((edges[at] + edges[at + 1]) / 2)


def _thresholds(texts: DataFrame, model: Classifier) -> dict[str, float]:
    """Thresholds of the languages with enough toxic texts and, at "", of all texts together."""
    bad, good = (F.count(F.when(F.col("toxic") == x, 1)).alias(name) for x, name in ((1, "bad"), (0, "good")))
    found = texts.select("lang", "toxic", F.round(toxicity_score("text", model), 4).alias("score")).groupBy("lang", "score").agg(bad, good).toPandas()

    def of(rows: pd.DataFrame) -> float:
        each = rows.groupby("score")[["bad", "good"]].sum()
        return _threshold(each.index.to_numpy(), each["bad"].to_numpy(), each["good"].to_numpy())

    return {"": of(found)} | {lang: of(rows) for lang, rows in found.groupby("lang") if rows["bad"].sum() >= LANGUAGE_ROWS}


def only_labelled_shuffled(spark: SparkSession, labels: int) -> AbstractContextManager[None]:
    """Let a join with ``labels`` labels shuffle both sides, whatever their size, but texts only if a filter
    of bounded size, made of the labelled ids, may hold theirs. No task gets the labels whole."""
    runtime = "spark.sql.optimizer.runtime.bloomFilter"
    return settings(spark, {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        f"{runtime}.enabled": "true",
        f"{runtime}.applicationSideScanSizeThreshold": 0,
        f"{runtime}.creationSideThreshold": "1t",
        f"{runtime}.expectedNumItems": max(1, min(labels, MOST_FILTER_BITS // FILTER_BITS)),
        f"{runtime}.numBits": max(1 << 16, min(FILTER_BITS * labels, MOST_FILTER_BITS)),
    })


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` (labelled, toxic) with the text and language of each document."""
    return docs.select("doc_id", "text", "lang").join(known, F.col("doc_id") == F.col("labelled")).drop("doc_id")


def fit(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS, seed: int = 3) -> Classifier | None:
    """Train on every labelled document.

    ``labels`` holds only the rows to learn from. None unless both labels are found.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), "toxic")
    path = new_run_dir(spark, "labelled-texts")
    with only_labelled_shuffled(spark, known.count()):
        labelled_texts(docs, known).write.parquet(path)
    texts = spark.read.parquet(path)
    rows = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        return None
    counts = texts.select("text", "toxic").mapInPandas(count_buckets, "bucket long, bad long, texts long")
    often = counts.groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("texts").alias("texts")).where("texts >= 3").toPandas()
    start = _start(often, rows[1], rows[0], np.random.default_rng(seed))
    parts = max(1, min(sum(rows.values()) // part_rows, min(rows.values()) // PART_LABELS))
    model = _trained_in_parts(texts, start, parts, seed)
    model.thresholds = _thresholds(texts, model)
    return model


def _scorer(model: Classifier | None) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(list(texts)) if model else np.zeros(len(texts)))

    return run


def toxicity_score(text: str, model: Classifier | None) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get that of no words."""
    return F.pandas_udf(_scorer(model), "double")(F.col(text))


def language_threshold(lang: str, model: Classifier | None) -> Column:
    thresholds = model.thresholds if model else {"": 0.5}
    table = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    return F.coalesce(F.element_at(table, F.coalesce(F.col(lang), F.lit(""))), F.lit(thresholds[""]))
