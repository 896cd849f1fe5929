"""Packing, toxicity, quality rules, page text, near-duplicates and the pipeline."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.llm import embedding_dedup, html_text, ngram_join, packing, quality_rules, toxicity, wordhash

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")


@needs_tokenizer
def test_packing_gives_back_every_document(spark, documents, nothing):
    import tokenizers

    exact = tokenizers.Tokenizer.from_file(TOKENIZER)
    pieces = packing.tokenize(documents, TOKENIZER, 256)
    placed = packing.pack_documents(spark, documents, TOKENIZER, 256)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(pieces, placed).collect()}
    assert max(map(len, packed.values())) <= 256
    rows = placed.collect()
    assert len(packed) <= 1.1 * sum(r.length for r in rows) / 256 + 1
    whole = defaultdict(list)
    for r in rows:
        if r.doc_id not in (0, 3, None):
            whole[r.doc_id].append((r.piece, list(packed[r.sequence_id][r.offset : r.offset + r.length])))
    texts = {r.doc_id: r.text for r in documents.collect()}
    for doc_id, parts in whole.items():
        assert sum((ids for _, ids in sorted(parts)), []) == exact.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    assert packing.pack_documents(spark, nothing, TOKENIZER).count() == 0


@needs_tokenizer
def test_both_vocabulary_files_agree():
    encode, rng = packing.Encoder(TOKENIZER), random.Random(4)
    parts = ["a", "É", " ", "  ", "\n", "\x85", "\xa0", "'s", "12", "²", "“", "<|endoftext|>", "漢", "\x00", "…", "ſ"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert list(encode(text)) == encode.exact.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    sequence, offset = packing.best_fit(lengths, 100)
    room, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        expected[i] = 100 - (min(fits) if fits else 100)
        room.append((min(fits) if fits else 100) - lengths[i])
    assert [expected[i] for i in range(500)] == list(offset) and len(room) == len(set(sequence))


def test_toxicity_on_held_out_texts(spark, nothing):
    """Toxic texts here hold one of a few made-up stems."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [f"{t} {rng.choice(['grumk', 'vilzo'])}{word()[:2]} {word()}" if x else t for t, x in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts[:300], toxic[:300])
    assert ((model.scores(texts[300:]) >= 0.5) == toxic[300:]).mean() > 0.95
    assert np.allclose(model.scores([None, "", texts[0]])[[0, 2]], [model.scores([""])[0], model.scores([texts[0]])[0]])
    assert toxicity.fit(nothing, nothing.select("doc_id", F.lit(1).alias("toxic"))) is None


def test_toxicity_shuffles_only_labelled_texts(spark, tmp_path):
    """Few labels or many: texts without a label are dropped before the join, and labels are never sent whole to each task."""
    spark.range(500).selectExpr("id doc_id", "concat('made-up text ', id) text", "'en' lang").write.parquet(f"{tmp_path}/docs")
    spark.range(0, 500, 5).selectExpr("id labelled", "cast(id % 2 as int) toxic").write.parquet(f"{tmp_path}/labels")
    docs, known = spark.read.parquet(f"{tmp_path}/docs"), spark.read.parquet(f"{tmp_path}/labels").where("toxic in (0, 1)")
    with toxicity.only_labelled_shuffled(spark, 100):
        joined = toxicity.labelled_texts(docs, known)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert {r["text"] for r in joined.collect()} == {f"made-up text {i}" for i in range(0, 500, 5)}
    assert "might_contain" in plan and "Broadcast" not in plan


def test_toxicity_learns_from_every_labelled_text(spark):
    """One made-up word tells each toxic text, and most of them are long or beyond the first rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(6000 if i % 8 == 0 else 30)) + (" grumk" if i % 4 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, part_rows=80)
    counted = next(toxicity.count_buckets(iter([docs.join(labels, "doc_id").toPandas()])))
    assert np.count_nonzero(model.known) == (counted["texts"] >= 3).sum()
    assert ((model.scores(texts) >= model.thresholds["en"]) == (np.arange(240) % 4 == 0)).mean() > 0.95


def test_rule_counts_equal_plain_ones(documents):
    texts = [r.text for r in documents.collect()] + ["a b c d e f g h " * 4, "# x\n# x\n\n\n<b> & |", "é è\tà\x1fb"]
    for text, got in zip(texts, quality_rules.count_all(texts), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        covered = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert list(got[:5]) == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]


def test_the_forest_rejects_odd_rows_and_keeps_usual_ones():
    rng = np.random.default_rng(3)
    usual, odd = rng.normal(0, 1, (1000, 4)), rng.normal(0, 1, (20, 4)) + np.array([9, 0, 0, 0])
    both = np.concatenate([usual, odd])
    paths = quality_rules.grow(usual, both.min(0), both.max(0)).path_lengths(both)
    assert np.quantile(paths[:1000], 0.02) > paths[1000:].max()


#: Pages made up for the test.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>
<div>Shared strap line</div><%s><h1>A &amp; B</h1><p>First  <b>bold</b><br>line<p>Second&nbsp;%s</p><script>x("</p>")</script>
<form>mail</form></%s><div id="comments"><p>Nice!</p></div><footer>f</footer>"""


def test_main_text_by_markup_and_by_neighbours(spark):
    pages = [(1, "http://a.b/x/1", PAGE % ("article", 1, "article")), (2, "http://a.b/x/2?q", PAGE % ("div", 2, "div")), (3, "http://a.b/x/3", PAGE % ("div", 3, "div"))]
    pages += [(4, None, None), (5, "http://c.d/", ""), (6, "odd url", "just text < 3"), (None, None, "<p>a</p><p>b")]
    out = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    got = {r.page_id: r.text for r in out}
    assert got[1] == "A & B\nFirst bold line\nSecond 1"
    assert got[4] == got[5] == "" and got[6] == "just text < 3" and got[None] == "a\nb"
    assert len(out) == 7 and "cookies" not in got[2] + got[3] and "Nice" not in got[2] + got[3]
    lines = [html_text.page_lines(p[2]) for p in pages[1:3]]
    assert html_text.main_text(*lines) == "Second 2"


def test_copies_and_shared_article_lines_keep_their_text(spark):
    """Pages made up for the test."""
    article = "<div>Top</div><article><p>Own %s</p><ul><li>Yes</li></ul></article>"
    plain = "<div>Top</div><p>Text %s</p>"
    pages = [(1, "http://a.b/1", article % 1), (2, "http://a.b/2", article % 2)]
    pages += [(i, f"http://c.d/{i // 2}?v={i}", plain % (i // 2)) for i in range(4, 8)]
    pages += [(i, f"http://e.f/x?v={i}", plain % 9) for i in (8, 9)]
    out = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    got = {r.page_id: r.text for r in out}
    assert got[1] == "Own 1\nYes" and got[2] == "Own 2\nYes" and got[8] == got[9] == "Top\nText 9"
    assert all(got[i].endswith(f"Text {i // 2}") for i in range(4, 8))
    lines = [html_text.page_lines(article % i) for i in (1, 2)]
    assert html_text.main_text(*lines) == "Own 1\nYes"


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(html_text.common_lines(a, b)) == best[-1][-1]


def groups_of(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked[a][b]:
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (3, 70, 4)])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(width)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(60)] for _ in range(4)]
    texts = [None, "", "one", "ONE", "a b", "a  b\n"]
    for i in range(70):
        words = list(base[i % 4])
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = f"n{rng.randint(0, 9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(s.tolist()) for s in ngram_join.shingle_sets(texts, width)]
    linked = [[bool(a and b) and 100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets]
    got = {r.at_id: (r.n_shingles, r.component_id, r.first) for r in ngram_join.similar_documents(spark, docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), root, root == i) for i, root in enumerate(groups_of(len(texts), linked))}


def test_repeated_rows_and_near_misses_stay_few_pairs(spark, monkeypatch):
    """Made-up texts: copies of one page under a null id, and many pages just above or below the threshold."""
    pairs = []
    exact = ngram_join.exact_links
    monkeypatch.setattr(ngram_join, "exact_links", lambda links, *rest: pairs.append(links.count()) or exact(links, *rest))
    rng = random.Random(2)
    page = [f"w{i}" for i in range(200)]
    copies = [(None, " ".join(page)), (None, " ".join([*page, "x"]))] * 100
    got = ngram_join.similar_documents(spark, spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert len(got) == 200 and len({r.component_id for r in got}) == 1 and sum(pairs) == 1
    pairs.clear()
    texts = []
    for _ in range(400):
        words = list(page)
        for at in rng.sample(range(200), rng.choice([1, 2, 4])):
            words[at] = f"n{rng.randrange(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(s.tolist()) for s in ngram_join.shingle_sets(texts, 5)]
    linked = [[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    got = {r.at_id: r.component_id for r in ngram_join.similar_documents(spark, docs).collect()}
    assert got == dict(enumerate(groups_of(400, linked)))
    assert sum(pairs) < 20 * 400


def test_similar_documents_on_odd_rows(spark, documents, nothing):
    got = ngram_join.similar_documents(spark, documents).collect()
    assert len(got) == documents.count() and {r.component_id for r in got if r.at_id in (14, 15)} == {14}
    assert ngram_join.similar_documents(spark, nothing).count() == 0


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    monkeypatch.setattr(embedding_dedup, "HOME_VECTORS", 25)
    monkeypatch.setattr(embedding_dedup, "SAMPLE_PER_CELL", 20)
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(12, 32))
    x = middle[rng.integers(0, 12, 300)] + rng.normal(size=(300, 32)) * rng.choice([0.02, 0.1, 0.5], (300, 1))
    x[5] = 0
    labels = [None if i == 7 else int(i % 2) for i in range(300)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels, strict=True))]
    rows += [(300, None, 1), (301, [], 1), (302, [1.0, float("nan")], 1), (303, [None, 1.0], 0), (304, [3.0, 1.0], 0), (305, [6.0, 2.0], 0)]
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    linked = unit @ unit.T >= 0.98
    linked &= np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    counts, roots = linked.sum(1), groups_of(300, linked)
    assert [got[i].n_links for i in range(300)] == list(counts)
    assert [got[i].component_id for i in range(300)] == list(roots)
    assert [(got[i].n_links, got[i].component_id) for i in (5, 7, 300, 301, 302, 303, 304, 305)] == [
        (0, 5), (0, 7), (0, 300), (0, 301), (0, 302), (0, 303), (1, 304), (1, 304)
    ]


def test_close_vectors_share_a_cell_across_a_wide_edge():
    half = np.arccos(0.9801) / 2
    turn = np.pi / 4 + np.array([-half, half])
    joins = embedding_dedup.near_cells(np.stack([np.cos(turn), np.sin(turn)], 1), np.eye(2), 0.98)
    assert (joins[0] & joins[1]).any()


def test_word_hashes_tell_words_apart():
    texts = ["ab ba ab", "x" * 5000 + " " + "x" * 5001, "", "ab"]
    (_, data), = wordhash.chunks(texts)
    flat, starts, ends, firsts = wordhash.words(data)
    h = wordhash.hash_words(flat, starts, ends)
    assert list(firsts) == [0, 3, 5, 5, 6] and h[0] == h[2] == h[5] and len(set(h.tolist())) == 4


def test_a_text_hashes_alike_beside_a_very_long_word():
    text = "some short words " + "y" * 4096
    alone, = ngram_join.shingle_sets([text], 3)
    beside, _ = ngram_join.shingle_sets([text, "x" * 5000], 3)
    assert list(alone) == list(beside)
