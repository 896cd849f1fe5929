"""Packing along the curve: exact round trips, no padding, and related documents side by side."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ticksmith.llm import curve_packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_point_in_single_steps(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    place = curve_packing.hilbert_index(points, bits)
    assert sorted(place) == list(range(len(points)))
    assert set(np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(1)) == {1}


def test_the_rest_is_cut_at_powers_of_two():
    assert curve_packing.rest_of(4096, 2048) == []
    assert curve_packing.rest_of(2048 + 1030, 2048) == [(1, 2048, 1024), (2, 3072, 4), (3, 3076, 2)]


@needs_tokenizer
@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_document_comes_back(spark, documents, nothing, capacity):
    import tokenizers

    exact = tokenizers.Tokenizer.from_file(TOKENIZER)
    pieces = curve_packing.pack_documents(spark, documents, TOKENIZER, capacity)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in curve_packing.sequences(pieces).collect()}
    lengths = [len(packed[q]) for q in sorted(packed)]
    assert sorted(packed) == list(range(len(packed))) and all(n == capacity or (n & (n - 1)) == 0 for n in lengths)
    spans, whole = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        spans[r.sequence_id].append((r.offset, r.offset + r.length))
        assert list(packed[r.sequence_id][r.offset : r.offset + r.length]) == list(np.frombuffer(r.ids, "<u4"))
        if r.doc_id not in (0, 3):
            whole[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    for q, own in spans.items():
        edges = sorted(own)
        assert [a for a, _ in edges] == [0, *(b for _, b in edges[:-1])] and edges[-1][1] == len(packed[q])
    got = Counter((doc_id, b"".join(ids for _, ids in sorted(parts))) for (doc_id, _), parts in whole.items())
    rows = [r for r in documents.collect() if r.doc_id not in (0, 3)]
    assert got == Counter((r.doc_id, np.array(exact.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for r in rows)
    assert curve_packing.pack_documents(spark, nothing, TOKENIZER).count() == 0


@needs_tokenizer
def test_sequences_hold_related_documents(spark):
    """Six subjects with words of their own, made up for the test."""
    rng = random.Random(3)
    subjects = [["".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(40)] for _ in range(6)]
    rows = [(i, " ".join(rng.choices(subjects[i % 6], k=60))) for i in range(600)]
    pieces = curve_packing.pack_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER)
    own = defaultdict(set)
    for r in pieces.collect():
        own[r.sequence_id].add(r.doc_id % 6)
    assert np.mean([len(s) for s in own.values()]) < 2.5
