"""Signatures of near-duplicate search: linked sets always share one, and long texts have few."""

from __future__ import annotations

import random

import numpy as np
import pytest

from yojana.llm import jaccard_join


@pytest.mark.parametrize("size", [6, 40, 200, 1030, 1400, 5000])
def test_linked_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        every = rng.integers(0, 2**63, size).astype(np.uint64)
        frequent = np.sort(rng.random(size) < rng.choice([0.1, 0.6, 1.0]))
        own = np.ones((2, size), bool)
        gone = rng.permutation(size)[:rng.integers(0, size // 4 + 1)]
        own[rng.integers(0, 2, len(gone)) * (rng.random() < 0.7), gone] = False
        signs = [jaccard_join.signatures(every[o], frequent[o], int(o.sum()) // 4 + 1, int(o.sum())) for o in own]
        assert len(np.intersect1d(*signs))


def test_signatures_grow_with_the_text():
    shingles = np.random.default_rng(1).integers(0, 2**63, 400_000).astype(np.uint64)
    for n in (4_000, 40_000, 400_000):
        assert len(jaccard_join.signatures(shingles[:n], np.ones(n, bool), n // 4 + 1, n)) < 4 * n


def test_long_texts_with_small_changes_are_grouped(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(50_000)]
    rows = []
    for i in range(40):
        own = list(words)
        for at in rng.sample(range(len(own)), 200):
            own[at] = f"changed{i}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame([*rows, (50, " ".join(words[:20_000]))], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == {**dict.fromkeys(range(40), 0), 50: 50}
