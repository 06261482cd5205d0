"""Search by words and vectors against plain loops over all schemes."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from conftest import data_root
from yojana.functions.encoders import HashingEncoder
from yojana.operators.knn import cosine_scores
from yojana.plans import hybrid
from yojana.plans.search import hashed_index, search_requests
from yojana.sources.tables import read_table


@pytest.mark.parametrize("max_query_bytes", [hybrid.MAX_QUERY_BYTES, 5_000])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hybrid_search_equals_plain_loops(spark, folder, max_query_bytes):
    data_dir, encoder = os.path.join(data_root(), folder), HashingEncoder(64)
    index, requests = hashed_index(spark, data_dir), read_table(spark, data_dir, "requests")
    schemes = sorted({r[0]: r[1] for r in index.select("scheme_id", "combined_text").collect()}.items())
    ids, words = [i for i, _ in schemes], [regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower()) for _, t in schemes]
    counts, mean = [Counter(w) for w in words], sum(map(len, words)) / len(words)
    held = Counter(w for c in counts for w in c)
    vectors = encoder.encode(pd.Series([t for _, t in schemes])).astype(float)
    got = {}
    for r in hybrid.hybrid_search(requests, index, encoder, max_query_bytes=max_query_bytes).orderBy("request_id", "rank").collect():
        got.setdefault(r["request_id"], []).append(tuple(r[1:]))
    asked = {r[0]: r[1] for r in search_requests(requests).collect()}
    assert set(got) == set(asked)
    want = {}
    for text in set(asked.values()):
        cosines = cosine_scores(encoder.encode(pd.Series([text])).astype(float), vectors)[0]
        by_vector = {i: p + 1 for p, (_, i) in enumerate(sorted(zip(-cosines, ids))[:100])}
        own, scores = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())), []
        for i, c, w in zip(ids, counts, words):
            if own & set(c):
                scores.append((-round(sum(math.log(1 + (len(ids) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * c[t] / (c[t] + 1.2 * (0.25 + 0.75 * len(w) / mean))
                                          for t in own if t in c), 6), i))
        by_word = {i: p + 1 for p, (_, i) in enumerate(sorted(scores)[:100])}
        fused = sorted((-round(sum(1 / (60 + p[i]) for p in (by_vector, by_word) if i in p), 9), i) for i in by_vector.keys() | by_word.keys())[:10]
        want[text] = [(n + 1, i, pytest.approx(-s, abs=1e-12), by_vector.get(i), by_word.get(i)) for n, (s, i) in enumerate(fused)]
    for request, text in asked.items():
        assert got[request] == want[text]
