"""Approximate search: exact scores, full row counts, and recall against exact search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, to_frame
from yojana.operators.ann import ivf_top_k
from yojana.operators.knn import top_k_hits
from yojana.plans import search as S
from yojana.sources.tables import materialize

MIN_RECALL = 0.9


def _recall(approx, exact, key, nkey, k):
    """Share of each key's exact top-k found in the approximate answer (ties with the k-th count)."""
    a, e = to_frame(approx), to_frame(exact)
    total, n = 0.0, 0
    for qid, grp in e.groupby(key):
        ex = set(grp[nkey])
        kth = grp.sort_values("rank")["score"].iloc[-1]
        got = a[a[key] == qid]
        found = sum(1 for x in got[nkey] if x in ex) + sum(1 for x, sc in zip(got[nkey], got["score"])
                                                           if x not in ex and sc == kth)
        total += min(1.0, found / len(ex))
        n += 1
    return total / max(n, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _check_scores_exact(approx, exact_all_pairs, key, nkey):
    merged = to_frame(approx).merge(to_frame(exact_all_pairs), on=[key, nkey], suffixes=("", "_x"))
    assert len(merged) == len(to_frame(approx).drop_duplicates([key, nkey]))
    assert (merged.score == merged.score_x).all()


def test_approximate_similar_schemes(spark, data_dir):
    approx = S.approximate_similar_schemes(spark, data_dir)
    exact = S.similar_schemes(spark, data_dir)
    assert _recall(approx, exact, "scheme_id", "neighbor_id", 5) >= MIN_RECALL
    counts = to_frame(approx.groupBy("scheme_id").count())
    assert (counts["count"] == 5).all()
    assert approx.where(F.col("scheme_id") == F.col("neighbor_id")).count() == 0
    everything = S.similar_schemes(spark, data_dir, k=100_000)
    _check_scores_exact(approx, everything, "scheme_id", "neighbor_id")


def test_approximate_search_requests(spark, data_dir):
    approx = S.approximate_search_requests(spark, data_dir)
    exact = S.semantic_search_requests(spark, data_dir)
    assert _recall(approx, exact, "request_id", "scheme_id", 10) >= MIN_RECALL
    n = to_frame(approx.groupBy("request_id").count())
    assert (n["count"] == 10).all()
    assert approx.select("request_id").distinct().count() == exact.select("request_id").distinct().count()


def test_queries_in_pieces_that_probe_every_cluster_find_what_exact_search_finds(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 6)), 3)
    vectors[:40] = vectors[0]  # a group of copies
    vectors[40:43] = 0.0
    table = materialize(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "scheme_id long, embedding array<double>"), "vectors")
    index = table.select(F.col("scheme_id").alias("neighbor_id"), "embedding")
    keys = {"query_key": "scheme_id", "index_key": "neighbor_id", "exclude_same": True}
    exact = top_k_hits(table, index, 4, **keys)
    for limit in (10_000, 10_000_000):
        assert_same_rows(ivf_top_k(table, index, 4, n_lists=9, n_probe=9, max_broadcast_bytes=limit, **keys), exact)
