"""Search jobs against DuckDB SQL, and the exact top-k plans against a brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import assert_same_rows, data_root, run_sql
from yojana.operators import knn
from yojana.operators.knn import round_keys, similar_pairs, top_k_rows
from yojana.plans import search as S
from yojana.sources.tables import materialize

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_semantic_search_requests(spark, data_dir):
    got = S.semantic_search_requests(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, S.SEMANTIC_SEARCH_REQUESTS_SQL))


def test_embed_query_texts(spark, data_dir):
    got = S.embed_query_texts_job(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, S.EMBED_QUERY_TEXTS_SQL))


def test_similar_schemes(spark, data_dir):
    got = S.similar_schemes(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, S.SIMILAR_SCHEMES_SQL))


def test_similar_schemes_blocked_plan_agrees(spark, data_dir):
    a = S.similar_schemes(spark, data_dir).toPandas()
    b = S.similar_schemes(spark, data_dir, strategy="blocked", block_rows=37).toPandas()
    assert_same_rows(b, a)


def test_similar_scheme_pairs(spark, data_dir):
    got = S.similar_scheme_pairs(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, S.SIMILAR_SCHEME_PAIRS_SQL))
    blocked = S.similar_scheme_pairs(spark, data_dir, strategy="blocked", block_rows=29).toPandas()
    assert_same_rows(blocked, got)


def test_search_by_vector(spark, data_dir):
    got = S.search_by_vector_job(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, S.SEARCH_BY_VECTOR_SQL))


def _brute_force(q_ids, Q, c_ids, C, k, exclude_same=False):
    out = []
    for qi, q in zip(q_ids, Q):
        scored = []
        for ci, c in zip(c_ids, C):
            if exclude_same and ci == qi:
                continue
            nq, nc = np.sqrt(q @ q), np.sqrt(c @ c)
            r = 0.0 if nq == 0 or nc == 0 else float(q @ c) / (nq * nc)
            scored.append((-int(round_keys(np.array([r]))[0]), int(ci)))
        scored.sort()
        for rank, (neg, ci) in enumerate(scored[:k], 1):
            out.append((int(qi), rank, ci, -neg / 1e6))
    return sorted(out)


@pytest.mark.parametrize("options", [{"strategy": "broadcast"}, {"strategy": "blocked", "block_rows": 9}, {"max_broadcast_bytes": 5000}],
                         ids=["broadcast", "blocked", "pieces"])
def test_top_k_plans_match_brute_force(spark, options):
    rng = np.random.default_rng(7)
    # Small integer vectors make ties and zero vectors common; ids repeat in the index.
    Q = rng.integers(-2, 3, size=(23, 6)).astype(float)
    Q[0] = 0
    C = rng.integers(-2, 3, size=(61, 6)).astype(float)
    C[5] = 0
    q_ids = np.arange(100, 123)
    c_ids = rng.integers(0, 40, size=61)
    queries = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(q_ids, Q)], "query_id long, embedding array<float>")
    index = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(c_ids, C)], "scheme_id long, embedding array<float>")
    for k in (0, 1, 4, 70):
        got = top_k_rows(queries, index, k, **options).toPandas()
        got_rows = sorted((int(a), int(b), int(c), round(float(d), 6)) for a, b, c, d in
                          got[["query_id", "rank", "scheme_id", "score"]].itertuples(index=False))
        assert got_rows == _brute_force(q_ids, Q, c_ids, C, k)


def test_more_queries_than_a_broadcast_holds_leave_the_index_in_place(spark, monkeypatch):
    """Every piece of the query set scans the index where it is; only candidates are shuffled."""
    rows = [(i, [float(i % 7), 1.0]) for i in range(60)]
    queries = materialize(spark.createDataFrame(rows, "query_id long, embedding array<float>"), "queries")
    index = materialize(spark.createDataFrame(rows, "scheme_id long, embedding array<float>"), "index")
    plans, sizes = [], []
    plain = knn._broadcast_candidates

    def watched(piece, *args):
        found = plain(piece, *args)
        sizes.append(piece.count())
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(knn, "_broadcast_candidates", watched)
    got = knn.top_k_hits(queries, index, 3, max_broadcast_bytes=9000)
    assert len(plans) > 2 and sum(sizes) == 60 and not any("Exchange" in p for p in plans)
    assert got.count() == 60


@pytest.mark.parametrize("options, pieces", [({}, 1), ({"max_broadcast_bytes": 10_400}, 4)], ids=["whole", "pieces"])
def test_a_table_searched_for_its_own_rows_returns_few_candidates(spark, monkeypatch, options, pieces):
    """A row brings back its best k of each piece of the index, whatever the number of tasks."""
    M = np.random.default_rng(3).integers(-2, 3, size=(60, 6)).astype(float)
    M[4] = 0
    ids = np.arange(60)
    table = materialize(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(M)], "query_id long, embedding array<double>")
                        .repartition(6), "table")
    sizes, plain = [], knn.merge_candidates
    monkeypatch.setattr(knn, "merge_candidates", lambda cand, *args: sizes.append(cand.count()) or plain(cand, *args))
    got = top_k_rows(table, table.withColumnRenamed("query_id", "scheme_id"), 3, exclude_same=True, **options)
    rows = sorted((r["query_id"], r["rank"], r["scheme_id"], round(r["score"], 6)) for r in got.collect())
    assert rows == _brute_force(ids, M, ids, M, 3, True)
    assert len(sizes) == 1 and sizes[0] <= 60 * 3 * pieces


def test_top_k_rejects_negative_k(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    with pytest.raises(ValueError):
        top_k_rows(q, q.withColumnRenamed("query_id", "scheme_id"), -1)


def test_known_cosine_values(spark):
    q = spark.createDataFrame([(0, [1.0, 0.0])], "query_id long, embedding array<float>")
    vecs = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0])]
    index = spark.createDataFrame(vecs, "scheme_id long, embedding array<float>")
    got = top_k_rows(q, index, 10).toPandas().sort_values("rank")
    assert got.scheme_id.tolist() == [1, 2, 3, 4, 6, 5]
    assert got.score.tolist() == [1.0, 1.0, 0.6, 0.0, 0.0, -1.0]


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_similar_pairs_threshold_inclusive(spark, strategy):
    vecs = [(1, [1.0, 0.0]), (2, [0.9, 0.435889894354]), (3, [0.0, 1.0]), (4, [2.0, 0.0])]
    df = spark.createDataFrame(vecs, "scheme_id long, embedding array<float>")
    got = similar_pairs(df, 0.9, strategy=strategy, block_rows=2).toPandas()
    pairs = sorted(zip(got.scheme_id_a, got.scheme_id_b))
    assert pairs == [(1, 2), (1, 4), (2, 4)]


def test_index_refuses_queries_from_another_encoder(spark):
    from yojana.functions.encoders import HashingEncoder
    from yojana.plans.index import build_vector_index
    from yojana.sources.tables import read_table
    index = build_vector_index(read_table(spark, os.path.join(data_root(), "sf0.001"), "schemes"), HashingEncoder(64))
    texts = spark.createDataFrame([("farmer Bihar government scheme",)], "query_text string")
    with pytest.raises(ValueError, match="hashing-md5-64"):
        S.search_texts(texts, index, HashingEncoder(32), 10, ["scheme_name"])


def test_broadcast_plan_splits_index_for_large_query_sets(spark, monkeypatch):
    import yojana.operators.knn as K
    monkeypatch.setattr(K, "MAX_PAIRS_PER_TASK", 10_000)
    index = spark.range(10_000).selectExpr("id AS scheme_id", "array(CAST(id AS DOUBLE), 1.0D) AS embedding").coalesce(1)
    assert K._split_for_pairs(index, 5).rdd.getNumPartitions() == 5
    assert K._split_for_pairs(index, 1).rdd.getNumPartitions() == 1


def test_more_pairs_than_cores_can_share_make_no_more_tasks(spark, monkeypatch):
    """Each task returns its best hits of every query, so their number must not grow with the square of the tables."""
    import yojana.operators.knn as K
    monkeypatch.setattr(K, "MAX_PAIRS_PER_TASK", 10_000)
    index = spark.range(40_000).selectExpr("id AS scheme_id", "array(CAST(id AS DOUBLE), 1.0D) AS embedding").coalesce(1)
    assert K._split_for_pairs(index, 40_000).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
