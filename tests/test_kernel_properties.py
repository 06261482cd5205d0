"""Properties of the in-task scoring kernel, checked without Spark."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from yojana.operators import knn
from yojana.operators.knn import _SENTINEL, block_top_k, merge_top_k, round_keys


def _brute(q_ids, Q, c_ids, C, k, exclude_same):
    out = []
    for qi, q in zip(q_ids, Q):
        cand = []
        for ci, c in zip(c_ids, C):
            if exclude_same and ci == qi:
                continue
            nq, nc = np.sqrt(q @ q), np.sqrt(c @ c)
            r = 0.0 if nq == 0 or nc == 0 else float(q @ c) / (nq * nc)
            cand.append((-int(round_keys(np.array([r]))[0]), int(ci)))
        out.append(sorted(cand)[:k])
    return out


def _as_lists(keys, ids):
    return [[(-int(kk), int(ii)) for kk, ii in zip(kr, ir) if kk != _SENTINEL] for kr, ir in zip(keys, ids)]


matrices = st.integers(min_value=1, max_value=12).flatmap(
    lambda nq: st.integers(min_value=0, max_value=30).flatmap(
        lambda nc: st.tuples(
            st.lists(st.lists(st.integers(-2, 2), min_size=4, max_size=4), min_size=nq, max_size=nq),
            st.lists(st.lists(st.integers(-2, 2), min_size=4, max_size=4), min_size=nc, max_size=nc),
            st.lists(st.integers(0, 15), min_size=nc, max_size=nc),
        )))


@settings(max_examples=150, deadline=None)
@given(matrices, st.integers(0, 12), st.booleans(), st.integers(1, 4))
def test_split_merge_equals_brute_force(data, k, exclude_same, n_splits):
    qs, cs, cids = data
    Q = np.array(qs, dtype=float).reshape(len(qs), 4)
    C = np.array(cs, dtype=float).reshape(len(cs), 4)
    q_ids = np.arange(len(qs), dtype=np.int64)
    c_ids = np.array(cids, dtype=np.int64)
    # Any split of the index into blocks, merged in any order, gives the brute-force answer.
    keys = np.full((len(qs), k), _SENTINEL, dtype=np.int64)
    ids = np.zeros((len(qs), k), dtype=np.int64)
    for part in np.array_split(np.arange(len(cs)), n_splits)[::-1]:
        bk, bi = block_top_k(q_ids, Q, c_ids[part], C[part], k, exclude_same)
        keys, ids = merge_top_k(keys, ids, bk, bi, k)
    assert _as_lists(keys, ids) == _brute(q_ids, Q, c_ids, C, k, exclude_same)


@settings(max_examples=60, deadline=None)
@given(matrices, st.integers(0, 10))
def test_top_k_is_prefix_of_top_k_plus_one(data, k):
    qs, cs, cids = data
    Q = np.array(qs, dtype=float).reshape(len(qs), 4)
    C = np.array(cs, dtype=float).reshape(len(cs), 4)
    q_ids = np.arange(len(qs), dtype=np.int64)
    c_ids = np.array(cids, dtype=np.int64)
    small = _as_lists(*block_top_k(q_ids, Q, c_ids, C, k))
    large = _as_lists(*block_top_k(q_ids, Q, c_ids, C, k + 1))
    assert all(big[: len(s)] == s for s, big in zip(small, large))


def test_rounding_is_half_away_from_zero():
    vals = np.array([0.1234565, -0.1234565, 0.0000005, -0.0000004, 1.0, 0.9999995])
    assert round_keys(vals).tolist() == [123457, -123457, 1, 0, 1000000, 1000000]


def test_only_promising_pairs_are_scored_exactly(monkeypatch):
    rng = np.random.default_rng(11)
    ids, vectors = rng.permutation(6000), rng.standard_normal((6000, 64))
    vectors[3000:3010] = vectors[:10] * 1.5
    scored = []
    exact = knn.round_keys
    monkeypatch.setattr(knn, "round_keys", lambda r: scored.append(r.size) or exact(r))
    a, b, keys = knn._block_pairs(ids, vectors, ids, vectors, 900_000, True)
    pairs = {tuple(sorted(p)) for p in zip(ids[:10].tolist(), ids[3000:3010].tolist())}
    assert set(zip(a.tolist(), b.tolist())) == pairs and len(a) == 10 and (keys == 1_000_000).all()
    assert sum(scored) < 1000
    scored.clear()
    keys, found = knn.block_top_k(ids[:500], vectors[:500], ids, vectors, 5, True)
    cosine = vectors[:500] @ vectors.T / np.linalg.norm(vectors[:500], axis=1)[:, None] / np.linalg.norm(vectors, axis=1)
    cosine[np.arange(500), np.arange(500)] = -2
    assert np.abs(np.sort(cosine, axis=1)[:, :-6:-1] - keys / 1e6).max() < 1e-6
    assert sum(scored) < 500 * 6000 / 2 and max(scored) <= 1 << 20
