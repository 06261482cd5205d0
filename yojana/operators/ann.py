"""Approximate cosine top-k with an inverted-file (IVF) index, for catalogs too large to scan.

Index vectors are clustered with Spark ML's k-means (cosine distance), trained on all of
them; each query probes its ``n_probe`` nearest cluster centres and is scored exactly against
the rows of those clusters only. Work per query drops from the whole index to about
``n_probe / n_lists`` of it.

Scores are always exact (the same kernel as the exact search), so an approximate answer can only
miss a neighbour, never misreport one. The index is stored in the order of its clusters, large ones in
several parts, and stays in place; queries are broadcast, in pieces if they are many. So what is moved
grows with the queries and the index, not with the number of clusters that each query probes.

Two cases are answered exactly instead: all-zero index vectors score 0 against every query, so
only the k smallest ids among them can ever matter and they are added to every query's
candidates; and a query that is all zeros, or that gets fewer than k hits from its probed
clusters, is re-run through exact search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.functions.vectors import squared_norm
from yojana.operators.knn import (
    DEFAULT_MAX_BROADCAST_BYTES,
    block_top_k,
    broadcast_bytes,
    merge_candidates,
    query_arrays,
    task_candidates,
    top_k_hits,
    vector_matrix,
)
from yojana.sources.tables import materialize

DEFAULT_PROBE_FRACTION = 0.25
_QUERIES_AT_ONCE = 1024


def _reach_udf(centers: np.ndarray, n_probe: int):
    """The closeness of each query to the last of the ``n_probe`` centres nearest to it."""
    @F.pandas_udf("double")
    def reach(vecs: pd.Series) -> pd.Series:
        out = np.zeros(len(vecs))
        for s in range(0, len(vecs), _QUERIES_AT_ONCE):
            near = np.stack(vecs.iloc[s:s + _QUERIES_AT_ONCE].to_numpy()).astype(np.float64) @ centers.T
            out[s:s + len(near)] = np.partition(near, len(centers) - n_probe, axis=1)[:, len(centers) - n_probe]
        return pd.Series(out)

    return reach


def _probed_candidates(queries: DataFrame, cells: DataFrame, centers: np.ndarray, n_probe: int, k: int, index_key: str,
                       exclude_same: bool) -> DataFrame:
    """Score ``queries`` (``qk, vec``) against the rows of ``cells`` (``list, ik, vec``) in the clusters that each probes."""
    found = queries.select("qk", "vec", _reach_udf(centers, n_probe)("vec").alias("reach")).toArrow()
    q_ids, Q, qn = query_arrays(found, queries.schema["qk"].dataType)
    # A hair lower, as sums may be rounded differently there and here.
    reach = found.column(2).to_numpy() - 1e-12 * qn
    shared = queries.sparkSession.sparkContext.broadcast((q_ids, Q, qn, reach, centers))

    def score(queries, batch, best):
        q_ids, Q, qn, reach, centers = queries
        lists, ids, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64), vector_matrix(batch.column(2))
        for cell in np.unique(lists):
            near = np.flatnonzero(Q @ centers[cell] >= reach)
            # Queries without k hits yet come first, so that few tiles are scored in full for them.
            near = near[np.argsort(best[0][near, -1] > best[0].min(), kind="stable")]
            own = lists == cell
            best[0][near], best[1][near] = block_top_k(q_ids[near], Q[near], ids[own], vectors[own], k, exclude_same, qn[near],
                                                       (best[0][near], best[1][near]))
        return best

    return task_candidates(cells.select("list", "ik", "vec"), score, k, index_key, queries.schema["qk"].dataType, shared)


def ivf_top_k(queries: DataFrame, index: DataFrame, k: int, *, query_key: str = "query_id",
              index_key: str = "scheme_id", query_vec: str = "embedding", index_vec: str = "embedding",
              exclude_same: bool = False, n_lists: int | None = None, n_probe: int | None = None,
              probe_fraction: float = DEFAULT_PROBE_FRACTION,
              max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, seed: int = 7, max_iter: int = 10) -> DataFrame:
    """Approximate ``top_k_hits``: same output shape, exact scores, possibly missing neighbours.

    ``n_lists`` defaults to sqrt(index rows) and ``n_probe`` to ``probe_fraction`` of the lists. Queries
    beyond ``max_broadcast_bytes`` visit the index in pieces of that size.
    Inputs must hold valid vectors only; index rows are read several times, so pass a stored table.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    n_index = index.count()
    n_queries = queries.count()
    if n_index == 0 or n_queries == 0 or k == 0:
        return top_k_hits(queries, index, k, query_key=query_key, index_key=index_key, query_vec=query_vec,
                          index_vec=index_vec, exclude_same=exclude_same, n_queries=n_queries)
    n_lists = n_lists or max(1, int(round(math.sqrt(n_index))))
    n_probe = min(n_lists, n_probe or max(1, math.ceil(n_lists * probe_fraction)))

    idx = index.select(F.col(index_key).alias("ik"), F.col(index_vec).cast("array<double>").alias("vec"),
                       F.monotonically_increasing_id().alias("row_id"))
    nonzero_idx = idx.where(squared_norm("vec") > 0)
    zero_idx = idx.where(squared_norm("vec") == 0)

    # Train on all rows; the model (n_lists centres) is small by construction.
    n_nonzero = nonzero_idx.count()
    if n_nonzero == 0:
        return top_k_hits(queries, index, k, query_key=query_key, index_key=index_key, query_vec=query_vec,
                          index_vec=index_vec, exclude_same=exclude_same, n_queries=n_queries)
    n_lists = min(n_lists, n_nonzero)
    n_probe = min(n_probe, n_lists)
    model = KMeans(k=n_lists, distanceMeasure="cosine", seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="list").fit(nonzero_idx.select(array_to_vector("vec").alias("features")))
    centers = np.array(model.clusterCenters())
    n_probe = min(n_probe, len(centers))
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    assigned = (model.transform(nonzero_idx.withColumn("features", array_to_vector("vec")))
                .select(F.col("list").cast("int").alias("list"), "ik", "vec", "row_id"))
    # Ranges of cluster and row, so that a large cluster is dealt to several tasks.
    parts = index.sparkSession.sparkContext.defaultParallelism
    cells = materialize(assigned.repartitionByRange(parts, "list", "row_id").sortWithinPartitions("list"), "ivf-cells")

    q_all = queries.select(F.col(query_key).alias("qk"), F.col(query_vec).cast("array<double>").alias("vec"))
    q_nonzero = q_all.where(squared_norm("vec") > 0)

    # All-zero index rows score exactly 0 for every query: only the k smallest ids can matter.
    zero_ids = [r["ik"] for r in zero_idx.select("ik").orderBy("ik").limit(k + 1).collect()]
    n_pieces = math.ceil(1.2 * broadcast_bytes(queries, query_key, n_queries, centers.shape[1]) / max_broadcast_bytes)
    approx = None
    for i in range(n_pieces):
        asked = q_nonzero.where(F.pmod(F.xxhash64("qk"), F.lit(n_pieces)) == i)
        cand = _probed_candidates(asked, cells, centers, n_probe, k, index_key, exclude_same)
        if zero_ids:
            zeros = (asked.select("qk")
                     .withColumn(index_key, F.explode(F.array(*[F.lit(int(z)) for z in zero_ids])))
                     .withColumn("skey", F.lit(0).cast("long")))
            if exclude_same:
                zeros = zeros.where(F.col("qk") != F.col(index_key))
            cand = cand.unionByName(zeros)
        # Written once: both the check below and the answer read the stored hits.
        found = materialize(merge_candidates(cand, k, query_key, index_key), "ivf-hits")
        approx = found if approx is None else approx.unionByName(found)

    # Exact answers where the probe cannot be trusted: zero queries and queries short of k hits.
    needed = min(k, n_index - (1 if exclude_same else 0))
    full = approx.where(F.size("hits") >= needed)
    rest = q_all.join(full.select(F.col(query_key).alias("qk")), "qk", "left_anti")
    n_rest = rest.count()
    if n_rest == 0:
        return full
    exact = top_k_hits(rest.select(F.col("qk").alias(query_key), F.col("vec").alias(query_vec)), index, k,
                       query_key=query_key, index_key=index_key, query_vec=query_vec, index_vec=index_vec,
                       exclude_same=exclude_same, n_queries=n_rest)
    return full.unionByName(exact)
