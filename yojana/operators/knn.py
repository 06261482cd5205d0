"""Exact cosine top-k search (a k-nearest-neighbour join) and threshold similarity pairs.

Exact search costs queries x index rows x dimensions, so it is computed as dense matrix products
inside tasks and only the best k candidates per query and task ever leave a task. Three plans give
identical results:

* ``broadcast``: the query matrix is small (its size is counted first), so it is broadcast once
  and every index partition scores against it in ``mapInArrow``, keeping a running top-k.
* ``blocked``: both sides are large. Queries and index rows are hashed into blocks of bounded size;
  each query block is paired with each index block by an equi-join on block ids and scored in
  ``cogroup(...).applyInPandas``. Memory per task is bounded by the block size, not the data.
* ``queries in place``: a table is searched for its own rows. The index is broadcast, in pieces of bounded
  size, and each query meets all of a piece in one task, so candidates do not multiply with the tasks.

All end with one shuffle by query that merges the per-task candidates into the final top-k.

Scores are cosine in double precision (``a.b / (sqrt(a.a) * sqrt(b.b))``, 0 when a norm is 0)
rounded half away from zero to 6 places; ranking uses the rounded score and breaks ties by the
index key ascending, both in the tasks and in the final merge, so partial and final top-k agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yojana.sources.tables import materialize

_SENTINEL = np.int64(-(1 << 62))  # key of an empty candidate slot; sorts after every real score
_SCALE = 1_000_000                # scores are kept as integers in millionths
_QUANTUM = Decimal("0.000001")

DEFAULT_BLOCK_BYTES = 64 << 20
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20
# Query x index pairs one task scores in the broadcast plan before the index is split further, up to one part per core.
MAX_PAIRS_PER_TASK = 2_000_000_000
# Pairs are screened in tiles of this size, which bounds a task's memory whatever the sizes of both sides.
_TILE_ROWS, _TILE_COLUMNS = 512, 2048
_PAIRS_AT_ONCE = 1 << 15
_EMITTED_QUERIES = 1 << 14
# Rows of a broadcast index that a task prepares for scoring at once.
_INDEX_ROWS = 1 << 14


def default_block_rows(dim: int, block_bytes: int = DEFAULT_BLOCK_BYTES) -> int:
    """Rows per block so one block's vectors take about ``block_bytes`` as float64.

    Pairing hash blocks shuffles about nQ * nI * (1/Sq + 1/Si) rows, so blocks should be as large
    as task memory allows: about 131k rows at 64 dimensions, 22k at 384.
    """
    return max(1_000, block_bytes // (8 * max(dim, 1)))


def round_keys(r: np.ndarray) -> np.ndarray:
    """Scores rounded half away from zero to 6 places, as integers in millionths.

    The fast path is exact except within a hair of a .5 boundary; those few values are redone in
    decimal arithmetic on their shortest repr, which is how Spark's ``round`` treats doubles.
    """
    a = np.abs(r) * _SCALE
    f = np.floor(a + 0.5)
    near = np.abs((a - np.floor(a)) - 0.5) < 1e-6
    if near.any():
        idx = np.nonzero(near)
        f[idx] = [float(abs(Decimal(repr(float(v))).quantize(_QUANTUM, ROUND_HALF_UP)) * _SCALE)
                  for v in r[idx]]
    return (np.sign(r) * f).astype(np.int64)


def _cosine_keys(Q: np.ndarray, qn: np.ndarray, C: np.ndarray, cn: np.ndarray) -> np.ndarray:
    dots = Q @ C.T
    denom = qn[:, None] * cn[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return round_keys(r)


def _norms(M: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", M, M))


def cosine_scores(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """The score of every row of ``A`` with every row of ``B``, rounded like those of searches."""
    return _cosine_keys(A, _norms(A), B, _norms(B)) / _SCALE


def _pair_keys(A: np.ndarray, an: np.ndarray, rows: np.ndarray, B: np.ndarray, bn: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact keys of the pairs ``(rows[i], cols[i])``, a bounded number at a time."""
    out = np.zeros(len(rows), np.int64)
    for s in range(0, len(rows), _PAIRS_AT_ONCE):
        r, c = rows[s:s + _PAIRS_AT_ONCE], cols[s:s + _PAIRS_AT_ONCE]
        denom = an[r] * bn[c]
        dots = np.einsum("ij,ij->i", A[r], B[c])
        out[s:s + len(r)] = round_keys(np.divide(dots, denom, out=np.zeros_like(dots), where=denom > 0))
    return out


def _units(M: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Rows at length 1 in single precision, for the screening product; rows of norm 0 stay zero."""
    return np.divide(M, norms[:, None], out=np.zeros_like(M), where=norms[:, None] > 0).astype(np.float32)


def _screen(keys: np.ndarray | int, dim: int) -> np.ndarray:
    """The least single-precision cosine that a pair whose exact key reaches ``keys`` can show.

    The product of two unit vectors is off by at most about ``dim`` roundings of 2**-24; twice that is allowed.
    """
    return ((np.asarray(keys, np.float64) - 0.5) / _SCALE - (dim + 16) * 2.0 ** -23).astype(np.float32)


def _dense_top_k(keys: np.ndarray, c_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of every row of ``keys``; ``c_ids`` ascends, so the first of equal keys wins."""
    n, nb = keys.shape
    kk = min(k, nb)
    kth = np.partition(keys, nb - kk, axis=1)[:, nb - kk]
    greater = keys > kth[:, None]
    tie = keys == kth[:, None]
    need = kk - greater.sum(axis=1)
    rows, cols = np.nonzero(greater | (tie & (np.cumsum(tie, axis=1) <= need[:, None])))
    return keys[rows, cols].reshape(n, kk), c_ids[cols].reshape(n, kk)


def block_top_k(q_ids: np.ndarray, Q: np.ndarray, c_ids: np.ndarray, C: np.ndarray, k: int,
                exclude_same: bool = False, qn: np.ndarray | None = None,
                best: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per query row, the k best index rows of this block by (score desc, id asc).

    Returns ``(keys, ids)`` of shape (len(Q), k); empty slots have key ``_SENTINEL``. ``best`` passes the
    result for earlier blocks, which this block's rows are merged into.

    A single-precision product screens all pairs; only pairs that may enter a query's best k are scored exactly.
    """
    nq, nb = Q.shape[0], C.shape[0]
    if best is None:
        best = np.full((nq, k), _SENTINEL, dtype=np.int64), np.zeros((nq, k), dtype=np.int64)
    if nq == 0 or nb == 0 or k == 0:
        return best
    out_keys, out_ids = best[0].copy(), best[1].copy()
    order = np.argsort(c_ids, kind="stable")
    C, c_ids = C[order], c_ids[order]
    cn = _norms(C)
    qn = _norms(Q) if qn is None else qn
    Cu = _units(C, cn)
    exclude_same = exclude_same and q_ids.dtype != object
    for s in range(0, nq, _TILE_ROWS):
        e = min(nq, s + _TILE_ROWS)
        Qu = _units(Q[s:e], qn[s:e])
        # The first tile is scored whole to fill every query's best k, so it is narrow.
        t, own, width = 0, c_ids[:0], max(64, 4 * k)
        while t + len(own) < nb:
            t, width = t + len(own), min(4 * width, _TILE_COLUMNS) if len(own) else width
            own = c_ids[t:t + width]
            near = Qu @ Cu[t:t + len(own)].T
            full = out_keys[s:e, -1] != _SENTINEL
            if full.all():
                at = np.flatnonzero(near >= _screen(out_keys[s:e, -1], Q.shape[1])[:, None])
            if not full.all() or len(at) > near.size // 4:
                keys = _cosine_keys(Q[s:e], qn[s:e], C[t:t + len(own)], cn[t:t + len(own)])
                if exclude_same:
                    keys[q_ids[s:e, None] == own[None, :]] = _SENTINEL
                out_keys[s:e], out_ids[s:e] = merge_top_k(out_keys[s:e], out_ids[s:e], *_dense_top_k(keys, own, k), k)
                continue
            rows, cols = np.divmod(at, len(own))
            if exclude_same:
                other = q_ids[s:e][rows] != own[cols]
                rows, cols = rows[other], cols[other]
            if len(rows) == 0:
                continue
            keys = _pair_keys(Q[s:e], qn[s:e], rows, C[t:t + len(own)], cn[t:t + len(own)], cols)
            # The tile's best k of each row, merged into the rows that found any.
            order = np.lexsort((own[cols], -keys, rows))
            rows, keys, ids = rows[order], keys[order], own[cols[order]]
            found, first, slot = np.unique(rows, return_index=True, return_inverse=True)
            place = np.arange(len(rows)) - first[slot]
            kept = place < k
            new_keys, new_ids = np.full((len(found), k), _SENTINEL, np.int64), np.zeros((len(found), k), np.int64)
            new_keys[slot[kept], place[kept]], new_ids[slot[kept], place[kept]] = keys[kept], ids[kept]
            found += s
            out_keys[found], out_ids[found] = merge_top_k(out_keys[found], out_ids[found], new_keys, new_ids, k)
    return out_keys, out_ids


def merge_top_k(keys_a, ids_a, keys_b, ids_b, k: int):
    keys = np.concatenate([keys_a, keys_b], axis=1)
    ids = np.concatenate([ids_a, ids_b], axis=1)
    order = np.lexsort((ids, -keys), axis=1)[:, :k]
    return np.take_along_axis(keys, order, 1), np.take_along_axis(ids, order, 1)


def vector_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    if n == 0:
        return np.zeros((0, 0))
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1)


def _candidate_schema(query_type: T.DataType, id_name: str) -> T.StructType:
    return T.StructType([
        T.StructField("qk", query_type, False),
        T.StructField(id_name, T.LongType(), False),
        T.StructField("skey", T.LongType(), False),
    ])


def _emit(q_ids, keys, ids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = keys != _SENTINEL
    rows = np.nonzero(mask)[0]
    return q_ids[rows], ids[mask], keys[mask]


def _vector_dim(df: DataFrame, col: str) -> int | None:
    meta = df.schema[col].metadata or {}
    return int(meta["dim"]) if "dim" in meta else None


def query_arrays(found: pa.Table, query_type: T.DataType) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, vectors and lengths of collected queries, whose first two columns are key and vector."""
    vectors = vector_matrix(found.column(1))
    keys = np.asarray(found.column(0).to_pylist(), dtype=object if isinstance(query_type, T.StringType) else np.int64)
    return keys, vectors, _norms(vectors) if len(vectors) else np.zeros(0)


def task_candidates(index: DataFrame, score: Callable, k: int, index_key: str, query_type: T.DataType, shared) -> DataFrame:
    """Every task's best ``k`` rows of ``index`` for each broadcast query.

    ``score(queries, batch, best)`` merges an Arrow batch of ``index`` into the best so far; ``shared`` is the
    broadcast of the queries, their keys first.
    """
    kind = pa.string() if isinstance(query_type, T.StringType) else pa.int64()

    def score_partition(batches):
        queries = shared.value
        q_ids = queries[0]
        best = np.full((len(q_ids), k), _SENTINEL, dtype=np.int64), np.zeros((len(q_ids), k), dtype=np.int64)
        for batch in batches:
            if batch.num_rows and len(q_ids):
                best = score(queries, batch, best)
        # Queries leave the task some at a time, so that their keys take no room k times over.
        for s in range(0, len(q_ids), _EMITTED_QUERIES):
            part = slice(s, s + _EMITTED_QUERIES)
            qk, ik, sk = _emit(q_ids[part], best[0][part], best[1][part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(qk.tolist(), type=kind), pa.array(ik, type=pa.int64()), pa.array(sk, type=pa.int64())],
                schema=pa.schema([("qk", kind, False), (index_key, pa.int64(), False), ("skey", pa.int64(), False)]))

    return index.mapInArrow(score_partition, _candidate_schema(query_type, index_key))


def _broadcast_candidates(queries: DataFrame, index: DataFrame, k: int, query_key: str, index_key: str,
                          query_vec: str, index_vec: str, exclude_same: bool) -> DataFrame:
    query_type = queries.schema[query_key].dataType
    shared = queries.sparkSession.sparkContext.broadcast(query_arrays(queries.select(query_key, query_vec).toArrow(), query_type))

    def score(queries, batch, best):
        q_ids, Q, qn = queries
        c_ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        return block_top_k(q_ids, Q, c_ids, vector_matrix(batch.column(1)), k, exclude_same, qn, best)

    return task_candidates(index.select(index_key, index_vec), score, k, index_key, query_type, shared)


def cogroup_candidates(q: DataFrame, c: DataFrame, group_cols: list[str], k: int, index_key: str,
                       exclude_same: bool, query_type: T.DataType) -> DataFrame:
    """Score query rows ``(*group_cols, qk, vec)`` against index rows ``(*group_cols, ik, vec)`` of the
    same group in ``cogroup(...).applyInPandas``; emits each query's local top-k per group."""
    is_str = isinstance(query_type, T.StringType)
    schema = _candidate_schema(query_type, index_key)

    def score_block(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(cpdf) == 0:
            return pd.DataFrame({"qk": pd.Series([], dtype=object if is_str else "int64"),
                                 index_key: pd.Series([], dtype="int64"), "skey": pd.Series([], dtype="int64")})
        q_ids = qpdf["qk"].to_numpy(dtype=object if is_str else np.int64)
        Q = np.stack(qpdf["vec"].to_numpy()).astype(np.float64)
        c_ids = cpdf["ik"].to_numpy(dtype=np.int64)
        C = np.stack(cpdf["vec"].to_numpy()).astype(np.float64)
        keys, ids = block_top_k(q_ids, Q, c_ids, C, k, exclude_same)
        qk, ik, sk = _emit(q_ids, keys, ids)
        return pd.DataFrame({"qk": qk, index_key: ik, "skey": sk})

    # Fresh aliases keep the two sides' attribute ids apart when both come from one DataFrame.
    q = q.select(*[F.col(g).alias(g) for g in group_cols], F.col("qk").alias("qk"), F.col("vec").alias("vec"))
    c = c.select(*[F.col(g).alias(g) for g in group_cols], F.col("ik").alias("ik"), F.col("vec").alias("vec"))
    return q.groupBy(*group_cols).cogroup(c.groupBy(*group_cols)).applyInPandas(score_block, schema)


def _blocked_candidates(queries: DataFrame, index: DataFrame, k: int, query_key: str, index_key: str,
                        query_vec: str, index_vec: str, exclude_same: bool, n_queries: int, n_index: int,
                        block_rows: int) -> DataFrame:
    n_qb = max(1, math.ceil(n_queries / block_rows))
    n_ib = max(1, math.ceil(n_index / block_rows))
    # Queries are distinct keys, so hashing the key balances them. Index rows may repeat a key many
    # times, so they are spread by a per-row id of the (materialised) index instead.
    q = (queries.select(F.col(query_key).alias("qk"), F.col(query_vec).alias("vec"))
         .withColumn("qb", F.pmod(F.xxhash64("qk"), F.lit(n_qb)))
         .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1)))))
    c = (index.select(F.col(index_key).alias("ik"), F.col(index_vec).alias("vec"))
         .withColumn("ib", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_ib)))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1)))))
    return cogroup_candidates(q, c, ["qb", "ib"], k, index_key, exclude_same, queries.schema[query_key].dataType)


def _pieced_hits(queries: DataFrame, index: DataFrame, k: int, query_key: str, index_key: str, query_vec: str,
                 index_vec: str, exclude_same: bool, n_pieces: int) -> DataFrame:
    """Exact search for more queries than one broadcast holds: the index stays in place, and pieces of the
    query set visit it one after another. Each piece's hits are written before the next one is broadcast."""
    # Stored in even parts, one for each core.
    parts = queries.sparkSession.sparkContext.defaultParallelism
    index = materialize(index.select(index_key, index_vec).repartition(parts), "pieced-index")
    piece = F.pmod(F.xxhash64(query_key), F.lit(n_pieces))
    hits = None
    for i in range(n_pieces):
        cand = _broadcast_candidates(queries.where(piece == i), index, k, query_key, index_key, query_vec, index_vec, exclude_same)
        found = materialize(merge_candidates(cand, k, query_key, index_key), "piece-hits")
        hits = found if hits is None else hits.unionByName(found)
    return hits


def _in_place_candidates(queries: DataFrame, index: DataFrame, k: int, query_key: str, index_key: str,
                         query_vec: str, index_vec: str, exclude_same: bool, n_pieces: int) -> DataFrame:
    """The best ``k`` rows of every piece of the index for each query, found where the query is stored.

    With several pieces, each one's candidates are written before the next piece is broadcast.
    """
    spark, query_type = queries.sparkSession, queries.schema[query_key].dataType
    kind = pa.string() if isinstance(query_type, T.StringType) else pa.int64()
    piece = F.pmod(F.xxhash64(index_key), F.lit(n_pieces))

    def candidates(rows: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(query_arrays(rows.select(index_key, index_vec).toArrow(), T.LongType()))

        def score_partition(batches):
            c_ids, C, _ = shared.value
            for batch in batches:
                q_ids, Q, qn = query_arrays(pa.Table.from_batches([batch]), query_type)
                best = None
                for s in range(0, len(c_ids) if len(q_ids) else 0, _INDEX_ROWS):
                    best = block_top_k(q_ids, Q, c_ids[s:s + _INDEX_ROWS], C[s:s + _INDEX_ROWS], k, exclude_same, qn, best)
                if best is not None:
                    qk, ik, sk = _emit(q_ids, *best)
                    yield pa.RecordBatch.from_arrays([pa.array(qk.tolist(), type=kind), pa.array(ik), pa.array(sk)],
                                                     names=["qk", index_key, "skey"])

        return queries.select(query_key, query_vec).mapInArrow(score_partition, _candidate_schema(query_type, index_key))

    if n_pieces == 1:
        return candidates(index)
    found = [materialize(candidates(index.where(piece == i)), "piece-candidates") for i in range(n_pieces)]
    return reduce(DataFrame.unionByName, found)


def _split_for_pairs(index: DataFrame, n_queries: int, n_index: int | None = None) -> DataFrame:
    """Split the index so that tasks score about ``MAX_PAIRS_PER_TASK`` pairs, or more once every core has one.

    Each index partition is scored against every broadcast query, so a large query set against an
    index stored in few large splits would make few, very long tasks. But each task also returns its best
    hits of every query: with more tasks than cores these would grow with the square of the tables.
    """
    rows_per_task = max(1_000, MAX_PAIRS_PER_TASK // max(n_queries, 1))
    needed = min(math.ceil((index.count() if n_index is None else n_index) / rows_per_task),
                 index.sparkSession.sparkContext.defaultParallelism)
    if index.rdd.getNumPartitions() >= needed:
        return index
    return index.repartition(needed)


def broadcast_bytes(queries: DataFrame, query_key: str, n_queries: int, dim: int) -> int:
    """About how much a broadcast of the whole query set takes."""
    texts = 0
    if isinstance(queries.schema[query_key].dataType, T.StringType):
        texts = queries.agg(F.sum(F.octet_length(query_key).cast("long"))).first()[0] or 0
    return n_queries * (dim * 8 + 64) + texts


def top_k_hits(queries: DataFrame, index: DataFrame, k: int, *, query_key: str = "query_id",
               index_key: str = "scheme_id", query_vec: str = "embedding", index_vec: str = "embedding",
               exclude_same: bool = False, strategy: str = "auto",
               max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
               block_rows: int | None = None, n_queries: int | None = None, n_index: int | None = None) -> DataFrame:
    """For each distinct query, its k best index rows as ``query_key, hits``.

    ``hits`` is an array of ``struct<rank int, <index_key> bigint, score double>`` in rank order.
    Both inputs must hold only valid vectors of one dimension. With ``exclude_same`` an index row
    whose key equals the query key is skipped (self-matches in a self-join). A query with no
    candidates gets no row. ``n_queries`` and ``n_index`` may pass row counts already known.

    Queries beyond ``max_broadcast_bytes`` are broadcast in pieces of that size, so the index is never
    shuffled. With ``exclude_same`` and no fewer queries than index rows, the index is broadcast instead, in pieces
    of that size. The strategy ``blocked`` moves blocks of both sides and needs no room on the driver.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    spark = queries.sparkSession
    if k == 0:
        return spark.createDataFrame([], T.StructType([
            T.StructField(query_key, queries.schema[query_key].dataType),
            T.StructField("hits", T.ArrayType(T.StructType([
                T.StructField("rank", T.IntegerType()), T.StructField(index_key, T.LongType()),
                T.StructField("score", T.DoubleType())])))]))
    n_queries = queries.count() if n_queries is None else n_queries
    dim = _vector_dim(queries, query_vec) or _vector_dim(index, index_vec) or 64
    block_rows = block_rows or default_block_rows(dim)
    if strategy == "auto" and exclude_same:
        n_index = index.count() if n_index is None else n_index
        if n_queries >= n_index:
            n_pieces = max(1, math.ceil(1.2 * broadcast_bytes(index, index_key, n_index, dim) / max_broadcast_bytes))
            cand = _in_place_candidates(_split_for_pairs(queries, n_index, n_queries), index, k, query_key, index_key,
                                        query_vec, index_vec, exclude_same, n_pieces)
            return merge_candidates(cand, k, query_key, index_key)
    query_bytes = broadcast_bytes(queries, query_key, n_queries, dim)
    if strategy == "auto":
        strategy = "broadcast" if query_bytes <= max_broadcast_bytes else "pieces"
    if strategy == "pieces":
        return _pieced_hits(queries, index, k, query_key, index_key, query_vec, index_vec, exclude_same,
                            math.ceil(1.2 * query_bytes / max_broadcast_bytes))
    if strategy == "broadcast":
        if query_bytes > max_broadcast_bytes:
            raise ValueError(f"{n_queries} queries exceed the broadcast bound of {max_broadcast_bytes} bytes")
        cand = _broadcast_candidates(queries, _split_for_pairs(index, n_queries, n_index), k, query_key, index_key,
                                     query_vec, index_vec, exclude_same)
    elif strategy == "blocked":
        cand = _blocked_candidates(queries, index, k, query_key, index_key, query_vec, index_vec, exclude_same,
                                   n_queries, index.count() if n_index is None else n_index, block_rows)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return merge_candidates(cand, k, query_key, index_key)


def merge_candidates(cand: DataFrame, k: int, query_key: str, index_key: str) -> DataFrame:
    """Final top-k per query over task-local candidates ``qk, <index_key>, skey``; one shuffle by query."""
    ordered = F.struct((-F.col("skey")).alias("neg"), F.col(index_key).alias("id"))
    best = (cand.groupBy("qk")
            .agg(F.slice(F.array_sort(F.collect_list(ordered)), 1, k).alias("best")))
    hits = F.transform("best", lambda h, i: F.struct(
        (i + 1).cast("int").alias("rank"),
        h["id"].alias(index_key),
        (-h["neg"] / F.lit(float(_SCALE))).alias("score")))
    return best.select(F.col("qk").alias(query_key), hits.alias("hits"))


def explode_hits(df: DataFrame, hits_col: str = "hits") -> DataFrame:
    """One row per hit: the hit struct's fields replace the array column."""
    others = [c for c in df.columns if c != hits_col]
    return (df.select(*others, F.explode(hits_col).alias("_h"))
              .select(*others, "_h.*"))


def top_k_rows(queries: DataFrame, index: DataFrame, k: int, **kwargs) -> DataFrame:
    """``top_k_hits`` with one row per hit: ``query_key, rank, index_key, score``."""
    return explode_hits(top_k_hits(queries, index, k, **kwargs))


# --- all pairs above a threshold ------------------------------------------------------------------

def _pair_schema(key_a: str, key_b: str) -> T.StructType:
    return T.StructType([T.StructField(key_a, T.LongType(), False), T.StructField(key_b, T.LongType(), False),
                         T.StructField("skey", T.LongType(), False)])


def _block_pairs(a_ids, A, b_ids, B, threshold_key: int, same_block: bool):
    out_a, out_b, out_k = [], [], []
    if len(a_ids) == 0 or len(b_ids) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if same_block:  # in id order, tiles that hold no pair with a < b are skipped
        order_a, order_b = np.argsort(a_ids, kind="stable"), np.argsort(b_ids, kind="stable")
        a_ids, A, b_ids, B = a_ids[order_a], A[order_a], b_ids[order_b], B[order_b]
    an, bn = _norms(A), _norms(B)
    Bu, least = _units(B, bn), _screen(threshold_key, A.shape[1])
    for s in range(0, len(a_ids), _TILE_ROWS):
        own_a = a_ids[s:s + _TILE_ROWS]
        Au = _units(A[s:s + len(own_a)], an[s:s + len(own_a)])
        for t in range(0, len(b_ids), _TILE_COLUMNS):
            own_b = b_ids[t:t + _TILE_COLUMNS]
            if same_block and own_b[-1] <= own_a[0]:
                continue
            r, c = np.divmod(np.flatnonzero(Au @ Bu[t:t + len(own_b)].T >= least), len(own_b))
            wanted = own_a[r] < own_b[c] if same_block else own_a[r] != own_b[c]
            r, c = r[wanted], c[wanted]
            keys = _pair_keys(A, an, s + r, B, bn, t + c)
            r, c, keys = r[keys >= threshold_key], c[keys >= threshold_key], keys[keys >= threshold_key]
            out_a.append(np.minimum(own_a[r], own_b[c]))
            out_b.append(np.maximum(own_a[r], own_b[c]))
            out_k.append(keys)
    if not out_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out_a), np.concatenate(out_b), np.concatenate(out_k)


def similar_pairs(vectors: DataFrame, threshold: float, *, key: str = "scheme_id", vec: str = "embedding",
                  strategy: str = "auto", max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                  block_rows: int | None = None) -> DataFrame:
    """Every unordered pair of distinct keys whose rounded cosine is at least ``threshold``.

    ``vectors`` holds one valid vector per key. Returns ``<key>_a < <key>_b, score``. No cap: every
    qualifying pair is returned. Blocks are paired only as (i, j) with i <= j, so each pair is
    scored once.
    """
    spark = vectors.sparkSession
    threshold_key = int(round_keys(np.array([float(threshold)]))[0])
    ka, kb = f"{key}_a", f"{key}_b"
    n = vectors.count()
    dim = _vector_dim(vectors, vec) or 64
    # At least eight blocks, so that a few dozen tasks share the work.
    block_rows = block_rows or min(default_block_rows(dim), max(1_000, math.ceil(n / 8)))
    nbytes = n * (dim * 8 + 64)
    if strategy == "auto":
        strategy = "broadcast" if nbytes <= max_broadcast_bytes else "blocked"
    schema = _pair_schema(ka, kb)
    if strategy == "broadcast":
        t = vectors.select(key, vec).toArrow()
        all_ids = t.column(0).to_numpy().astype(np.int64)
        shared = spark.sparkContext.broadcast((all_ids, vector_matrix(t.column(1))))

        def score_partition(batches):
            ids_all, M = shared.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                a_ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                A = vector_matrix(batch.column(1))
                x, y, s = _block_pairs(a_ids, A, ids_all, M, threshold_key, same_block=True)
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(s)], names=[ka, kb, "skey"])

        cand = _split_for_pairs(vectors.select(key, vec), n, n).mapInArrow(score_partition, schema)
    elif strategy == "blocked":
        nb = max(1, math.ceil(n / block_rows))
        base = (vectors.select(F.col(key).alias("id"), F.col(vec).alias("vec"))
                .withColumn("blk", F.pmod(F.xxhash64("id"), F.lit(nb))))
        # Left copies go to (blk, j) for j >= blk; right copies to (i, blk) for i <= blk. Every
        # column is re-aliased so the two sides of this self-cogroup never share attribute ids
        # (shared ids let column pruning drop the right side's columns).
        left = (base.withColumn("j", F.explode(F.sequence(F.col("blk"), F.lit(nb - 1))))
                .select(F.col("blk").alias("bi"), F.col("j").alias("bj"), F.col("id").alias("id"),
                        F.col("vec").alias("vec")))
        right = (base.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blk"))))
                 .select(F.col("i").alias("bi"), F.col("blk").alias("bj"), F.col("id").alias("id"),
                         F.col("vec").alias("vec")))

        def score_block(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
            if len(lp) == 0 or len(rp) == 0:
                return pd.DataFrame({ka: pd.Series([], dtype="int64"), kb: pd.Series([], dtype="int64"),
                                     "skey": pd.Series([], dtype="int64")})
            same = int(lp["bi"].iloc[0]) == int(lp["bj"].iloc[0])
            x, y, s = _block_pairs(lp["id"].to_numpy(np.int64), np.stack(lp["vec"].to_numpy()).astype(np.float64),
                                   rp["id"].to_numpy(np.int64), np.stack(rp["vec"].to_numpy()).astype(np.float64),
                                   threshold_key, same_block=same)
            return pd.DataFrame({ka: x, kb: y, "skey": s})

        cand = left.groupBy("bi", "bj").cogroup(right.groupBy("bi", "bj")).applyInPandas(score_block, schema)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    # Written once: callers read the few pairs found several times.
    return materialize(cand.select(ka, kb, (F.col("skey") / F.lit(float(_SCALE))).alias("score")), "similar-pairs")
