"""Search by exact words and by vectors together: rare words count, and loose descriptions still find their scheme.

Both searches rank the catalog for each distinct query text; a scheme's places in the two rankings are added up
as reciprocals (reciprocal rank fusion). The word search scores BM25 inside tasks: pieces of the queries, of
bounded size, are broadcast, and of each batch of schemes only every query's best leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder, embed
from yojana.operators.joins import join_small, measured_size
from yojana.operators.knn import explode_hits, merge_candidates, round_keys, top_k_hits
from yojana.plans.search import SEARCH_K, hashed_index, search_requests
from yojana.sources.tables import materialize, read_table, spread

DEPTH = 100           # places that count in each ranking
RANK_OFFSET = 60      # the larger, the less the first places stand out
MAX_QUERY_BYTES = 32 << 20
_K1, _B = 1.2, 0.75


def tokens(text: str) -> Column:
    """Lower-cased runs of letters, marks and digits, in order, as the hashing encoder takes them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


class WordQueries:
    """Queries as lists of weighted words, to be scored against batches of tokenized texts."""

    def __init__(self, rows: list[tuple[str, list[tuple[str, float]]]], mean_length: float):
        self.texts = [text for text, _ in rows]
        self.words = sorted({w for _, own in rows for w, _ in own})
        number = {w: i for i, w in enumerate(self.words)}
        self.queries = [[(number[w], idf) for w, idf in own] for _, own in rows]
        self.mean_length = mean_length

    def best(self, ids: np.ndarray, texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, ids, scores in millionths) of each query's best ``k`` among the texts that share a word with it."""
        lengths = pc.list_value_length(texts).to_numpy(zero_copy_only=False)
        word = pc.index_in(texts.flatten(), pa.array(self.words, pa.string())).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(ids)), lengths)[word >= 0]
        posting, f = np.unique(word[word >= 0] * len(ids) + row, return_counts=True)
        word, row = np.divmod(posting, max(1, len(ids)))
        weight = f * (_K1 + 1) / (f + _K1 * (1 - _B + _B * lengths[row] / self.mean_length))
        edges = np.searchsorted(word, np.arange(len(self.words) + 1))
        total = np.zeros(len(ids))
        for query, own in enumerate(self.queries):
            total[:] = 0
            for w, idf in own:
                total[row[edges[w]:edges[w + 1]]] += idf * weight[edges[w]:edges[w + 1]]
            found = np.flatnonzero(total)
            if len(found):
                scores = round_keys(total[found])
                order = np.lexsort((ids[found], -scores))[:k]
                yield query, ids[found][order], scores[order]


def word_top_k(queries: DataFrame, texts: DataFrame, k: int, max_query_bytes: int = MAX_QUERY_BYTES) -> DataFrame:
    """``query_text, hits``: the best ``k`` of ``texts`` (scheme_id, combined_text) by BM25 for each distinct query text."""
    split = materialize(spread(texts).select("scheme_id", tokens("combined_text").alias("tokens")), "catalog-words")
    n, mean = split.agg(F.count(F.lit(1)), F.avg(F.size("tokens"))).first()
    asked = queries.select("query_text", F.explode(F.array_distinct(tokens("query_text"))).alias("word"))
    held = split.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    idf = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = materialize(asked.join(held, "word").groupBy("query_text").agg(F.sort_array(F.collect_list(F.struct("word", idf.alias("idf")))).alias("words")),
                           "query-words")
    pieces = max(1, -(-measured_size(weighted)[1] // max_query_bytes))
    found = None
    for i in range(pieces):
        rows = weighted.where(F.pmod(F.xxhash64("query_text"), F.lit(pieces)) == i).collect()
        shared = queries.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(WordQueries([(r[0], [tuple(w) for w in r[1]]) for r in rows], mean or 1.0)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = cloudpickle.loads(shared.value)
            for batch in batches:
                for query, ids, scores in own.best(batch.column(0).to_numpy(), batch.column(1), k):
                    yield pa.RecordBatch.from_arrays([pa.array([own.texts[query]] * len(ids)), pa.array(ids), pa.array(scores)],
                                                     names=["qk", "scheme_id", "skey"])

        part = split.mapInArrow(search, "qk string, scheme_id long, skey long")
        found = part if found is None else found.unionByName(part)
    return merge_candidates(found, k, "query_text", "scheme_id")


def hybrid_search(requests: DataFrame, index: DataFrame, encoder, k: int = SEARCH_K, depth: int = DEPTH, **word_options) -> DataFrame:
    """``request_id, rank, scheme_id, score, vector_place, word_place``: each search request's ``k`` best schemes.

    Copies of a catalog row count once. A text without words ranks schemes by id in the vector ranking.
    """
    asked = materialize(search_requests(requests), "search-requests")
    texts = materialize(asked.select("query_text").distinct(), "query-texts")
    schemes = materialize(index.select("scheme_id", "combined_text", "embedding").dropDuplicates(["scheme_id"]), "searched-schemes")
    by_vector = explode_hits(top_k_hits(embed(texts, "query_text", encoder), schemes, depth, query_key="query_text"))
    by_word = explode_hits(word_top_k(texts, schemes, depth, **word_options))
    none = F.lit(None).cast("int")
    places = (by_vector.select("query_text", "scheme_id", F.col("rank").alias("vector_place"), none.alias("word_place"))
              .unionByName(by_word.select("query_text", "scheme_id", none.alias("vector_place"), F.col("rank").alias("word_place")))
              .groupBy("query_text", "scheme_id").agg(F.max("vector_place").alias("vector_place"), F.max("word_place").alias("word_place")))
    share = [F.coalesce(1 / (F.lit(RANK_OFFSET) + F.col(c)), F.lit(0.0)) for c in ("vector_place", "word_place")]
    scored = places.withColumn("worse", -F.round(share[0] + share[1], 9))
    hits = (scored.groupBy("query_text").agg(F.slice(F.array_sort(F.collect_list(F.struct("worse", "scheme_id", "vector_place", "word_place"))), 1, k)
                                             .alias("hits")))
    answered = join_small(asked, materialize(hits, "fused-hits"), "query_text")
    return (answered.select("request_id", F.posexplode("hits").alias("place", "hit"))
            .select("request_id", (F.col("place") + 1).alias("rank"), "hit.scheme_id", (-F.col("hit.worse")).alias("score"),
                    "hit.vector_place", "hit.word_place"))


def hybrid_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten schemes that suit each search request best by words and by vectors together."""
    return hybrid_search(read_table(spark, data_dir, "requests"), hashed_index(spark, data_dir), HashingEncoder(64))
