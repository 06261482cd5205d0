"""Free-text and vector search against the catalog index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder, SentenceModelEncoder, check_same_encoder, embed
from yojana.functions.text import is_blank, normalize_token
from yojana.operators.ann import ivf_top_k
from yojana.operators.catalog import clean_catalog
from yojana.operators.joins import join_small
from yojana.operators.knn import explode_hits, similar_pairs, top_k_hits, top_k_rows
from yojana.operators.vectors import STORED_DIM, current_vectors
from yojana.plans.catalog import IMPORTED_VECTORS_CTES
from yojana.plans.index import (
    HASHED_INDEX_CTES,
    build_vector_index,
    hashed_terms_sql,
    hashed_top_k_sql,
    index_payload,
)
from yojana.sources.tables import materialize, read_table

# Text columns returned with each search hit.
HIT_TEXT_COLUMNS = ["scheme_name", "category", "level", "eligibility", "benefits", "application", "documents"]


def dedupe_by_id(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: rows sharing a key are exact copies, so ``distinct`` over the selected
    columns keeps one of each; it combines map-side even when one key holds very many copies."""
    return df.distinct()


def search_requests(requests: DataFrame) -> DataFrame:
    """Search-mode requests with a non-blank query text, one row per request_id."""
    rows = (requests.select("request_id", "mode", "query_text")
            .where((normalize_token("mode") == "search")
                   & F.col("query_text").isNotNull() & ~is_blank("query_text")))
    return dedupe_by_id(rows.select("request_id", "query_text"), "request_id")


def encode_distinct_texts(texts: DataFrame, encoder, text_col: str = "query_text") -> DataFrame:
    """Encode each distinct text once: ``text_col, embedding``."""
    return embed(texts.select(text_col).distinct(), text_col, encoder)


def embed_query_texts(requests: DataFrame, encoder) -> DataFrame:
    """One row per distinct non-null query text with the number of distinct requests carrying it."""
    per_text = (requests.where(F.col("query_text").isNotNull())
                .groupBy("query_text").agg(F.count_distinct("request_id").alias("n_requests")))
    return embed(per_text, "query_text", encoder)


def search_texts(texts: DataFrame, index: DataFrame, encoder, k: int, payload: DataFrame | list[str],
                 text_col: str = "query_text", **knn_options) -> tuple[DataFrame, int]:
    """Top-k index rows for each distinct text, with per-scheme columns attached.

    ``payload`` is either a list of index columns or a DataFrame with one row per ``scheme_id``.
    Returns ``(hits, n_texts)`` where ``hits`` has one row per text holding ``hits`` =
    array<struct<rank, scheme_id, score, *payload columns>> in rank order. The payload is joined
    after the top-k, so only the winners' text is ever shuffled.
    """
    check_same_encoder(index, encoder)
    distinct_texts = texts.select(text_col).distinct()
    n_texts = distinct_texts.count()
    queries = embed(distinct_texts, text_col, encoder)
    vectors = index.select("scheme_id", "embedding")
    ranked = materialize(top_k_hits(queries, vectors, k, query_key=text_col, n_queries=n_texts, **knn_options), "ranked")
    rows = explode_hits(ranked)
    if isinstance(payload, list):
        payload = index_payload(index, payload)
    payload_cols = [c for c in payload.columns if c != "scheme_id"]
    # Only winners' rows pass on to the de-duplication of texts and the join.
    winners = rows.select("scheme_id").distinct()
    with_text = rows.join(join_small(payload, winners, "scheme_id", "left_semi"), "scheme_id", "left")
    hit = F.struct("rank", "scheme_id", "score", *payload_cols)
    grouped = (with_text.groupBy(text_col)
               .agg(F.array_sort(F.collect_list(hit)).alias("hits")))
    # Written once: the size check before joining and every consumer read the stored hits.
    return materialize(grouped, "hits-by-text"), n_texts


def semantic_search(requests: DataFrame, index: DataFrame, encoder, k: int = 10, staged: bool = True,
                    payload: DataFrame | None = None, **knn_options) -> DataFrame:
    """The k closest catalog rows for each search request's text, with the schemes' text.

    Equal texts are encoded and searched once; hits are then joined back to every request that
    carries the text (broadcasting the per-text hits when their measured size allows it). With
    ``staged`` the de-duplicated requests are written once, so the request table is scanned and
    shuffled once although three steps read it. ``payload`` may pass the index's stored text columns.
    """
    reqs = search_requests(requests)
    if staged:
        reqs = materialize(reqs, "search-requests")
    hits, n_texts = search_texts(reqs.select("query_text"), index, encoder, k, HIT_TEXT_COLUMNS if payload is None else payload, **knn_options)
    joined = join_small(reqs, hits, "query_text", "inner", small_rows=n_texts)
    return explode_hits(joined.select("request_id", "hits")).select(
        "request_id", "rank", "scheme_id", "score", *HIT_TEXT_COLUMNS)


def search_by_vector(vectors: DataFrame, query_vector: list[float], k: int = 10) -> DataFrame:
    """The k stored vectors closest to one query vector: ``rank, scheme_id, score``."""
    if k < 0:
        raise ValueError("k must be >= 0")
    spark = vectors.sparkSession
    query = spark.createDataFrame([(0, [float(x) for x in query_vector])], "query_id long, embedding array<double>")
    ranked = top_k_hits(query, vectors.select("scheme_id", "embedding"), k, strategy="broadcast")
    return explode_hits(ranked).select("rank", "scheme_id", "score")


# --- jobs ----------------------------------------------------------------------------------------

SEARCH_K = 10
SIMILAR_K = 5
PAIR_THRESHOLD = 0.9


def hashed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashed vector index of the clean catalog into the shared folder."""
    return build_vector_index(read_table(spark, data_dir, "schemes"), HashingEncoder(64))


def semantic_search_requests(spark: SparkSession, data_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Top-k catalog rows for every search request's text, by cosine over hashed vectors."""
    return semantic_search(read_table(spark, data_dir, "requests"), hashed_index(spark, data_dir), HashingEncoder(64), k)


def semantic_search_model(spark: SparkSession, data_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Top-k search with query and catalog encoded by the same sentence model (all-MiniLM-L6-v2).

    Needs sentence-transformers and the model weights on every worker.
    """
    encoder = SentenceModelEncoder("all-MiniLM-L6-v2", 384)
    index = build_vector_index(read_table(spark, data_dir, "schemes"), encoder)
    return semantic_search(read_table(spark, data_dir, "requests"), index, encoder, k)


def embed_query_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request text with its request count and hashed vector."""
    return embed_query_texts(read_table(spark, data_dir, "requests"), HashingEncoder(64))


def search_by_vector_job(spark: SparkSession, data_dir: str, query_vector: list[float] | None = None,
                         k: int = SEARCH_K) -> DataFrame:
    """Top-k current stored vectors for one query vector (default: the first unit vector)."""
    q = query_vector if query_vector is not None else [1.0] + [0.0] * (STORED_DIM - 1)
    # Stored first: the search counts its index before it reads it.
    vectors = materialize(current_vectors(read_table(spark, data_dir, "scheme_vectors")), "current-vectors")
    return search_by_vector(vectors, q, k)


def candidate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean-catalog schemes with a valid current stored vector, written once."""
    clean_ids = clean_catalog(read_table(spark, data_dir, "schemes")).select("scheme_id")
    cands = current_vectors(read_table(spark, data_dir, "scheme_vectors")).join(clean_ids, "scheme_id", "left_semi")
    return materialize(cands, "similarity-candidates")


def similar_schemes(spark: SparkSession, data_dir: str, k: int = SIMILAR_K, **knn_options) -> DataFrame:
    """For each candidate scheme, its k most similar other candidates."""
    cands = candidate_vectors(spark, data_dir)
    index = cands.select(F.col("scheme_id").alias("neighbor_id"), "embedding")
    return top_k_rows(cands, index, k, query_key="scheme_id", index_key="neighbor_id",
                      exclude_same=True, **knn_options).select("scheme_id", "rank", "neighbor_id", "score")


def with_same_slug(pairs: DataFrame, schemes: DataFrame) -> DataFrame:
    """Flag pairs whose two schemes share a slug in some row of ``schemes``."""
    slugs = schemes.where(F.col("slug").isNotNull()).select("scheme_id", "slug").distinct()
    a = slugs.select(F.col("scheme_id").alias("scheme_id_a"), F.col("slug").alias("slug"))
    b = slugs.select(F.col("scheme_id").alias("scheme_id_b"), F.col("slug").alias("slug"))
    keys = pairs.select("scheme_id_a", "scheme_id_b")
    shared = (keys.join(a, "scheme_id_a").join(b, ["scheme_id_b", "slug"])
              .select("scheme_id_a", "scheme_id_b").distinct().withColumn("same_slug", F.lit(True)))
    return (pairs.join(shared, ["scheme_id_a", "scheme_id_b"], "left")
                 .withColumn("same_slug", F.coalesce(F.col("same_slug"), F.lit(False))))


def similar_scheme_pairs(spark: SparkSession, data_dir: str, threshold: float = PAIR_THRESHOLD,
                         **options) -> DataFrame:
    """Every pair of candidate schemes whose stored vectors score at least ``threshold``."""
    pairs = similar_pairs(candidate_vectors(spark, data_dir), threshold, **options)
    return with_same_slug(pairs, read_table(spark, data_dir, "schemes")).select(
        "scheme_id_a", "scheme_id_b", "score", "same_slug")


# Share of clusters each approximate text search probes. Short hashed query texts cluster poorly,
# so the search probes more than the scheme-to-scheme search does (measured recall of the exact
# top 10: 0.95 at sf0.01 and 0.98 at sf0.1 with this setting).
SEARCH_PROBE_FRACTION = 0.5


def approximate_search_requests(spark: SparkSession, data_dir: str, k: int = SEARCH_K,
                                probe_fraction: float = SEARCH_PROBE_FRACTION, **ivf_options) -> DataFrame:
    """Approximate top-k for every search request's text (IVF over the hashed index).

    Scores are exact; only neighbours outside the probed clusters can be missed.
    """
    encoder = HashingEncoder(64)
    index = hashed_index(spark, data_dir)
    check_same_encoder(index, encoder)
    reqs = materialize(search_requests(read_table(spark, data_dir, "requests")), "search-requests")
    queries = materialize(embed(reqs.select("query_text").distinct(), "query_text", encoder), "search-queries")
    hits = materialize(ivf_top_k(queries, index.select("scheme_id", "embedding"), k, query_key="query_text",
                                 probe_fraction=probe_fraction, **ivf_options), "approximate-hits")
    joined = join_small(reqs, hits, "query_text", "inner", small_rows=queries.count())
    return explode_hits(joined.select("request_id", "hits")).select("request_id", "rank", "scheme_id", "score")


def approximate_similar_schemes(spark: SparkSession, data_dir: str, k: int = SIMILAR_K, **ivf_options) -> DataFrame:
    """Approximate k most similar other candidates per scheme (IVF over stored vectors)."""
    cands = candidate_vectors(spark, data_dir)
    index = cands.select(F.col("scheme_id").alias("neighbor_id"), "embedding")
    hits = ivf_top_k(cands, index, k, query_key="scheme_id", index_key="neighbor_id", exclude_same=True,
                     **ivf_options)
    return explode_hits(hits).select("scheme_id", "rank", "neighbor_id", "score")


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

_SEARCH_REQUESTS_CTE = r"""
reqs AS (SELECT request_id, any_value(query_text) AS query_text FROM requests
         WHERE lower(trim(mode)) = 'search' AND query_text IS NOT NULL
           AND NOT regexp_matches(query_text, '^[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
         GROUP BY request_id)
"""

SEMANTIC_SEARCH_REQUESTS_SQL = f"""
WITH {HASHED_INDEX_CTES}, {_SEARCH_REQUESTS_CTE}, {hashed_top_k_sql('reqs', 'query_text', 'query_text', SEARCH_K)}
SELECT r.request_id, CAST(t.rank AS INTEGER) AS rank, t.scheme_id, t.score, i.scheme_name, i.category,
       i.level, i.eligibility, i.benefits, i.application, i.documents
FROM reqs r JOIN top_hits t ON t.qk = r.query_text JOIN idx i ON i.rid = t.rid
"""

# The same answers keyed only by request and rank, as the search stream's sink holds them.
SEMANTIC_SEARCH_REQUESTS_SQL_KEYS = f"""
SELECT request_id, rank, scheme_id, score FROM ({SEMANTIC_SEARCH_REQUESTS_SQL})
"""

EMBED_QUERY_TEXTS_SQL = f"""
WITH texts AS (SELECT query_text, count(DISTINCT request_id) AS n_requests FROM requests
               WHERE query_text IS NOT NULL GROUP BY query_text),
terms AS ({hashed_terms_sql('texts', 'query_text', 'query_text')})
SELECT x.query_text, x.n_requests,
       list_transform(range(64), lambda x: coalesce(list_extract(
         list_filter(t.terms, lambda e: e.b = x), 1).v, 0)::FLOAT) AS embedding
FROM texts x
LEFT JOIN (SELECT key, list({{'b': b, 'v': v}}) AS terms FROM terms GROUP BY key) t ON t.key = x.query_text
"""

_CANDIDATES_CTES = f"""
{IMPORTED_VECTORS_CTES},
cand AS (SELECT scheme_id, arr FROM latest WHERE valid AND scheme_id IN (
           SELECT scheme_id FROM schemes WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL)),
pairs AS (
  SELECT a.scheme_id, b.scheme_id AS neighbor_id,
         CASE WHEN list_dot_product(a.arr, a.arr) = 0 OR list_dot_product(b.arr, b.arr) = 0 THEN 0.0
              ELSE round(list_dot_product(a.arr, b.arr)
                         / (sqrt(list_dot_product(a.arr, a.arr)) * sqrt(list_dot_product(b.arr, b.arr))), 6)
         END AS score
  FROM cand a JOIN cand b ON a.scheme_id <> b.scheme_id)
"""

SIMILAR_SCHEMES_SQL = f"""
WITH {_CANDIDATES_CTES}
SELECT scheme_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY scheme_id ORDER BY score DESC, neighbor_id) AS rank FROM pairs)
WHERE rank <= {SIMILAR_K}
"""

SIMILAR_SCHEME_PAIRS_SQL = f"""
WITH {_CANDIDATES_CTES}
SELECT p.scheme_id AS scheme_id_a, p.neighbor_id AS scheme_id_b, p.score,
       EXISTS (SELECT 1 FROM schemes sa JOIN schemes sb ON sa.slug = sb.slug
               WHERE sa.scheme_id = p.scheme_id AND sb.scheme_id = p.neighbor_id) AS same_slug
FROM pairs p WHERE p.scheme_id < p.neighbor_id AND p.score >= {PAIR_THRESHOLD}
"""

SEARCH_BY_VECTOR_SQL = f"""
WITH {IMPORTED_VECTORS_CTES},
q AS (SELECT list_transform(range(64), lambda i: CASE WHEN i = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS v),
scored AS (
  SELECT l.scheme_id,
         CASE WHEN list_dot_product(l.arr, l.arr) = 0 OR list_dot_product(q.v, q.v) = 0 THEN 0.0
              ELSE round(list_dot_product(l.arr, q.v) / (sqrt(list_dot_product(q.v, q.v))
                         * sqrt(list_dot_product(l.arr, l.arr))), 6) END AS score
  FROM latest l, q WHERE l.valid)
SELECT CAST(rank AS INTEGER) AS rank, scheme_id, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, scheme_id) AS rank FROM scored) WHERE rank <= {SEARCH_K}
"""
