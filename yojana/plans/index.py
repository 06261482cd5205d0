"""Building and loading the vector index of the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yojana.functions.encoders import HashingEncoder, embed
from yojana.operators.catalog import clean_catalog, fill_null_text
from yojana.session import scratch_path
from yojana.sources.tables import save_table, spread

# Columns of the vector table, in order. ``details`` is left out: it is never searched or shown.
INDEX_COLUMNS = ["scheme_id", "scheme_name", "category", "level", "eligibility", "benefits",
                 "application", "documents", "combined_text", "embedding"]


def vector_rows(clean: DataFrame, encoder) -> DataFrame:
    """Clean rows with nulls filled (after ``combined_text`` was built) and their vectors."""
    filled = fill_null_text(clean.select(*[c for c in INDEX_COLUMNS if c != "embedding"]))
    return embed(spread(filled), "combined_text", encoder).select(*INDEX_COLUMNS)


def build_vector_index(raw_catalog: DataFrame, encoder=None, target: str | None = None) -> DataFrame:
    """Clean the raw catalog, encode ``combined_text`` and overwrite the vector table at ``target``.

    The table stores the encoder's name and dimension in the ``embedding`` column's metadata, and
    searches refuse query vectors from another encoder. Writing the table once (rather than keeping
    a lazy plan) means the encoder runs once per row, and later searches read stored vectors.
    Returns the table read back.
    """
    encoder = encoder or HashingEncoder(64)
    spark = raw_catalog.sparkSession
    target = target or scratch_path(spark, "vector-index")
    save_table(vector_rows(clean_catalog(raw_catalog), encoder), target)
    return spark.read.parquet(target)


def index_payload(index: DataFrame, cols: list[str]) -> DataFrame:
    """One row per scheme_id with the given text columns.

    Rows sharing a scheme_id are exact copies, so ``distinct`` over the id and the columns keeps
    one; it is a hash aggregate that combines map-side, so a scheme repeated very many times never
    lands whole in one task.
    """
    return index.select("scheme_id", *cols).distinct()


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

# The clean catalog: required fields present, ``category`` renamed, combined text skipping nulls.
CLEAN_CATALOG_SQL = """
SELECT scheme_id, scheme_name, schemeCategory AS category, level, details, eligibility, benefits,
       application, documents,
       concat_ws(' | ', scheme_name, schemeCategory, eligibility, benefits) AS combined_text
FROM schemes
WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL
"""


def hashed_terms_sql(relation: str, key: str, text: str, dim: int = 64) -> str:
    """SQL of the sparse hashed vector of ``text``: rows ``key, b, v`` (bucket and signed count)."""
    return rf"""SELECT key, b, sum(s) AS v FROM (
  SELECT key, CAST(('0x' || substr(h, 1, 8))::UBIGINT % {dim} AS INTEGER) AS b,
         CASE WHEN substr(h, 9, 1) < '8' THEN 1 ELSE -1 END AS s
  FROM (SELECT key, md5(tok) AS h FROM (
    SELECT {key} AS key, unnest(regexp_extract_all(lower({text}), '[\p{{L}}\p{{M}}\p{{N}}]+')) AS tok
    FROM {relation})))
GROUP BY key, b"""


# CTEs of the hashed vector index: ``idx`` (one row per clean row, nulls filled, ``rid`` tells
# repeated rows apart), ``idx_terms`` and ``idx_norm``.
HASHED_INDEX_CTES = f"""
clean AS ({CLEAN_CATALOG_SQL}),
idx AS (
  SELECT row_number() OVER () AS rid, scheme_id,
         coalesce(scheme_name, '') AS scheme_name, coalesce(category, '') AS category,
         coalesce(level, '') AS level, coalesce(eligibility, '') AS eligibility,
         coalesce(benefits, '') AS benefits, coalesce(application, '') AS application,
         coalesce(documents, '') AS documents, combined_text
  FROM clean),
idx_terms AS ({hashed_terms_sql('idx', 'rid', 'combined_text')}),
idx_norm AS (SELECT key, sum(v * v)::DOUBLE AS nn FROM idx_terms GROUP BY key)
"""


def hashed_top_k_sql(queries: str, key: str, text: str, k: int, name: str = "top_hits") -> str:
    """CTEs ranking every index row for each distinct ``key`` of ``queries`` by the rounded cosine of
    the hashed vectors; ``<name>(qk, rid, scheme_id, score, rank)`` keeps the best ``k``."""
    return f"""
{name}_terms AS ({hashed_terms_sql(f'(SELECT DISTINCT {key}, {text} FROM {queries})', key, text)}),
{name}_norm AS (SELECT key, sum(v * v)::DOUBLE AS nn FROM {name}_terms GROUP BY key),
{name}_dots AS (SELECT qt.key AS qk, it.key AS rid, sum(qt.v * it.v)::DOUBLE AS d
         FROM {name}_terms qt JOIN idx_terms it USING (b) GROUP BY 1, 2),
{name}_scored AS (
  SELECT q.qk, i.rid, i.scheme_id,
         CASE WHEN coalesce(qn.nn, 0) = 0 OR coalesce(inn.nn, 0) = 0 THEN 0.0
              ELSE round(coalesce(d.d, 0) / (sqrt(qn.nn) * sqrt(inn.nn)), 6) END AS score
  FROM (SELECT DISTINCT {key} AS qk FROM {queries}) q CROSS JOIN idx i
  LEFT JOIN {name}_norm qn ON qn.key = q.qk
  LEFT JOIN idx_norm inn ON inn.key = i.rid
  LEFT JOIN {name}_dots d ON d.qk = q.qk AND d.rid = i.rid),
{name} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qk ORDER BY score DESC, scheme_id, rid) AS rank
                 FROM {name}_scored)
  WHERE rank <= {k})
"""


# The hashed vector table itself, with the vector as a dense list of 64 floats.
VECTOR_INDEX_HASHED_SQL = f"""
WITH {HASHED_INDEX_CTES}
SELECT i.scheme_id, i.scheme_name, i.category, i.level, i.eligibility, i.benefits, i.application,
       i.documents, i.combined_text,
       list_transform(range(64), lambda x: coalesce(list_extract(
         list_filter(t.terms, lambda e: e.b = x), 1).v, 0)::FLOAT) AS embedding
FROM idx i
LEFT JOIN (SELECT key, list({{'b': b, 'v': v}}) AS terms FROM idx_terms GROUP BY key) t ON t.key = i.rid
"""
