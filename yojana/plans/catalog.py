"""Catalog jobs: the clean and vector tables, stored-vector import/export, audits and amounts.

Each job takes a session and the folder holding the input tables and returns a DataFrame. Jobs
that produce a table write it to the shared folder and return it read back, so the table is
computed once and downstream work reads stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.encoders import HashingEncoder, SentenceModelEncoder
from yojana.functions.text import blank_if_null, is_blank, shorten, trim_unicode
from yojana.functions.vectors import vector_to_json
from yojana.operators import vectors as V
from yojana.operators.catalog import REQUIRED_COLUMNS, clean_catalog
from yojana.plans.index import CLEAN_CATALOG_SQL, INDEX_COLUMNS, VECTOR_INDEX_HASHED_SQL, build_vector_index
from yojana.session import table_path
from yojana.sources.tables import read_table, save_table

CLEAN_COLUMNS = ["scheme_id", "scheme_name", "category", "level", "details", "eligibility", "benefits",
                 "application", "documents", "combined_text"]


def build_clean_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the clean catalog table from the raw schemes and return it."""
    target = target or table_path(spark, "clean-catalog")
    save_table(clean_catalog(read_table(spark, data_dir, "schemes")).select(*CLEAN_COLUMNS), target)
    return spark.read.parquet(target)


def build_vector_index_hashed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the vector table with 64-dimension hashed vectors of each clean row's text."""
    return build_vector_index(read_table(spark, data_dir, "schemes"), HashingEncoder(64),
                              target or table_path(spark, "vector-index")).select(*INDEX_COLUMNS)


def build_vector_index_model(spark: SparkSession, data_dir: str, target: str | None = None,
                             batch_size: int = 32) -> DataFrame:
    """The vector table with 384-dimension sentence-model vectors (all-MiniLM-L6-v2), encoded in
    batches on the executors. Needs sentence-transformers and the model weights on every worker."""
    encoder = SentenceModelEncoder("all-MiniLM-L6-v2", 384, batch_size)
    return build_vector_index(read_table(spark, data_dir, "schemes"), encoder, target).select(*INDEX_COLUMNS)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality report on the raw catalog."""
    return audit_catalog(read_table(spark, data_dir, "schemes"))


def audit_catalog(schemes: DataFrame) -> DataFrame:
    """Missing required fields, exact repeats, distinct ids, re-listed slugs and blank eligibility.

    Whole-row repeats are counted by grouping on a digest of the row, with the few flags that the other
    totals need, so no text is shuffled. Re-listed
    slugs come from a second, narrow aggregate over (slug, scheme_id).
    """
    flags = {"no_name": F.col("scheme_name").isNull(), "no_eligibility": F.col("eligibility").isNull(),
             "blank": F.coalesce(is_blank("eligibility"), F.lit(False))}
    digest = F.sha2(F.to_json(F.struct(*schemes.columns)), 256)
    groups = (schemes.select("scheme_id", digest.alias("digest"), *[c.alias(name) for name, c in flags.items()])
              .groupBy("scheme_id", "digest", *flags).agg(F.count(F.lit(1)).alias("_n")))
    n = F.col("_n")
    whole = groups.agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(F.col("no_name"), n).otherwise(0)).alias("n_null_name"),
        F.sum(F.when(F.col("no_eligibility"), n).otherwise(0)).alias("n_null_eligibility"),
        F.sum(F.when(F.col("no_name") | F.col("no_eligibility"), n).otherwise(0)).alias("n_dropped"),
        (F.sum(n) - F.count(F.lit(1))).alias("n_repeated_rows"),
        F.count_distinct("scheme_id").alias("n_distinct_ids"),
        F.sum(F.when(F.col("blank"), n).otherwise(0)).alias("n_blank_eligibility"),
    )
    relisted = (schemes.where(F.col("slug").isNotNull())
                .select("slug", "scheme_id").distinct()
                .groupBy("slug").agg(F.count(F.lit(1)).alias("ids"))
                .agg(F.count_if(F.col("ids") >= 2).alias("n_relisted_slugs")))
    # Two one-row results are merged by a union and a max, not a join.
    names = ["n_rows", "n_null_name", "n_null_eligibility", "n_dropped", "n_repeated_rows",
             "n_distinct_ids", "n_relisted_slugs", "n_blank_eligibility"]
    both = whole.unionByName(relisted, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def catalog_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each catalog stage: raw, clean, and clean with a valid current stored vector."""
    raw = read_table(spark, data_dir, "schemes")
    clean = raw.select("scheme_id", *REQUIRED_COLUMNS).dropna(subset=list(REQUIRED_COLUMNS))
    valid_ids = V.current_vectors(read_table(spark, data_dir, "scheme_vectors")).select("scheme_id")
    indexed = clean.join(valid_ids, "scheme_id", "left_semi")

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")

    return stage("raw", raw).unionByName(stage("clean", clean)).unionByName(stage("indexed", indexed))


def import_scheme_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored vector per scheme, parsed, with its status."""
    return V.import_vectors(read_table(spark, data_dir, "scheme_vectors")).drop("embedding_exact")


def vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.audit_vectors(read_table(spark, data_dir, "scheme_vectors"), read_table(spark, data_dir, "schemes"))


def export_vectors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current stored vectors as JSON lists."""
    return V.export_vectors(V.current_vectors(read_table(spark, data_dir, "scheme_vectors")))


def extract_benefit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rupee amount read from each clean-catalog scheme's benefits text."""
    clean = clean_catalog(read_table(spark, data_dir, "schemes"))
    per_scheme = clean.select("scheme_id", "benefits").distinct()  # rows of one id are copies
    return per_scheme.select("scheme_id", annual_amount("benefits").alias("annual_amount"))


# Commas between topics; one followed by white space is part of a topic's name.
TOPIC_SEPARATOR = r"(?U),(?!\s)"


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemes, and schemes that state an amount, per topic and government level; ``*`` stands for all.

    A scheme of several topics counts under each of them and once in the totals.
    """
    clean = clean_catalog(read_table(spark, data_dir, "schemes")).select("scheme_id", "category", "level", "benefits").distinct()
    named = F.transform(F.split(blank_if_null("category"), TOPIC_SEPARATOR), lambda t: F.lower(trim_unicode(t)))
    topics = F.array_distinct(F.filter(named, lambda t: t != ""))
    rows = clean.select(
        annual_amount("benefits").isNotNull().alias("priced"),
        F.explode(F.array(F.lower(trim_unicode(blank_if_null("level"))), F.lit("*"))).alias("level"),
        F.when(F.size(topics) > 0, topics).otherwise(F.array(F.lit(""))).alias("topics"))
    per_topic = rows.select("level", "priced", F.explode(F.concat("topics", F.array(F.lit("*")))).alias("topic"))
    return per_topic.groupBy("topic", "level").agg(F.count(F.lit(1)).alias("n_schemes"), F.count_if("priced").alias("n_priced"))


def preview_vector_index(spark: SparkSession, data_dir: str, n: int = 5, width: int = 50) -> DataFrame:
    """The first ``n`` rows of the vector table by scheme_id, no text longer than ``width``."""
    index = build_vector_index_hashed(spark, data_dir).withColumn("embedding", vector_to_json("embedding"))
    texts = [shorten(c, width).alias(c) for c in ("scheme_name", "category", "level", "embedding")]
    return index.orderBy("scheme_id").limit(n).select("scheme_id", *texts)


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

BUILD_CLEAN_CATALOG_SQL = CLEAN_CATALOG_SQL
BUILD_VECTOR_INDEX_HASHED_SQL = VECTOR_INDEX_HASHED_SQL

CATALOG_AUDIT_SQL = r"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE scheme_name IS NULL) AS n_null_name,
       count(*) FILTER (WHERE eligibility IS NULL) AS n_null_eligibility,
       count(*) FILTER (WHERE scheme_name IS NULL OR eligibility IS NULL) AS n_dropped,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schemes)) AS n_repeated_rows,
       count(DISTINCT scheme_id) AS n_distinct_ids,
       (SELECT count(*) FROM (SELECT slug FROM schemes WHERE slug IS NOT NULL GROUP BY slug
                              HAVING count(DISTINCT scheme_id) >= 2)) AS n_relisted_slugs,
       count(*) FILTER (WHERE eligibility IS NOT NULL AND regexp_matches(eligibility, '^[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))
         AS n_blank_eligibility
FROM schemes
"""

# A stored vector's parse, as the import job defines it.
_STORED_PARSE = r"""
  SELECT scheme_id, model, embedded_at, embedding,
         regexp_matches(embedding, '^\s*\[\s*(?:(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)(?:\s*,\s*(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity))*)?\s*\]\s*$') AS parseable
  FROM scheme_vectors
"""

IMPORTED_VECTORS_CTES = f"""
parsed AS ({_STORED_PARSE}),
typed AS (
  SELECT *, CASE WHEN parseable THEN CAST(embedding AS DOUBLE[]) END AS arr FROM parsed),
checked AS (
  SELECT *, coalesce(arr IS NOT NULL AND len(arr) = 64
                     AND len(list_filter(arr, lambda x: isnan(x) OR isinf(x))) = 0, false) AS valid
  FROM typed WHERE model = 'text-encoder-64'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scheme_id
      ORDER BY embedded_at DESC, valid DESC, embedding ASC NULLS LAST) AS rn FROM checked) WHERE rn = 1)
"""

IMPORT_SCHEME_VECTORS_SQL = f"""
WITH {IMPORTED_VECTORS_CTES}
SELECT scheme_id, embedded_at, CASE WHEN valid THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN valid THEN CAST(arr AS FLOAT[]) END AS embedding
FROM latest
"""

VECTOR_AUDIT_SQL = f"""
WITH parsed AS ({_STORED_PARSE}),
typed AS (SELECT *, CASE WHEN parseable THEN CAST(embedding AS DOUBLE[]) END AS arr FROM parsed),
checked AS (
  SELECT *, coalesce(arr IS NOT NULL AND len(arr) = 64
                     AND len(list_filter(arr, lambda x: isnan(x) OR isinf(x))) = 0, false) AS valid FROM typed)
SELECT count(*) AS n_rows,
       CAST(min(len(arr)) AS INTEGER) AS min_dim, CAST(max(len(arr)) AS INTEGER) AS max_dim,
       count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) FILTER (WHERE valid AND len(list_filter(arr, lambda x: x <> 0)) = 0) AS n_zero,
       count(*) - count(DISTINCT scheme_id) AS n_duplicate_ids,
       (SELECT count(DISTINCT scheme_id) FROM scheme_vectors
         WHERE scheme_id NOT IN (SELECT scheme_id FROM schemes)) AS n_orphan_ids,
       count(*) FILTER (WHERE model IS DISTINCT FROM 'text-encoder-64') AS n_other_model
FROM checked
"""

CATALOG_STAGE_COUNTS_SQL = f"""
WITH {IMPORTED_VECTORS_CTES},
clean AS (SELECT scheme_id FROM schemes WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL)
SELECT 'raw' AS stage, count(*) AS n_rows FROM schemes
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'indexed', count(*) FROM clean WHERE scheme_id IN (SELECT scheme_id FROM latest WHERE valid)
"""

EXTRACT_BENEFIT_AMOUNTS_SQL = r"""
WITH clean AS (
  SELECT scheme_id, any_value(benefits) AS benefits FROM schemes
  WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL GROUP BY scheme_id),
m AS (
  SELECT scheme_id, regexp_extract(benefits,
      '(?i)(?:₹|\brs\.?|\binr)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:\s*(lakhs?|lacs?|crores?|cr|l|k)\b)?(\s*(?:per month|/month|monthly))?',
      ['num', 'unit', 'monthly']) AS g,
    regexp_matches(benefits,
      '(?i)(?:₹|\brs\.?|\binr)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:\s*(lakhs?|lacs?|crores?|cr|l|k)\b)?(\s*(?:per month|/month|monthly))?') AS hit
  FROM clean)
SELECT scheme_id,
  CASE WHEN hit THEN CAST(
    CAST(replace(g.num, ',', '') AS DECIMAL(38, 6))
    * CASE lower(g.unit) WHEN 'k' THEN 1000 WHEN 'l' THEN 100000 WHEN 'lakh' THEN 100000
        WHEN 'lakhs' THEN 100000 WHEN 'lac' THEN 100000 WHEN 'lacs' THEN 100000
        WHEN 'cr' THEN 10000000 WHEN 'crore' THEN 10000000 WHEN 'crores' THEN 10000000 ELSE 1 END
    * CASE WHEN g.monthly <> '' THEN 12 ELSE 1 END AS DECIMAL(18, 2)) END AS annual_amount
FROM m
"""

_SPACES = r"[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CATALOG_COVERAGE_SQL = rf"""
WITH amounts AS ({EXTRACT_BENEFIT_AMOUNTS_SQL}),
one AS (
  SELECT scheme_id, coalesce(any_value(schemeCategory), '') AS category,
         lower(regexp_replace(coalesce(any_value(level), ''), '^{_SPACES}+|{_SPACES}+$', '', 'g')) AS level
  FROM schemes WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL GROUP BY scheme_id),
-- A comma before white space is hidden from the split and put back after it.
parts AS (
  SELECT scheme_id, unnest(string_split(regexp_replace(category, ',({_SPACES})', chr(1) || '\1', 'g'), ',')) AS part FROM one),
topics AS (
  SELECT DISTINCT scheme_id, lower(regexp_replace(replace(part, chr(1), ','), '^{_SPACES}+|{_SPACES}+$', '', 'g')) AS topic FROM parts),
labelled AS (
  SELECT scheme_id, topic FROM topics WHERE topic <> '' UNION ALL SELECT scheme_id, '*' FROM one
  UNION ALL SELECT scheme_id, '' FROM one WHERE scheme_id NOT IN (SELECT scheme_id FROM topics WHERE topic <> ''))
SELECT topic, l.level, count(*) AS n_schemes, count(annual_amount) AS n_priced
FROM labelled JOIN one USING (scheme_id) JOIN amounts USING (scheme_id), LATERAL (SELECT unnest([one.level, '*']) AS level) l
GROUP BY ALL
"""
