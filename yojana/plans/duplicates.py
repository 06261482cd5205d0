"""Grouping the listings of one scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.operators.catalog import REQUIRED_COLUMNS
from yojana.operators.components import connected_components
from yojana.operators.joins import join_small
from yojana.plans.search import PAIR_THRESHOLD, SIMILAR_SCHEME_PAIRS_SQL, candidate_vectors
from yojana.operators.knn import similar_pairs
from yojana.sources.tables import materialize, read_table


def duplicate_scheme_groups(spark: SparkSession, data_dir: str, threshold: float = PAIR_THRESHOLD) -> DataFrame:
    """Every clean scheme with its group: schemes joined, directly or through others, by a shared slug or
    by stored vectors at least ``threshold`` alike. A group is named after its smallest scheme_id."""
    raw = read_table(spark, data_dir, "schemes")
    listed = materialize(raw.dropna(subset=list(REQUIRED_COLUMNS)).select("scheme_id", "slug").distinct(), "listed-schemes")
    # Schemes of one slug are linked to the first of them, not to each other.
    first = listed.where("slug IS NOT NULL").groupBy("slug").agg(F.min("scheme_id").alias("b"))
    same_slug = listed.join(first, "slug").select(F.col("scheme_id").alias("a"), "b")
    alike = similar_pairs(candidate_vectors(spark, data_dir), threshold)
    links = same_slug.unionByName(alike.select(F.col("scheme_id_a").alias("a"), F.col("scheme_id_b").alias("b")))
    groups = connected_components(links).withColumnRenamed("node", "scheme_id")
    members = materialize(listed.join(groups, "scheme_id", "left")
                          .select("scheme_id", "slug", F.coalesce("component", "scheme_id").alias("group_id")), "scheme-groups")
    sizes = members.groupBy("group_id").agg(F.count_distinct("scheme_id").alias("n_members"), F.count_distinct("slug").alias("n_slugs"))
    return join_small(members.select("scheme_id", "group_id").distinct(), sizes, "group_id").select(
        "scheme_id", "group_id", "n_members", "n_slugs")


# --- DuckDB SQL stating the same result independently; the tests compare the job with it ---------

DUPLICATE_SCHEME_GROUPS_SQL = f"""
WITH RECURSIVE listed AS (
  SELECT DISTINCT scheme_id, slug FROM schemes WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL),
alike AS ({SIMILAR_SCHEME_PAIRS_SQL}),
links AS (
  SELECT scheme_id_a AS a, scheme_id_b AS b FROM alike UNION SELECT scheme_id_b, scheme_id_a FROM alike
  UNION SELECT x.scheme_id, y.scheme_id FROM listed x JOIN listed y USING (slug)),
reached AS (
  SELECT scheme_id AS a, scheme_id AS b FROM listed
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (SELECT a AS scheme_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT g.scheme_id, g.group_id, s.n_members, s.n_slugs
FROM grouped g JOIN (SELECT group_id, count(DISTINCT scheme_id) AS n_members, count(DISTINCT slug) AS n_slugs
                     FROM grouped JOIN listed USING (scheme_id) GROUP BY group_id) s USING (group_id)
"""
