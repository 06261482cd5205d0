"""Recommendations that differ from one another: near copies of a chosen scheme give way to other help.

Schemes are chosen one by one; each candidate is weighed by its score and by how alike it is to those already
chosen (maximal marginal relevance). Profiles with the same candidates and scores share one choice, so the
vectors of schemes travel with the few different candidate lists and not with people.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder
from yojana.operators.joins import join_small
from yojana.operators.knn import cosine_scores
from yojana.plans.index import build_vector_index
from yojana.plans.recommend import MAX_SCHEMES, filtered_profiles
from yojana.sources.tables import materialize, read_table

RELEVANCE = 0.7


def choose_varied(scores: np.ndarray, vectors: np.ndarray, n: int, weight: float) -> list[int]:
    """Places of at most ``n`` candidates in the order chosen; ties go to the earlier candidate."""
    alike = cosine_scores(vectors, vectors)
    chosen, nearest = [], np.full(len(scores), -np.inf)
    for _ in range(min(n, len(scores))):
        value = np.round(weight * scores - (1 - weight) * nearest, 9) if chosen else -np.arange(len(scores), dtype=float)
        value[chosen] = -np.inf
        chosen.append(int(np.argmax(value)))
        nearest = np.maximum(nearest, alike[chosen[-1]])
    return chosen


def varied_recommendations(filtered: DataFrame, index: DataFrame, weight: float = RELEVANCE, n: int = MAX_SCHEMES,
                           key: str = "profile_id") -> DataFrame:
    """``key, rank, scheme_id, orig_rank, score`` of the schemes chosen among each person's passing hits.

    With ``weight`` 1 they keep the order of retrieval. Copies of one catalog row count once.
    """
    passing = F.filter("retrieved", lambda h: h["pass_score"] | h["pass_keyword"])
    hits = F.transform(passing, lambda h: F.struct(h["rank"].cast("int").alias("orig_rank"), h["scheme_id"].alias("scheme_id"), h["score"].alias("score")))
    once = F.filter("candidates", lambda h, i: F.array_position(F.transform("candidates", lambda c: c["scheme_id"]), h["scheme_id"]) == i + 1)
    # Stored first: later steps name the hits several times, and each would evaluate the gate again.
    passed = materialize(filtered.select(key, hits.alias("candidates")), "candidates")
    people = passed.where(F.size("candidates") > 0).select(key, once.alias("candidates"))

    @F.pandas_udf("array<int>")
    def choose(scores: pd.Series, vectors: pd.Series) -> pd.Series:
        return pd.Series([choose_varied(np.asarray(s), np.array(v.tolist(), np.float64), n, weight) for s, v in zip(scores, vectors)], dtype=object)

    vectors = index.select("scheme_id", "embedding").dropDuplicates(["scheme_id"])
    hit = people.select("candidates").distinct().select("candidates", F.explode("candidates").alias("hit")).select("candidates", "hit.*")
    lists = (join_small(hit, vectors, "scheme_id").groupBy("candidates")
             .agg(F.array_sort(F.collect_list(F.struct("orig_rank", "score", "embedding"))).alias("own"))
             .select("candidates", choose(F.col("own.score"), F.col("own.embedding")).alias("chosen")))
    picked = join_small(people, materialize(lists, "varied-choices"), "candidates")
    return (picked.select(key, "candidates", F.posexplode("chosen").alias("place", "at"))
            .select(key, (F.col("place") + 1).alias("rank"), F.get("candidates", F.col("at")).alias("hit"))
            .select(key, "rank", "hit.scheme_id", "hit.orig_rank", "hit.score"))


def varied_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every profile, at most eight passing schemes that are close to it and unlike one another."""
    encoder = HashingEncoder(64)
    index = build_vector_index(read_table(spark, data_dir, "schemes"), encoder)
    return varied_recommendations(filtered_profiles(read_table(spark, data_dir, "profiles"), index, encoder), index)
