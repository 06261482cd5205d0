"""Hourly load across restarts, refreshed vector tables, and varied recommendations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, run_sql
from yojana.functions.encoders import HashingEncoder
from yojana.operators.catalog import clean_catalog
from yojana.operators.knn import cosine_scores
from yojana.plans import varied
from yojana.plans.index import build_vector_index
from yojana.plans.recommend import filtered_profiles
from yojana.plans.refresh import refresh_vector_index
from yojana.session import scratch_path
from yojana.sources.tables import read_table
from yojana.streaming import load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_load_equals_whole_table(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(load.live_centre_load(spark, data_dir), run_sql(data_dir, load.LIVE_CENTRE_LOAD_SQL))


def test_load_goes_on_after_a_restart(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "requests")
    folder, sink = f"{tmp_path}/in", scratch_path(spark, "load-test")
    parts = requests.randomSplit([1.0, 1.0, 1.0], seed=1)
    for part in (parts[0], parts[1].union(parts[0].limit(50)), parts[2].union(parts[0])):
        part.write.mode("append").parquet(f"{folder}/requests.parquet")
        got = load.live_centre_load(spark, folder, sink, f"{sink}-progress")
    assert_same_rows(got, run_sql(sf001, load.LIVE_CENTRE_LOAD_SQL))


def only(allowed: set[str]) -> HashingEncoder:
    """An encoder that fails on any other text."""
    class Picky(HashingEncoder):
        def encode(self, texts: pd.Series) -> np.ndarray:
            assert set(texts) <= allowed
            return super().encode(texts)
    return Picky(64)


def test_refresh_encodes_only_changes(spark, sf001):
    schemes = read_table(spark, sf001, "schemes").distinct()
    one = schemes.groupBy("slug").agg(F.min("scheme_id").alias("scheme_id"))
    old = clean_catalog(schemes).join(one, "scheme_id")
    part = F.pmod(F.xxhash64("slug"), F.lit(5))
    new = old.where(part != 0).withColumns({"combined_text": F.when(part == 1, F.concat("combined_text", F.lit(" new"))).otherwise(F.col("combined_text")),
                                            "level": F.lit("Central")})
    target = scratch_path(spark, "refresh-test")
    assert {r[0] for r in refresh_vector_index(old.where(part != 2), target, HashingEncoder(64)).select("action").collect()} == {"added"}
    texts = {r[0] for r in new.where(part.isin(1, 2)).select("combined_text").collect()}
    got = refresh_vector_index(new, target, only(texts))
    want = old.select("slug", F.element_at(F.array(*map(F.lit, ["removed", "encoded", "added", "kept", "kept"])), (part + 1).cast("int")).alias("action"))
    assert_same_rows(got.select("slug", "action"), want)
    rebuilt = refresh_vector_index(new, scratch_path(spark, "refresh-test"), HashingEncoder(64))
    assert_same_rows(got.where("action <> 'removed'").drop("action"), rebuilt.drop("action"))
    assert {r[0] for r in refresh_vector_index(new, target, only(set())).select("action").collect()} == {"kept"}
    stored = spark.read.parquet(target)
    assert {r[0] for r in stored.select("level").distinct().collect()} == {"Central"} and stored.count() == new.count()
    with pytest.raises(ValueError, match="built with"):
        refresh_vector_index(new, target, HashingEncoder(32))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_varied_recommendations(spark, folder):
    data_dir, encoder = os.path.join(data_root(), folder), HashingEncoder(64)
    index = build_vector_index(read_table(spark, data_dir, "schemes"), encoder)
    filtered = filtered_profiles(read_table(spark, data_dir, "profiles"), index, encoder)
    vectors = {r[0]: np.array(r[1], float) for r in index.select("scheme_id", "embedding").collect()}
    for weight in (0.7, 1.0):
        got = {}
        for r in varied.varied_recommendations(filtered, index, weight).orderBy("profile_id", "rank").collect():
            got.setdefault(r["profile_id"], []).append(tuple(r[1:]))
        for person in filtered.select("profile_id", "retrieved").collect():
            left = {}
            for h in person["retrieved"]:
                if h["pass_score"] or h["pass_keyword"]:
                    left.setdefault(h["scheme_id"], (h["scheme_id"], h["rank"], h["score"]))
            chosen, left = [], list(left.values())
            while left and len(chosen) < 8:
                def value(c):
                    near = [cosine_scores(vectors[c[0]][None], vectors[o[0]][None])[0, 0] for o in chosen]
                    return -round(weight * c[2] - (1 - weight) * max(near), 9) if near else c[1], c[1]
                chosen.append(min(left, key=value))
                left.remove(chosen[-1])
            assert got.get(person["profile_id"], []) == [(i + 1, *c) for i, c in enumerate(chosen)]
