"""The learnt text encoder: close vectors for one subject, exact storage, and defined results for odd texts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root, run_sql
from yojana.functions import latent
from yojana.plans import meaning
from yojana.sources.tables import read_table

# Schemes with exactly one topic; a comma before white space belongs to the topic's name.
ONE_TOPIC_SQL = r"""
SELECT scheme_id, lower(trim(any_value(schemeCategory))) AS topic FROM schemes
WHERE scheme_name IS NOT NULL AND eligibility IS NOT NULL AND trim(schemeCategory) <> '' AND NOT regexp_matches(schemeCategory, ',\S')
GROUP BY scheme_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schemes_on_one_subject_lie_close(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r[0]: r[1] for r in meaning.learn_text_encoder(spark, data_dir).collect()}
    clean = read_table(spark, data_dir, "schemes").where("scheme_name IS NOT NULL AND eligibility IS NOT NULL")
    assert set(got) == {r[0] for r in clean.select("scheme_id").distinct().collect()}
    assert len(got) == meaning.learn_text_encoder(spark, data_dir).count()
    topics = run_sql(data_dir, ONE_TOPIC_SQL)
    vectors = np.array([got[i] for i in topics["scheme_id"]], float)
    assert vectors.shape == (len(topics), 64) and np.isfinite(vectors).all() and len(topics) > 200
    pairs = np.triu_indices(len(topics), 1)
    same = (topics["topic"].to_numpy()[:, None] == topics["topic"].to_numpy())[pairs]
    ranks = pd.Series((vectors @ vectors.T)[pairs]).rank().to_numpy()
    assert (ranks[same].mean() - (same.sum() + 1) / 2) / (~same).sum() > 0.98


def test_learning_equals_a_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(latent, "_POSTINGS", 50)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{s}x{i}" for i in rng.integers(0, 12, 15)) for s in rng.integers(0, 4, 120)]
    learnt = latent.learn_encoder(spark.createDataFrame([(t,) for t in [*texts, None, "", " ?"]], "text string"), dim=4, buckets=512, passes=12)
    words, counts = latent.WordBuckets(512), np.zeros((len(texts), 512))
    for row, text in zip(counts, texts):
        found, weights = words.count(text)
        row[found] = weights
    idf = np.log((1 + len(texts)) / np.maximum(1, (counts > 0).sum(axis=0)))
    weighted = counts * idf
    _, strength, directions = np.linalg.svd(weighted / np.linalg.norm(weighted, axis=1, keepdims=True), full_matrices=False)
    want = weighted @ directions[:4].T * strength[:4]
    want /= np.linalg.norm(want, axis=1, keepdims=True)
    got = learnt.encode(pd.Series(texts)).astype(float)
    assert np.abs(got @ got.T - want @ want.T).max() < 1e-3


def test_odd_texts_and_storage(spark, tmp_path):
    texts = pd.Series(["Straße für Bauern", "STRASSE FÜR BAUERN", None, "", "?! ́", "never seen"])
    learnt = latent.learn_encoder(spark.createDataFrame([("Straße für Bauern",), ("Hilfe für Kinder",), ("Hilfe",)], "text string"), dim=64)
    vectors = learnt.encode(texts)
    assert vectors.shape == (6, 64) and np.isfinite(vectors).all()
    assert (vectors[0] == vectors[1]).all() and vectors[0].any() and not vectors[2:5].any()
    latent.store_encoder(spark, learnt, str(tmp_path / "encoder"))
    loaded = latent.load_encoder(spark, str(tmp_path / "encoder"))
    assert loaded.name == learnt.name and (loaded.encode(texts) == vectors).all()
    empty = latent.learn_encoder(spark.createDataFrame([], "text string"))
    assert not empty.encode(texts).any()


@pytest.fixture
def without_arrow(spark):
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_storage_without_arrow_conversion(spark, tmp_path, without_arrow):
    learnt = latent.LatentEncoder(np.random.default_rng(5).standard_normal((16, 4)))
    latent.store_encoder(spark, learnt, str(tmp_path / "encoder"))
    loaded = latent.load_encoder(spark, str(tmp_path / "encoder"))
    assert loaded.name == learnt.name and (loaded.vectors == learnt.vectors).all()


def test_search_by_subject(spark, sf001):
    hits = meaning.search_requests_by_subject(spark, sf001)
    per_request = hits.groupBy("request_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.max("score").alias("best")).collect()
    assert per_request and all(r["n"] == r["last"] == 10 and -1 <= r["best"] <= 1 for r in per_request)


def test_search_by_subject_without_arrow_conversion(spark, sf001, without_arrow):
    hits = meaning.search_requests_by_subject(spark, sf001)
    assert hits.count() == 10 * hits.select("request_id").distinct().count() > 0
