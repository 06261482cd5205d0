"""Streams equal the batch answers, across restarts and retries arriving in later batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, run_sql
from yojana.functions.encoders import HashingEncoder
from yojana.plans import recommend as R
from yojana.plans import search as S
from yojana.plans.index import build_vector_index
from yojana.session import scratch_path
from yojana.sources.tables import read_table
from yojana.streaming import serve as V


@pytest.fixture(scope="module")
def sf01_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_stream_equals_batch(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = V.search_stream_job(spark, data_dir)
    assert_same_rows(got, run_sql(data_dir, S.SEMANTIC_SEARCH_REQUESTS_SQL_KEYS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommend_stream_equals_batch(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = V.recommend_stream_job(spark, data_dir)
    assert_same_rows(got, run_sql(data_dir, R.RECOMMEND_REQUESTS_SQL))


def _write_arrival(df, folder: str, name: str) -> None:
    """Drop one parquet file into the arrival folder (written whole, then visible)."""
    import pyarrow.parquet as pq
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    pq.write_table(df.toArrow(), os.path.join(local, f"{name}.parquet"))


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_restart_with_retries_in_later_files(spark, sf01_dir, horizon):
    """Requests arrive in four files; retries of earlier ids appear in later files; the stream
    stops after two files and restarts on the same checkpoint. Without a horizon the files hold
    requests in any order; with one they arrive in server-time order, as the service receives them."""
    requests = read_table(spark, sf01_dir, "requests")
    landing = scratch_path(spark, "arrivals")
    if horizon is None:
        parts = requests.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    else:
        ordered = requests.withColumn("q", F.ntile(4).over(Window.orderBy("received_at", "request_id")))
        parts = [ordered.where(F.col("q") == i + 1).drop("q") for i in range(4)]
    # Retries: a copy of some of the first file's rows lands again in the last file.
    parts[3] = parts[3].unionByName(parts[0].sample(fraction=0.3, seed=5))
    for i in range(2):
        _write_arrival(parts[i], landing, f"part{i}")
    encoder = HashingEncoder(64)
    index = build_vector_index(read_table(spark, sf01_dir, "schemes"), encoder)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")

    def run():
        stream = V.request_stream(spark, landing, requests.schema, retry_horizon=horizon)
        V.serve(stream, V.search_answerer(index, encoder), sink, ckpt)

    run()
    assert V.read_sink(spark, sink, V.SEARCH_COLUMNS).count() > 0
    for i in range(2, 4):
        _write_arrival(parts[i], landing, f"part{i}")
    run()
    got = V.read_sink(spark, sink, V.SEARCH_COLUMNS)
    expected = S.semantic_search(requests, index, encoder, 10).select(*V.SEARCH_COLUMNS)
    assert_same_rows(got, expected)
    assert got.count() == got.dropDuplicates(["request_id", "rank"]).count()


def test_stream_generation_runs_once_per_request(spark, sf01_dir):
    from yojana.plans.generation import TemplateGenerator

    sink, ckpt = scratch_path(spark, "gen-sink"), scratch_path(spark, "gen-ckpt")
    V.recommend_stream_job(spark, os.path.join(data_root(), "sf0.001"), sink=sink, checkpoint=ckpt,
                           generator=TemplateGenerator())
    replies = spark.read.parquet(sink + "-replies")
    answered = V.read_sink(spark, sink, V.ANSWER_COLUMNS).count()
    assert replies.count() == answered == replies.select("request_id").distinct().count()
    # A restart with nothing new neither answers nor generates again.
    V.recommend_stream_job(spark, os.path.join(data_root(), "sf0.001"), sink=sink, checkpoint=ckpt,
                           generator=TemplateGenerator())
    assert spark.read.parquet(sink + "-replies").count() == answered


def test_index_is_prepared_once_for_all_batches(spark, sf01_dir, monkeypatch):
    encoder = HashingEncoder(64)
    index = build_vector_index(read_table(spark, sf01_dir, "schemes"), encoder)
    made = []
    monkeypatch.setattr(V, "hit_payload", lambda i: made.append(i) or R.hit_payload(i))
    answer = V.recommend_answerer(index, encoder)
    monkeypatch.setattr(R, "hit_payload", lambda i: pytest.fail("prepared again in a batch"))
    requests = read_table(spark, sf01_dir, "requests").where("mode = 'direct'")
    batches = [requests.where(F.col("request_id") % 50 == i) for i in range(3)]
    assert all(answer(batch).count() == batch.select("request_id").distinct().count() for batch in batches)
    assert len(made) == 1


def test_prompts_are_stored_only_for_a_generator(spark, sf001, tmp_path):
    from yojana.streaming import serve
    sink = str(tmp_path / "answers")
    answers = serve.recommend_stream_job(spark, sf001, sink=sink)
    assert answers.count() > 0 and "prompt" not in spark.read.parquet(sink).columns
