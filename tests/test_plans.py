"""Physical-plan checks that guard the scale design."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from yojana.functions.encoders import HashingEncoder
from yojana.operators.knn import top_k_hits
from yojana.plans import recommend as R
from yojana.plans.catalog import audit_catalog
from yojana.plans.index import build_vector_index, vector_rows
from yojana.operators.catalog import clean_catalog
from yojana.plans.search import search_requests
from yojana.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_profiles_join_hits_by_broadcast_without_key_shuffle(spark):
    d = os.path.join(data_root(), "sf0.01")
    enc = HashingEncoder(64)
    index = build_vector_index(read_table(spark, d, "schemes"), enc)
    plan = _plan(R.profile_filter_hits(R.filtered_profiles(read_table(spark, d, "profiles"), index, enc)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(profile_id" not in plan.lower()


def test_direct_answers_are_written_once_per_text(spark):
    d = os.path.join(data_root(), "sf0.01")
    enc = HashingEncoder(64)
    index = build_vector_index(read_table(spark, d, "schemes"), enc)
    plan = _plan(R.recommend_direct(read_table(spark, d, "requests"), index, enc).select("request_id", "context"))
    assert "| Benefits: " in plan[plan.index("BroadcastExchange"):]


def test_profiles_whose_annotations_are_not_read_get_none(spark):
    d = os.path.join(data_root(), "sf0.01")
    enc = HashingEncoder(64)
    index = build_vector_index(read_table(spark, d, "schemes"), enc)
    filtered = R.filtered_profiles(read_table(spark, d, "profiles"), index, enc)
    # The whole plan, however long its expressions.
    texts = [f._jdf.queryExecution().optimizedPlan().toJSON() for f in (R.recommend_filtered(filtered), R.filter_outcome_counts(filtered))]
    assert ["pass_keyword" in t for t in texts] == [False, True]


def test_catalog_audit_shuffles_no_text(spark):
    plan = _plan(audit_catalog(read_table(spark, os.path.join(data_root(), "sf0.01"), "schemes")))
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any(c in line for line in shuffled for c in ("details#", "benefits#", "application#"))


def test_long_query_texts_count_towards_the_broadcast_bound(spark):
    queries = spark.createDataFrame([("x" * 5000, [1.0, 0.0])], "query_text string, embedding array<double>")
    index = spark.createDataFrame([(1, [1.0, 0.0])], "scheme_id long, embedding array<double>")
    with pytest.raises(ValueError, match="broadcast bound"):
        top_k_hits(queries, index, 1, query_key="query_text", strategy="broadcast", max_broadcast_bytes=4000)


def test_encoder_runs_once_per_row(spark):
    d = os.path.join(data_root(), "sf0.01")
    df = vector_rows(clean_catalog(read_table(spark, d, "schemes")), HashingEncoder(64))
    assert _plan(df).count("ArrowEvalPython") == 1


def test_request_scan_reads_only_needed_columns(spark):
    d = os.path.join(data_root(), "sf0.01")
    plan = _plan(search_requests(read_table(spark, d, "requests")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "query_text" in schema and "request_id" in schema and "mode" in schema
    for unused in ("occupation", "income", "centre_code", "received_at"):
        assert unused not in schema
