"""Catalog jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows, data_root, run_sql
from yojana.functions.encoders import HashingEncoder
from yojana.plans import catalog as C
from yojana.plans.alerts import alert_new_schemes
from yojana.plans.duplicates import DUPLICATE_SCHEME_GROUPS_SQL, duplicate_scheme_groups
from yojana.plans.index import VECTOR_INDEX_HASHED_SQL
from yojana.plans.recommend import profile_queries_job
from yojana.sources.landing import ingest_catalog_files

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_build_clean_catalog(spark, data_dir):
    got = C.build_clean_catalog(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, C.BUILD_CLEAN_CATALOG_SQL))


def test_catalog_audit(spark, data_dir):
    got = C.catalog_audit(spark, data_dir).toPandas()
    assert len(got) == 1
    assert_same_rows(got, run_sql(data_dir, C.CATALOG_AUDIT_SQL))


def test_catalog_stage_counts(spark, data_dir):
    assert_same_rows(C.catalog_stage_counts(spark, data_dir).toPandas(), run_sql(data_dir, C.CATALOG_STAGE_COUNTS_SQL))


def test_import_scheme_vectors(spark, data_dir):
    got = C.import_scheme_vectors(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, C.IMPORT_SCHEME_VECTORS_SQL))


def test_vector_audit(spark, data_dir):
    assert_same_rows(C.vector_audit(spark, data_dir).toPandas(), run_sql(data_dir, C.VECTOR_AUDIT_SQL))


def test_export_vectors_round_trip(spark, data_dir):
    import json
    got = C.export_vectors_json(spark, data_dir).toPandas()
    imported = C.import_scheme_vectors(spark, data_dir).toPandas()
    ok = imported[imported.status == "ok"].set_index("scheme_id")
    assert set(got.scheme_id) == set(ok.index)
    for sid, text in zip(got.scheme_id, got.embedding_json):
        parsed = np.array(json.loads(text), dtype=np.float32)
        assert np.array_equal(parsed, np.asarray(ok.loc[sid, "embedding"], dtype=np.float32))


def test_extract_benefit_amounts(spark, data_dir):
    got = C.extract_benefit_amounts(spark, data_dir).toPandas()
    assert_same_rows(got, run_sql(data_dir, C.EXTRACT_BENEFIT_AMOUNTS_SQL))


def test_build_vector_index_hashed(spark, data_dir):
    index = C.build_vector_index_hashed(spark, data_dir)
    meta = index.schema["embedding"].metadata
    assert meta["encoder"] == "hashing-md5-64" and meta["dim"] == 64
    assert_same_rows(index.toPandas(), run_sql(data_dir, VECTOR_INDEX_HASHED_SQL))


def test_catalog_coverage(spark, data_dir):
    assert_same_rows(C.catalog_coverage(spark, data_dir), run_sql(data_dir, C.CATALOG_COVERAGE_SQL))


def test_duplicate_scheme_groups(spark, data_dir):
    assert_same_rows(duplicate_scheme_groups(spark, data_dir), run_sql(data_dir, DUPLICATE_SCHEME_GROUPS_SQL))


def test_preview_vector_index(spark, data_dir):
    got = C.preview_vector_index(spark, data_dir).collect()
    full = sorted(C.build_vector_index_hashed(spark, data_dir).collect(), key=lambda r: r["scheme_id"])[:5]
    assert [r["scheme_id"] for r in got] == [r["scheme_id"] for r in full]
    for short, row in zip(got, full):
        name = row["scheme_name"]
        assert short["scheme_name"] == (name if len(name) <= 50 else name[:47] + "...")
        assert len(short["embedding"]) == 50 and short["embedding"].startswith("[")


def test_alert_new_schemes(spark, data_dir):
    """Against plain numpy scoring of every profile and every scheme, old and new."""
    records = ingest_catalog_files(spark, data_dir).toPandas().dropna(subset=["scheme_name", "eligibility"])
    files = spark.read.parquet(f"{data_dir}/catalog_files.parquet").toPandas().set_index("file_id")
    old = spark.read.parquet(f"{data_dir}/schemes.parquet").toPandas()
    records = records[~records.slug.isin(set(old.slug.dropna()))].assign(modified_at=lambda r: r.file_id.map(files.modified_at))
    named = records[records.slug.notna()].sort_values(["modified_at", "file_id", "record_no"]).drop_duplicates("slug", keep="last")
    new = pd.concat([named, records[records.slug.isna()]]).sort_values(["file_id", "record_no"])
    old = old.dropna(subset=["scheme_name", "eligibility"]).sort_values("scheme_id")
    both = pd.concat([old.assign(new=False, file_id=0, record_no=0), new.assign(new=True)], ignore_index=True)
    text = [" | ".join(v for v in r if isinstance(v, str))
            for r in both[["scheme_name", "schemeCategory", "eligibility", "benefits"]].itertuples(index=False)]
    encoder, want = HashingEncoder(64), set()
    offered = encoder.encode(pd.Series(text)).astype(float)
    searched = (both.eligibility.str.lower() + "\0" + both.schemeCategory.fillna("").str.lower()).tolist()
    people = profile_queries_job(spark, data_dir).collect()
    ranked = {}
    for p in people:
        if p["query_filtered"] not in ranked:
            asked = encoder.encode(pd.Series([p["query_filtered"]])).astype(float)[0]
            norms = np.linalg.norm(offered, axis=1) * np.linalg.norm(asked)
            score = np.round(np.divide(offered @ asked, norms, out=np.zeros(len(norms)), where=norms > 0), 6)
            ranked[p["query_filtered"]] = [(i, score[i]) for i in np.argsort(-score, kind="stable")[:15]]
        kept = [(i, s) for i, s in ranked[p["query_filtered"]] if s > 0.4 or any(w in searched[i] for w in p["keywords"])][:8]
        for rank, (i, s) in enumerate(kept, 1):
            if both.new[i]:
                want.add((p["profile_id"], rank, int(both.file_id[i]), int(both.record_no[i]), both.scheme_name[i], float(s)))
    got = [tuple(r) for r in alert_new_schemes(spark, data_dir).collect()]
    assert len(got) == len(want) and want and set(got) == want
