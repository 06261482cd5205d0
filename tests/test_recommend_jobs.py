"""Recommendation and request jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, run_sql
from yojana.plans import recommend as R
from yojana.plans import requests as Q

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("job, sql", [
    (R.profile_queries_job, R.PROFILE_QUERIES_SQL),
    (R.validate_profiles_job, R.VALIDATE_PROFILES_SQL),
    (R.profile_filter_hits_job, R.PROFILE_FILTER_HITS_SQL),
    (R.filter_outcome_counts_job, R.FILTER_OUTCOME_COUNTS_SQL),
    (R.explain_matches_job, R.EXPLAIN_MATCHES_SQL),
    (R.recommend_filtered_job, R.RECOMMEND_FILTERED_SQL),
    (R.benefit_total_job, R.BENEFIT_TOTAL_SQL),
    (R.scheme_reach_job, R.SCHEME_REACH_SQL),
    (R.scheme_reach_by_state_job, R.SCHEME_REACH_BY_STATE_SQL),
    (R.recommend_direct_job, R.RECOMMEND_DIRECT_SQL),
    (R.recommend_requests_job, R.RECOMMEND_REQUESTS_SQL),
    (Q.dedupe_requests, Q.DEDUPE_REQUESTS_SQL),
    (Q.validate_requests, Q.VALIDATE_REQUESTS_SQL),
    (Q.centre_load, Q.CENTRE_LOAD_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    assert_same_rows(got, run_sql(data_dir, sql))


def test_request_latency_against_pandas(spark, data_dir):
    """Counts and maximum exactly; percentiles within the sketch's rank error."""
    import duckdb
    con = duckdb.connect()
    raw = con.sql(f"SELECT DISTINCT request_id, client, lower(trim(mode)) AS mode, "
                  f"epoch_us(received_at) AS r, epoch_us(submitted_at) AS s "
                  f"FROM read_parquet('{data_dir}/requests.parquet')").df()
    raw["d"] = (raw["r"] - raw["s"]) / 1e6
    got = Q.request_latency(spark, data_dir).toPandas()
    assert got.n_requests.sum() == raw.request_id.nunique()
    for _, row in got.iterrows():
        grp = raw[(raw.client == row.client) & ((raw["mode"] == row["mode"]) if row["mode"] is not None
                                                else raw["mode"].isna())]
        d = grp["d"].dropna().sort_values().to_numpy()
        assert row.n_requests == len(grp) and row.n_no_client_time == grp["d"].isna().sum()
        assert row.n_late == (d > 3600).sum()
        if len(d):
            assert row.max_delay_s == pytest.approx(d.max())
            for q, col in [(0.5, "p50_delay_s"), (0.95, "p95_delay_s")]:
                rank = (d <= row[col]).mean()
                assert abs(rank - q) <= 0.01 + 1 / len(d)


def test_alike_people_are_stored_together(spark):
    from yojana.plans.recommend import ALIKE_FIELDS, store_alike
    people = spark.range(0, 3000, 1, 3).selectExpr(
        "id", "concat('job', id % 7) AS occupation", "nullif(concat('state', id % 5), 'state0') AS state",
        "'General' AS category", "'female' AS gender", "double(id % 2) AS income")
    stored = store_alike(people.union(people), "people")
    assert stored.count() == 6000 and stored.exceptAll(people.union(people)).count() == 0
    rows = stored.select(*ALIKE_FIELDS).collect()
    changes = sum(a != b for a, b in zip(rows, rows[1:]))
    assert changes <= 6 * 70
