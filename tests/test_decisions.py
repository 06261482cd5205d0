"""Jobs over caseworkers' decisions against DuckDB SQL, and the predictions against the later marks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, run_sql
from yojana.plans import decisions as D
from yojana.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(D.matching_accuracy, D.MATCHING_ACCURACY_SQL), (D.calibrate_encoder, D.CALIBRATE_ENCODER_SQL)],
                         ids=["matching_accuracy", "calibrate_encoder"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), run_sql(folder, sql))


def test_separation_needs_both_marks(spark):
    rows = spark.createDataFrame([(0.5, True), (0.7, True)], "score double, eligible boolean")
    assert tuple(D.separation(rows).first()) == (2, 0, None, None, None, None)
    assert tuple(D.separation(rows.limit(0)).first()) == (0, 0, None, None, None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_predictions_rank_eligible_pairs_first(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = D.predict_eligibility(spark, folder)
    assert got.where("p_eligible IS NULL OR NOT p_eligible BETWEEN 0 AND 1").isEmpty()
    marks = D.latest_decisions(read_table(spark, folder, "decisions")).where(F.col("eligible").isNotNull())
    judged = got.join(marks, ["profile_id", "scheme_id"]).select(F.round("p_eligible", 6).alias("score"), "eligible")
    assert D.separation(judged).first()["auc"] >= 0.75


def test_no_earlier_decisions_give_one_half(spark, sf001):
    got = D.predict_eligibility(spark, sf001, cutoff="2000-01-01 00:00:00")
    assert {r[0] for r in got.select("p_eligible").distinct().collect()} == {0.5}
