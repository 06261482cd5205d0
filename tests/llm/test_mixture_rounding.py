"""Rounding of a source's target never takes words away."""

from __future__ import annotations

from yojana.llm import mixture


def test_a_target_just_below_whole_repetitions_takes_every_word(spark):
    sizes = spark.createDataFrame([(i, "a", 1) for i in range(1004)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 7)], "source string, weight int")
    taken = mixture.take(sizes, mixture.plan_mixture(sizes, weights)).collect()
    assert {(r["copies"], r["part_words"]) for r in taken} == {(1, 0)}
