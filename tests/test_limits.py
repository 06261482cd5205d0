"""Large values, failing generators and tables stored as folders."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.vectors import parse_number_array
from yojana.operators.components import connected_components
from yojana.plans.generation import generate, generate_once
from yojana.plans.recommend import TEMPLATES, capture_generation_errors_job, render_prompt
from yojana.plans.search import semantic_search_requests
from yojana.sources.landing import parse_csv_text
from yojana.streaming.serve import search_stream_job

COLUMNS = ["a", "b"]


def test_csv_keeps_lone_carriage_returns_and_long_fields():
    long = "x" * 200_000
    text = f'a,b\r\none\rtwo,"three\rfour"\n{long},2\n'
    assert [f for _, _, f in parse_csv_text(text, COLUMNS)] == [["one\rtwo", "three\rfour"], [long, "2"]]


def test_long_vector_texts_parse(spark):
    text = "[" + ",".join(["0.5"] * 20_000) + "]"
    row = spark.createDataFrame([(text,), ("[1,]",)], "t string").select(F.size(parse_number_array("t")).alias("n")).collect()
    assert row[0]["n"] == 20_000 and row[1]["n"] in (None, -1)


def test_amount_too_large_is_null(spark):
    df = spark.createDataFrame([("Rs " + "9" * 32 + " crore",), ("Rs 500 per month",)], "t string")
    assert [r[0] if r[0] is None else int(r[0]) for r in df.select(annual_amount("t")).collect()] == [None, 6000]


def test_prompts_hold_every_fact_and_request(spark):
    person = spark.createDataFrame([("Asha", "weaver", "Goa", 81234.0, "OBC", "Female", 47, "\n- Loom aid: ...")],
                                   "name string, occupation string, state string, income double, category string, gender string, age int, context string")
    for template in TEMPLATES:
        prompt = person.select(render_prompt(template)).first()[0]
        facts = ["Asha", "weaver", "Goa", "81234", "OBC", "47", "\n- Loom aid: ..."] + ["Female"] * (template == "filtered")
        assert all(f in prompt for f in facts), template
        assert all(w in prompt.lower() for w in ("name", "year")), template


def fails_on(word: str):
    """A generator that fails for prompts with the word; used in place of a model."""
    def reply(prompt: str) -> str:
        if word in prompt:
            raise RuntimeError("quota")
        return "ok"
    return reply


def test_only_failing_prompts_get_errors(spark, sf001):
    out = capture_generation_errors_job(spark, sf001, fails_on("works as: farmer")).toPandas()
    failed = out["error"].notna()
    assert 0 < failed.sum() < len(out)
    assert (failed == out["prompt"].str.contains("works as: farmer")).all()


def test_failed_replies_are_tried_again(spark, tmp_path):
    prompts = spark.createDataFrame([(1, "good"), (2, "bad")], "id int, prompt string")
    target = str(tmp_path / "replies")
    first = generate_once(prompts, fails_on("bad"), target, ["id"], on_error="capture").collect()
    assert {r["id"]: r["error"] is None for r in first} == {1: True, 2: False}
    again = generate_once(prompts, fails_on("none"), target, ["id"], on_error="capture").collect()
    assert {r["id"]: r["error"] is None for r in again} == {1: True, 2: True}


def test_stream_reads_tables_stored_as_folders_and_restarts(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    for name, parts in (("requests", 40), ("schemes", 1)):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    want = semantic_search_requests(spark, folder).toPandas()
    sink = str(tmp_path / "sink")
    for _ in range(2):
        got = search_stream_job(spark, folder, sink=sink).toPandas()
        assert_same_rows(got, want[list(got.columns)])
    assert len([d for d in os.listdir(sink) if d.startswith("batch_id=")]) > 1


@pytest.mark.parametrize("edges", [[], [(5, 4), (4, 3), (3, 2), (9, 8), (7, 7)], [(i, i + 1) for i in range(40)]])
def test_connected_components(spark, edges):
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {n: n for e in edges for n in e}
    for _ in want:
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    assert found == want


def test_one_failed_generation_fails_the_job(spark):
    prompts = spark.createDataFrame([(i, "bad" if i == 7 else f"prompt {i}") for i in range(20)], "id long, prompt string")
    assert generate(prompts, fails_on("none")).where("answer IS NOT NULL").count() == 20
    with pytest.raises(Exception, match="quota"):
        generate(prompts, fails_on("bad")).collect()
