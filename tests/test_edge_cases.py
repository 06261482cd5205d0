"""Hand-made edge cases for the column expressions and the relevance gate."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.encoders import HashingEncoder
from yojana.functions.text import combine_text, profile_keywords, truncate
from yojana.functions.vectors import is_valid_vector, parse_number_array
from yojana.operators.catalog import clean_catalog
from yojana.plans import recommend as R

# --- the score-or-keyword gate -------------------------------------------------------------------

GATE_CASES = [
    # score, eligibility, category, kept
    (0.41, "Anyone", "Health", True),                      # score alone
    (0.4, "Anyone", "Health", False),                      # the threshold is strict
    (0.1, "Small FARMERS", "Health", True),                # case-insensitive substring
    (0.1, "Female applicants only", "Health", True),       # 'male' is inside 'female'
    (0.1, "Lives in Madhya Pradesh", "Health", True),      # 'pradesh' matches on its own
    (0.1, "OBC households", "Health", False),              # three-letter words are dropped
    (0.1, "Income under 180000", "Health", True),          # digits match as text
    (0.1, "Income under 80,000", "Health", False),         # the comma breaks the match
    (-0.2, "Anyone", "Farmer welfare", True),              # topic is searched too; no score floor
    (0.1, None, None, False),                              # null reads as empty
]


def _hit(rank, scheme_id, score, eligibility, category):
    return {"rank": rank, "scheme_id": scheme_id, "score": score, "scheme_name": f"S{scheme_id}",
            "category": category or "", "level": "State", "eligibility": eligibility or "", "benefits": "",
            "application": "", "elig_lc": (eligibility or "").lower(), "cat_lc": (category or "").lower(),
            "annual_amount": None}


HIT_SCHEMA = ("struct<rank:int,scheme_id:bigint,score:double,scheme_name:string,category:string,level:string,"
              "eligibility:string,benefits:string,application:string,elig_lc:string,cat_lc:string,"
              "annual_amount:decimal(18,2)>")


def _gated(spark, hits, occupation="farmer", state="Uttar Pradesh", category="OBC", gender="male",
           income=80000.0):
    df = spark.createDataFrame(
        [(1, occupation, state, category, gender, income, hits)],
        f"profile_id long, occupation string, state string, category string, gender string, income double, "
        f"retrieved array<{HIT_SCHEMA}>")
    df = df.withColumn("keywords", profile_keywords("occupation", "state", "category", "gender", "income"))
    df = (df.withColumn("retrieved", R.annotate_hits(F.col("retrieved"), F.col("keywords")))
            .withColumn("final", R.gate_hits(F.col("retrieved"))))
    return df.first()


def test_keywords_of_the_example_profile(spark):
    row = _gated(spark, [])
    assert row["keywords"] == ["farmer", "uttar", "pradesh", "male", "80000"]


@pytest.mark.parametrize("score, eligibility, category, kept", GATE_CASES)
def test_gate_cases(spark, score, eligibility, category, kept):
    row = _gated(spark, [_hit(1, 10, score, eligibility, category)])
    assert (len(row["final"]) == 1) == kept


def test_first_eight_survivors_kept_and_renumbered(spark):
    hits = [_hit(i, 100 + i, 0.9 - i / 100, "Anyone", "Health") for i in range(1, 13)]
    final = _gated(spark, hits)["final"]
    assert [h["orig_rank"] for h in final] == list(range(1, 9))
    assert [h["rank"] for h in final] == list(range(1, 9))


def test_survivors_at_2_5_9_renumbered(spark):
    hits = [_hit(i, 100 + i, 0.9 if i in (2, 5, 9) else 0.1, "Anyone", "Health") for i in range(1, 16)]
    final = _gated(spark, hits)["final"]
    assert [(h["orig_rank"], h["rank"], h["passed_on"]) for h in final] == [(2, 1, "score"), (5, 2, "score"),
                                                                            (9, 3, "score")]


def test_plain_hits_pass_the_gate_like_annotated_ones(spark):
    cases = [[c[:3] for c in GATE_CASES], [(0.9, None, None)] * 10, [(0.5, "farmer", "Health"), (0.1, "farmer", None)] * 6, []]
    people = [(i, words, [_hit(n, n % 4, *c) for n, c in enumerate(case, 1)])
              for i, case in enumerate(cases) for words in (["farmer", "pradesh"], [], None)]
    df = spark.createDataFrame(people, f"id int, keywords array<string>, retrieved array<{HIT_SCHEMA}>")
    hits, keywords = F.col("retrieved"), F.col("keywords")
    for row in df.select(R.gate_hits(hits, keywords=keywords).alias("plain"),
                         R.gate_hits(R.annotate_hits(hits, keywords)).alias("annotated")).collect():
        assert row["plain"] == row["annotated"]


def test_no_survivors_still_gives_a_prompt(spark):
    hits = [_hit(1, 1, 0.1, "Anyone", "Health")]
    df = spark.createDataFrame(
        [(1, None, "farmer", "Uttar Pradesh", "OBC", "male", None, None, hits)],
        f"profile_id long, name string, occupation string, state string, category string, gender string, "
        f"income double, age int, retrieved array<{HIT_SCHEMA}>")
    df = df.withColumn("keywords", profile_keywords("occupation", "state", "category", "gender", "income"))
    df = (df.withColumn("retrieved", R.annotate_hits(F.col("retrieved"), F.col("keywords")))
            .withColumn("final", R.gate_hits(F.col("retrieved"))))
    rec = R.recommend_filtered(df).first()
    assert rec["n_schemes"] == 0 and rec["scheme_ids"] == [] and rec["context"] == ""
    assert "User" in rec["prompt"] and "farmer" in rec["prompt"] and "not given" in rec["prompt"]


# --- profile keywords ----------------------------------------------------------------------------

@pytest.mark.parametrize("income, word", [(80000.5, "80000"), (1.5e7, "15000000"), (-5000.0, "-5000")])
def test_income_keyword_is_plain_truncated_digits(spark, income, word):
    row = spark.range(1).select(profile_keywords(F.lit("farmer"), F.lit(None).cast("string"),
                                                 F.lit("General"), F.lit(None).cast("string"),
                                                 F.lit(income)).alias("k")).first()
    assert row["k"] == ["farmer", "general", word]


def test_keywords_split_on_no_break_space(spark):
    row = spark.range(1).select(profile_keywords(F.lit("daily wage worker"), F.lit("Tamil\u00a0Nadu"),
                                                 F.lit("EWS"), F.lit("M"), F.lit(None).cast("double")).alias("k")).first()
    assert row["k"] == ["daily", "wage", "worker", "tamil", "nadu"]


# --- benefit amounts -----------------------------------------------------------------------------

AMOUNT_CASES = [
    ("₹6,000 annually in 3 parts", Decimal("6000")),
    ("up to ₹2,00,000", Decimal("200000")),
    ("₹1.5L", Decimal("150000")),
    ("₹80k", Decimal("80000")),
    ("₹840 crore", Decimal("8400000000")),
    ("Rs. 500 per month", Decimal("6000")),
    ("Rs. 500 loan", Decimal("500")),
    ("up to INR 2,00,000", Decimal("200000")),
    ("Rs.1500/month", Decimal("18000")),
    ("₹2.5 lakh", Decimal("250000")),
    ("500 rupees once", None),
    ("farmers 500", None),
    ("free training", None),
    (None, None),
]


@pytest.mark.parametrize("text, amount", AMOUNT_CASES)
def test_annual_amount(spark, text, amount):
    row = spark.createDataFrame([(text,)], "b string").select(annual_amount("b").alias("a")).first()
    assert row["a"] == amount


# --- cleaning and text ---------------------------------------------------------------------------

def test_combined_text_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame([("A", None, "E", None), ("A", "", "E", None)], "a string, b string, c string, d string")
    assert [r[0] for r in df.select(combine_text("a", "b", "c", "d")).collect()] == ["A | E", "A |  | E"]


def test_clean_catalog_drops_only_null_required(spark):
    cols = "scheme_id long, scheme_name string, slug string, details string, benefits string, eligibility string, " \
           "application string, documents string, level string, schemeCategory string, tags string"
    rows = [(1, "A", "a", None, None, "E", None, None, None, None, None),
            (1, "A", "a", None, None, "E", None, None, None, None, None),   # exact repeat: kept
            (2, None, "b", None, None, "E", None, None, None, None, None),  # null name: dropped
            (3, "C", "c", None, None, None, None, None, None, None, None),  # null eligibility: dropped
            (4, " ", "d", None, None, " ", None, None, None, None, None)]   # blanks are present
    got = clean_catalog(spark.createDataFrame(rows, cols)).orderBy("scheme_id").collect()
    assert [r["scheme_id"] for r in got] == [1, 1, 4]
    assert got[0]["combined_text"] == "A | E" and got[2]["combined_text"] == "  |  "


@pytest.mark.parametrize("n", [199, 200, 201, 299, 300, 301])
def test_truncate_counts_code_points(spark, n):
    # Mixed scripts and an emoji outside the basic plane, so code points and UTF-16 units differ.
    text = ("₹ किसान 🙂 " * 100)[:n]
    got = spark.createDataFrame([(text,)], "t string").select(truncate("t", 200).alias("x"),
                                                                truncate("t", 300).alias("y")).first()
    assert got["x"] == text[:200] and got["y"] == text[:300]


# --- vectors -------------------------------------------------------------------------------------

@pytest.mark.parametrize("text, valid", [
    ("[1, 0]", True), ("[ 1.5e-3 , -2 ]", True), ("[0, 0]", True), ("[1]", False), ("[NaN, 0]", False),
    ("[Infinity, 0]", False), (None, False), ("", False), ("[1,x", False), ("[1, 2] x", False),
    ('["1", 2]', False), ("[1, null]", False), ("[1e400, 0]", False),
])
def test_vector_validity(spark, text, valid):
    row = spark.createDataFrame([(text,)], "e string").select(
        is_valid_vector(parse_number_array("e"), 2).alias("v")).first()
    assert row["v"] == valid


def test_hashing_encoder_matches_definition(spark):
    enc = HashingEncoder(64)
    texts = pd.Series(["Farmer income SUPPORT", "farmer income support", "", None, "किसान योजना 2024 🙂 café"])
    got = enc.encode(texts)
    assert np.array_equal(got[0], got[1])
    assert not got[2].any() and not got[3].any()
    expected = np.zeros(64)
    for tok in ["किसान", "योजना", "2024", "café"]:
        h = hashlib.md5(tok.encode()).hexdigest()
        expected[int(h[:8], 16) % 64] += 1 if h[8] in "01234567" else -1
    assert np.array_equal(got[4], expected)
