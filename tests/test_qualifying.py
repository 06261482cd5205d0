"""Schemes that people may apply for, against plain loops over all pairs."""

from __future__ import annotations

import math
import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex

from conftest import data_root
from yojana.functions.encoders import HashingEncoder
from yojana.operators.knn import round_keys
from yojana.operators.profiles import OCCUPATIONS
from yojana.plans import qualifying as Q
from yojana.plans.catalog import extract_benefit_amounts
from yojana.sources.tables import read_table

SCHEMES = "scheme_id long, scheme_name string, slug string, details string, benefits string, eligibility string, application string, documents string, level string, schemeCategory string, tags string"


def occurs(term: str, text: str, ending: str = "", flags=regex.I) -> bool:
    return bool(regex.search(rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){regex.escape(term)}{ending}(?![\p{{L}}\p{{M}}\p{{N}}])", text, flags))


def plain_conditions(text: str, states: list[str]) -> tuple:
    text = regex.sub(r"\s+", " ", text)
    ages = re.search(r"(?i)\baged ([0-9]{1,3}) to ([0-9]{1,3})\b", text)
    income = re.search(r"(?i)\bincome (?:under|below) (?:₹|rs\.?|inr)? ?([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?: ?(lakhs?|lacs?|crores?|cr|l|k)\b)?", text)
    unit = {"": 1, "k": 1000, "l": 10**5, "c": 10**7}[(income[2] or "").lower()[:1]] if income else 1
    return (sorted(o for o in OCCUPATIONS if occurs(o, text, "s?")), sorted(s for s in states if occurs(s, text)),
            sorted(c for c in ("General", "OBC", "SC", "ST", "EWS") if occurs(c, text, flags=0)),
            (occurs("female", text) or occurs("women", text)) and not (occurs("male", text) or occurs("men", text)),
            int(ages[1]) if ages else None, int(ages[2]) if ages else None,
            Decimal(income[1].replace(",", "")) * unit if income else None)


def fold(value) -> str | None:
    return None if value is None else regex.sub(r"\s+", " ", value).strip().lower()


def meets(person, c: tuple) -> bool:
    lists = all(not wanted or fold(own) in [fold(w) for w in wanted] for wanted, own in zip(c[:3], (person.occupation, person.state, person.category)))
    age = 30 if person.age is None else person.age
    income = 80000.0 if person.income is None else person.income
    return (lists and (not c[3] or fold(person.gender) in ("f", "female")) and (c[4] is None or c[4] <= age) and (c[5] is None or age <= c[5])
            and (c[6] is None or not math.isnan(income) and income <= float(c[6])))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    folder = os.path.join(data_root(), request.param)
    states = sorted({r[0] for r in read_table(spark, folder, "centres").select("state").collect() if r[0] and r[0].strip()})
    schemes = {r.scheme_id: r for r in read_table(spark, folder, "schemes").collect() if r.scheme_name is not None and r.eligibility is not None}
    people = read_table(spark, folder, "profiles").orderBy("profile_id").collect()
    return folder, {i: plain_conditions(r.eligibility, states) for i, r in schemes.items()}, schemes, people


def test_written_conditions(spark, case):
    folder, want, *_ = case
    got = {r[0]: tuple(r[1:]) for r in Q.eligibility_conditions_job(spark, folder).collect()}
    assert got == want


def test_odd_wording(spark):
    texts = {1: "Womens' groups,  small  business\nowners of GOA or Goalpara; sc, ST. Aged 18 to 40", 2: "Women and men aged 5 to 1000, income below ₹ 2.5 lakh",
             3: "Income under 99999999999999999999", 4: "income below Rs. 1,20,000 l", 5: "", 6: "female-led, EWS-only, farmersx"}
    rows = spark.createDataFrame([(i, "n", "s", None, None, t, None, None, None, None, None) for i, t in texts.items()], SCHEMES)
    centres = spark.createDataFrame([("Goa",), (" ",), (None,)], "state string")
    got = {r[0]: tuple(r[1:]) for r in Q.scheme_conditions(rows.union(rows), centres).collect()}
    assert got == {1: (["small business owner"], ["Goa"], ["ST"], False, 18, 40, None), 2: ([], [], [], False, None, None, Decimal(250000)),
                   3: ([], [], [], False, None, None, None), 4: ([], [], [], False, None, None, Decimal(12_000_000_000)),
                   5: ([], [], [], False, None, None, None), 6: ([], [], ["EWS"], True, None, None, None)}


@pytest.mark.parametrize("per_piece", [Q.SCHEMES_PER_PIECE, 20])
def test_qualifying_schemes(spark, case, per_piece):
    folder, conditions, schemes, people = case
    encoder = HashingEncoder(64)
    amounts = {r[0]: r[1] for r in extract_benefit_amounts(spark, folder).collect()}
    ids = sorted(schemes)
    texts = [" | ".join(t for t in (schemes[i].scheme_name, schemes[i].schemeCategory, schemes[i].eligibility, schemes[i].benefits) if t is not None) for i in ids]
    unit = lambda m: m / np.maximum(np.sqrt((m.astype(float) ** 2).sum(axis=1, keepdims=True)), 1e-300)
    vectors = unit(encoder.encode(pd.Series(texts)))
    tables = [read_table(spark, folder, t) for t in ("profiles", "schemes", "centres")]
    got = {r[0]: r for r in Q.qualifying_schemes(*tables, per_piece=per_piece).collect()}
    assert len(got) == len(people)
    for person in people[::7]:
        query = unit(encoder.encode(pd.Series([" ".join([person.occupation or "", person.state or "", "government scheme benefits"])])))
        keys = round_keys(vectors @ query[0])
        met = [(-keys[k], i) for k, i in enumerate(ids) if meets(person, conditions[i])]
        want = (len(met), sum(amounts[i] or 0 for _, i in met), [i for _, i in sorted(met)[:8]])
        assert tuple(got[person.profile_id][1:]) == want


def test_unreached_citizens(spark, case):
    folder, conditions, _, people = case
    latest = {}
    for d in sorted(read_table(spark, folder, "decisions").collect(), key=lambda d: (d.decided_at, d.decision_id)):
        latest[d.profile_id, d.scheme_id] = {True: 2, False: 3, None: 4}[d.eligible]
    want = {i: [0] * 5 for i in conditions}
    for person in people:
        for i, c in conditions.items():
            if meets(person, c):
                want[i][0] += 1
                want[i][latest.get((person.profile_id, i), 1)] += 1
    assert {r[0]: list(r[1:]) for r in Q.unreached_citizens_job(spark, folder).collect()} == want


def test_people_are_compared_with_limits_not_with_schemes():
    n = 3000
    rows = pa.table({"scheme_id": np.arange(n)[::-1], "women_only": np.zeros(n, bool), "min_age": pa.array([18, None, 18] * (n // 3), pa.int32()),
                     "max_age": pa.nulls(n, pa.int32()), "max_income": pa.array([5e4, None, None] * (n // 3)), "paise": np.full(n, 3 * Q._HALF + 7),
                     **{c: pa.array([[]] * n, pa.list_(pa.string())) for c in Q._LISTS}})
    piece = Q.SchemeConditions(rows)
    people = pd.DataFrame({"own_age": [10, 30, 30], "own_income": [0.0, 9e4, np.nan]} | dict.fromkeys(Q._OWN[:4], "x") | {"own_woman": False})
    (at, places, _, met), = piece.met(people)
    assert met.shape == (3, 3) and len(places) == n
    assert (met @ piece.totals(places)).tolist() == [[k, 3 * k, 7 * k] for k in np.array([n // 3, 2 * n // 3, 2 * n // 3])[at]]
    assert len(piece.leading(places, 8)) == 24
