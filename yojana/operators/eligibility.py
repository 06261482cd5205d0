"""Conditions that a scheme's eligibility text states, and how a profile stands against them.

The opening sentence names who may apply ("Any farmer, resident of Bihar, with income under 200000");
what follows describes papers and procedure. Each condition is read once per scheme, then compared
with a profile's field as *met*, *unmet* or neither (not stated, or the field is unknown).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yojana.functions.text import normalize_token
from yojana.operators.profiles import OCCUPATIONS

_OPENING = r"(?s)^(.*?)(?:(?<![Rr]s)\.(?:\s|$)|[\r\n]|$)"
_STATE = r"[Rr]esidents? of ([A-Z][a-z]+(?: (?:and )?[A-Z][a-z]+)*)"
_INCOME = r"(?i)income (?:below|under|up to|less than|not exceeding|not above)\s*(?:₹|rs\.?|inr)?\s*([0-9][0-9,]*)"
_AGES = r"(?i)aged? (?:from |between )?([0-9]{1,3}) (?:to|and|-) ([0-9]{1,3})"
# Letters by which a state's name may differ from the usual spelling (Orissa, Maharastra).
_SPELLING_DISTANCE = 2

CONDITIONS = ["occupation", "state", "category", "income", "gender", "age"]


def stated_conditions(eligibility: str) -> Column:
    """A struct of the conditions in an eligibility text; what it does not state is null or empty."""
    opening = F.regexp_extract(eligibility, _OPENING, 1)
    lowered = F.lower(opening)

    def found(pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract(opening, pattern, group), F.lit(""))

    return F.struct(
        F.filter(F.array(*map(F.lit, OCCUPATIONS)), lambda o: F.instr(lowered, o) > 0).alias("occupations"),
        F.lower(found(_STATE)).alias("state"),
        F.regexp_extract_all(opening, F.lit(r"\b(General|OBC|SC|ST|EWS)\b"), F.lit(1)).alias("categories"),
        F.regexp_replace(found(_INCOME), ",", "").try_cast("double").alias("max_income"),
        (lowered.rlike(r"\b(women|female)\b") & ~lowered.rlike(r"\b(men|male)\b")).alias("women_only"),
        found(_AGES, 1).try_cast("int").alias("min_age"),
        found(_AGES, 2).try_cast("int").alias("max_age"),
        F.contains(lowered, F.lit("low income")).alias("low_income"),
    )


def condition_features(stated: str = "stated") -> list[Column]:
    """Numbers between 0 and 1, never null: per condition whether the profile meets it and whether it
    fails it, and the profile's income (up to ten lakh) where the scheme asks for a low one."""
    s = F.col(stated)
    one_of = lambda values, value: F.when(F.size(values) > 0, F.array_contains(values, value))
    woman = normalize_token("gender").isin("female", "f", "woman")
    met = {
        "occupation": one_of(s["occupations"], normalize_token("occupation")),
        "state": F.levenshtein(s["state"], normalize_token("state")) <= _SPELLING_DISTANCE,
        "category": one_of(F.transform(s["categories"], F.upper), F.upper(F.trim("category"))),
        "income": F.col("income") <= s["max_income"],
        "gender": F.when(s["women_only"], woman),
        "age": F.col("age").between(s["min_age"], s["max_age"]),
    }
    no = F.lit(False)
    flags = [F.coalesce(c, no).cast("double").alias(f"{name}_{end}")
             for name in CONDITIONS for end, c in (("met", met[name]), ("unmet", ~met[name]))]
    income = F.least(F.greatest(F.coalesce("income", F.lit(0.0)), F.lit(0.0)), F.lit(1e6)) / 1e6
    return [*flags, F.when(s["low_income"], F.when(F.isnan(income), 0.0).otherwise(income)).otherwise(0.0).alias("low_income")]
