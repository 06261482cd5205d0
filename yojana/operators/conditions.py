"""Conditions written anywhere in a scheme's eligibility text, and whether a person meets all of them.

A term counts where no letter, mark or digit touches it, so ``women`` does not hold ``men``. What a text does
not state is an empty list or null and excludes nobody.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.text import UNICODE_WHITESPACE, is_blank, trim_unicode
from yojana.operators.profiles import DEFAULT_AGE, DEFAULT_INCOME, OCCUPATIONS, SOCIAL_CATEGORIES

#: More distinct states than this are a mistake in the table that names them.
MAX_STATES = 10_000
_AGES = r"(?i)\baged ([0-9]{1,3}) to ([0-9]{1,3})\b"
# Number and unit as in amounts of benefits; the empty third group says that an income is never monthly.
_INCOME = (r"(?i)\bincome (?:under|below) (?:₹|rs\.?|inr)? ?([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"
           r"(?: ?(lakhs?|lacs?|crores?|cr|l|k)\b)?()")
CONDITION_COLUMNS = ["occupations", "states", "categories", "women_only", "min_age", "max_age", "max_income"]


def holds_term(text: Column, term: str, ending: str = "", any_case: bool = True) -> Column:
    """Whether the text has the term, with an optional ending, as words of its own."""
    word = re.escape(" ".join(term.split()))
    return text.rlike(rf"{'(?iu)' if any_case else ''}(?<![\p{{L}}\p{{M}}\p{{N}}]){word}{ending}(?![\p{{L}}\p{{M}}\p{{N}}])")


def state_names(centres: DataFrame) -> list[str]:
    """The distinct non-blank states of the service centres."""
    names = centres.select("state").where(F.col("state").isNotNull() & ~is_blank("state")).distinct().limit(MAX_STATES + 1).collect()
    if len(names) > MAX_STATES:
        raise ValueError(f"the centres name more than {MAX_STATES} states")
    return sorted(r["state"] for r in names)


def written_conditions(eligibility: str | Column, states: list[str]) -> list[Column]:
    """The columns ``CONDITION_COLUMNS`` read from an eligibility text."""
    text = F.regexp_replace(eligibility, UNICODE_WHITESPACE, " ")

    def found(terms: list[str], ending: str = "", any_case: bool = True) -> Column:
        hits = [F.when(holds_term(text, t, ending, any_case), F.lit(t)) for t in terms]
        return F.array_sort(F.array_compact(F.array(*hits))) if hits else F.array().cast("array<string>")

    women = holds_term(text, "female") | holds_term(text, "women")
    men = holds_term(text, "male") | holds_term(text, "men")
    return [found(OCCUPATIONS, "s?").alias("occupations"), found(states).alias("states"),
            found(SOCIAL_CATEGORIES, any_case=False).alias("categories"), (women & ~men).alias("women_only"),
            F.regexp_extract(text, _AGES, 1).try_cast("int").alias("min_age"),
            F.regexp_extract(text, _AGES, 2).try_cast("int").alias("max_age"),
            annual_amount(text, _INCOME).alias("max_income")]


def folded(value: str | Column) -> Column:
    """Text in lower case, without outer white space, and with single spaces inside."""
    return F.lower(trim_unicode(F.regexp_replace(value, UNICODE_WHITESPACE, " ")))


def person_fields() -> list[Column]:
    """A profile's fields as conditions read them: folded texts, and the form's defaults for age and income."""
    return [*[folded(c).alias(f"own_{c}") for c in ("occupation", "state", "category")],
            F.coalesce(folded("gender").isin("f", "female"), F.lit(False)).alias("own_woman"),
            F.coalesce("age", F.lit(DEFAULT_AGE)).cast("int").alias("own_age"),
            F.coalesce("income", F.lit(DEFAULT_INCOME)).cast("double").alias("own_income")]


def meets_conditions() -> Column:
    """Whether the person of a row (``person_fields``) meets every condition of its scheme (``CONDITION_COLUMNS``)."""
    def listed(wanted: str, own: str) -> Column:
        return (F.size(wanted) == 0) | F.coalesce(F.array_contains(F.transform(wanted, folded), F.col(own)), F.lit(False))

    def unless_null(limit: str, within: Column) -> Column:
        return F.col(limit).isNull() | within

    return (listed("occupations", "own_occupation") & listed("states", "own_state") & listed("categories", "own_category")
            & (~F.col("women_only") | F.col("own_woman"))
            & unless_null("min_age", F.col("own_age") >= F.col("min_age")) & unless_null("max_age", F.col("own_age") <= F.col("max_age"))
            & unless_null("max_income", F.col("own_income") <= F.col("max_income").cast("double")))
