"""Profiles and requests: search texts, filter keywords, intake-form validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yojana.operators.joins import join_small
from yojana.functions.text import (
    DIRECT_QUERY_SUFFIX,
    FILTERED_QUERY_SUFFIX,
    is_blank,
    normalize_token,
    profile_keywords,
    profile_query,
)

# The intake form's domains; values are matched exactly (case and spaces matter).
OCCUPATIONS = ["farmer", "student", "daily wage worker", "small business owner", "unemployed",
               "woman entrepreneur", "senior citizen", "differently abled"]
STATES = ["Uttar Pradesh", "Maharashtra", "Karnataka", "Bihar", "Rajasthan", "Tamil Nadu", "West Bengal",
          "Gujarat", "Madhya Pradesh", "Odisha", "Andhra Pradesh", "Telangana", "Kerala", "Punjab", "Haryana"]
SOCIAL_CATEGORIES = ["General", "OBC", "SC", "ST", "EWS"]
AGE_RANGE = (1, 100)
# Values the form fills in when a field is left empty.
DEFAULT_AGE = 30
DEFAULT_INCOME = 80000.0

REQUEST_MODES = ["direct", "filtered", "search"]


def with_queries(df: DataFrame) -> DataFrame:
    """Add both presets' search texts and the filter keywords from the form fields."""
    return (df.withColumn("query_filtered", profile_query("occupation", "state", FILTERED_QUERY_SUFFIX))
              .withColumn("query_direct", profile_query("occupation", "state", DIRECT_QUERY_SUFFIX))
              .withColumn("keywords", profile_keywords("occupation", "state", "category", "gender", "income")))


def profile_queries(profiles: DataFrame) -> DataFrame:
    """``profile_id, query_filtered, query_direct, keywords`` for every profile."""
    return with_queries(profiles).select("profile_id", "query_filtered", "query_direct", "keywords")


def _flag(name: str, cond: Column) -> Column:
    return F.when(cond, F.lit(name))


def form_errors(occupation="occupation", state="state", category="category", age="age",
                income="income") -> list[Column]:
    """Error flags, in form order, for values outside the intake form's domains.

    A null occupation, state or category is an error; a null age or income is not (the form fills
    them in). Age must lie in 1..100 and income must not be negative.
    """
    c = {k: F.col(v) for k, v in dict(occupation=occupation, state=state, category=category,
                                         age=age, income=income).items()}
    return [
        _flag("occupation", c["occupation"].isNull() | ~c["occupation"].isin(OCCUPATIONS)),
        _flag("state", c["state"].isNull() | ~c["state"].isin(STATES)),
        _flag("category", c["category"].isNull() | ~c["category"].isin(SOCIAL_CATEGORIES)),
        _flag("age", c["age"].isNotNull() & ~c["age"].between(*AGE_RANGE)),
        _flag("income", c["income"].isNotNull() & (c["income"] < 0)),
    ]


def error_list(flags: list[Column]) -> Column:
    return F.array_compact(F.array(*flags))


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Flag out-of-domain values and supply the form's defaults; nothing is dropped."""
    return profiles.select(
        "profile_id",
        error_list(form_errors()).alias("errors"),
        F.coalesce(F.col("age"), F.lit(DEFAULT_AGE)).cast("int").alias("age_filled"),
        F.coalesce(F.col("income"), F.lit(DEFAULT_INCOME)).cast("double").alias("income_filled"),
    )


def dedupe_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per request_id with ``n_copies``, the number of rows (client retries) carrying it.

    Rows sharing a request_id are exact copies, so grouping on the id and the kept columns yields
    one group per id. It is a hash aggregate that combines map-side: a request retried very many
    times is reduced to one row in every task before the shuffle.
    """
    columns = columns or [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id", *columns)
            .agg(F.count(F.lit(1)).cast("int").alias("n_copies")))


def validate_requests(requests: DataFrame, centres: DataFrame) -> DataFrame:
    """Per distinct request: normalised mode and the checks it fails.

    'mode' (not direct/filtered/search after trim and lower-case), 'centre' (null or unknown code),
    then the form checks, or for search requests 'query' (null or blank text) instead.
    """
    reqs = dedupe_requests(requests, ["mode", "centre_code", "occupation", "state", "category", "age",
                                      "income", "query_text"])
    known = centres.select("centre_code").distinct().withColumn("known_centre", F.lit(True))
    # Centres are a small lookup table (broadcast after a size check); at most one match per request.
    joined = join_small(reqs, known, "centre_code", "left")
    mode_norm = normalize_token("mode")
    is_search = F.coalesce(mode_norm == "search", F.lit(False))
    form = form_errors()
    flags = [
        _flag("mode", mode_norm.isNull() | ~mode_norm.isin(REQUEST_MODES)),
        _flag("centre", F.col("known_centre").isNull()),
        *[F.when(~is_search, f) for f in form],
        F.when(is_search, _flag("query", F.col("query_text").isNull() | is_blank("query_text"))),
    ]
    return joined.select("request_id", mode_norm.alias("mode_norm"), error_list(flags).alias("errors"))
