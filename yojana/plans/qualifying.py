"""Which schemes a citizen may apply for by their written conditions, and whom each scheme has not reached yet.

Every profile stands against every scheme, so pairs never leave a task: pieces of the scheme table, of bounded
size, are broadcast one after another, and each batch of profiles is compared with a piece as arrays. Profiles
with equal fields and search text meet in one task and share the comparison of lists and the ranking by score.
Schemes with equal limits on age and income are met by the same of these profiles, so each is compared with limits, not with schemes.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.encoders import HashingEncoder, embed
from yojana.functions.text import FILTERED_QUERY_SUFFIX, profile_query
from yojana.operators.catalog import clean_catalog
from yojana.operators.conditions import (folded, meets_conditions, person_fields, state_names,
                                         written_conditions)
from yojana.operators.joins import join_small
from yojana.operators.knn import cosine_scores
from yojana.plans.decisions import latest_decisions
from yojana.sources.tables import materialize, read_table

BEST_SCHEMES = 8
#: Schemes broadcast at a time, under 1 kB each.
SCHEMES_PER_PIECE = 100_000
_LISTS = ["occupations", "states", "categories"]
_OWN = ["query_text", "own_occupation", "own_state", "own_category", "own_woman"]
# People and limits compared at once.
_PAIRS_AT_ONCE = 1 << 22
# Amounts are summed as two whole numbers below this, which stay exact as doubles.
_HALF = 1_000_000_000


class SchemeConditions:
    """A piece of the scheme table as arrays in the order of scheme ids."""

    def __init__(self, rows: pa.Table, encoder=None):
        rows = rows.sort_by("scheme_id")
        self.ids = rows["scheme_id"].to_numpy()
        self.encoder = encoder
        self.vectors = np.array(rows["embedding"].to_pylist(), np.float64) if encoder else None
        self.women_only = rows["women_only"].to_numpy()
        self.min_age, self.max_age, self.max_income = [
            rows[c].cast(pa.float64()).fill_null(default).to_numpy()
            for c, default in (("min_age", -np.inf), ("max_age", np.inf), ("max_income", np.nan))]
        unlimited = np.isnan(self.max_income)
        each = np.stack([self.min_age, self.max_age, np.where(unlimited, 0, self.max_income), unlimited], axis=1)
        _, self.limits, limit_of = np.unique(each, axis=0, return_index=True, return_inverse=True)
        self.limit_of = limit_of.reshape(-1).astype(np.min_scalar_type(len(self.limits)))
        self.last_ranked: tuple = (None, None)
        paise = rows["paise"].fill_null(0).to_numpy()
        self.amounts = np.stack([paise // _HALF, paise % _HALF], axis=1).astype(np.float64)
        self.open, self.listing = [], []
        for name in _LISTS:
            lists = rows[name].to_pylist()
            self.open.append(np.array([not x for x in lists], bool))
            places: dict[str, list[int]] = {}
            for i, values in enumerate(lists):
                for value in values:
                    places.setdefault(value, []).append(i)
            self.listing.append({v: np.array(p) for v, p in places.items()})

    def ranked(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places of all schemes, best score for the text first and equal scores by scheme id, and their negated scores."""
        if self.last_ranked[0] != text:
            worse = np.zeros(len(self.ids), np.int64)
            if self.encoder is not None and len(self.ids):
                query = np.asarray(self.encoder.encode(pd.Series([text])), np.float64)
                worse = -np.rint(cosine_scores(query, self.vectors)[0] * 1_000_000).astype(np.int64)
            order = np.argsort(worse, kind="stable")
            self.last_ranked = text, (order, worse[order])
        return self.last_ranked[1]

    def met(self, people: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For people of equal fields: their rows, the schemes whose lists admit them in rank order, the schemes'
        negated scores, and a truth table of who keeps which of ``limits``."""
        ages, incomes = people["own_age"].to_numpy(), people["own_income"].to_numpy()
        low, high, most = self.min_age[self.limits], self.max_age[self.limits], self.max_income[self.limits]
        at_once = max(1, _PAIRS_AT_ONCE // max(1, len(self.limits)))
        for (text, *own, woman), rows in people.groupby(_OWN, dropna=False).indices.items():
            fits = ~self.women_only | woman
            for value, free, listing in zip(own, self.open, self.listing):
                allowed = free.copy()
                allowed[listing.get(value, [])] = True
                fits &= allowed
            places, worse = self.ranked(text)
            listed = fits[places]
            places, worse = places[listed], worse[listed]
            for start in range(0, len(rows), at_once):
                at = rows[start:start + at_once]
                age, income = ages[at][:, None], incomes[at][:, None]
                yield at, places, worse, (age >= low) & (age <= high) & (np.isnan(most) | (income <= most))

    def totals(self, places: np.ndarray) -> np.ndarray:
        """Per limit, how many of the schemes have it, and both parts of their amounts in total."""
        limit, amounts = self.limit_of[places], self.amounts[places]
        return np.stack([np.bincount(limit, w, len(self.limits)) for w in (np.ones(len(places)), *amounts.T)], axis=1)

    def leading(self, places: np.ndarray, n: int) -> np.ndarray:
        """Where the first ``n`` schemes of each limit stand in ``places``, ascending. No other can be among a person's first ``n``."""
        limit = self.limit_of[places]
        order = np.argsort(limit, kind="stable")
        sizes = np.bincount(limit, minlength=len(self.limits))
        return np.sort(order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < n])


def scheme_conditions(schemes: DataFrame, centres: DataFrame) -> DataFrame:
    """``scheme_id`` and ``CONDITION_COLUMNS`` of every distinct scheme of the clean catalog."""
    texts = clean_catalog(schemes).select("scheme_id", "eligibility").distinct()
    return texts.select("scheme_id", *written_conditions("eligibility", state_names(centres)))


def _people(profiles: DataFrame, text) -> DataFrame:
    """Profiles as conditions read them; people with equal fields follow one another, in as few tasks as balance allows."""
    own = profiles.select("profile_id", *person_fields(), text.alias("query_text"))
    tasks = max(2 * profiles.sparkSession.sparkContext.defaultParallelism, profiles.rdd.getNumPartitions())
    return own.repartitionByRange(tasks, *_OWN, "profile_id").sortWithinPartitions(*_OWN)


def _pieces(schemes: DataFrame, encoder, per_piece: int) -> Iterator:
    """Broadcast pieces of a stored scheme table, pickled with their class for workers that lack this package.

    There is one at least, perhaps empty.
    """
    n = max(1, -(-schemes.count() // per_piece))
    for i in range(n):
        rows = schemes.where(F.pmod(F.xxhash64("scheme_id"), F.lit(n)) == i).toArrow()
        yield schemes.sparkSession.sparkContext.broadcast(cloudpickle.dumps(SchemeConditions(rows, encoder)))


def _comparable(conditions: DataFrame) -> DataFrame:
    """Conditions with folded lists and limits as numbers."""
    lists = {c: F.transform(c, folded) for c in _LISTS}
    return conditions.withColumns(lists).withColumn("max_income", F.col("max_income").cast("double"))


def qualifying_schemes(profiles: DataFrame, schemes: DataFrame, centres: DataFrame, encoder=None, best: int = BEST_SCHEMES,
                       per_piece: int = SCHEMES_PER_PIECE) -> DataFrame:
    """Per profile: how many schemes it meets, their yearly amounts in total, and the ``best`` by search score."""
    encoder = encoder or HashingEncoder(64)
    texts = clean_catalog(schemes).select("scheme_id", "combined_text", "benefits").distinct()
    priced = embed(texts, "combined_text", encoder).select("scheme_id", "embedding", (annual_amount("benefits") * 100).cast("long").alias("paise"))
    table = materialize(_comparable(scheme_conditions(schemes, centres)).join(priced, "scheme_id"), "scheme-conditions")
    people = _people(profiles, profile_query("occupation", "state", FILTERED_QUERY_SUFFIX))
    found = None
    for shared in _pieces(table, encoder, per_piece):
        def choose(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            piece = cloudpickle.loads(shared.value)
            for batch in batches:
                rows, sums, sizes, worst, ids = [], [], [], [], []
                for at, places, worse, met in piece.met(batch.to_pandas()):
                    first = piece.leading(places, best)
                    own = met[:, piece.limit_of[places[first]]]
                    person, hit = np.nonzero(own & (np.cumsum(own, axis=1) <= best))
                    rows.append(at)
                    sums.append((met @ piece.totals(places)).astype(np.int64))
                    sizes.append(np.bincount(person, minlength=len(at)))
                    worst.append(worse[first[hit]])
                    ids.append(piece.ids[places[first[hit]]])
                if not rows:
                    continue
                hits = pa.StructArray.from_arrays([pa.array(np.concatenate(worst)), pa.array(np.concatenate(ids))], names=["worse", "id"])
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *[pa.array(c) for c in np.concatenate(sums).T.copy()],
                     pa.ListArray.from_arrays(pa.array(ends), hits)], names=["profile_id", "n", "high", "low", "best"])

        own = people.mapInArrow(choose, "profile_id long, n long, high long, low long, best array<struct<worse: long, id: long>>")
        found = own if found is None else found.unionByName(own)
    merged = found.groupBy("profile_id").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")],
                                             F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, best).alias("best"))
    paise = F.col("high").cast("decimal(19,0)") * F.lit(Decimal(_HALF)) + F.col("low").cast("decimal(19,0)")
    return merged.select("profile_id", F.col("n").alias("n_schemes"), (paise * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("total_annual"),
                         F.transform("best", lambda b: b["id"]).alias("scheme_ids"))


def unreached_citizens(schemes: DataFrame, profiles: DataFrame, decisions: DataFrame, centres: DataFrame,
                       per_piece: int = SCHEMES_PER_PIECE) -> DataFrame:
    """Per scheme: the profiles that meet its conditions, by what their latest decision on it says, if there is one."""
    conditions = materialize(scheme_conditions(schemes, centres), "scheme-conditions")
    people = _people(profiles, F.lit(""))
    counted = None
    for shared in _pieces(_comparable(conditions).withColumn("paise", F.lit(0).cast("long")), None, per_piece):
        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            piece = cloudpickle.loads(shared.value)
            n = np.zeros(len(piece.ids), np.int64)
            for batch in batches:
                for _, places, _, met in piece.met(batch.to_pandas()):
                    n[places] += met.sum(axis=0)[piece.limit_of[places]]
            yield pa.RecordBatch.from_arrays([pa.array(piece.ids[n > 0], pa.int64()), pa.array(n[n > 0])], names=["scheme_id", "n"])

        own = people.mapInArrow(count, "scheme_id long, n long")
        counted = own if counted is None else counted.unionByName(own)
    qualified = counted.groupBy("scheme_id").agg(F.sum("n").alias("n_qualified"))
    judged = (latest_decisions(decisions).select("profile_id", "scheme_id", "eligible")
              .join(profiles.select("profile_id", *person_fields()), "profile_id"))
    marks = (join_small(judged, conditions, "scheme_id").where(meets_conditions()).groupBy("scheme_id")
             .agg(F.count_if("eligible").alias("n_confirmed"), F.count_if(~F.col("eligible")).alias("n_refused"),
                  F.count_if(F.col("eligible").isNull()).alias("n_open")))
    names = ["n_qualified", "n_confirmed", "n_refused", "n_open"]
    every = conditions.select("scheme_id").join(qualified, "scheme_id", "left").join(marks, "scheme_id", "left").fillna(0, names)
    unreached = F.col("n_qualified") - F.col("n_confirmed") - F.col("n_refused") - F.col("n_open")
    return every.select("scheme_id", "n_qualified", unreached.alias("n_unreached"), *names[1:])


# --- jobs ----------------------------------------------------------------------------------------

def eligibility_conditions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conditions that each scheme's eligibility text states."""
    return scheme_conditions(read_table(spark, data_dir, "schemes"), read_table(spark, data_dir, "centres"))


def qualifying_schemes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every profile, how many schemes it may apply for, what they pay in a year, and the eight that suit it best."""
    return qualifying_schemes(*[read_table(spark, data_dir, t) for t in ("profiles", "schemes", "centres")])


def unreached_citizens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scheme, how many citizens meet its conditions and how many of them no caseworker has looked at."""
    return unreached_citizens(*[read_table(spark, data_dir, t) for t in ("schemes", "profiles", "decisions", "centres")])
