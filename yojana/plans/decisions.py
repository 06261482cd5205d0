"""What caseworkers' eligibility decisions say about the recommendation, the encoder and later cases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder, embed
from yojana.functions.text import blank_if_null
from yojana.functions.vectors import cosine
from yojana.operators.catalog import clean_catalog
from yojana.operators.eligibility import condition_features, stated_conditions
from yojana.operators.joins import join_small
from yojana.operators.profiles import with_queries
from yojana.plans.index import build_vector_index, hashed_terms_sql
from yojana.plans.recommend import (FILTERED_PROFILE_CTES, SCORE_THRESHOLD, filtered_profiles, keyword_match,
                                    profile_filter_hits)
from yojana.sources.tables import materialize, read_table

PREDICT_FROM = "2026-05-01 00:00:00"
COMPARED_DIMENSIONS = (64, 384)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The last decision on each pair of profile and scheme; of simultaneous ones, the largest id."""
    last = F.max(F.struct("decided_at", "decision_id", "eligible")).alias("last")
    return decisions.groupBy("profile_id", "scheme_id").agg(last).select("profile_id", "scheme_id", "last.*")


def marked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided pairs (open cases left out) of known profiles and clean schemes, with the profile's search
    text and keywords and the scheme's texts; stored, as several steps read them."""
    people = with_queries(read_table(spark, data_dir, "profiles")).select("profile_id", "query_filtered", "keywords")
    schemes = clean_catalog(read_table(spark, data_dir, "schemes")).select("scheme_id").distinct()
    pairs = latest_decisions(read_table(spark, data_dir, "decisions")).where("eligible IS NOT NULL")
    known = pairs.select("profile_id", "scheme_id", "eligible").join(people, "profile_id")
    return materialize(join_small(known, schemes, "scheme_id", "left_semi"), "marked-pairs")


def with_scores(pairs: DataFrame, catalog: DataFrame, encoder) -> DataFrame:
    """Pairs with ``score``, the cosine of the profile's search text and the scheme's text. Each distinct
    text is encoded once. ``catalog`` has ``scheme_id``, ``combined_text`` and columns to carry along."""
    queries = materialize(embed(pairs.select("query_filtered").distinct(), "query_filtered", encoder, "asked"), "asked")
    schemes = materialize(embed(catalog.distinct(), "combined_text", encoder, "offered").drop("combined_text"), "offered")
    both = join_small(join_small(pairs, queries, "query_filtered"), schemes, "scheme_id")
    return both.withColumn("score", cosine("asked", "offered")).drop("asked", "offered")


def rule_accuracy(pairs: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: how its passing and other pairs were marked, its precision and its recall."""
    eligible = F.col("eligible")
    counts = [F.struct(F.lit(name).alias("rule"),
                       F.count_if(passes & eligible).alias("true_pos"), F.count_if(passes & ~eligible).alias("false_pos"),
                       F.count_if(~passes & eligible).alias("false_neg"), F.count_if(~passes & ~eligible).alias("true_neg"))
              for name, passes in rules.items()]
    return (pairs.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
            .withColumn("precision", F.try_divide("true_pos", F.col("true_pos") + F.col("false_pos")))
            .withColumn("recall", F.try_divide("true_pos", F.col("true_pos") + F.col("false_neg"))))


def matching_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the recommendation, its gate and the gate's two parts agree with caseworkers' marks."""
    encoder = HashingEncoder(64)
    raw = read_table(spark, data_dir, "schemes")
    pairs = marked_pairs(spark, data_dir)
    catalog = clean_catalog(raw).select("scheme_id", "combined_text", F.lower("eligibility").alias("elig_lc"),
                                        F.lower(blank_if_null("category")).alias("cat_lc"))
    # Only profiles with a decision are searched for.
    judged = read_table(spark, data_dir, "profiles").join(pairs.select("profile_id").distinct(), "profile_id", "left_semi")
    hits = profile_filter_hits(filtered_profiles(judged, build_vector_index(raw, encoder), encoder))
    recommended = hits.select("profile_id", "scheme_id").distinct().withColumn("recommended", F.lit(True))
    rated = (with_scores(pairs, catalog, encoder)
             .withColumn("on_score", F.col("score") > SCORE_THRESHOLD)
             .withColumn("on_keyword", keyword_match(F.struct("elig_lc", "cat_lc"), F.col("keywords")))
             .select("profile_id", "scheme_id", "eligible", "on_score", "on_keyword")
             .join(recommended, ["profile_id", "scheme_id"], "left"))
    return rule_accuracy(rated, {
        "score": F.col("on_score"), "keyword": F.col("on_keyword"), "gate": F.col("on_score") | F.col("on_keyword"),
        "recommended": F.coalesce("recommended", F.lit(False))})


def separation(scored: DataFrame, default: float = SCORE_THRESHOLD) -> DataFrame:
    """One row: how well ``score`` separates eligible from other pairs, and the threshold that does it best.

    Pairs are first counted per score. Scores have six decimals, so at most two million counts reach the
    window that adds them up, however many pairs there are. Sums are decimals: products of counts may
    exceed 64 bits, and gains are compared exactly.
    """
    by_score = scored.groupBy("score").agg(
        F.count_if("eligible").cast("decimal(18,0)").alias("yes"), F.count_if(~F.col("eligible")).cast("decimal(18,0)").alias("no"))
    upwards = Window.orderBy("score")
    whole = upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole_number = lambda c: c.cast("decimal(38,0)")
    sums = by_score.select("score", "yes", "no", *[
        F.sum(c).over(w).cast("decimal(18,0)").alias(f"{c}_{name}") for c in ("yes", "no") for name, w in (("to", upwards), ("all", whole))])
    # Twice the number of (eligible, ineligible) pairs that this score puts in the right order, ties half.
    ordered = whole_number(F.col("yes") * (2 * F.col("no_to") - F.col("no")))
    gain = whole_number((F.col("yes_all") - F.col("yes_to")) * F.col("no_all") - (F.col("no_all") - F.col("no_to")) * F.col("yes_all"))
    best = F.max(F.struct(gain.alias("gain"), (-F.col("score")).alias("low"), "score"))
    above = F.col("score") > default
    found = sums.agg(F.coalesce(F.sum("yes"), F.lit(0)).cast("bigint").alias("n_eligible"),
                     F.coalesce(F.sum("no"), F.lit(0)).cast("bigint").alias("n_ineligible"),
                     F.sum(ordered).cast("double").alias("ordered"), best.alias("best"),
                     F.coalesce(F.sum(F.when(above, F.col("yes"))), F.lit(0)).cast("double").alias("yes_above"),
                     F.coalesce(F.sum(F.when(above, F.col("no"))), F.lit(0)).cast("double").alias("no_above"))
    yes, no = F.col("n_eligible").cast("double"), F.col("n_ineligible").cast("double")
    measures = {"auc": F.col("ordered") / (2 * yes * no), "best_threshold": F.col("best.score"),
                "best_gain": F.col("best.gain").cast("double") / (yes * no),
                "default_gain": F.col("yes_above") / yes - F.col("no_above") / no}
    both = (yes > 0) & (no > 0)
    return found.select("n_eligible", "n_ineligible", *[F.when(both, m).alias(name) for name, m in measures.items()])


def calibrate_encoder(spark: SparkSession, data_dir: str, dimensions: tuple[int, ...] = COMPARED_DIMENSIONS) -> DataFrame:
    """Per size of the hashing encoder, how well its scores separate eligible pairs, and at which threshold."""
    pairs = marked_pairs(spark, data_dir)
    catalog = clean_catalog(read_table(spark, data_dir, "schemes")).select("scheme_id", "combined_text")
    rows = [separation(with_scores(pairs, catalog, HashingEncoder(d)).select("score", "eligible"))
            .select(F.lit(d).alias("dimension"), "*") for d in dimensions]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def predict_eligibility(spark: SparkSession, data_dir: str, cutoff: str = PREDICT_FROM) -> DataFrame:
    """The probability that each pair decided from ``cutoff`` on is eligible, learnt from earlier decisions.

    A logistic regression weighs which of the scheme's stated conditions the profile meets or fails.
    Marks from the cutoff on are never read. Without earlier marks every probability is one half.
    """
    people = read_table(spark, data_dir, "profiles").select(
        "profile_id", "occupation", "state", "income", "category", "gender", "age")
    schemes = (clean_catalog(read_table(spark, data_dir, "schemes")).select("scheme_id", "eligibility").distinct()
               .select("scheme_id", stated_conditions("eligibility").alias("stated")))
    later = F.col("decided_at") >= F.lit(cutoff).cast("timestamp_ntz")
    pairs = latest_decisions(read_table(spark, data_dir, "decisions")).select(
        "profile_id", "scheme_id", later.alias("later"), F.when(~later, F.col("eligible").cast("double")).alias("label"))
    features = condition_features()
    cases = join_small(pairs.where("later OR label IS NOT NULL").join(people, "profile_id"), materialize(schemes, "conditions"), "scheme_id")
    cases = materialize(cases.select("profile_id", "scheme_id", "later", "label", *features), "cases")
    names = cases.columns[4:]
    cases = VectorAssembler(inputCols=names, outputCol="features").transform(cases)
    known, asked = cases.where("NOT later"), cases.where("later")
    if known.isEmpty():
        return asked.select("profile_id", "scheme_id", F.lit(0.5).alias("p_eligible"))
    model = LogisticRegression(regParam=1e-3, standardization=False).fit(known)
    return model.transform(asked).select("profile_id", "scheme_id", vector_to_array("probability")[1].alias("p_eligible"))


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

def _pair_scores_sql(dim: int) -> str:
    """CTEs of the marked pairs with their scores for one size of the encoder."""
    return f"""
marked_{dim} AS (
  SELECT d.profile_id, d.scheme_id, d.eligible, p.qf, p.kws
  FROM (SELECT * FROM decisions QUALIFY row_number() OVER (
          PARTITION BY profile_id, scheme_id ORDER BY decided_at DESC, decision_id DESC) = 1) d
  JOIN people p ON p.pk = d.profile_id
  WHERE d.eligible IS NOT NULL AND d.scheme_id IN (SELECT scheme_id FROM clean)),
one_{dim} AS (SELECT scheme_id, any_value(combined_text) AS combined_text, any_value(eligibility) AS eligibility,
                     any_value(category) AS category FROM clean GROUP BY scheme_id),
asked_{dim} AS ({hashed_terms_sql(f'(SELECT DISTINCT qf FROM marked_{dim})', 'qf', 'qf', dim)}),
offered_{dim} AS ({hashed_terms_sql(f'one_{dim}', 'scheme_id', 'combined_text', dim)}),
dots_{dim} AS (
  SELECT m.profile_id, m.scheme_id, sum(a.v * o.v)::DOUBLE AS dot
  FROM marked_{dim} m JOIN asked_{dim} a ON a.key = m.qf JOIN offered_{dim} o ON o.key = m.scheme_id AND o.b = a.b
  GROUP BY ALL),
scores_{dim} AS (
  SELECT m.*, lower(coalesce(s.eligibility, '')) AS elig, lower(coalesce(s.category, '')) AS cat,
         coalesce(round(d.dot / (sqrt((SELECT sum(v * v) FROM asked_{dim} WHERE key = m.qf)::DOUBLE)
                                 * sqrt((SELECT sum(v * v) FROM offered_{dim} WHERE key = m.scheme_id)::DOUBLE)), 6), 0) AS score
  FROM marked_{dim} m JOIN one_{dim} s USING (scheme_id) LEFT JOIN dots_{dim} d USING (profile_id, scheme_id))"""


MATCHING_ACCURACY_SQL = f"""
WITH {FILTERED_PROFILE_CTES}, {_pair_scores_sql(64)},
rated AS (
  SELECT eligible, score > 0.4 AS s, len(list_filter(kws, lambda w: contains(elig, w) OR contains(cat, w))) > 0 AS k,
         (profile_id, scheme_id) IN (SELECT (pk, scheme_id) FROM kept) AS r
  FROM scores_64),
ruled AS (SELECT eligible, unnest([{{'rule': 'score', 'pass': s}}, {{'rule': 'keyword', 'pass': k}},
                                   {{'rule': 'gate', 'pass': s OR k}}, {{'rule': 'recommended', 'pass': r}}], recursive := true) FROM rated),
counted AS (
  SELECT rule, count(*) FILTER (WHERE pass AND eligible) AS true_pos, count(*) FILTER (WHERE pass AND NOT eligible) AS false_pos,
         count(*) FILTER (WHERE NOT pass AND eligible) AS false_neg, count(*) FILTER (WHERE NOT pass AND NOT eligible) AS true_neg
  FROM ruled GROUP BY rule)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall FROM counted
"""


def _separation_sql(dim: int) -> str:
    return f"""
SELECT {dim} AS dimension, n_eligible, n_ineligible,
       (SELECT avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
        FROM scores_{dim} a, scores_{dim} b WHERE a.eligible AND NOT b.eligible) AS auc,
       best.t AS best_threshold, best.g / (n_eligible * n_ineligible) AS best_gain,
       (SELECT count(*) FILTER (WHERE eligible AND score > 0.4) / n_eligible
               - count(*) FILTER (WHERE NOT eligible AND score > 0.4) / n_ineligible FROM scores_{dim}) AS default_gain
FROM (SELECT count(*) FILTER (WHERE eligible) AS n_eligible, count(*) FILTER (WHERE NOT eligible) AS n_ineligible FROM scores_{dim}),
     LATERAL (SELECT t.score AS t, count(*) FILTER (WHERE s.eligible AND s.score > t.score) * n_ineligible
                                   - count(*) FILTER (WHERE NOT s.eligible AND s.score > t.score) * n_eligible AS g
              FROM (SELECT DISTINCT score FROM scores_{dim}) t, scores_{dim} s GROUP BY t.score ORDER BY g DESC, t LIMIT 1) best"""


CALIBRATE_ENCODER_SQL = f"""
WITH {FILTERED_PROFILE_CTES}, {_pair_scores_sql(64)}, {_pair_scores_sql(384)}
{_separation_sql(64)} UNION ALL {_separation_sql(384)}
"""
