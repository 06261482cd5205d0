"""Request intake jobs: collapsing client retries and validating submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.text import normalize_token
from yojana.operators import profiles as P
from yojana.operators.joins import join_small
from yojana.sources.tables import read_table

DEDUPED_COLUMNS = ["request_id", "received_at", "submitted_at", "centre_code", "mode", "profile_id", "n_copies"]


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id with the number of copies received."""
    reqs = read_table(spark, data_dir, "requests")
    return P.dedupe_requests(reqs.select(*DEDUPED_COLUMNS[:-1])).select(*DEDUPED_COLUMNS)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.validate_requests(read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "centres"))


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

DEDUPE_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(submitted_at) AS submitted_at,
       any_value(centre_code) AS centre_code, any_value(mode) AS mode, any_value(profile_id) AS profile_id,
       CAST(count(*) AS INTEGER) AS n_copies
FROM requests GROUP BY request_id
"""

# Text that is empty or only Unicode white space.
_BLANK_SQL_RE = r"^[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"

# Domain checks of the intake form, shared by the profile and request checks.
FORM_ERRORS_SQL = """
  CASE WHEN occupation IS NULL OR occupation NOT IN ('farmer', 'student', 'daily wage worker',
       'small business owner', 'unemployed', 'woman entrepreneur', 'senior citizen', 'differently abled')
       THEN 'occupation' END,
  CASE WHEN state IS NULL OR state NOT IN ('Uttar Pradesh', 'Maharashtra', 'Karnataka', 'Bihar', 'Rajasthan',
       'Tamil Nadu', 'West Bengal', 'Gujarat', 'Madhya Pradesh', 'Odisha', 'Andhra Pradesh', 'Telangana',
       'Kerala', 'Punjab', 'Haryana') THEN 'state' END,
  CASE WHEN category IS NULL OR category NOT IN ('General', 'OBC', 'SC', 'ST', 'EWS') THEN 'category' END,
  CASE WHEN age IS NOT NULL AND (age < 1 OR age > 100) THEN 'age' END,
  CASE WHEN income IS NOT NULL AND income < 0 THEN 'income' END
"""

VALIDATE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, any_value(mode) AS mode, any_value(centre_code) AS centre_code,
         any_value(occupation) AS occupation, any_value(state) AS state, any_value(category) AS category,
         any_value(age) AS age, any_value(income) AS income, any_value(query_text) AS query_text
  FROM requests GROUP BY request_id),
n AS (SELECT *, lower(trim(mode)) AS mode_norm,
             coalesce(centre_code IN (SELECT centre_code FROM centres), false) AS known,
             coalesce(lower(trim(mode)) = 'search', false) AS is_search FROM r)
SELECT request_id, mode_norm,
  list_filter([
    CASE WHEN mode_norm IS NULL OR mode_norm NOT IN ('direct', 'filtered', 'search') THEN 'mode' END,
    CASE WHEN centre_code IS NULL OR NOT known THEN 'centre' END]
    || CASE WHEN is_search THEN []::VARCHAR[] ELSE [{FORM_ERRORS_SQL}] END
    || CASE WHEN is_search AND (query_text IS NULL OR regexp_matches(query_text, '{_BLANK_SQL_RE}'))
            THEN ['query'] ELSE []::VARCHAR[] END,
    lambda e: e IS NOT NULL) AS errors
FROM n
"""


def centre_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per service centre and day: distinct requests, retried copies, and requests per mode.

    One centre may carry a large share of all requests. The per-(centre, day, request) step and the
    per-(centre, day) totals are both grouped aggregates that combine map-side, so a busy centre's
    rows are reduced in every task before any shuffle. Centres come from the lookup table
    (joined after a size check); requests with a null or unknown code are kept with null location.
    """
    reqs = read_table(spark, data_dir, "requests").select(
        "request_id", "centre_code", F.to_date("received_at").alias("day"), normalize_token("mode").alias("mode"))
    per_request = reqs.groupBy("centre_code", "day", "request_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("mode").alias("mode"))
    per_day = per_request.groupBy("centre_code", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_retry_copies"),
        F.count_if(F.col("mode") == "direct").alias("n_direct"),
        F.count_if(F.col("mode") == "filtered").alias("n_filtered"),
        F.count_if(F.col("mode") == "search").alias("n_search"),
        F.count_if(F.col("mode").isNull() | ~F.col("mode").isin(P.REQUEST_MODES)).alias("n_bad_mode"),
    )
    centres = read_table(spark, data_dir, "centres").select("centre_code", "state", "district", "kind")
    return join_small(per_day, centres, "centre_code", "left").select(
        "centre_code", "state", "district", "kind", "day", "n_requests", "n_retry_copies", "n_direct",
        "n_filtered", "n_search", "n_bad_mode")


CENTRE_LOAD_SQL = """
WITH r AS (
  SELECT centre_code, CAST(received_at AS DATE) AS day, request_id, count(*) AS copies,
         any_value(lower(trim(mode))) AS mode
  FROM requests GROUP BY centre_code, CAST(received_at AS DATE), request_id),
d AS (
  SELECT centre_code, day, count(*) AS n_requests, sum(copies) - count(*) AS n_retry_copies,
         count(*) FILTER (WHERE mode = 'direct') AS n_direct,
         count(*) FILTER (WHERE mode = 'filtered') AS n_filtered,
         count(*) FILTER (WHERE mode = 'search') AS n_search,
         count(*) FILTER (WHERE mode IS NULL OR mode NOT IN ('direct', 'filtered', 'search')) AS n_bad_mode
  FROM r GROUP BY centre_code, day)
SELECT d.centre_code, c.state, c.district, c.kind, d.day, d.n_requests, CAST(d.n_retry_copies AS BIGINT) AS n_retry_copies,
       d.n_direct, d.n_filtered, d.n_search, d.n_bad_mode
FROM d LEFT JOIN centres c ON c.centre_code = d.centre_code
"""


# A request counts as late when the client submitted it more than this many seconds before the
# server received it.
LATE_AFTER_SECONDS = 3600
# Rank accuracy of the latency percentiles (relative rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between client submission and server receipt, per client and normalised mode.

    Over distinct requests (retries once): how many there are, how many lack a client time, how
    many arrived late, and the median, 95th percentile and maximum delay in seconds. A single
    client and mode can hold a large share of all requests, so the percentiles come from a
    mergeable sketch (``percentile_approx``) that combines map-side; counts and maximum are exact.
    """
    reqs = P.dedupe_requests(read_table(spark, data_dir, "requests").select(
        "request_id", "client", "mode", "received_at", "submitted_at"), ["client", "mode", "received_at", "submitted_at"])
    delay = F.expr("timestampdiff(MICROSECOND, submitted_at, received_at)") / F.lit(1_000_000.0)
    rows = reqs.select("client", normalize_token("mode").alias("mode"), delay.alias("delay_s"))
    quantiles = F.percentile_approx("delay_s", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (rows.groupBy("client", "mode").agg(
                F.count(F.lit(1)).alias("n_requests"),
                F.count_if(F.col("delay_s").isNull()).alias("n_no_client_time"),
                F.count_if(F.col("delay_s") > LATE_AFTER_SECONDS).alias("n_late"),
                quantiles.alias("q"),
                F.max("delay_s").alias("max_delay_s"))
            .select("client", "mode", "n_requests", "n_no_client_time", "n_late",
                    F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p95_delay_s"), "max_delay_s"))
