"""Stored vectors: import from JSON text, pick the current vector per scheme, export and audit.

Choosing one row per scheme uses a grouped ``min`` over an ordering struct rather than a window, so
Spark combines map-side and a scheme with very many stored rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.functions.vectors import (
    is_number_array_text,
    is_valid_vector,
    parse_number_array,
    vector_to_json,
)

# Name of the encoder whose stored vectors are searched, and their length.
STORED_MODEL = "text-encoder-64"
STORED_DIM = 64


def parse_vectors(df: DataFrame, text_col: str = "embedding", dim: int = STORED_DIM) -> DataFrame:
    """Add ``vector`` (array<float>, null unless valid) and ``valid`` for a JSON vector column."""
    parsed = parse_number_array(text_col, "double")
    return (df.withColumn("_parsed", parsed)
              .withColumn("valid", is_valid_vector("_parsed", dim))
              .withColumn("vector", F.when(F.col("valid"), F.col("_parsed").cast("array<float>")))
              .withColumn("vector_exact", F.when(F.col("valid"), F.col("_parsed")))
              .drop("_parsed"))


def import_vectors(scheme_vectors: DataFrame, model: str = STORED_MODEL, dim: int = STORED_DIM) -> DataFrame:
    """One row per scheme: its latest row for ``model``, parsed.

    Among rows sharing the latest ``embedded_at``, a valid one wins, then the smallest embedding
    text, null text last. An older valid row never replaces a latest invalid one. Returns
    ``scheme_id, embedded_at, status ('ok'|'invalid'), embedding`` (null unless ok).
    """
    # Only the text is shuffled; the winner is parsed again afterwards.
    valid = is_valid_vector(parse_number_array("embedding", "double"), dim)
    rows = scheme_vectors.where(F.col("model") == model).select("scheme_id", "embedded_at", "embedding", valid.alias("valid"))
    # Smallest struct wins: latest time first (negated), then valid, then non-null, then smallest text.
    order = F.struct(
        F.expr("timestampdiff(MICROSECOND, embedded_at, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("neg_ts"),
        (~F.col("valid")).alias("invalid"),
        F.col("embedding").isNull().alias("no_text"),
        F.col("embedding").alias("text"),
        F.col("embedded_at").alias("embedded_at"),
    )
    best = parse_vectors(rows.groupBy("scheme_id").agg(F.min(order).alias("b")).select("scheme_id", "b.*"), "text", dim)
    return best.select(
        "scheme_id",
        "embedded_at",
        F.when(F.col("invalid"), F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
        F.col("vector").alias("embedding"),
        F.col("vector_exact").alias("embedding_exact"),
    )


def current_vectors(scheme_vectors: DataFrame, model: str = STORED_MODEL, dim: int = STORED_DIM) -> DataFrame:
    """``scheme_id, embedding`` for schemes whose current stored vector is valid.

    The vector holds the stored numbers in double precision, exactly as written, so similarity
    scores are computed from the numbers themselves rather than from a float32 copy.
    """
    return (import_vectors(scheme_vectors, model, dim)
            .where(F.col("status") == "ok")
            .select("scheme_id", F.col("embedding_exact").alias("embedding")))


def export_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``scheme_id, embedding_json``: each vector as a JSON list for exchange with other systems."""
    return vectors.select("scheme_id", vector_to_json(vector_col).alias("embedding_json"))


def import_json_vectors(df: DataFrame, json_col: str = "embedding_json", strict: bool = True,
                        dim: int = STORED_DIM) -> DataFrame:
    """Parse a JSON vector column back to ``array<float>``; with ``strict`` malformed text is an error."""
    parsed = parse_number_array(json_col, "float")
    if strict:
        parsed = F.when(is_valid_vector(parsed, dim), parsed).otherwise(
            F.raise_error(F.concat(F.lit("malformed vector: "), F.coalesce(F.col(json_col), F.lit("null")))))
    return df.withColumn("embedding", parsed)


def audit_vectors(scheme_vectors: DataFrame, schemes: DataFrame, model: str = STORED_MODEL,
                  dim: int = STORED_DIM) -> DataFrame:
    """One-row health report of a stored vector table.

    ``n_rows``; ``min_dim``/``max_dim`` over rows that parse as JSON arrays of numbers (NaN and
    Infinity literals included); ``n_invalid`` rows not parseable, of the wrong length or holding
    NaN/infinity; ``n_zero`` valid all-zero rows; ``n_duplicate_ids``; ``n_orphan_ids`` (ids absent
    from ``schemes``); ``n_other_model``.
    """
    parsed = parse_number_array("embedding", "double")
    # Flag ids absent from the catalog with a left join to its distinct ids (at most one match per
    # row, so no row is repeated); everything is then counted in one aggregate.
    known = schemes.select("scheme_id").distinct().withColumn("known", F.lit(True))
    rows = (scheme_vectors
            .select("scheme_id", "model", parsed.alias("arr"))
            .join(known, "scheme_id", "left")
            .withColumn("valid", is_valid_vector("arr", dim)))
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("arr")).cast("int").alias("min_dim"),
        F.max(F.size("arr")).cast("int").alias("max_dim"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("valid") & F.forall("arr", lambda x: x == 0)).alias("n_zero"),
        (F.count(F.lit(1)) - F.count_distinct("scheme_id")).alias("n_duplicate_ids"),
        F.count_distinct(F.when(F.col("known").isNull(), F.col("scheme_id"))).alias("n_orphan_ids"),
        F.count_if(F.coalesce(F.col("model") != model, F.lit(True))).alias("n_other_model"),
    )

__all__ = ["STORED_MODEL", "STORED_DIM", "parse_vectors", "import_vectors", "current_vectors",
           "export_vectors", "import_json_vectors", "audit_vectors", "is_number_array_text"]
