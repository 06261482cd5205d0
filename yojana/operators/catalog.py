"""Cleaning the raw scheme catalog into the table that is indexed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.functions.text import combine_text

# The catalog's text columns in output order; ``category`` is the raw ``schemeCategory``.
CATALOG_TEXT_COLUMNS = ["scheme_name", "category", "level", "details", "eligibility",
                        "benefits", "application", "documents"]
REQUIRED_COLUMNS = ("scheme_name", "eligibility")
# Fields joined, in this order, into the text that is embedded and searched.
COMBINED_FIELDS = ("scheme_name", "category", "eligibility", "benefits")


def project_catalog(raw: DataFrame, id_col: str = "scheme_id") -> DataFrame:
    """Keep the record id and the eight text columns, renaming ``schemeCategory`` to ``category``."""
    return raw.select(
        F.col(id_col).alias("scheme_id"),
        "scheme_name",
        F.col("schemeCategory").alias("category"),
        "level", "details", "eligibility", "benefits", "application", "documents",
    )


def drop_incomplete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any required column; blank strings count as present."""
    return df.dropna(subset=list(required))


def add_combined_text(df: DataFrame, fields=COMBINED_FIELDS, out: str = "combined_text") -> DataFrame:
    return df.withColumn(out, combine_text(*fields))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Project, drop rows lacking name or eligibility, and add ``combined_text``.

    Text is copied unchanged; exact repeated rows are all kept. Nulls are not filled here, so the
    combined text skips them instead of adding empty separators.
    """
    return add_combined_text(drop_incomplete(project_catalog(raw)))


def fill_null_text(df: DataFrame) -> DataFrame:
    """Turn every null string into ''; runs after ``combined_text`` is built."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna("", subset=string_cols)
