"""Search by meaning without a downloaded model: an encoder learnt from the catalog's own texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yojana.functions.encoders import embed
from yojana.functions.latent import learn_encoder, load_encoder, store_encoder
from yojana.functions.text import combine_text
from yojana.operators.catalog import clean_catalog
from yojana.plans.search import HIT_TEXT_COLUMNS, SEARCH_K, semantic_search
from yojana.session import table_path
from yojana.sources.tables import materialize, read_table, spread

SUBJECT_FIELDS = ("scheme_name", "eligibility", "benefits")


def subject_texts(raw_catalog: DataFrame) -> DataFrame:
    """``scheme_id, text``: what each clean scheme says about itself, copies of a row once."""
    own = clean_catalog(raw_catalog).select("scheme_id", *SUBJECT_FIELDS).distinct()
    return own.select("scheme_id", combine_text(*SUBJECT_FIELDS).alias("text"))


def encode_by_subject(raw_catalog: DataFrame, target: str, dim: int = 64) -> DataFrame:
    """``scheme_id, embedding``: learn an encoder from the catalog, store it at ``target`` and encode every scheme with it."""
    spark = raw_catalog.sparkSession
    texts = materialize(subject_texts(raw_catalog), "subject-texts")
    store_encoder(spark, learn_encoder(texts, dim=dim), target)
    return embed(spread(texts), "text", load_encoder(spark, target)).select("scheme_id", "embedding")


def learn_text_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector per scheme that places schemes on one subject close together; topics and tags are not used."""
    return encode_by_subject(read_table(spark, data_dir, "schemes"), table_path(spark, "text-encoder"))


def search_requests_by_subject(spark: SparkSession, data_dir: str, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` schemes closest in subject to each search request, its text encoded with the stored encoder."""
    schemes, target = read_table(spark, data_dir, "schemes"), table_path(spark, "text-encoder")
    index = materialize(encode_by_subject(schemes, target), "subject-index")
    payload = clean_catalog(schemes).select("scheme_id", *HIT_TEXT_COLUMNS).distinct()
    return semantic_search(read_table(spark, data_dir, "requests"), index, load_encoder(spark, target), k, payload=payload)
