"""A training-corpus pipeline: from a table of documents to token files.

Each stage takes the documents that the one before kept and returns the table's own columns, except for
the last, which returns each written document's place in the token stream. Null and empty texts have no
language and leave in the first stage. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.llm import decontamination, jaccard_join, language, mixture, token_files
from yojana.llm.queries import benchmark_items, source_weights
from yojana.operators.joins import join_small
from yojana.session import scratch_path
from yojana.sources.tables import materialize, read_table

#: Texts too short to be told from noise must be more like a language than this, the value of texts without any known trigram.
MIN_LANGUAGE_SCORE = 0.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language that the table's other documents are in."""
    guess = language.identify(language.learn_prototypes(docs), reject_noise=True)
    judged = docs.select(F.struct("*").alias("row"), guess("text").alias("guess"))
    known = (F.col("guess.lang") != language.UNDETERMINED) & (F.col("guess.score") > MIN_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one row per id."""
    groups = materialize(jaccard_join.near_duplicate_groups(docs), "near-duplicates")
    kept = join_small(docs, groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    leaks = materialize(decontamination.find_items(docs, benchmark_items(spark, sf_dir)), "leaks")
    return join_small(docs, leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their weights; repetitions are rows of their own.

    Texts stay whole, unless one is so long that its source would clearly miss its weight.
    """
    size = mixture.word_count(F.col("text")).alias("size")
    sizes = materialize(docs.select("doc_id", "source", size), "document-sizes")
    plan = mixture.round_to_documents(mixture.plan_mixture(sizes, source_weights(sizes)), sizes)
    taken = mixture.take(docs.select("doc_id", "source", "text", size, F.struct("*").alias("own")), plan)
    return mixture.repeat_documents(taken).select(F.col("own").withField("text", F.col("text")).alias("own")).select("own.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and read back where each one is."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, target)
    return token_files.read_token_files(spark, target)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
