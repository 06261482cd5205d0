"""Jobs over a folder of tables: each applies one corpus operator to a whole table and returns its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yojana.llm import decontamination, jaccard_join, language, mixture, quality, repeats, secrets, simhash, token_alignment, token_files, urls
from yojana.session import scratch_path
from yojana.sources.tables import materialize, read_table

SOURCE_WEIGHTS = (5, 2, 1)


def _checksum_part(doc_id: str, parts: int):
    """Which of so many parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    stats = materialize(docs.select("doc_id", quality.text_statistics("text").alias("statistics")), "text-statistics")
    stats = stats.withColumn("held_out", _checksum_part("doc_id", 3) == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = (stats.where("NOT held_out").join(labels, "doc_id")
                .select("statistics", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")))
    model = quality.fit(labelled)
    return (stats.select("doc_id", "held_out", quality.quality_score(model)("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_weights(sizes: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in the order of their names, a null source last."""
    names = sizes.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    return names.select("source", weight.alias("weight"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, as large as the whole table."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size")), "document-sizes")
    taken = mixture.take(sizes, mixture.plan_mixture(sizes, source_weights(sizes)))
    words = (F.col("copies") * F.col("size") + F.col("part_words")).cast("long")
    return taken.select("doc_id", "size", "source_size", "target", words.alias("taken"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _checksum_part("doc_id", 4) == 2)
    guess = language.identify(language.learn_prototypes(docs.where("NOT held_out")))
    return (docs.select("doc_id", "held_out", guess("text").alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts per kind, a digest of the pattern matches, and all spans as text."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets.scan_secrets()("text").alias("found"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"), number("random"))


ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS).select("page_id", "host", "path", "rule", "verdict")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, and return each one's place, length and checksum as read back."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), target)
    return token_files.read_token_files(spark, target)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest document that near-duplicate links lead to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal digits and the smallest document that close fingerprints lead to."""
    groups = simhash.fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its linked ids are in all documents."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, question, answer) of the benchmark texts: the first two thirds of the words ask, the rest answers."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    asked = F.ceil(F.size("words") * 2 / 3).cast("int")
    return (read_table(spark, data_dir, "benchmark").where("text IS NOT NULL").select("item_id", words.alias("words"))
            .select("item_id", F.array_join(F.slice("words", 1, asked), " ").alias("question"),
                    F.array_join(F.slice("words", asked + 1, F.size("words")), " ").alias("answer")))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in each document, with their scores; clean documents have no row."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that also start elsewhere; one row per input row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    changed = repeats.remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).distinct()
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
