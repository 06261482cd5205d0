"""Telling registered profiles about schemes that a catalog drop has newly listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yojana.functions.encoders import HashingEncoder
from yojana.operators.catalog import REQUIRED_COLUMNS
from yojana.operators.joins import join_small
from yojana.plans.index import build_vector_index
from yojana.plans.recommend import filtered_profiles, profile_filter_hits
from yojana.sources.landing import catalog_records, parse_catalog_files, with_choice
from yojana.sources.tables import materialize, read_table

# Records that one landing file may hold in the numbering of new schemes.
_RECORDS_PER_FILE = 1 << 40


def new_schemes(records: DataFrame, files: DataFrame, schemes: DataFrame) -> DataFrame:
    """Complete landing records whose slug the catalog lacks, one per slug (the latest file's last record).

    Records without a slug are all new. Winners are chosen by their keys alone, so no text is compared
    or shuffled for it.
    """
    complete = records.dropna(subset=list(REQUIRED_COLUMNS)).join(schemes.select("slug").distinct(), "slug", "left_anti")
    dated = join_small(complete.where("slug IS NOT NULL").select("slug", "file_id", "record_no"),
                       files.select("file_id", "modified_at"), "file_id")
    latest = (dated.groupBy("slug").agg(F.max(F.struct("modified_at", "file_id", "record_no")).alias("last"))
              .select("last.file_id", "last.record_no"))
    named = complete.where("slug IS NOT NULL").join(latest, ["file_id", "record_no"], "left_semi")
    return named.unionByName(complete.where("slug IS NULL"))


def alert_new_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's recommended schemes that are new in the landing folder, with their place among all
    its recommendations. Retrieval and gate are those of the filtered recommendation, over the catalog
    and the new schemes together."""
    files, schemes = read_table(spark, data_dir, "catalog_files"), read_table(spark, data_dir, "schemes")
    records = materialize(catalog_records(parse_catalog_files(with_choice(files).where("chosen"))), "landing-catalog")
    fresh = new_schemes(records, files, schemes)
    # Equal scores rank by key: catalog ids, moved below zero, come before new schemes in file order.
    # The window holds one row per landing file.
    places = files.select("file_id", F.row_number().over(Window.orderBy("file_id")).cast("bigint").alias("place"))
    fresh = materialize(join_small(fresh, places, "file_id")
                        .withColumn("scheme_id", F.col("place") * _RECORDS_PER_FILE + F.col("record_no")), "new-schemes")
    known = schemes.withColumn("scheme_id", F.col("scheme_id") + F.lit(-(1 << 63)))
    together = known.unionByName(fresh.select(known.columns))
    encoder = HashingEncoder(64)
    hits = profile_filter_hits(filtered_profiles(read_table(spark, data_dir, "profiles"), build_vector_index(together, encoder), encoder))
    source = fresh.select("scheme_id", "file_id", "record_no")
    return join_small(hits.where("scheme_id >= 0"), source, "scheme_id").select(
        "profile_id", "rank", "file_id", "record_no", "scheme_name", "score")
