"""Bringing the vector table up to date after a catalog change, by encoding only texts that are new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.functions.encoders import check_same_encoder, embed, with_vector_metadata
from yojana.operators.catalog import fill_null_text
from yojana.plans.index import INDEX_COLUMNS
from yojana.sources.tables import materialize, save_table, table_exists


def refresh_vector_index(catalog: DataFrame, target: str, encoder, key: str = "slug") -> DataFrame:
    """Replace the vector table at ``target`` by that of ``catalog``, and return what became of each scheme.

    ``catalog`` is a clean catalog with one row per ``key``, which the vector table keeps beside its usual
    columns. Schemes whose search text is as stored keep their vector; their other columns are taken anew.
    The result has ``key``, ``scheme_id``, ``action`` (added, encoded, kept or removed) and the vector,
    null for removed schemes. Without a table at ``target`` every scheme is added. A table of another encoder
    or dimension is refused. The new table is written whole beside the old one before it takes its place.
    """
    spark = catalog.sparkSession
    own = fill_null_text(catalog.select(key, *[c for c in INDEX_COLUMNS if c != "embedding"]))
    if table_exists(spark, target):
        stored = spark.read.parquet(target)
        check_same_encoder(stored, encoder)
    else:
        stored = own.limit(0).withColumn("embedding", F.lit(None).cast("array<float>"))
    before = stored.select(key, F.col("scheme_id").alias("old_id"), F.col("combined_text").alias("old_text"),
                           F.col("embedding").alias("old_embedding"))
    action = (F.when(F.col("scheme_id").isNull(), "removed").when(F.col("old_id").isNull(), "added")
              .when(F.col("old_text") != F.col("combined_text"), "encoded").otherwise("kept"))
    compared = materialize(own.join(before, key, "full_outer").withColumn("action", action).drop("old_text"), "catalog-changes")
    columns = [key, *INDEX_COLUMNS[:-1], "action"]
    fresh = embed(compared.where("action IN ('added', 'encoded')"), "combined_text", encoder).select(*columns, "embedding")
    kept = compared.where("action = 'kept'").select(*columns, F.col("old_embedding").alias("embedding"))
    current = materialize(fresh.unionByName(kept), "refreshed-vectors")
    save_table(current.select(key, *INDEX_COLUMNS[:-1], with_vector_metadata(F.col("embedding"), encoder)), target)
    removed = compared.where("action = 'removed'").select(key, F.col("old_id").alias("scheme_id"), "action",
                                                          F.lit(None).cast("array<float>").alias("embedding"))
    return current.select(key, "scheme_id", "action", "embedding").unionByName(removed)
