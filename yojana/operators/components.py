"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.sources.tables import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node of ``edges`` with the smallest node that it is connected to.

    Large-star and small-star steps in turn hang each node's neighbours below the smallest one, so the
    number of rounds grows with the logarithm of the longest path. Each round's edges are written to
    the shared folder, never gathered in one place. Edges with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).distinct()
    stars = materialize(ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct())
        stars = materialize(small, "edges")
        now = tuple(stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    found = stars.select(F.col("u").alias("of"), "v")
    return nodes.join(found, F.col("node") == F.col("of"), "left").select("node", F.coalesce("v", "node").alias("component"))
