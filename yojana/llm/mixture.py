"""Mixing sources to target weights, with a limit on how often a source may be repeated.

Targets come from capped water-filling: every source gets its weight's share of the total, no source
more than ``max_epochs`` times its own size, and what is cut off is shared out among the others by
weight until all targets are feasible. A source is then repeated as a whole as often as fits; of the
last, fractional repetition it gives a seeded sample of its documents. To meet the target to the word, a few
of these give only their first words; ``round_to_documents`` has them taken or left whole.

Null texts have no words. Documents of size 0 are never taken, nor is any document of a source whose
weight is null, zero or negative. A null source is a source of its own. Repeated rows each count, and
columns named like those in ``ADDED`` are replaced.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yojana.llm.words import slices, word_spans
from yojana.operators.joins import join_small
from yojana.sources.tables import materialize

MAX_EPOCHS = 3
SAMPLE_CELLS = 4096
#: Part of a source's target that may be missed to keep a document whole.
MAX_MISS = 0.01


def word_count(text):
    """Number of words (runs of characters other than white space) as a native expression."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The level of the water is found by aggregates over the sources, so only scalars reach the
    driver. Each step fixes the sources that the level drowns and raises it for the rest.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        full = cap <= weight * F.lit(level)
        row = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("fixed"),
                          F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open")).first()
        if row["open"] <= 0:
            break
        raised = max(level, (total - row["fixed"]) / row["open"])
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def _cell(doc_id: str, seed: int):
    return F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.lit(seed)), F.lit(SAMPLE_CELLS)).cast("int")


def _order(doc_id: str, seed: int):
    return F.xxhash64(F.lit("order"), F.col(doc_id).cast("string"), F.lit(seed))


def repetition_plan(sizes: DataFrame, targets: DataFrame, seed: int, doc_id: str = "doc_id") -> DataFrame:
    """Per source: whole repetitions, the sample cells that get one more, and the share of the last cell.

    Documents are dealt into ``SAMPLE_CELLS`` cells by a seeded hash. Cells are taken in order until
    the source's target is met; the documents of the last one give only a part of their words.
    """
    cells = sizes.groupBy("source", _cell(doc_id, seed).alias("cell")).agg(F.sum("size").alias("cell_size"))
    rest = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    plan = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
    joined = (cells.withColumn("upto", F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell")))
              .withColumnRenamed("source", "of").join(plan.withColumn("rest", rest), F.col("of").eqNullSafe(F.col("source"))))
    taken = F.col("upto") <= F.col("rest")
    return (joined.groupBy("source", "source_size", "target", "whole")
            .agg(F.coalesce(F.max(F.when(taken, F.col("cell"))), F.lit(-1)).alias("last_cell"),
                 F.min(F.when(~taken, F.struct("cell", F.try_divide(F.col("rest") - F.col("upto") + F.col("cell_size"), F.col("cell_size")).alias("share")))).alias("part")))


def plan_mixture(sizes: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, share: float = 1.0,
                 seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """The repetition plan for (doc_id, source, size) rows under (source, weight) rows.

    ``share`` is the size of the mix as a part of all sizes.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = (totals.join(weights.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source")), "left")
               .select("source", "source_size", "weight"))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    return materialize(repetition_plan(sizes, water_fill(weighed, share * total, max_epochs), seed, doc_id), "mixture-plan")


def round_to_documents(plan: DataFrame, sizes: DataFrame, seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """The plan with the documents of each source's last cell taken or left whole, in seeded order.

    The document that reaches the target is taken if this misses the target by less than leaving it. It is
    cut only where both miss the target by more than ``MAX_MISS`` of it.
    """
    last = plan.where("part IS NOT NULL").select(F.col("source").alias("of"), "target", "part.*")
    own = sizes.where("size > 0").select("source", "size", _cell(doc_id, seed).alias("own_cell"), _order(doc_id, seed).alias("order"))
    own = join_small(own, last, F.col("source").eqNullSafe(F.col("of")) & (F.col("own_cell") == F.col("cell")), "inner")
    source = Window.partitionBy("of")
    wanted = F.col("share") * F.sum("size").over(source) - F.sum("size").over(source.orderBy("order")) + F.col("size")
    turns = own.groupBy("of", "target", "share", "order").agg(F.sum("size").alias("size")).withColumn("wanted", wanted)
    miss = F.least(F.col("wanted"), F.col("size") - F.col("wanted"))
    cut = miss > F.greatest(F.lit(MAX_MISS) * F.col("target"), F.lit(0.0))
    edges = turns.groupBy("of").agg(
        F.max(F.when(~cut & (F.col("wanted") >= F.col("size") / 2), F.col("order"))).alias("last_order"),
        F.min(F.when(cut, F.struct("order", (F.col("wanted") / F.col("size")).alias("share")))).alias("cut"))
    return materialize(plan.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "whole-documents-plan")


ADDED = ("source_size", "target", "copies", "part_words")


def take(docs: DataFrame, plan: DataFrame, seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """Add source_size, target, ``copies`` (whole repetitions) and ``part_words`` (words of one more, cut copy).

    ``docs`` has the columns ``source`` and ``size``. The plan has one row per source. It is
    broadcast when measured to be small; else Spark splits the hot sources of the join.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED]).alias("row"))
    rows = join_small(own, plan, F.col("row.source").eqNullSafe(F.col("source")), "left")
    cell, size = _cell(f"row.{doc_id}", seed), F.col("row.size")
    in_part, once_more, share = cell == F.col("part.cell"), cell <= F.col("last_cell"), F.col("part.share")
    if "last_order" in plan.columns:
        order = _order(f"row.{doc_id}", seed)
        once_more |= F.coalesce(in_part & (order <= F.col("last_order")), F.lit(False))
        in_part, share = in_part & (order == F.col("cut.order")), F.col("cut.share")
    part = F.when(in_part, F.floor(size * share)).otherwise(0)
    whole = F.when(size > 0, F.col("whole") + once_more.cast("int")).otherwise(0)
    return rows.select("row.*", "source_size", "target", F.coalesce(whole, F.lit(0)).cast("int").alias("copies"),
                       F.coalesce(part, F.lit(0)).cast("long").alias("part_words"))


@F.arrow_udf(T.StringType())
def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """The start of each text up to the end of its n-th word."""
    out: list[str] = []
    wanted = counts.fill_null(0).to_pylist()
    for row, end, data, offsets in slices(texts):
        _, ends, before = word_spans(data, offsets)
        for i in range(end - row):
            last = min(before[i] + wanted[row + i], before[i + 1])
            stop = ends[last - 1] if last > before[i] else offsets[i]
            out.append(data[offsets[i]:stop].tobytes().decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def repeat_documents(taken: DataFrame) -> DataFrame:
    """One row per repetition of each document; the last may hold only the document's first words."""
    copies = F.sequence(F.lit(1), F.col("copies") + F.when(F.col("part_words") > 0, 1).otherwise(0))
    text = F.when(F.col("copy") <= F.col("copies"), F.col("text")).otherwise(F.col("cut"))
    return (taken.where("copies > 0 OR part_words > 0")
            .withColumn("cut", first_words(F.when(F.col("part_words") > 0, F.col("text")), "part_words"))
            .withColumn("copy", F.explode(copies)).withColumn("text", text)
            .drop("copies", "part_words", "copy", "cut"))
