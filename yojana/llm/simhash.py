"""Near-duplicate documents by SimHash fingerprints, compared within vantage-point trees.

A text's fingerprint has 64 bits, each the majority vote of the same bit in the hashes of its four-word
shingles, repeats included. Texts link when their fingerprints differ in at most ``NEAR`` bits, and linked
texts form groups.

* Equal fingerprints are one entry from the start, so copies cost nothing further.
* Fingerprints are dealt to shards by Spark. When the bits are cut into ``NEAR`` + k blocks, two close
  fingerprints agree in at least k of them, so a shard for every choice of k blocks brings each close pair
  together. The number of blocks follows from the number of fingerprints, which keeps the shards small, and the
  fingerprints of shards that still grow beyond ``SHARD_ROWS`` are dealt anew by finer blocks.
* All shards of a task grow their vantage-point trees at once, level by level: the first entry of each is
  compared with the others, which links its neighbours. Entries within a radius go to one branch, the others to
  the second, and those of the second that the triangle inequality leaves within reach visit the first too.
  The radius is the one that leaves the fewest comparisons; where none saves any, the shard stays whole.
* Entries that already hang below one vantage point are not linked again, so a group of thousands of close
  fingerprints yields few more links than members.

Null texts and texts without words have the fingerprint zero, which links like any other. Fewer than four
words are one shingle. Repeated rows have equal fingerprints and share a group. Columns beyond the two that
are named are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from yojana.llm.words import slices
from yojana.operators.components import connected_components
from yojana.operators.joins import join_small
from yojana.sources.tables import materialize

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link at this many differing bits or fewer.
NEAR = 4
#: Entries that a shard of unrelated fingerprints has on average, at most. Finer blocks triple or double the rows
#: to shuffle, which costs more than comparing this many.
USUAL_ROWS = 256
#: Shards with more entries look for a radius that saves comparisons.
SPLIT_ROWS = 64
#: Shards with more entries are dealt again, by up to ``MOST_BLOCKS`` blocks.
SHARD_ROWS = 20_000
MOST_BLOCKS = 10
TASK_ROWS = 2_000_000


def text_fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text over its lower-cased words (A-Z only), as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        own = map(slice, starts[at:min(n, at + (1 << 16))].tolist(), ends[at + size - 1:].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, own), repeat(SEED)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, its 64 bits as a signed number."""
    found = []
    for _, _, data, offsets in slices(texts):
        raw = data.tobytes()
        found += [text_fingerprint(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def views(blocks: int) -> list[int]:
    """Bit masks that keep all choices of ``blocks - NEAR`` blocks, as signed numbers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(own) for own in combinations(parts, blocks - NEAR)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def enough_blocks(n: int) -> int:
    """The fewest blocks whose shards hold ``USUAL_ROWS`` of n unrelated fingerprints, or the most allowed."""
    return next((b for b in range(NEAR + 1, MOST_BLOCKS) if n >> (64 * (b - NEAR) // b) < USUAL_ROWS), MOST_BLOCKS)


def deal(codes: DataFrame, blocks: int) -> DataFrame:
    """(shard, code): each fingerprint in a shard for every view."""
    shards = [F.xxhash64(F.lit(blocks), F.lit(i), F.col("code").bitwiseAND(F.lit(mask))) for i, mask in enumerate(views(blocks))]
    return codes.select(F.explode(F.array(*shards)).alias("shard"), "code")


def close_links(shard: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all entries of a shard which chains of close entries connect.

    ``shard`` is sorted; ``code`` holds unsigned fingerprints. Each turn removes one vantage point a shard.
    """
    above = code
    found = [(code[:0], code[:0])]
    while True:
        sizes = np.diff(np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])), append=len(shard)) if len(shard) else np.zeros(0, int)
        keep = np.repeat(sizes > 1, sizes)
        if not keep.any():
            return tuple(np.concatenate(side) for side in zip(*found))
        code, above, sizes = code[keep], above[keep], sizes[sizes > 1]
        first, tree = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        distance = np.bitwise_count(code ^ code[first][tree])
        linked = np.flatnonzero((distance <= NEAR) & (above != above[first][tree]))
        found.append((code[linked], code[first][tree[linked]]))
        above = above.copy()
        above[linked] = above[first][tree[linked]]
        rest = np.ones(len(code), bool)
        rest[first] = False
        code, above, distance, tree = code[rest], above[rest], distance[rest].astype(np.int64), tree[rest]
        shard = tree
        large = np.flatnonzero(sizes > SPLIT_ROWS)
        if not len(large):
            continue
        place = np.full(len(sizes), -1)
        place[large] = np.arange(len(large))
        own = np.flatnonzero(place[tree] >= 0)
        upto = np.bincount(place[tree[own]] * 65 + distance[own], minlength=65 * len(large)).reshape(-1, 65).cumsum(axis=1)
        inner, outer = upto[:, NEAR:], upto[:, -1:] - upto[:, :-NEAR]
        work = inner ** 2 + outer ** 2
        radius = np.full(len(sizes), 64)
        best = work.argmin(axis=1)
        saves = work[np.arange(len(large)), best] < 0.9 * upto[:, -1] ** 2
        radius[large[saves]] = best[saves]
        inside, outside = np.flatnonzero(distance <= radius[tree] + NEAR), np.flatnonzero(distance > radius[tree])
        shard = np.concatenate([2 * tree[inside], 2 * tree[outside] + 1])
        order = np.argsort(shard, kind="stable")
        at = np.concatenate([inside, outside])[order]
        shard, code, above = shard[order], code[at], above[at]


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) links within the shards of a task, whose rows come sorted by shard."""
    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        found = close_links(rows[0], rows[1].view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        if len(held[0]) > TASK_ROWS // 8:
            done = np.searchsorted(held[0], held[0][-1])
            yield links([h[:done] for h in held])
            held = [h[done:] for h in held]
    yield links(held)


def close_fingerprints(codes: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(a, b): links that connect whatever close pairs connect in a table of distinct fingerprints ``code``."""
    n = codes.count()
    blocks = enough_blocks(n)
    dealt, settled = deal(codes, blocks), []
    while blocks < MOST_BLOCKS:
        large = dealt.groupBy("shard").count().where(F.col("count") > shard_rows).select("shard")
        large = materialize(large, "large-shards")
        if large.isEmpty():
            break
        settled.append(join_small(dealt, large, "shard", "left_anti"))
        blocks = min(blocks + 2, MOST_BLOCKS)
        crowded = materialize(join_small(dealt, large, "shard", "left_semi").select("code").distinct(), "crowded-simhashes")
        dealt = deal(crowded, blocks)
    for rows in settled:
        dealt = dealt.unionByName(rows)
    usual = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, n * len(views(enough_blocks(n))) // TASK_ROWS)
    return (dealt.repartition(parts, "shard").sortWithinPartitions("shard")
            .mapInArrow(search_shards, "a long, b long").distinct())


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, code, component_id): each document's fingerprint and the smallest id that links lead to."""
    marked = materialize(docs.select(F.col(doc_id), fingerprint(text).alias("code")), "simhashes")
    codes = materialize(marked.groupBy("code").agg(F.min(doc_id).alias("least")), "distinct-simhashes")
    links = materialize(close_fingerprints(codes.select("code")), "simhash-links")
    rooted = (codes.join(connected_components(links).withColumnRenamed("node", "code"), "code", "left")
              .withColumn("component", F.coalesce("component", "code")))
    least = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(least, "component").select("code", "component_id"), "simhash-groups")
    return join_small(marked, named, "code").select(doc_id, "code", F.coalesce("component_id", F.col(doc_id)).alias("component_id"))
