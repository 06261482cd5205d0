"""Near-duplicate documents: an exact Jaccard join on word shingles, reduced to its connected groups.

Two texts link when their sets of distinct five-word shingles have a Jaccard similarity of 0.75 or more.

* Equal sets are one node from the start, so copies cost nothing further.
* Every shingle is counted over all distinct sets. At most a quarter of a set can be missing from a
  linked one, so a set with more shingles of its own than that links to nothing and is done.
* The others are put in one order, rare shingles first. A set's prefix is long enough that two linked
  sets must share a signature in their prefixes: a rare shingle alone, or a combination of two frequent
  shingles of the same class. Alone, frequent ones would bring together all texts with a common line.
* The sets that share a signature meet in the group of the smallest of them. There every set is
  compared with that pivot, and only those that do not link to it with all others. The group yields a
  spanning forest of its links, not its pairs. Groups beyond ``GROUP_SHINGLES`` are split into parts that
  each hold the pivot; what did not link to it then visits every part.

Null texts and texts without words have no shingles and link to nothing, not even to each other. A text
of fewer than five words has its whole sequence as its only shingle. Repeated rows link to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.llm.words import mix, text_shingles
from yojana.operators.components import connected_components
from yojana.sources.tables import materialize

#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles of at least this many sets match in combinations of two.
FREQUENT = 32
CLASSES = 32
GROUP_SHINGLES = 4_000_000
_TURN = np.uint64(0xD6E8FEB86659FD93)


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit name of a set of shingle hashes; equal sets have equal names."""
    with np.errstate(over="ignore"):
        return int(mix(mix(shingles ^ _TURN).sum(dtype=np.uint64) + np.uint64(len(shingles))) >> np.uint64(1))


def class_counts(n: int) -> set[int]:
    """Into how many classes a set of ``n`` shingles deals its frequent ones, once for each size that a linked set may have.

    Large sets use more classes, so that the combinations within them grow with the set and not with its square.
    """
    sizes = n * PERCENT // 100, -(-n * 100 // PERCENT)
    steps = [max(0, (size // 256).bit_length() - 1) // 2 for size in sizes]
    return {CLASSES * 4**step for step in range(steps[0], steps[1] + 1)}


def signatures(shared: np.ndarray, frequent: np.ndarray, need: int, n: int) -> np.ndarray:
    """The signatures of a set of ``n`` shingles from those that other sets have too, in the common order.

    ``need`` is how many of these the prefix must hold, not counting the first of every class of
    frequent shingles, from which a match needs two. A set too small for such a prefix adds its
    frequent shingles alone.
    """
    rare, rest = shared[~frequent], shared[frequent]
    short = need - len(rare)
    if short <= 0:
        return rare[:need]
    found, alone = [rare], rest[:0]
    for classes in class_counts(n):
        kinds = mix(rest) % np.uint64(classes)
        counted = np.ones(len(rest), np.int64)
        counted[np.unique(kinds, return_index=True)[1]] = 0
        end = int(np.searchsorted(np.cumsum(counted), short)) + 1
        if end > len(rest):
            alone = mix(rest[:short] ^ _TURN)
        order = np.argsort(kinds[:end], kind="stable")
        kind, own = kinds[order], rest[order]
        for gap in range(1, len(own)):
            pair = np.flatnonzero(kind[gap:] == kind[:-gap])
            if not len(pair):
                break
            with np.errstate(over="ignore"):
                found.append(mix(own[pair] * _TURN + own[pair + gap]))
    return np.unique(np.concatenate([*found, alone]))


def name_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, set_id, n): the name and size of every document's shingle set; no name for empty sets."""
    @F.arrow_udf("set_id long, n long")
    def name(texts: pa.Array) -> pa.Array:
        found = [(set_id(s) if len(s) else None, len(s)) for s in text_shingles(texts)]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["set_id", "n"])
    return docs.select(doc_id, name(text).alias("of")).select(doc_id, "of.*")


def _dealt(part: np.ndarray, parts: int, owner: np.ndarray, values: list[np.ndarray], names: np.ndarray, sizes: np.ndarray) -> Iterator[list]:
    """Rows (part, cells): values by receiving part, with the names, sizes and numbers of values of their sets."""
    order = np.lexsort((owner, part))
    part, owner = part[order], owner[order]
    edges = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edges)):
        own = slice(edges[p], edges[p + 1])
        used, counts = np.unique(owner[own], return_counts=True)
        cells = [*[v[order[own]] for v in values], names[used], sizes[used].astype(np.int32), counts.astype(np.int32)]
        yield [int(p), *[c.tobytes() for c in cells]]


def _cells(batches: Iterator[pa.RecordBatch], kinds: tuple) -> Iterator[list]:
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            yield [row[0], *[np.frombuffer(x, k) for x, k in zip(row[1:], kinds)]]


def _rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(len(names))], names=names)


def linkable_sets(docs: DataFrame, text: str) -> DataFrame:
    """(set_id, n, shingles, signs): the sets that may link, with their shingles that other sets have too.

    Shingles are dealt by value to be counted, and those of several sets go back to their sets. They
    travel in arrays, one per batch and receiving partition, as 32 bits beside the partition's number.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(s): s for s in text_shingles(batch.column(0)) if len(s)}
            if sets:
                sizes, every = np.array([len(s) for s in sets.values()]), np.concatenate(list(sets.values()))
                low = (every // np.uint64(parts)).astype(np.uint32)
                owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
                yield _rows(list(_dealt((every % np.uint64(parts)).astype(np.int32), parts, owner, [low], np.array(list(sets)), sizes)),
                            ["part", "low", "names", "sizes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list] = {}
        for part, *cells in _cells(batches, (np.uint32, np.int64, np.int32, np.int32)):
            by_part.setdefault(part, []).append(cells)
        for here, rows in by_part.items():
            low = np.concatenate([r[0] for r in rows])
            name, size = [np.concatenate([np.repeat(r[k], r[3]) for r in rows]) for k in (1, 2)]
            order = np.argsort(low)
            low = low[order]
            again = np.zeros(len(low), bool)
            again[1:] = low[1:] == low[:-1]
            again[:-1] |= again[1:]
            low, order = low[again], order[again]
            name, size = name[order], size[order]
            order = np.lexsort((name, low))
            low, name, size = low[order], name[order], size[order]
            fresh = np.ones(len(low), bool)
            fresh[1:] = (low[1:] != low[:-1]) | (name[1:] != name[:-1])
            low, name, size = low[fresh], name[fresh], size[fresh]
            _, back, df = np.unique(low, return_inverse=True, return_counts=True)
            df = df[back]
            low, name, size, df = low[df > 1], name[df > 1], size[df > 1], df[df > 1]
            names, first, owner = np.unique(name, return_index=True, return_inverse=True)
            if len(names):
                rarity = np.log2(df).astype(np.uint8)
                rows = _dealt((names % parts).astype(np.int32)[owner], parts, owner, [low, rarity], names, size[first])
                yield _rows([[r[0], np.int32(here).tobytes(), *r[1:]] for r in rows],
                            ["part", "source", "low", "rarity", "names", "sizes", "counts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_cells(batches, (np.int32, np.uint32, np.uint8, np.int64, np.int32, np.int32)))
        if not rows:
            return
        shingle = np.concatenate([r[2].astype(np.uint64) * np.uint64(parts) + np.uint64(r[1][0]) for r in rows])
        rarity = np.concatenate([r[3] for r in rows])
        name, size = [np.concatenate([np.repeat(r[k], r[6]) for r in rows]) for k in (4, 5)]
        del rows
        order = np.lexsort((shingle, rarity, name))
        shingle, rarity, name, size = shingle[order], rarity[order], name[order], size[order]
        starts = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        ends = np.append(starts[1:], len(name))
        need = size[starts] * (100 - PERCENT) // 100 + 1 - (size[starts] - (ends - starts))
        for at in np.array_split(np.flatnonzero(need > 0), max(1, np.count_nonzero(need > 0) // 1000)):
            cells = [(int(name[starts[i]]), int(size[starts[i]]), np.sort(shingle[starts[i]:ends[i]]).tobytes(),
                      signatures(shingle[starts[i]:ends[i]], 2 ** rarity[starts[i]:ends[i]].astype(int) >= FREQUENT, int(need[i]),
                                 int(size[starts[i]])).tobytes())
                     for i in at]
            yield pa.RecordBatch.from_arrays([pa.array([c[k] for c in cells], kind) for k, kind in
                                              enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                             names=["set_id", "n", "shingles", "signs"])

    counts = docs.select(text).mapInArrow(deal, "part int, low binary, names binary, sizes binary, counts binary").repartition(parts, "part")
    back = counts.mapInArrow(count, "part int, source binary, low binary, rarity binary, names binary, sizes binary, counts binary")
    return back.repartition(parts, "part").mapInArrow(choose, "set_id long, n long, shingles binary, signs binary").dropDuplicates(["set_id"])


def shared_signatures(sets: DataFrame) -> DataFrame:
    """(pivot, set_id, n): the sets that share a signature, by the smallest set that has it."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [np.frombuffer(x, np.uint64) for x in batch.column(2).to_pylist()]
            if signs:
                owner, every = np.repeat(np.arange(len(signs)), [len(x) for x in signs]), np.concatenate(signs)
                names, sizes = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
                yield _rows(list(_dealt((mix(every) % np.uint64(parts)).astype(np.int32), parts, owner, [every], names, sizes)),
                            ["part", "signs", "names", "sizes", "counts"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs, names, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for _, own, name, size, counts in _cells(batches, (np.uint64, np.int64, np.int32, np.int32)):
            signs.append(own)
            names.append(np.repeat(name, counts))
            sizes.append(np.repeat(size, counts))
        sign, name, size = np.concatenate(signs), np.concatenate(names), np.concatenate(sizes).astype(np.int64)
        order = np.lexsort((name, sign))
        sign, name, size = sign[order], name[order], size[order]
        fresh = np.ones(len(sign), bool)
        fresh[1:] = (sign[1:] != sign[:-1]) | (name[1:] != name[:-1])
        sign, name, size = sign[fresh], name[fresh], size[fresh]
        starts = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]])) if len(sign) else np.zeros(0, int)
        counts = np.diff(starts, append=len(sign))
        low, high = np.minimum.reduceat(size, starts) if len(starts) else size, np.maximum.reduceat(size, starts) if len(starts) else size
        useful = (counts > 2) | ((counts == 2) & (100 * low >= PERCENT * high))
        keep = np.repeat(useful, counts)
        pivot, name, size = np.repeat(name[starts], counts)[keep], name[keep], size[keep]
        order = np.lexsort((name, pivot))
        pivot, name, size = pivot[order], name[order], size[order]
        fresh = np.ones(len(pivot), bool)
        fresh[1:] = (pivot[1:] != pivot[:-1]) | (name[1:] != name[:-1])
        for a in range(0, int(fresh.sum()), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[fresh][a:a + 50_000]) for x in (pivot, name, size)], names=["pivot", "set_id", "n"])

    chunks = sets.select("set_id", "n", "signs").mapInArrow(sign, "part int, signs binary, names binary, sizes binary, counts binary")
    return chunks.repartition(parts, "part").mapInArrow(meet, "pivot long, set_id long, n long").distinct()


def spanning_links(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], probes: list[int] | None) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect whatever the links among these sets connect, and the sets not linked to the first.

    ``sizes`` are those of the whole sets; ``sets`` may leave out shingles that no other set has. Without ``probes`` the first set is compared with all, then each that is not connected to it. With
    them, only the links of the probes are sought.
    """
    ends = np.cumsum([len(s) for s in sets])
    starts = np.concatenate([[0], ends[:-1]])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    marks = np.zeros(int(tokens.max()) + 1, np.uint8)
    links = []
    for i in range(len(sets)) if probes is None else probes:
        if probes is None and i and group[i] == group[0]:
            continue
        own = tokens[starts[i]:ends[i]]
        marks[own] = 1
        both = np.add.reduceat(marks[tokens], starts, dtype=np.int64)
        marks[own] = 0
        for j in np.flatnonzero(100 * both >= PERCENT * (sizes + sizes[i] - both)):
            if group[j] != group[i]:
                links.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return links, [int(names[i]) for i in range(len(sets)) if group[i] != group[0]]


def compare_groups(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """(a, b, pivot, left): links between sets, and rows with ``left`` for sets not linked to their pivot.

    ``visits`` has rows (set_id, pivot, part, probe); each brings a set's shingles to a part of the
    pivot's group.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(key, rows):
            rows.sort(key=lambda r: (r["set_id"] != key[0], r["set_id"]))
            probes = [i for i, r in enumerate(rows) if r["probe"]]
            links, left = spanning_links(np.array([r["set_id"] for r in rows]), np.array([r["n"] for r in rows]),
                                         [np.frombuffer(r["shingles"], np.uint64) for r in rows], probes or None)
            left = [] if probes else left
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in links] + [None] * len(left), pa.int64()), pa.array([b for _, b in links] + [None] * len(left), pa.int64()),
                 pa.array([key[0]] * (len(links) + len(left)), pa.int64()), pa.array([None] * len(links) + left, pa.int64())],
                names=["a", "b", "pivot", "left"])
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["pivot"], row["part"]) != key:
                    if len(rows) > 1:
                        yield solve(key, rows)
                    key, rows = (row["pivot"], row["part"]), []
                rows.append(row)
        if len(rows) > 1:
            yield solve(key, rows)

    sent = visits.join(sets.select("set_id", "n", "shingles"), "set_id").select("pivot", "part", "probe", "set_id", "n", "shingles")
    return sent.repartition("pivot", "part").sortWithinPartitions("pivot", "part").mapInArrow(
        compare, "a long, b long, pivot long, left long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id that links lead to."""
    owners = materialize(name_sets(docs, doc_id, text), "shingle-sets")
    sets = materialize(linkable_sets(docs, text), "linkable-sets")
    shared = materialize(shared_signatures(sets), "shared-signatures")
    parts = shared.groupBy("pivot").agg(F.ceil(F.sum("n") / group_shingles).cast("int").alias("parts"))
    placed = materialize(shared.join(parts, "pivot"), "signature-groups")
    some = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    visits = placed.select("set_id", "pivot", F.lit(False).alias("probe"),
                           F.explode(F.when(F.col("set_id") == F.col("pivot"), everywhere).otherwise(F.array(some))).alias("part"))
    found = materialize(compare_groups(sets, visits), "links")
    links = found.where("a IS NOT NULL").select("a", "b")
    left = (found.where("left IS NOT NULL").select("pivot", F.col("left").alias("set_id"))
            .join(parts.where("parts > 1"), "pivot").select("pivot", "set_id", F.lit(True).alias("probe")))
    if not left.isEmpty():
        again = placed.join(left.select("pivot").distinct(), "pivot").join(left, ["pivot", "set_id"], "left")
        probe = F.coalesce("probe", F.lit(False))
        visits = again.select("set_id", "pivot", probe.alias("probe"),
                              F.explode(F.when(probe, everywhere).otherwise(F.array(some))).alias("part"))
        links = links.union(compare_groups(sets, visits).where("a IS NOT NULL").select("a", "b"))

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    names = owners.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(doc_id).alias(doc_id))
    rooted = names.join(roots, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = rooted.groupBy("component").agg(F.min(doc_id).alias("component_id"))
    named = rooted.join(least, "component").select("set_id", "component_id")
    return (owners.join(named, "set_id", "left")
            .select(doc_id, F.col("n").alias("n_shingles"), F.coalesce("component_id", doc_id).alias("component_id")))
