"""A trie of conversations: every distinct beginning as a node, and what sharing it would save.

A turn's id is a fixed number of bytes made from its role and text, so a conversation is a byte string and
equal beginnings are equal prefixes.

* Equal conversations are one key with a count from the start, so copies cost nothing further.
* Spark sorts the keys into ranges, and each task grows an adaptive radix tree over its own: nodes hold their
  branches in a layout that grows with their number, and bytes without a branch are skipped as one path. Only
  depths at the end of a whole turn become nodes of the trie.
* A node that lies on the way to a task's first or last key can go on in the neighbouring task. Its share is
  written aside, and one last tree over these few keys, two for every task, adds the shares up. However many
  conversations begin alike, they are spread over as many tasks as their keys need.

Turns are ordered by ``turn``, null first, and by id where that is equal. A null role or text counts as empty.
Repeated rows are turns of their own. Rows without a conversation id are left out. An empty table gives no rows,
not even the root. Columns other than the four named are ignored. The ids of a conversation have to fit in
one row, at ``ID_BYTES`` a turn.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.operators.joins import join_small
from yojana.sources.tables import materialize

ID_BYTES = 16
#: Turns whose tree a task grows, about.
TASK_TURNS = 500_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
#: Beside finished nodes: the name of a node above that other tasks share, the names that tasks gave a shared
#: node, and the shares of nodes on the way to a key.
GROWN = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, above long, names array<long>, key binary, shares string")


def turn_id(role, text):
    """A turn's id: ``ID_BYTES`` bytes in hexadecimal digits, from its role and text with nulls as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Branches:
    """A tree node: the bytes skipped to reach it, its branches by byte, and the value of the key that ends here.

    Up to ``FEW`` branches are a sorted list of bytes; beyond, all 256 bytes have a place of their own.
    """

    FEW = 48
    __slots__ = ("skipped", "bytes", "below", "value")

    def __init__(self, skipped: bytes, value=None):
        self.skipped, self.value = skipped, value
        self.bytes, self.below = bytearray(), []

    def find(self, byte: int):
        if self.bytes is None:
            return self.below[byte]
        at = bisect_left(self.bytes, byte)
        return self.below[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Branches) -> None:
        if self.bytes is None:
            self.below[byte] = node
            return
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.below[at] = node
        elif len(self.bytes) < self.FEW:
            self.bytes.insert(at, byte)
            self.below.insert(at, node)
        else:
            every = [None] * 256
            for own, other in zip(self.bytes, self.below):
                every[own] = other
            every[byte] = node
            self.bytes, self.below = None, every

    def branches(self) -> list[Branches]:
        return [b for b in self.below if b is not None]


def insert(root: Branches, key: bytes, value) -> None:
    """Add a key, which ends in whole turns and is not in the tree yet."""
    node, at = root, 0
    while at < len(key):
        below = node.find(key[at])
        if below is None:
            node.put(key[at], Branches(key[at:], value))
            return
        skipped = below.skipped
        if key.startswith(skipped, at):
            node, at = below, at + len(skipped)
            continue
        same = next((i for i, (a, b) in enumerate(zip(skipped, key[at:at + len(skipped)])) if a != b), len(key) - at)
        fork = Branches(skipped[:same])
        below.skipped = skipped[same:]
        fork.put(below.skipped[0], below)
        node.put(key[at], fork)
        node, at = fork, at + same
    node.value = value


def walk(root: Branches) -> Iterator[tuple[bytes, int, tuple]]:
    """The keys in order with their values, each with the number of bytes that it shares with the key before."""
    stack = [(root, b"", 0)]
    while stack:
        node, key, shared = stack.pop()
        if node.value is not None:
            yield key, shared, node.value
            shared = len(key)
        for i, below in reversed(list(enumerate(node.branches()))):
            stack.append((below, key + below.skipped, len(key) if i else shared))


class Node:
    """A trie node while its subtree is visited; all but its words add up over the tasks that share it."""

    def __init__(self, words: int):
        self.words, self.conv, self.ends, self.names, self.waiting = words, None, NO_ENDS, [], []
        self.n = self.children = self.leaves = self.saved = 0

    def add(self, conv: int, n: int, children: int = 0, leaves: int = 0, saved: int = 0) -> None:
        self.conv = conv if self.conv is None else min(conv, self.conv)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def finish(self, depth: int, above: Node | None) -> Iterator[tuple]:
        """The rows of its children, now that its smallest member is known; its own waits with the node above."""
        self.leaves += not self.children
        self.saved += (self.n - 1) * self.words
        row = (self.conv, depth, None, self.n, self.children, self.leaves, self.saved, self.ends, None, self.names or None, None, None)
        if above:
            above.add(self.conv, self.n, 1, self.leaves, self.saved)
            above.waiting.append(row)
        else:
            yield row
        yield from ((*r[:2], self.conv, *r[3:]) for r in self.waiting)

    def share(self) -> list | None:
        return [self.conv, self.n, self.children, self.leaves, self.saved, self.ends] if self.conv is not None else None


def grow(keys: Iterator[tuple[bytes, list[int], dict[int, list]]], whole: bool) -> Iterator[tuple]:
    """Rows of ``GROWN`` from keys with the words of their turns and the shares of nodes on their way, by depth.

    Unless the keys are the ``whole`` trie, nodes on the way to the first and the last key are written as shares.
    """
    root = Branches(b"")
    for key, words, shares in keys:
        insert(root, key, (words, shares))
    path, aside, first, common = [], {}, None, -1  # common: depth down to which the path is that of the first key

    def put_aside(key: bytes, words: list[int], nodes: dict[int, Node]) -> Iterator[tuple]:
        for depth, node in nodes.items():
            yield from ((*r[:8], node.conv, *r[9:]) for r in node.waiting)
        shares = {depth: node.share() for depth, node in nodes.items() if node.conv is not None}
        yield *[None] * 10, key, json.dumps([words, shares])

    for key, shared, (words, shares) in walk(root):
        if first is None:
            first, common, path = (key, words), -1 if whole else len(words), [Node(0)]
            shared = len(key)
        while len(path) - 1 > shared // ID_BYTES:
            node, depth = path.pop(), len(path)
            if depth <= common:
                aside[depth] = node
            else:
                yield from node.finish(depth, path[-1])
        common = min(common, shared // ID_BYTES)
        path += map(Node, words[len(path) - 1:])
        for depth, (conv, n, children, leaves, saved, ends) in shares.items():
            node = path[int(depth)]
            node.add(conv, n, children, leaves, saved)
            node.names.append(conv)
            node.ends = ends if ends != NO_ENDS else node.ends
    if first is None:
        return
    if not whole:
        if aside:
            yield from put_aside(*first, aside)
        yield from put_aside(key, words, dict(enumerate(path)))
        return
    while path:
        node = path.pop()
        yield from node.finish(len(path), path[-1] if path else None)


def _batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in GROWN.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.string()]
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=names)


def grow_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of a task's (ids, words, conv_id, n, ends_sha256) rows."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return _batches(grow(((ids, words, {len(words): [conv, n, 0, 0, 0, ends]}) for ids, words, conv, n, ends in rows), whole=False))


def grow_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of the (key, shares) rows that all tasks wrote aside."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return _batches(grow(((key, *json.loads(shares)) for key, shares in rows), whole=True))


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, ends_sha256) from (name, conv_id) rows in order: the digest of each name's ids, joined by commas."""
    name, digest = None, None
    for batch in batches:
        done = []
        for own, members in groupby(zip(*[c.to_pylist() for c in batch.columns]), key=lambda r: r[0]):
            written = ",".join(str(conv) for _, conv in members).encode()
            if own == name:
                digest.update(b"," + written)
                continue
            if name is not None:
                done.append((name, digest.hexdigest()))
            name, digest = own, hashlib.sha256(written)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], names=["name", "ends_sha256"])


def conversation_keys(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(ids, words, conv_id, n, ends_sha256) of each distinct conversation."""
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"), word_count(F.col("text")).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    if members is not None:
        rows = rows.unionByName(members.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).alias("t")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ids = F.unhex(F.array_join("t.id", ""))
    convs = materialize(ordered.select("conv_id", ids.alias("ids"), F.col("t.words").alias("words"), F.md5(ids).alias("name")), "conversations")
    keys = convs.groupBy("name", "ids").agg(F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    ends = (convs.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInArrow(digest_members, "name string, ends_sha256 string"))
    return materialize(keys.join(ends, "name").select("ids", "words", "conv_id", "n", "ends_sha256"), "conversation-keys")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in (conv_id, turn, role, text) rows.

    A node is named by its smallest member and its depth in turns. It has the number of its members and children,
    of childless nodes in its subtree, the words saved there if every node's last turn were stored once, and a
    digest of the conversations that end at it. ``members`` lists conversations that may have no turns.
    """
    keys = conversation_keys(turns, members)
    total = keys.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = max(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // task_turns)
    grown = materialize(keys.repartitionByRange(parts, "ids").mapInArrow(grow_own, GROWN), "trie-parts")
    shared = materialize(grown.where("key IS NOT NULL").select("key", "shares").repartition(1).mapInArrow(grow_shared, GROWN), "trie-top")
    names = shared.select(F.explode("names").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent")).distinct()
    own = grown.where("key IS NULL")
    below = join_small(own.where("above IS NOT NULL").drop("parent_conv_id"), names, ["above", "depth"]).withColumnRenamed("parent", "parent_conv_id")
    return own.where("above IS NULL").select(*COLUMNS).unionByName(below.select(*COLUMNS)).unionByName(shared.select(*COLUMNS))
