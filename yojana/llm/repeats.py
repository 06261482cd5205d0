"""Removing passages that stand elsewhere too: byte strings of a given length that start at two places.

This is sampled fingerprint matching (winnowing): hashes of strings of half the length, at sampled positions,
select the passages that may be repeated, and hashes of the full length decide. No repeat is missed, and only
a hash collision could add one. Sorting all positions, as for a suffix array, would move many times the text.

1. Of all half-length strings in a passage, the one with the smallest hash stands for it. Neighbouring
   passages share theirs, so a few hundredths of the positions are enough. Those whose hash is unique
   are dropped with all passages they stand for.
2. Stretches that are equal as a whole are repeated as a whole. Only where stretches with the same
   half-length string differ are their passages ranked at full length, one copy of each stretch.

Matches never cross texts, but may overlap within one. Null texts are empty; texts shorter than the
length are left alone. Ids must tell different texts apart; exactly repeated rows count as repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.llm.words import mix, slices, worker_cache
from yojana.sources.tables import materialize

MIN_BYTES = 200
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_PLACE_BITS = np.uint64(28)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    cache = worker_cache()
    if len(cache.get(("powers", base), ())) < n:
        with np.errstate(over="ignore"):
            cache["powers", base] = np.cumprod(np.full(2 * n, base, np.uint64)) * np.uint64(pow(int(base), -1, 2**64))
    return cache["powers", base][:n]


class Hasher:
    """Hashes of any substrings of some bytes, from sums over their starts."""

    def __init__(self, data: np.ndarray):
        with np.errstate(over="ignore"):
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data)))])
        self.back = _powers(_INVERSE, len(data) + 1)

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size] + np.uint64(size))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(text, start, count, rank, whole): neighbouring passages with the same smallest half-length string.

    ``start`` is the first one's place in the text, ``rank`` the half-length string's hash, ``whole``
    that of all the bytes the passages cover.
    """
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    half = size // 2
    hasher = Hasher(data)
    ranks = hasher.all(half)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    chosen = (sliding_minimum((ranks & ~low) | np.arange(len(ranks), dtype=np.uint64), size - half + 1) & low).astype(np.int64)
    room = np.maximum(np.diff(offsets) - size + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    place = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room) + offsets[text]
    chosen = chosen[place]
    new = np.ones(len(text), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(text))
    text, start = text[first], place[first]
    return text, start - offsets[text], count, ranks[chosen[first]], hasher.at(start, start + count + size - 1)


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cells of so many values each, as bytes."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _gathered(batches: Iterator[pa.RecordBatch], kinds: tuple) -> list[np.ndarray]:
    """The binary cells of a partition's rows, after the first column, as one array per column."""
    cells: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for batch in batches:
        for column, kind, into in zip(batch.columns[1:], kinds, cells):
            into += [np.frombuffer(x, kind) for x in column.to_pylist()]
    return [np.concatenate(c) for c in cells]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places from each start on, so many each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def repeated_stretches(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(doc_id, start, count, rank, repeated, open): stretches that are repeated, and those to rank at full length."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in slices(batch.column(1), 4 << 20):
                own, start, count, ranks, whole = stretches(data, offsets, size)
                part = (mix(ranks) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                counts = np.bincount(part, minlength=parts)
                cells = [_binary(x[order], counts) for x in
                         (ranks, whole, ids[row + own].astype(np.int64), start.astype(np.int32), count.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *cells],
                                                 names=["part", "ranks", "whole", "ids", "start", "count"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, whole, ids, start, count = _gathered(batches, (np.uint64, np.uint64, np.int64, np.int32, np.int32))
        order = np.lexsort((whole, ranks))
        ranks, whole = ranks[order], whole[order]
        new_rank, new_whole = np.ones(len(order), bool), np.ones(len(order), bool)
        new_rank[1:] = ranks[1:] != ranks[:-1]
        new_whole[1:] = new_rank[1:] | (whole[1:] != whole[:-1])
        same = np.cumsum(new_whole) - 1
        group = np.cumsum(new_rank) - 1
        repeated = np.bincount(same)[same] > 1 if len(same) else same
        still_open = new_whole & (np.bincount(group, new_whole)[group] > 1) if len(same) else new_whole
        kept = np.flatnonzero(repeated | still_open)
        for a in range(0, len(kept), 100_000):
            own = kept[a:a + 100_000]
            at = order[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(start[at]), pa.array(count[at]), pa.array(ranks[own].view(np.int64)),
                 pa.array(repeated[own]), pa.array(still_open[own])], names=[doc_id, "start", "count", "rank", "repeated", "open"])

    dealt = docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        rank, "part int, ranks binary, whole binary, ids binary, start binary, count binary")
    return dealt.repartition(parts, "part").mapInArrow(meet, f"{doc_id} long, start int, count int, rank long, repeated boolean, open boolean")


def repeated_passages(found: DataFrame, doc_id: str, size: int) -> DataFrame:
    """(doc_id, start, count): runs of passages in open stretches that stand elsewhere too.

    Equal passages lie in stretches of one rank, so a stretch is dealt as a whole.
    """
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            lengths, every = pc.list_value_length(runs).to_numpy(zero_copy_only=False), runs.flatten()
            row_of = np.repeat(np.arange(len(runs)), lengths)
            start, count, ranks = [every.field(k).to_numpy(zero_copy_only=False) for k in ("start", "count", "rank")]
            for row, end, data, offsets in slices(batch.column(1)):
                own = slice(*np.searchsorted(row_of, [row, end]))
                part = (mix(ranks[own].view(np.uint64)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                texts, starts, counts = [x[own][order] for x in (row_of, start.astype(np.int64), count.astype(np.int64))]
                places = _ranges(starts + offsets[texts - row], counts)
                stretches_of, passages_of = [np.bincount(part, w, minlength=parts).astype(np.int64) for w in (None, count[own])]
                cells = [(Hasher(data).at(places, places + size), passages_of), (ids[texts].astype(np.int64), stretches_of),
                         (starts.astype(np.int32), stretches_of), (counts.astype(np.int32), stretches_of)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *[_binary(*c) for c in cells]],
                                                 names=["part", "ranks", "ids", "start", "count"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, ids, start, count = _gathered(batches, (np.uint64, np.int64, np.int32, np.int32))
        _, back, n = np.unique(ranks, return_inverse=True, return_counts=True)
        again = n[back] > 1
        own = np.repeat(np.arange(len(ids)), count)
        first, last = again.copy(), again.copy()
        first[1:] &= ~again[:-1] | (own[1:] != own[:-1])
        last[:-1] &= ~again[1:] | (own[1:] != own[:-1])
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        start = start[own[first]] + first - (np.cumsum(count) - count)[own[first]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[own[first]]), pa.array(start.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                                         names=[doc_id, "start", "count"])

    dealt = (found.select(doc_id, "text", F.filter("runs", lambda r: r["open"]).alias("runs")).where(F.size("runs") > 0)
             .mapInArrow(rank, "part int, ranks binary, ids binary, start binary, count binary"))
    return dealt.repartition(parts, "part").mapInArrow(meet, f"{doc_id} long, start int, count int")


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) of the texts that lose something.

    ``kept`` is what remains, as bytes: a passage may begin or end within a character.
    """
    runs = (repeated_stretches(docs, doc_id, text, size).groupBy(doc_id)
            .agg(F.collect_list(F.struct("start", "count", "rank", "repeated", "open")).alias("runs")))
    found = materialize(docs.select(F.col(doc_id).cast("long").alias(doc_id), F.col(text).alias("text")).join(runs, doc_id), "repeated-stretches")
    more = repeated_passages(found, doc_id, size).groupBy(doc_id).agg(F.collect_list(F.struct("start", "count")).alias("more"))
    whole = F.transform(F.filter("runs", lambda r: r["repeated"]), lambda r: F.struct(r["start"], r["count"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, rows = batch.column(0), batch.column(2), []
            for row, end, data, offsets in slices(batch.column(1)):
                for i in range(row, end):
                    if not len(places[i]):
                        continue
                    own = data[offsets[i - row]:offsets[i - row + 1]]
                    start, count = [places[i].values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
                    depth = np.bincount(start, minlength=len(own) + 1) - np.bincount(start + count + size - 1, minlength=len(own) + 1)
                    gone = np.cumsum(depth[:len(own)]) > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                    rows.append((ids[i].as_py(), own[~gone].tobytes(), int(gone.sum()), spans))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                              enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                                             names=[doc_id, "kept", "n_removed", "n_spans"])

    return (found.join(more, doc_id, "left").select(doc_id, "text", F.concat(whole, F.coalesce("more", F.array())).alias("places"))
            .mapInArrow(cut, f"{doc_id} long, kept binary, n_removed long, n_spans long"))
