"""Token-id files: documents in id order as word-aligned Simple-8b blocks in Parquet.

The top four bits of a 64-bit word select how many ids it holds and in how many bits each; an id that
needs more than 60 bits is an escape, kept whole in a list of its own. Ids are cut into blocks of
``BLOCK`` and the place of each block's first word is stored, so blocks decode independently and all at
once. A row of a file is a run of documents with their lengths, words, block places and escapes.

The files are written by Spark to any store it can write to, ordered by document id within and across
them. Null texts count as empty: they hold the end id only. Repeated documents are kept, side by side.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yojana.llm.tokenize import token_ids

END_ID = 2
BLOCK = 256
#: Ids a word and bits an id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
FILE_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<int>, words binary, blocks binary, escapes binary"


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs, 61 for more than 60."""
    if len(ids) and ids.max() < 2**53:
        exponents = ids.astype(np.float64).view(np.uint64) >> np.uint64(52)
        return np.maximum(exponents.astype(np.int16) - 1022, 0).astype(np.uint8)
    return np.searchsorted(2 ** np.arange(61, dtype=np.uint64), ids, side="right").astype(np.uint8)


def _room(widths: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs most ids from there on."""
    n = len(widths)
    widest, reach = np.concatenate([widths, np.zeros(64, np.uint8)]), 1  # of so many ids from each position on
    best = np.full(n, ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        further = int(COUNTS[selector]) - reach  # no count is over twice the one before
        widest = np.maximum(widest, np.concatenate([widest[further:], np.zeros(further, np.uint8)]))
        reach += further
        np.copyto(best, np.uint8(selector), where=widest[:n] <= BITS[selector])
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each block's first word, and escapes of unsigned 64-bit ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    selectors = _room(_widths(ids))
    size = np.append(COUNTS, [0, 1])[selectors]
    at = np.arange(0, n, BLOCK)
    stop = np.minimum(at + BLOCK, n)
    first = np.zeros(n, bool)
    while len(at):
        first[at] = True
        at = at + size[at]
        going = at < stop
        at, stop = at[going], stop[going]
    starts = np.flatnonzero(first)
    own = selectors[starts].astype(np.uint64)
    words = own << np.uint64(60)
    filled = np.minimum(np.diff(starts, append=n), size[starts])
    for selector, (count, bits) in enumerate(zip(COUNTS, BITS)):
        rows = np.flatnonzero(own == selector)
        for j in range(count if len(rows) else 0):
            rows = rows[filled[rows] > j]
            words[rows] |= ids[starts[rows] + j] << np.uint64(j * bits)
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)).astype(np.uint32), ids[starts[own == ESCAPE]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The n ids that ``pack`` was given."""
    if not n:
        return np.zeros(0, np.uint64)
    own = (words >> np.uint64(60)).astype(np.int64)
    size = np.append(COUNTS, [0, 1])[own]
    upto = np.cumsum(size) - size
    block = np.zeros(len(words), np.int64)
    block[blocks[1:]] = 1
    block = np.cumsum(block)
    at = upto - upto[blocks][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, n)
    ids = np.zeros(n, np.uint64)
    for selector, (count, bits) in enumerate(zip(COUNTS, BITS)):
        rows = np.flatnonzero(own == selector)
        mask = np.uint64((1 << int(bits)) - 1)
        for j in range(count if len(rows) else 0):
            rows = rows[at[rows] + j < stop[rows]]
            ids[at[rows] + j] = (words[rows] >> np.uint64(j * bits)) & mask
    ids[at[own == ESCAPE]] = escapes
    return ids


def write_token_files(docs: DataFrame, target: str, tokenizer: str | None = None, end_id: int = END_ID,
                      partitions: int | None = None) -> None:
    """Encode (doc_id, text) rows and write them to the folder ``target`` in ascending id order.

    ``tokenizer`` is the path of a tokenizer file that every worker can read; the default is
    ``byte_bpe_50k.json`` in the folder that the variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            names, row = batch.column(0), 0
            for ids, lengths in token_ids(batch.column(1), path, end_id):
                packed = [x.tobytes() for x in pack(ids)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                    pa.array([names[row:row + len(lengths)].to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int32())), *[pa.array([x], pa.binary()) for x in packed],
                ], names=["shard", "start", "doc_ids", "lengths", "words", "blocks", "escapes"])
                row += len(lengths)
                start += len(ids)

    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(target)


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document: its place in the id stream and a checksum.

    Rows know their place in their file. One row per file, with the ids before it, is broadcast.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(source)
    shards = files.groupBy("shard").agg(
        F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"),
        F.min(F.struct("start", F.get("doc_ids", 0).alias("first")))["first"].alias("first"))
    upto = F.sum("n").over(Window.orderBy(F.col("first").asc_nulls_first(), "shard"))
    before = shards.select("shard", (upto - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32),
                             np.frombuffer(row["escapes"], np.uint64), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.join(F.broadcast(before), "shard")
            .select("doc_ids", "lengths", "words", "blocks", "escapes", (F.col("before") + F.col("start")).alias("start"))
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
