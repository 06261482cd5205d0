"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint keeps the ``SKETCH_SIZE`` smallest hashes of a text's distinct five-word shingles,
written as base64. Fingerprints of parts merge into that of the whole, and two of them estimate
resemblance, containment and the number of distinct shingles. A text with no more shingles than
the sketch holds is kept in full, and its estimates are then exact.

Null and empty texts, and texts of white space only, have the empty fingerprint. Two empty
fingerprints resemble each other fully (1), an empty and another one not at all (0).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yojana.llm.words import text_shingles

SKETCH_SIZE = 256
HASH_BYTES = 6


def encode(hashes: np.ndarray) -> str:
    """Base64 of sorted hashes, six big-endian bytes each."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:].tobytes()).decode()


def decode(text: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text or ""), dtype=np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - HASH_BYTES:] = raw
    return wide.view(">u8").ravel().astype(np.uint64)


def merge(sketches: list[np.ndarray]) -> np.ndarray:
    """The sketch of all shingles that any of the sketched texts has."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:SKETCH_SIZE]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of either text."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge([a, b])
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def distinct_count(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    if len(a) < SKETCH_SIZE:
        return float(len(a))
    return (SKETCH_SIZE - 1) * 2.0 ** (8 * HASH_BYTES) / float(a[SKETCH_SIZE - 1])


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too."""
    if not len(a):
        return 1.0
    common = resemblance(a, b) * distinct_count(merge([a, b]))
    return min(1.0, common / distinct_count(a))


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text."""
    shift = np.uint64(64 - 8 * HASH_BYTES)
    return pa.array([encode(np.unique(h[:SKETCH_SIZE] >> shift)) for h in text_shingles(texts)], pa.string())


def _pairwise(measure):
    def over(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(decode(x), decode(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
    return over


def likeness(a, b):
    """Estimated resemblance (0 to 1) of two fingerprint columns."""
    return F.arrow_udf(_pairwise(resemblance), "double")(a, b)


def containment(a, b):
    """Estimated share (0 to 1) of the first fingerprint's shingles that the second has."""
    return F.arrow_udf(_pairwise(contained), "double")(a, b)


@F.arrow_udf(T.DoubleType())
def distinct_shingles(fingerprints: pa.Array) -> pa.Array:
    """Estimated number of distinct shingles behind each fingerprint."""
    return pa.array([distinct_count(decode(x)) for x in fingerprints.to_pylist()], pa.float64())


def merge_fingerprints(df: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint per key over all its rows.

    Every partition first merges its own rows, so a key meets at most one sketch per partition in
    the final step however many rows it has.
    """
    schema = df.select(key, F.col(column).cast("string").alias(column)).schema

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict = {}
        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept[k] = merge([kept[k], decode(text)]) if k in kept else decode(text)
        if kept:
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, batch.schema.field(0).type), pa.array([encode(v) for v in kept.values()], pa.string())],
                names=[key, column])

    part = df.select(key, F.col(column).cast("string").alias(column)).mapInArrow(within, schema)
    return part.repartition(F.col(key)).mapInArrow(within, schema)
