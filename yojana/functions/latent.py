"""A text encoder learnt from the texts it will search, by latent semantic analysis.

Words that occur in the same texts get similar vectors, so texts on one subject lie close together even where they
share few words. Words are hashed into a fixed number of buckets, which bounds the encoder however many words there
are. The leading directions of the weighted word counts are found by subspace iteration: each pass reads all texts
on Spark and brings back one small matrix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.sources.tables import load_table, materialize, save_table, spread

BUCKETS = 1 << 13
PASSES = 5
SPARE = 8             # further directions that are followed, so that the last ones asked for settle too
_POSTINGS = 1 << 15   # word counts multiplied at once


class WordBuckets:
    """Texts as distinct hashed words with damped counts; letter case does not matter."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self._known: dict[str, int] = {}
        self._pattern = None

    def _bucket(self, word: str) -> int:
        at = self._known.get(word)
        if at is None:
            at = int.from_bytes(hashlib.md5(word.encode("utf-8")).digest()[:8], "little") % self.buckets
            if len(self._known) < 1_000_000:
                self._known[word] = at
        return at

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets in ascending order, and one plus the logarithm of each one's count."""
        if self._pattern is None:
            import regex
            self._pattern = regex.compile(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*")
        words = self._pattern.findall(text.upper().casefold()) if isinstance(text, str) else []
        found, counts = np.unique(np.array([self._bucket(w) for w in words], np.int32), return_counts=True)
        return found, 1 + np.log(counts)


class LatentEncoder:
    """The sum of the vectors of a text's words, at length 1; a text without known words has zeros."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.dim = self.vectors.shape[1]
        self.name = f"latent-{hashlib.md5(self.vectors.tobytes()).hexdigest()[:12]}-{self.dim}"
        self._words = WordBuckets(len(self.vectors))

    def encode(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), self.dim))
        for i, text in enumerate(texts):
            found, weights = self._words.count(text)
            out[i] = weights @ self.vectors[found].astype(np.float64)
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, length, out=np.zeros_like(out), where=length > 0).astype(np.float32)


def _times_own_transpose(counted: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The product of the words' co-occurrence matrix with ``basis``, summed over all texts at length 1."""
    width = basis.shape[1]
    names = [f"v{i}" for i in range(width)]
    shared = counted.sparkSession.sparkContext.broadcast((idf, basis))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of, basis = shared.value
        total = np.zeros_like(basis)
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            bucket, weight = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (0, 1))
            ends, start = np.cumsum(sizes), 0
            while start < len(sizes):
                before = ends[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(ends, before + _POSTINGS, side="right")))
                own = slice(before, ends[stop - 1])
                text = np.repeat(np.arange(stop - start), sizes[start:stop])
                at, w = bucket[own], weight[own] * weight_of[bucket[own]]
                length = np.sqrt(np.bincount(text, w * w, stop - start))
                w = np.divide(w, length[text], out=np.zeros_like(w), where=length[text] > 0)
                first = np.cumsum(sizes[start:stop]) - sizes[start:stop]
                sums = np.add.reduceat(basis[at] * w[:, None], first)
                order = np.argsort(at, kind="stable")
                held, edges = np.unique(at[order], return_index=True)
                total[held] += np.add.reduceat((sums[text] * w[:, None])[order], edges)
                start = stop
        held = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), *[pa.array(total[held, i]) for i in range(width)]], names=["bucket", *names])

    sums = (counted.mapInArrow(multiply, "bucket int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    shared.unpersist()
    out = np.zeros_like(basis)
    out[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
    return out


def learn_encoder(texts: DataFrame, text: str = "text", dim: int = 64, buckets: int = BUCKETS, passes: int = PASSES) -> LatentEncoder:
    """Learn ``dim`` directions from every row of ``texts``. Only matrices of ``buckets`` rows reach the driver.

    Null texts and texts without letters or digits teach nothing; without any text, all vectors are zero.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordBuckets(buckets)
        for batch in batches:
            found = [words.count(t) for t in batch.column(0).to_pylist()]
            found = [f for f in found if len(f[0])]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float64()))],
                                             names=["words", "weights"])

    counted = materialize(spread(texts.select(text)).mapInArrow(count, "words array<int>, weights array<double>"), "hashed-words")
    held = counted.select(F.explode("words").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toPandas()
    idf = np.zeros(buckets)
    idf[held["bucket"].to_numpy(np.int64)] = np.log((1 + counted.count()) / held["n"].to_numpy(np.float64))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((buckets, dim + SPARE)))[0]
    for _ in range(passes - 1):
        basis = np.linalg.qr(_times_own_transpose(counted, idf, basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ _times_own_transpose(counted, idf, basis))
    leading = np.argsort(-strength)[:dim]
    return LatentEncoder(idf[:, None] * (basis @ turn[:, leading]) * np.sqrt(np.maximum(strength[leading], 0)))


def store_encoder(spark: SparkSession, encoder: LatentEncoder, target: str) -> None:
    """Write the encoder as a table of one vector per bucket, replacing the one at ``target``."""
    # Plain Python numbers, which every session accepts whatever its Arrow settings are.
    rows = list(enumerate(encoder.vectors.tolist()))
    save_table(spark.createDataFrame(rows, "bucket int, vector array<float>").coalesce(1), target)


def load_encoder(spark: SparkSession, target: str) -> LatentEncoder:
    """Read an encoder that ``store_encoder`` wrote; it encodes exactly as the stored one."""
    rows = load_table(spark, target, produced_by="store_encoder").toPandas().sort_values("bucket")
    return LatentEncoder(np.stack(rows["vector"].to_list()))
