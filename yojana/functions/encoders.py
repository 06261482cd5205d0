"""Text encoders and the batched, on-cluster embedding step.

An encoder turns a pandas Series of texts into a float32 matrix. ``embed`` runs it as an iterator
Arrow UDF, so each Python worker builds the encoder once and encodes whole Arrow batches.

``HashingEncoder`` is feature hashing (Weinberger et al., ICML 2009): lower-case the text, take the
maximal runs of Unicode letters, marks and digits as tokens, hash each token's UTF-8 bytes with
MD5, use the first 8 hex digits modulo the dimension as the bucket and the ninth hex digit for the
sign (+1 for 0-7, -1 otherwise), and sum signs per bucket. It measures word overlap, not meaning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_METADATA_KEYS = ("encoder", "dim")


class HashingEncoder:
    """Signed feature hashing of word tokens into ``dim`` buckets."""

    def __init__(self, dim: int = 64):
        if dim <= 0:
            raise ValueError("dim must be positive")
        self.dim = dim
        self.name = f"hashing-md5-{dim}"
        self._pattern = None
        self._cache: dict[str, tuple[int, float]] = {}

    def _token_pattern(self):
        if self._pattern is None:
            import regex
            self._pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+")
        return self._pattern

    def _bucket_sign(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            digest = hashlib.md5(token.encode("utf-8")).hexdigest()
            hit = (int(digest[:8], 16) % self.dim, 1.0 if digest[8] in "01234567" else -1.0)
            if len(self._cache) < 1_000_000:
                self._cache[token] = hit
        return hit

    def encode(self, texts: pd.Series) -> np.ndarray:
        pattern = self._token_pattern()
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            if text is None or (isinstance(text, float) and np.isnan(text)):
                continue
            for token in pattern.findall(text.lower()):
                bucket, sign = self._bucket_sign(token)
                out[i, bucket] += sign
        return out


class SentenceModelEncoder:
    """A sentence-transformers model (``all-MiniLM-L6-v2`` gives 384 dimensions), loaded on each worker.

    The package is optional; constructing the encoder works anywhere, encoding needs the package and
    the model weights to be installed on the workers.
    """

    def __init__(self, model_name: str = "all-MiniLM-L6-v2", dim: int = 384, batch_size: int = 32):
        self.model_name, self.dim, self.batch_size = model_name, dim, batch_size
        self.name = model_name
        self._model = None

    def encode(self, texts: pd.Series) -> np.ndarray:
        if self._model is None:
            try:
                from sentence_transformers import SentenceTransformer
            except ImportError as exc:
                raise RuntimeError("sentence-transformers is not installed on this worker") from exc
            self._model = SentenceTransformer(self.model_name)
        vecs = self._model.encode(texts.fillna("").tolist(), batch_size=self.batch_size,
                                  show_progress_bar=False)
        return np.asarray(vecs, dtype=np.float32)


def embed_column(text: str | Column, encoder, batch_size: int = 1024) -> Column:
    """An ``array<float>`` column holding ``encoder``'s vector of ``text``.

    The encoder is pickled to each worker once per task and encodes ``batch_size`` texts at a time.
    The UDF is marked non-deterministic so the optimizer never duplicates it when later filters
    reference its output. The column carries the encoder's name and dimension as metadata, which
    is stored with any table written from it.
    """

    @F.pandas_udf("array<float>")
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = []
            for start in range(0, len(texts), batch_size):
                chunk = texts.iloc[start:start + batch_size]
                parts.extend(list(encoder.encode(chunk)))
            yield pd.Series(parts, index=texts.index)

    col = F.col(text) if isinstance(text, str) else text
    return _encode.asNondeterministic()(col)


def with_vector_metadata(col: Column, encoder, name: str = "embedding") -> Column:
    """Tag a vector column with the encoder that produced it."""
    return col.alias(name, metadata={"encoder": encoder.name, "dim": encoder.dim})


def vector_metadata(df: DataFrame, name: str = "embedding") -> dict:
    meta = dict(df.schema[name].metadata or {})
    return {k: meta.get(k) for k in VECTOR_METADATA_KEYS}


def check_same_encoder(index: DataFrame, encoder, name: str = "embedding") -> None:
    """Refuse to search ``index`` with vectors from a different encoder or dimension."""
    meta = vector_metadata(index, name)
    if meta["encoder"] is None:
        raise ValueError("the index carries no encoder metadata; rebuild it with build_vector_index")
    if meta["encoder"] != encoder.name or int(meta["dim"]) != encoder.dim:
        raise ValueError(f"index was built with {meta['encoder']} ({meta['dim']} dimensions); "
                         f"queries use {encoder.name} ({encoder.dim} dimensions)")


def embed(df: DataFrame, text_col: str, encoder, out_col: str = "embedding", batch_size: int = 1024) -> DataFrame:
    """Add ``out_col`` with the encoder's vector of ``text_col``; one vector per row, no chunking."""
    return df.withColumn(out_col, with_vector_metadata(embed_column(text_col, encoder, batch_size), encoder, out_col))
