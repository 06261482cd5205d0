"""Words and word shingles of whole Arrow batches of texts, as 64-bit hashes computed with NumPy.

Words are maximal runs of characters other than space and the controls 0x09-0x0D, with A-Z
lower-cased. All functions work on a slice of a batch at a time, so that the working arrays stay
small however many rows a batch has.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)[LOWER]
_LETTER[SPACE] = 0
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def release_memory() -> None:
    """Give freed memory back to the system; the allocators keep it otherwise, and workers live through many stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of about ``budget`` bytes.

    Yields first row, end row, the rows' UTF-8 bytes and their offsets in these bytes. Null texts
    have no bytes; a text longer than the budget makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + budget, side="right")) - 1)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end
    release_memory()


def powers(n: int) -> np.ndarray:
    """Odd multipliers for the positions 0..n-1 of a word."""
    if n <= len(_PLACE):
        return _PLACE
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and at the end)."""
    n = len(data)
    inner = ~SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1] | edge[1:-1]
    last[:-1] &= ~inner[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text (and at the end)."""
    starts, ends, before = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    np.minimum(place, np.int64((ends - starts).max() - 1), out=place)
    with np.errstate(over="ignore"):
        values = _LETTER[data] * powers(int((ends - starts).max()))[place]
        return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64)), before


def shingle_hashes(words: np.ndarray, before: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, in order, and the shingles before each text.

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    counts = np.diff(before)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_before = np.concatenate([[0], np.cumsum(n)])
    total = int(out_before[-1])
    at = np.arange(total) + np.repeat(before[:-1] - out_before[:-1], n)
    end = np.repeat(before[1:], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    mixed = np.zeros(total, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(size):
            mixed = mixed * _FACTOR + np.where(at + j < end, padded[at + j], np.uint64(j + 1))
    return mix(mixed), out_before


def text_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct hashes of its word shingles."""
    for _, _, data, offsets in slices(texts):
        hashes, before = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(before[:-1], before[1:]):
            yield np.unique(hashes[a:b])


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, for tables that tasks would rebuild."""
    import sys
    import types

    name = "_yojana_worker_cache"
    if name not in sys.modules:
        sys.modules[name] = types.ModuleType(name)
        sys.modules[name].entries = {}
    return sys.modules[name].entries
