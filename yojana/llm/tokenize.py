"""Token ids of whole batches of texts under a byte-level BPE vocabulary of the ``tokenizers`` library.

The library is asked once per distinct word: the text is cut into the pieces that the vocabulary never
merges across, and each worker remembers the ids of the pieces it has met. Texts with characters beyond
the scripts whose classes are checked here, and vocabularies of other kinds, go to the library whole.
"""

from __future__ import annotations

import itertools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from yojana.llm.words import mix, powers, slices, worker_cache

LETTER, NUMBER, OTHER, WHITE, END = range(5)
#: Code points below this (Latin, Greek, Cyrillic, Armenian) are classed; 0x2000-0x206F is added.
CLASSED = 0x0590
MAX_KNOWN_PIECES = 4_000_000
LEARNT_AT_ONCE = 10_000
_WHITE = {*range(9, 14), 0x20, 0x85, 0xA0, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F}


def _classes() -> np.ndarray:
    def of(point: int) -> int:
        if point in _WHITE:
            return WHITE
        return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(point))[0], OTHER)
    return np.array([of(p) if p < CLASSED or p >= 0x2000 else END for p in range(0x2070)], np.uint8)


class Pieces:
    """A worker's vocabulary with the ids of the pieces met so far, found by their hashes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        # Spark keeps all cores busy with tasks; threads in each worker would only add their own buffers.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        cut = self.library.pre_tokenizer
        self.cuts = (isinstance(cut, ByteLevel) and not cut.add_prefix_space and self.library.normalizer is None)
        self.classes = _classes()
        self.newline = self.encode(["\n"])[0]
        self.cuts = self.cuts and len(self.newline) == 1
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add the ids of new pieces, given in the order of their hashes.

        The library gets them in long texts, one piece a line; white space, which may hold line ends,
        goes piece by piece.
        """
        white = np.array([p.isspace() for p in pieces])
        lines = list(itertools.compress(pieces, ~white))
        rows = self.encode(["\n".join(lines[i:i + 200]) + "\n" for i in range(0, len(lines), 200)])
        ids = np.fromiter(itertools.chain.from_iterable(rows), np.uint32)
        stops = np.flatnonzero(ids == self.newline[0]) - np.arange(len(lines))
        self._add(hashes[~white], ids[ids != self.newline[0]], np.diff(stops, prepend=0))
        rows = self.encode(list(itertools.compress(pieces, white)))
        self._add(hashes[white], np.fromiter(itertools.chain.from_iterable(rows), np.uint32), np.array([len(r) for r in rows], np.int64))

    def _add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        if not len(hashes):
            return
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, place, counts)
        self.ids = np.concatenate([self.ids, ids])


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0]+1, ... of all runs one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def piece_starts(text: str, points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of a text begin; characters of class END are pieces of their own.

    Letters, numbers, white space and other characters form pieces; one space joins the piece after it,
    and the English endings 's 't 're 've 'm 'll 'd are pieces where nothing stands before the apostrophe.
    """
    n = len(points)
    start = np.ones(n, bool)
    start[1:] = (classes[1:] != classes[:-1]) | (classes[1:] == END)
    white = classes == WHITE
    last = np.flatnonzero(white[:-1] & ~white[1:] & (classes[1:] != END))
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    for i in np.flatnonzero((points[:-1] == 39) & start[:-1] & (classes[1:] == LETTER)):
        size = 1 if text[i + 1] in "stmd" else 2 if text[i + 1:i + 3] in ("re", "ve", "ll") else 0
        if size:
            start[i + 1] = False
            if i + 1 + size < n and classes[i + 1 + size] == LETTER:
                start[i + 1 + size] = True
    return np.flatnonzero(start)


def token_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of a batch: all ids, each text's followed by ``end_id``, and the number of ids per text."""
    cache = worker_cache()
    if ("pieces", path) not in cache:
        cache["pieces", path] = Pieces(path)
    known: Pieces = cache["pieces", path]
    for _, _, data, offsets in slices(texts, 1 << 19):
        raw = data.tobytes()
        rows = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        joined = "\n".join(rows) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        classes = known.classes[np.minimum(points, CLASSED)]
        high = points >= 0x2000
        classes[high] = known.classes[np.minimum(points[high], 0x206F)]
        odd = (points >= CLASSED) & ~(high & (points < 0x2070))
        if odd.any() or not known.cuts:
            ids = [np.array([*x, end_id], np.uint32) for x in known.encode(rows)]
            yield np.concatenate(ids), np.array([len(x) for x in ids])
            continue
        ends = np.cumsum([len(r) + 1 for r in rows]) - 1
        classes[ends] = END
        starts = piece_starts(joined, points, classes)
        sizes = np.diff(starts, append=len(points))
        place = np.arange(len(points)) - np.repeat(starts, sizes)
        with np.errstate(over="ignore"):
            hashes = mix(np.add.reduceat(mix(points.astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place], starts)
                         + sizes.astype(np.uint64))
        hashes[np.searchsorted(starts, ends)] = 0
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(known.hashes) > MAX_KNOWN_PIECES:
            known.forget()
        met = np.zeros(len(distinct), bool)
        if len(known.hashes):
            met = known.hashes[np.minimum(np.searchsorted(known.hashes, distinct), len(known.hashes) - 1)] == distinct
        met[0] = True
        new = np.flatnonzero(~met)
        for some in np.array_split(new, len(new) // LEARNT_AT_ONCE + 1) if len(new) else []:
            known.learn(distinct[some], [joined[a:a + n] for a, n in zip(starts[first[some]], sizes[first[some]])])
        found = np.searchsorted(known.hashes, distinct[1:])
        at = np.concatenate([[len(known.ids)], known.starts[found]])
        count = np.concatenate([[1], known.counts[found]])
        per_piece = count[back]
        index = runs(at[back], per_piece)
        ends_at = np.flatnonzero(index == len(known.ids))
        index[ends_at] = 0
        ids = known.ids[index] if len(known.ids) else np.zeros(len(index), np.uint32)
        ids[ends_at] = end_id
        yield ids, np.diff(ends_at + 1, prepend=0)
