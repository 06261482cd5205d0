"""Benchmark decontamination: find test items inside training documents.

Test items form a BM25 index of their words; impacts are divided by the score that the item gives
itself, so that a passage holding all its words scores 1. Every document is cut into overlapping
passages, long enough to hold any item whole, and each passage is a query. As in block-max WAND, the
largest impact of every word in each block of items bounds what a passage can score there, and only
blocks that may reach the threshold are scored. This is done for thousands of passages at a time.
All items above the threshold are then verified: enough of the question's and of the answer's word
triples must stand in the passage. A question or an answer of one or two words must stand there whole.

Items of fewer than ``MIN_ITEM_WORDS`` words share too much with ordinary prose to be found by parts of them.
They are found where the question's words and then the answer's follow one another in the document.

Case does not count, nor does punctuation around the words of what must stand whole. Items without words are left
out. Null and empty documents hold no items. Equal items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.llm.words import shingle_hashes, slices, word_hashes, word_spans
from yojana.sources.tables import materialize

THRESHOLD = 0.6
MIN_OVERLAP = 0.5
MIN_ITEM_WORDS = 8
TRIPLE = 3
BLOCKS = 64
ITEMS_PER_INDEX = 20_000
BYTES_PER_INDEX = 8 << 20
_K1, _B = 1.2, 0.75
_PUNCTUATION = np.array([ord(c) for c in ".,;:!?\"'()[]{}*_…«»“”‘’„।"], np.uint32)


def bare_word_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of every word in order without the punctuation around it; words of punctuation alone stay as they are."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts, ends, _ = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64)
    marks = np.isin(points, _PUNCTUATION)[np.cumsum((data & 0xC0) != 0x80) - 1]
    solid = np.append(np.flatnonzero(~marks), len(data))
    first, last = solid[np.searchsorted(solid, starts)], solid[np.searchsorted(solid, ends) - 1] + 1
    bare = first < ends
    change = np.zeros(len(data) + 1, np.int8)
    change[np.where(bare, first, starts)] += 1
    change[np.where(bare, last, ends)] -= 1
    return word_hashes(np.where(np.cumsum(change[:-1]) > 0, data, np.uint8(32)), offsets)[0]


class ItemStatistics(NamedTuple):
    """Figures over all items that are searched by their words; ``holding`` counts the items that hold each of ``words``."""

    n_items: int
    mean_length: float
    longest: int
    words: np.ndarray
    holding: np.ndarray


class ItemIndex:
    """An inverted index of (item_id, question, answer) rows with block maxima, and the short items' word sequences.

    Its statistics are those of all items, so an item scores the same whichever index it is in.
    """

    def __init__(self, rows: list[tuple], statistics: ItemStatistics):
        kept, short = [], []
        for item, *parts in rows:
            words, bare = zip(*[self._hashes(p) for p in parts])
            if sum(map(len, words)) >= MIN_ITEM_WORDS:
                kept.append((item, np.concatenate(words), [self._part(*w) for w in zip(words, bare)]))
            elif any(map(len, words)):
                short.append((item, np.concatenate(bare)))
        kept.sort(key=lambda k: (len(k[1]), str(k[0])))
        self.ids = [k[0] for k in kept] + [s[0] for s in short]
        self.parts = [k[2] for k in kept]
        self.sizes = {size for parts in self.parts for size, _ in parts}
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, (_, words) in enumerate(short, len(kept)):
            self.short.setdefault(len(words), {}).setdefault(int(self._runs(words, len(words))[0]), []).append(i)
        self.needs_bare = bool(self.short or self.sizes - {TRIPLE})
        lengths = np.array([len(k[1]) for k in kept] or [1])
        self.step = statistics.longest
        found = [np.unique(k[1], return_counts=True) for k in kept]
        terms = np.concatenate([np.zeros(0, np.uint64), *[t for t, _ in found]])
        self.items = np.repeat(np.arange(len(kept)), [len(t) for t, _ in found])
        self.terms, at = np.unique(terms, return_inverse=True)
        df = statistics.holding[np.searchsorted(statistics.words, self.terms)]
        tf = np.concatenate([np.zeros(0), *[n for _, n in found]])
        idf = np.log(1 + (statistics.n_items - df + 0.5) / (df + 0.5))[at]
        impact = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * lengths[self.items] / statistics.mean_length))
        self.impacts = impact / np.bincount(self.items, impact, minlength=len(kept))[self.items]
        self.blocks = self.items * BLOCKS // max(1, len(kept))
        self.maxima = np.zeros((len(self.terms) + 1, BLOCKS), np.float32)
        np.maximum.at(self.maxima, (at, self.blocks), self.impacts.astype(np.float32))
        order = np.argsort(at, kind="stable")
        self.items, self.impacts, self.blocks = self.items[order], self.impacts[order], self.blocks[order]
        self.postings = np.searchsorted(at[order], np.arange(len(self.terms) + 1))

    @classmethod
    def from_fields(cls, fields: dict) -> ItemIndex:
        """The index whose ``vars()`` these are; they are plain values, which workers without this package can read."""
        index = cls.__new__(cls)
        vars(index).update(fields)
        return index

    @staticmethod
    def _hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words as they are and without punctuation around them."""
        _, _, data, offsets = next(slices(pc.utf8_lower(pa.array([text or ""]))))
        return word_hashes(data, offsets)[0], bare_word_hashes(data, offsets)

    @staticmethod
    def _runs(words: np.ndarray, size: int) -> np.ndarray:
        return np.unique(shingle_hashes(words, np.array([0, len(words)]), size)[0])

    def _part(self, words: np.ndarray, bare: np.ndarray) -> tuple[int, np.ndarray]:
        """What of a question or an answer is looked for: its word triples, or all of it if it is shorter."""
        return (TRIPLE, self._runs(words, TRIPLE)) if len(words) >= TRIPLE or not len(words) else (len(words), self._runs(bare, len(words)))

    def short_matches(self, bare: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) for every short item that stands whole in a text."""
        for size, items in self.short.items():
            runs, upto = shingle_hashes(bare, before, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            for text, run in set(zip((np.searchsorted(upto, at, side="right") - 1).tolist(), runs[at].tolist())):
                for item in items[run]:
                    yield text, item

    def places(self, words: np.ndarray) -> np.ndarray:
        """The index's number of each word, or the number of its words for others."""
        if not len(self.terms):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def score(self, places: np.ndarray, open_blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items in the open blocks that reach the threshold for a passage of these distinct words."""
        own = np.concatenate([np.arange(self.postings[p], self.postings[p + 1]) for p in places])
        own = own[open_blocks[self.blocks[own]]]
        total = np.bincount(self.items[own], self.impacts[own])
        found = np.flatnonzero(total >= THRESHOLD - 1e-9)
        return found, total[found]

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, list[float]]]:
        """(text, item, score, overlaps) for every item verified in a passage of the texts."""
        words, before = word_hashes(data, offsets)
        bare = bare_word_hashes(data, offsets) if self.needs_bare else words
        for text, item in self.short_matches(bare, before):
            yield text, item, 1.0, [1.0, 1.0]
        if not self.parts:
            return
        counts = -(-np.diff(before) // self.step)
        chunk_text = np.repeat(np.arange(len(counts)), counts)
        first = np.concatenate([[0], np.cumsum(counts)])
        starts = before[chunk_text] + (np.arange(first[-1]) - first[chunk_text]) * self.step
        if not len(starts):
            return
        chunk = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
        width = len(self.terms) + 1
        keys = np.unique(chunk * width + self.places(words))
        chunk, place = keys // width, keys % width
        edges = np.searchsorted(chunk, np.arange(len(starts) + 1))
        bound = np.add.reduceat(self.maxima[place], edges[:-1], axis=0)
        pair = np.zeros_like(bound)
        same = np.concatenate([chunk_text[1:] == chunk_text[:-1], [False]])
        pair[same] = bound[1:][same[:-1]]
        bound += pair
        for i in np.flatnonzero((bound >= THRESHOLD - 1e-4).any(axis=1)):
            last = i + 1 + same[i]
            places = np.unique(place[edges[i]:edges[last]])
            found, scores = self.score(places[places < width - 1], bound[i] >= THRESHOLD - 1e-4)
            if not len(found):
                continue
            stop = starts[last] if last < len(starts) and chunk_text[last] == chunk_text[i] else before[chunk_text[i] + 1]
            runs = {n: self._runs((words if n == TRIPLE else bare)[starts[i]:stop], n) for n in self.sizes}
            for item, score in zip(found, scores):
                overlaps = [np.isin(own, runs[n]).mean() if len(own) else 1.0 for n, own in self.parts[item]]
                if min(overlaps) >= MIN_OVERLAP:
                    yield int(chunk_text[i]), item, float(score), overlaps


def count_item_words(items: DataFrame) -> DataFrame:
    """(part, words, n_words) of every item that is searched by its words: their distinct hashes and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, *texts in zip(*[c.to_pylist() for c in batch.columns]):
                words = np.concatenate([ItemIndex._hashes(t)[0] for t in texts])
                if len(words) >= MIN_ITEM_WORDS:
                    rows.append((part, np.unique(words).view(np.int64), len(words)))
            types = pa.int32(), pa.list_(pa.int64()), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["part", "words", "n_words"])

    return items.select("part", "question", "answer").mapInArrow(count, "part int, words array<long>, n_words long")


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size that hold all items between them."""
    n, size = items.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()
    parts = max(1, -(-n // ITEMS_PER_INDEX), -(-(size or 0) // BYTES_PER_INDEX))
    dealt = items.select("item_id", "question", "answer", F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)).cast("int").alias("part"))
    counted = materialize(count_item_words(dealt), "item-words")
    n_items, mean_length, longest = counted.agg(F.count(F.lit(1)), F.avg("n_words"), F.max("n_words")).first()
    word = counted.select("part", F.explode("words").alias("word"))
    holding = materialize(word.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")), "item-word-counts")
    for i in range(parts):
        own = holding.where(F.array_contains("parts", i)).select("word", "n").toPandas()
        words, counts = own["word"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.int64)
        order = np.argsort(words)
        rows = dealt.where(F.col("part") == i).select("item_id", "question", "answer").collect()
        yield ItemIndex([tuple(r) for r in rows], ItemStatistics(n_items, mean_length or 1.0, longest or 1, words[order], counts[order]))


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): the best match of each item in each document.

    ``items`` has rows (item_id, question, answer). Indexes of at most about ``ITEMS_PER_INDEX`` items and
    ``BYTES_PER_INDEX`` of text are broadcast; more items take more passes over the documents, with the same result.
    """
    spark = docs.sparkSession
    schema = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, " \
             "score double, question_overlap double, answer_overlap double"
    found = None
    for built in item_indexes(items):
        shared = spark.sparkContext.broadcast(vars(built))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex.from_fields(shared.value)
            for batch in batches:
                best: dict = {}
                for row, _, data, offsets in slices(pc.utf8_lower(batch.column(1))):
                    for at, item, score, overlaps in index.matches(data, offsets):
                        key = row + at, item
                        best[key] = max(best.get(key, (0.0,)), (score, *map(float, overlaps)))
                ids = batch.column(0).take(pa.array([k[0] for k in best], pa.int64()))
                names = pa.array([index.ids[k[1]] for k in best], pa.int64() if not best else None)
                yield pa.RecordBatch.from_arrays([ids, names, *[pa.array([v[j] for v in best.values()], pa.float64()) for j in range(3)]],
                                                 names=[doc_id, "item_id", "score", "question_overlap", "answer_overlap"])

        own = docs.select(doc_id, text).mapInArrow(search, schema)
        found = own if found is None else found.union(own)
    return found
