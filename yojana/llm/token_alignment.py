"""Alignment of two tokenizers' tokens over the same text, with corpus-wide counts of aligned ids.

Both tokenizers read each text with a space before it: a byte-level one (A) and one of word pieces (B). Where
a token of both ends at the same byte, the text is cut, and the tokens between two cuts form a group. Every
token of A is linked with every token of B in its group.

* Groups are found by pointer jumping. Every token points to the overlapping token that reaches farthest to
  the right, and a token where both end points to itself. Doubling all pointers at once leads every token to the
  last one of its group, after as many turns as the longest chain has binary digits.
* Neither tokenizer joins the end of a word to a space after it, so a word with the spaces before it is
  aligned once and remembered for a while, and texts put the results of their words together. A word-piece model that
  does otherwise gets whole texts.
* How many texts link a pair of ids is counted over the whole corpus. Of the counts, the most frequent pairs
  are broadcast, ``MOST_BROADCAST`` at most, so only rare pairs, which no text has in numbers, travel to meet theirs.

A text that is null or empty, or that the joined tokens of A or B do not spell byte for byte, has no tokens and
zeros everywhere. Strings of special tokens inside texts are plain text. Repeated rows count as texts of
their own, columns other than the two named are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from yojana.llm.tokenize import runs
from yojana.llm.words import slices, worker_cache
from yojana.operators.joins import join_small
from yojana.sources.tables import materialize

#: Where byte-level vocabularies cut texts before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 22
ENCODED_WORDS = 1000
#: A worker starts its table of known words anew beyond this size.
MOST_WORDS = 200_000
MOST_BROADCAST = 500_000
#: Groups with more links than this pair their distinct ids instead of their tokens.
WIDE_GROUP = 1 << 16
#: White space and what follows it, up to a space after something else. Four control characters that only
#: Python counts as white space are taken for other characters.
_WORD = re.compile(r"[^\S\x1c-\x1f]+[\S\x1c-\x1f]*(?:[^\S \x1c-\x1f]+[^\S\x1c-\x1f]*[\S\x1c-\x1f]*)*")
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNMENT = StructType([*[StructField(name, LongType()) for name in _NUMBERS], StructField("groups_sha256", StringType()),
                        StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType()))])


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def by_ranks(path: str, entries: dict[int, bytes]):
    """An equal but faster encoder for a vocabulary whose merges are numbered in their order, else None."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    cut, merges = parts["pre_tokenizer"] or {}, [m.split(" ") if isinstance(m, str) else m for m in parts["model"].get("merges", [])]
    named = parts["model"]["vocab"]
    usual = cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space", True) and cut.get("use_regex", True)
    if not usual or parts["normalizer"] or any(named.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    ranks = {entries[i]: i for i in range(256 + len(merges))}
    return tiktoken.Encoding("merges", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Tokenizers:
    """The two vocabularies as a worker needs them: ids of words, the bytes of ids, and ids in writing."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        entries = {i: bytes(map(letters.get, e)) if set(e) <= letters.keys() else e.encode() for e, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        self.ranked = by_ranks(path_a, entries)
        self.by_words = not any(re.search("[^▁]▁", p) for p in pieces)
        self.n_ids = max(len(self.bytes_a), len(pieces))
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.n_ids)]

    def words(self, text: str) -> list[str]:
        return _WORD.findall(" " + text) if self.by_words else [" " + text]

    def encode_a(self, text: str) -> list[int]:
        return self.ranked(text) if self.ranked else self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_b(self, text: str) -> list[int]:
        """The model puts a space before what it gets, unless that is empty."""
        return self.b.encode(text[1:]) if text != " " else [self.b.piece_to_id("▁")]


def spell(words: list[str], encode, table: list[bytes], sizes: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The ids of words that are encoded as one text, and how many each has; none where the ids spell something else."""
    text = "".join(words)
    ids = encode(text)
    if b"".join(map(table.__getitem__, ids)) != text.encode():
        if len(words) == 1:
            return [], np.zeros(1, np.int64)
        halves = [spell(half, encode, table, sizes) for half in (words[:len(words) // 2], words[len(words) // 2:])]
        return halves[0][0] + halves[1][0], np.concatenate([halves[0][1], halves[1][1]])
    ends = np.cumsum([len(w.encode()) for w in words])
    return ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends) + 1, prepend=0)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of A and of B, given by the bytes where they end, the token of B that ends their group."""
    back = np.searchsorted(ends_a, ends_b)
    tokens = len(ends_a) + np.arange(len(ends_b))
    points = np.concatenate([len(ends_a) + np.searchsorted(ends_b, ends_a), np.where(ends_a[back] == ends_b, tokens, back)])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            return points[:len(ends_a)] - len(ends_a), points[len(ends_a):] - len(ends_a)
        points = farther


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of the links in groups of so many tokens; a pair may come several times."""
    first_a, first_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    wide = sizes_a * sizes_b > WIDE_GROUP
    partners = np.repeat(np.where(wide, 0, sizes_b), sizes_a)
    of_a = np.repeat(np.arange(len(sizes_a)), sizes_a)
    group = np.repeat(of_a, partners)
    pair = (np.repeat(ids_a, partners) << 32) + ids_b[runs(first_b[of_a], partners)]
    found = [(group, pair, np.ones(len(pair), np.int64))]
    for g in np.flatnonzero(wide):
        (a, n), (b, m) = [np.unique(ids[at:at + size], return_counts=True)
                          for ids, at, size in ((ids_a, first_a[g], sizes_a[g]), (ids_b, first_b[g], sizes_b[g]))]
        found.append((np.full(len(a) * len(b), g), ((a[:, None] << 32) + b).ravel(), (n[:, None] * m).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


def align_words(words: list[str], both: Tokenizers) -> tuple[np.ndarray, np.ndarray, list[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per word: whether both tokenizers spell it, its counts, its groups in writing; and the links of all words.

    Many words are encoded as one text; those that end in white space, which the next word could change,
    are encoded alone and come last.
    """
    plain = sum(not w[-1].isspace() for w in words) if both.by_words else 0
    blocks = [words[i:min(i + ENCODED_WORDS, plain)] for i in range(0, plain, ENCODED_WORDS)] + [[w] for w in words[plain:]]
    sides = []
    for encode, table, sizes in ((both.encode_a, both.bytes_a, both.sizes_a), (both.encode_b, both.bytes_b, both.sizes_b)):
        found = [spell(block, encode, table, sizes) for block in blocks]
        sides += [np.concatenate([np.array(ids, np.int64) for ids, _ in found]), np.concatenate([n for _, n in found])]
    ids_a, n_a, ids_b, n_b = sides
    spelt = (n_a > 0) & (n_b > 0)
    ids_a, ids_b = ids_a[np.repeat(spelt, n_a)], ids_b[np.repeat(spelt, n_b)]
    n_a, n_b = np.where(spelt, n_a, 0), np.where(spelt, n_b, 0)

    last_a, last_b = last_of_group(np.cumsum(both.sizes_a[ids_a]), np.cumsum(both.sizes_b[ids_b]))
    lasts, size_b = np.unique(last_b, return_counts=True)
    size_a = np.bincount(np.searchsorted(lasts, last_a), minlength=len(lasts))
    word = np.repeat(np.arange(len(words)), n_b)[lasts]
    counts = np.stack([n_a, n_b, np.bincount(word, minlength=len(words)),
                       np.bincount(word, size_a * size_b, minlength=len(words)).astype(np.int64)])

    ends = np.cumsum(np.stack([size_a, size_b], axis=1).ravel())
    order = np.zeros(len(ids_a) + len(ids_b), np.int64)
    order[runs(ends[::2] - size_a, size_a)] = ids_a
    order[runs(ends[1::2] - size_b, size_b)] = ids_b
    order[ends[::2] - 1] += both.n_ids
    order[ends[1::2] - 1] += 2 * both.n_ids
    marks, stops = list(map(both.written.__getitem__, order.tolist())), np.cumsum(n_a + n_b).tolist()
    written = [b"".join(marks[a:b]) for a, b in zip([0, *stops], stops)]
    group, pair, times = group_links(ids_a, ids_b, size_a, size_b)
    return spelt, counts, written, (word[group], pair, times)


class KnownWords:
    """The alignments of the words that a worker has met lately."""

    def __init__(self, both: Tokenizers):
        self.both = both
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.spelt, self.counts, self.written = np.zeros(0, bool), np.zeros((len(_NUMBERS), 0), np.int64), []
        self.n_pairs, self.pair, self.times = [np.zeros(0, np.int64)] * 3

    def learn(self, words: Iterable[str]) -> None:
        if len(self.place) > MOST_WORDS:
            self.forget()
        new = sorted((w for w in dict.fromkeys(words) if w not in self.place), key=lambda w: w[-1].isspace())
        if not new:
            return
        spelt, counts, written, (word, pair, times) = align_words(new, self.both)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.written += written
        order = np.argsort(word, kind="stable")
        self.spelt, self.counts = np.append(self.spelt, spelt), np.append(self.counts, counts, axis=1)
        self.n_pairs = np.append(self.n_pairs, np.bincount(word, minlength=len(new)))
        self.pair, self.times = np.append(self.pair, pair[order]), np.append(self.times, times[order])

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """The values of ``ALIGNMENT`` for each text."""
        of_text = [self.both.words(t) if t else [] for t in texts]
        self.learn(chain.from_iterable(of_text))
        first_pair = np.cumsum(self.n_pairs) - self.n_pairs
        for words in of_text:
            own = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            if not words or not self.spelt[own].all():
                yield 0, 0, 0, 0, "", [], []
                continue
            digest = hashlib.sha256(b"".join(map(self.written.__getitem__, own.tolist()))[:-1]).hexdigest()
            links = runs(first_pair[own], self.n_pairs[own])
            pairs, back = np.unique(self.pair[links], return_inverse=True)
            yield *self.counts[:, own].sum(axis=1).tolist(), digest, pairs, np.bincount(back, self.times[links]).astype(np.int32)


def alignment(path_a: str, path_b: str):
    """A function of a text column: counts, digest and linked pairs of each text, as in ``ALIGNMENT``."""
    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        cache = worker_cache()
        if ("alignment", path_a, path_b) not in cache:
            cache["alignment", path_a, path_b] = KnownWords(Tokenizers(path_a, path_b))
        rows = []
        for _, _, data, offsets in slices(texts, SLICE_BYTES):
            raw = data.tobytes()
            own = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
            rows += cache["alignment", path_a, path_b].align(own)
        columns = zip(*rows) if rows else [[]] * len(ALIGNMENT)
        kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ALIGNMENT.names)
    return align


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best): how many texts link each pair, and whether no other pair of its A id is in more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same_a)).alias("best"))


def with_counts(links: DataFrame, counts: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Links with the counts of their pairs; only pairs too rare to be broadcast are shuffled."""
    n = counts.count()
    if n <= most_broadcast:
        return links.join(F.broadcast(counts), "pair")
    share = most_broadcast / n
    limit = counts.approxQuantile("n", [1 - share], share / 10)[0]
    frequent, rare = counts.where(F.col("n") > limit), counts.where(F.col("n") <= limit)
    others = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
    return links.join(F.broadcast(frequent), "pair").unionByName(others.join(rare, "pair"))


def align_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path_a: str | None = None, path_b: str | None = None,
                     most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Per text: tokens of A and B, groups, links, links with their A id's most frequent partner, summed counts, a digest.

    The paths name a byte-level BPE file of the ``tokenizers`` library and a ``sentencepiece`` model that every
    worker can read; by default two files in the folder that the variable TOKENIZER_DIR names.
    """
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id), alignment(path_a, path_b)(text).alias("own"))
    aligned = materialize(aligned.select("row", doc_id, "own.*"), "token-alignments")
    links = aligned.select("row", F.explode(F.arrays_zip(F.col("pairs").alias("pair"), "times")).alias("link")).select("row", "link.*")
    counted = with_counts(links, materialize(pair_counts(links), "token-pairs"), most_broadcast)
    sums = counted.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    kept = aligned.select("row", doc_id, *_NUMBERS, "groups_sha256")
    return join_small(kept, materialize(sums, "alignment-sums"), "row", "left").select(
        doc_id, *_NUMBERS, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
