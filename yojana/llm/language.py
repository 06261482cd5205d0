"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its letters' vectors, each
rotated by its place; a text's profile is the sum of its trigrams' vectors, and a language's prototype
the sum over its texts. The language of a text is that of the prototype with the highest cosine.

Products with a prototype are linear in the trigrams, so they are looked up per trigram instead of
building each text's vector; the result is the same. A profile's length is taken as that of a sum of
independent random vectors, ``sqrt(DIMENSIONS * sum(count^2))``, which differs from the exact length by
about ``1/sqrt(DIMENSIONS)``.

A text that is null or has no letter has language ``und`` and score 0; so has every text if there was
nothing to learn from. Equal cosines go to the language that sorts first.

Texts in no learnt language have cosines a little above 0 too: by chance, with a spread of about
``1/sqrt(DIMENSIONS)``, and because long texts of random letters hold many trigrams of any language.
On request texts that are not clearly above this are ``und``; very short ones cannot be told apart and keep
their language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.llm.sums import sum_arrays
from yojana.llm.words import slices, worker_cache

DIMENSIONS = 2048
LETTERS = 64
UNDETERMINED = "und"
#: Texts of fewer distinct trigrams may have a cosine near 0 although they are in a learnt language.
MIN_TRIGRAMS = 40
SEED = 7


def letter_codes() -> np.ndarray:
    """Code of every code point: 0 outside letters, 1-26 for a-z in either case, 27-63 for all others."""
    cache = worker_cache()
    if "letter_codes" not in cache:
        codes = np.zeros(sys.maxunicode + 1, np.uint8)
        for point in range(sys.maxunicode + 1):
            if (c := chr(point)).isalpha():
                low = ord(c.lower()[0])
                codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (LETTERS - 27)
        cache["letter_codes"] = codes
    return cache["letter_codes"]


def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors for the first, second and third place of a trigram."""
    base = np.random.default_rng(SEED).choice(np.array([-1.0, 1.0], np.float32), (LETTERS, DIMENSIONS))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def trigrams(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Per slice of a batch, the trigram codes of each text; runs of other characters are one gap."""
    codes = letter_codes()
    for _, _, data, offsets in slices(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = (data & 0xC0) != 0x80
        at = np.concatenate([[0], np.cumsum(starts)])[offsets]
        letters = codes[points]
        rows = []
        for a, b in zip(at[:-1], at[1:]):
            own = letters[a:b]
            own = own[(own > 0) | np.concatenate([[True], own[:-1] > 0])] if b > a else own
            if not own.any():
                rows.append(np.zeros(0, np.int32))
                continue
            own = np.concatenate([[0], own, [0]]).astype(np.int32)
            rows.append((own[:-2] * LETTERS + own[1:-1]) * LETTERS + own[2:])
        yield rows


def bundle(counts: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors, each as often as counted."""
    first, second, third = letter_vectors()
    cube = counts.reshape(LETTERS, LETTERS, LETTERS).astype(np.float32)
    total = np.zeros(DIMENSIONS)
    for a in np.flatnonzero(cube.any(axis=(1, 2))):
        total += first[a] * (second * (cube[a] @ third)).sum(axis=0, dtype=np.float64)
    return total


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language of the rows whose language is known.

    Partitions count trigrams and send one vector per language; the driver receives one per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def sums():
            for name, row in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([bundle(row)], pa.list_(pa.float64()))],
                                                 names=["lang", "profile"])
        for batch in batches:
            names = batch.column(1).to_pylist()
            for i, row in enumerate(r for rows in trigrams(batch.column(0)) for r in rows):
                if names[i] not in counts:
                    if len(counts) >= 32:
                        yield from sums()
                        counts.clear()
                    counts[names[i]] = np.zeros(LETTERS**3, np.int64)
                grams, n = np.unique(row, return_counts=True)
                counts[names[i]][grams] += n
        yield from sums()

    known = docs.select(F.col(text), F.col(lang)).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sums = sum_arrays(known.mapInArrow(count, "lang string, profile array<double>"), "lang", "profile").collect()
    found = {r["lang"]: np.array(r["profile"]) for r in sorted(sums, key=lambda r: r["lang"])}
    return {k: v / np.linalg.norm(v) for k, v in found.items() if v.any()}


def trigram_products(prototypes: np.ndarray) -> np.ndarray:
    """For every trigram, the product of its vector with each prototype."""
    first, second, third = letter_vectors()
    out = np.empty((LETTERS, LETTERS, LETTERS, len(prototypes)), np.float32)
    for a in range(LETTERS):
        for k, proto in enumerate(prototypes.astype(np.float32)):
            out[a, :, :, k] = (second * (first[a] * proto)) @ third.T
    return out.reshape(-1, len(prototypes))


def noise_level(distinct: int) -> float:
    """A cosine that random letters with so many distinct trigrams hardly ever reach."""
    return 5 / np.sqrt(DIMENSIONS) + np.sqrt(distinct / LETTERS**3) / 2 if distinct >= MIN_TRIGRAMS else 0.0


def identify(prototypes: dict[str, np.ndarray], reject_noise: bool = False):
    """A column function: text to (lang, score), the score being the cosine, at least 0.

    With ``reject_noise`` texts that are no more like a language than random letters are undetermined.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[k] for k in names], np.float32)

    def predict(texts: pa.Array) -> pa.Array:
        cache = worker_cache()
        key = "trigram_products", matrix.tobytes()
        if names and key not in cache:
            cache[key] = trigram_products(matrix)
        langs, scores = [], []
        for rows in trigrams(texts):
            for row in rows:
                if not len(row) or not names:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                grams, n = np.unique(row, return_counts=True)
                cosines = (n.astype(np.float32) @ cache[key][grams]) / np.sqrt(DIMENSIONS * float(n @ n))
                best = int(np.argmax(cosines))
                if reject_noise and cosines[best] < noise_level(len(grams)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                langs.append(names[best])
                scores.append(float(np.clip(cosines[best], 0.0, 1.0)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")
