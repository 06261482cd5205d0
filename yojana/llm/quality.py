"""A quality classifier on document statistics: ridge regression on random Fourier features, calibrated.

Each text is described by a few numbers about its characters, words and repetitions. Cosines of random
projections of these approximate a Gaussian kernel; partitions sum the normal equations of the ridge
regression, which the driver solves (its size is fixed by ``FEATURES``). Isotonic regression on labelled
rows kept out of the fit turns the scores into probabilities.

Null texts count as empty; empty texts are scored like others. Rows without a label are not learnt from.
Without labelled rows every score is 0.5, and where all labels agree it is that label's value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yojana.llm.sums import sum_arrays
from yojana.llm.words import slices, word_hashes

FEATURES = 320
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_BINS = 2000
SEED = 11

_B = np.arange(256)
#: Byte classes whose shares describe a text.
CLASSES = np.stack([
    (_B >= 65) & (_B <= 90),
    (_B >= 48) & (_B <= 57),
    np.isin(_B, list(b".,;:'\"?()-")),
    np.isin(_B, list(b"!")),
    np.isin(_B, list(b"*#$%&@~^_=+/\\<>{}[]`")),
    np.isin(_B, list(b"|")),
    _B >= 128,
    np.isin(_B, list(b"\n")),
]).astype(np.float64)
STATISTICS = len(CLASSES) + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text."""
    rows = []
    for _, _, data, offsets in slices(texts):
        words, before = word_hashes(data, offsets)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = np.sort(words[before[i]:before[i + 1]])
            shares = CLASSES @ np.bincount(data[a:b], minlength=256) / max(1, b - a)
            n = len(own)
            fresh = np.count_nonzero(own[1:] != own[:-1]) + 1 if n else 0
            runs = np.diff(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))) if n else np.zeros(1)
            rows.append([*np.sqrt(shares), np.log1p(b - a), np.log1p(n), (b - a) / (n + 1), fresh / max(1, n), runs.max() / max(1, n)])
    return np.array(rows, np.float64).reshape(-1, STATISTICS)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as an array column."""
    values = statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS), pa.array(values.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


class QualityModel:
    """Maps statistics to the probability of label 1; plain arrays, so it travels with a task."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        self.turns = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.points = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2.0 / FEATURES) * np.cos(x @ self.turns + self.shifts)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.points)


def pool_adjacent(x: np.ndarray, positives: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of shares on x: the pooled blocks' centres and shares, both ascending."""
    blocks: list[list[float]] = []
    for xi, pi, ni in zip(x, positives, n):
        blocks.append([xi * ni, pi, ni])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from (statistics, label 0/1, calibrates boolean) rows.

    Rows that calibrate are not used for the regression.
    """
    rows = labelled.where("label IN (0, 1) AND statistics IS NOT NULL")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * STATISTICS + 2)
        for batch in batches:
            x = _matrix(batch.column(0))
            total += np.concatenate([x.sum(0), (x**2).sum(0), [len(x), sum(batch.column(1).to_pylist())]])
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total], pa.list_(pa.float64()))], names=["part", "sums"])

    def collected(values: DataFrame) -> dict[int, np.ndarray]:
        return {r["part"]: np.array(r["sums"]) for r in sum_arrays(values, "part", "sums").collect()}

    schema = "part int, sums array<double>"
    sums = collected(rows.select("statistics", "label").mapInArrow(moments, schema)).get(0, np.zeros(2 * STATISTICS + 2))
    n, positives = sums[-2:]
    mean = sums[:STATISTICS] / max(1, n)
    spread = np.sqrt(np.maximum(sums[STATISTICS:-2] / max(1, n) - mean**2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0))
    if not 0 < positives < n:
        if n:
            model.points = np.array([0.0]), np.array([positives / n])
        return model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            total += z.T @ np.hstack([z, y[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["part", "sums"])

    found = collected(rows.where("NOT calibrates").select("statistics", "label").mapInArrow(normal_equations, schema))
    system = np.array([found[i] for i in range(FEATURES + 1)])
    weight = max(1.0, system[-1, FEATURES])
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * weight / FEATURES * np.eye(FEATURES + 1), system[:, -1])

    low, high = -1.0, 2.0

    @F.arrow_udf("int")
    def score_bin(stats: pa.Array) -> pa.Array:
        at = (model.raw(_matrix(stats)) - low) / (high - low) * CALIBRATION_BINS
        return pa.array(np.clip(at, 0, CALIBRATION_BINS - 1).astype(np.int32))

    bins = (rows.where("calibrates").groupBy(score_bin("statistics").alias("bin"))
            .agg(F.count("label").alias("n"), F.sum("label").alias("positives")).orderBy("bin").toPandas())
    centres = low + (bins["bin"].to_numpy(float) + 0.5) * (high - low) / CALIBRATION_BINS
    prior = positives / n
    if len(bins):
        x, share = pool_adjacent(centres, bins["positives"].to_numpy(float) + 0.01 * prior, bins["n"].to_numpy(float) + 0.01)
        model.points = np.concatenate([[low], x, [high]]), np.concatenate([[share[0] * 0.5], share, [(1 + share[-1]) / 2]])
    else:
        model.points = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_score(model: QualityModel):
    """A column function: statistics to the probability of label 1."""
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.probability(_matrix(stats)), 0.0, 1.0))
    return F.arrow_udf(score, "double")
