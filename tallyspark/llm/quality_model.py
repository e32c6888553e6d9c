"""A quality classifier: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over standardized statistics of the
whole text. Tasks sum the normal equations of their rows; the driver adds these matrices,
whose size depends on the number of features only, and solves for the weights. Isotonic
regression on labelled rows kept apart from the fit turns raw values into probabilities.

Odd rows: null and empty texts have all-zero statistics and get the score of such a text;
repeated rows get equal scores; without labels of both kinds every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import per_value, word_hashes
from tallyspark.llm.labels import held_out, training_labels
from tallyspark.session import stored

FEATURES = 256
RIDGE = 1e-3
#: Width of the kernel in units of the statistics' standard deviations.
WIDTH = 3.0
#: Classes of bytes whose shares are measured: symbols, capitals, exclamation marks, digits, other punctuation, non-ASCII.
BYTE_CLASSES = (b"#*$%&|<>", bytes(range(65, 91)), b"!", b"0123456789", b".,;:?'\"()-", bytes(range(128, 256)))
CLASS_OF = np.array([next((k for k, c in enumerate(BYTE_CLASSES) if b in c), len(BYTE_CLASSES)) for b in range(256)], np.uint8)
#: Passages of this many bytes or words are also measured alone: junk may fill a part of a long text only.
PASSAGE = 400
STATISTICS = 2 * len(BYTE_CLASSES) + 6


def statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words, kinds = data.split(), CLASS_OF[np.frombuffer(data, np.uint8)]
    if not words:
        return [0.0] * STATISTICS
    passages = max(1, len(kinds) // PASSAGE)
    cuts = np.arange(passages) * PASSAGE
    sizes = np.diff([*cuts, len(kinds)])
    shares, worst = [], []
    for k in range(len(BYTE_CLASSES)):
        counts = np.add.reduceat(kinds == k, cuts, dtype=np.int64)
        shares.append(counts.sum() / len(kinds))
        worst.append((counts / sizes).max())
    hashes = word_hashes(words)
    again = np.append(hashes[1:] == hashes[:-1], False)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        *map(float, shares), *map(float, worst), float(np.log1p(len(words))), len(data) / len(words) / 10, len(np.unique(hashes)) / len(words),
        float(again.mean()), float((np.add.reduceat(again, np.arange(0, len(words), 50), dtype=np.int64) / 50).max()), 1 - len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Standardized statistics, their random Fourier features and a constant."""
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ self.waves + self.phases), np.ones((len(x), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.probability)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing probabilities by pooling equal values, then adjacent violators; each pool is placed at its mean raw value."""
    pools: list[list[float]] = []
    values, place, counts = np.unique(raw, return_inverse=True, return_counts=True)
    for n, x, y in zip(counts.tolist(), values.tolist(), np.bincount(place, label).tolist(), strict=True):
        pools.append([n, n * x, y])
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[1] / p[0] for p in pools]), np.array([p[2] / p[0] for p in pools])


def fit(labelled: DataFrame, seed: int = 11) -> QualityModel | None:
    """``labelled``: doc_id, stats, label of a bounded number of rows. Every fifth is kept for calibration."""
    labelled = stored(labelled.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "quality_training")
    moments = labelled.select(F.count("*"), F.sum("label"), F.array(*[F.avg(F.col("stats")[i]) for i in range(STATISTICS)]), F.array(*[F.stddev_pop(F.col("stats")[i]) for i in range(STATISTICS)])).first()
    if not moments[0] or moments[1] in (0, moments[0]):
        return None
    draw = np.random.default_rng(seed)
    scale = np.array(moments[3]) + 1e-3
    model = QualityModel(np.array(moments[2]), scale, draw.normal(size=(STATISTICS, FEATURES)) / WIDTH, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = model.features(matrix(batch["stats"])), batch["label"].to_numpy(zero_copy_only=False)
            total += z.T @ np.hstack([z, y[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = labelled.where("NOT calibrates").select("stats", "label").coalesce(8).mapInArrow(equations, "sums binary").collect()
    sums = sum(np.frombuffer(bytes(r["sums"])).reshape(FEATURES + 1, FEATURES + 2) for r in parts)
    penalty = RIDGE * moments[0] / FEATURES * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    apart = labelled.where("calibrates").select("stats", "label").toArrow()
    if len(apart):
        raw, label = model.features(matrix(apart["stats"].combine_chunks())) @ model.weights, apart["label"].to_numpy()
    else:
        raw, label = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    model.raw, model.probability = isotonic(raw, label)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score: the probability that a document is of good quality."""
    measured = stored(docs.select("doc_id", held_out("doc_id").alias("held_out"), per_value(statistics, "array<double>", "text").alias("stats")), "quality_statistics")
    known = F.broadcast(training_labels(labels, "quality"))
    model = fit(measured.join(known, "doc_id").select("doc_id", "stats", "label"))
    if model is None:
        return measured.select("doc_id", "held_out", F.lit(0.5).alias("score"))

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(stats)))

    return measured.select("doc_id", "held_out", score("stats").alias("score"))
