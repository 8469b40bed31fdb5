"""Document quality by a regularised quadratic discriminant.

Each text is described by a few statistics, transformed to be roughly normal.
For good and bad documents a mean and a covariance, shrunk towards its diagonal,
are learned from labelled rows.  The score is the probability of a good document
that follows from the difference of the two Mahalanobis log densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import whole_row, without

#: Share of the diagonal matrix in a class's covariance.
SHRINKAGE = 0.1
#: Added to every variance, so that a statistic without spread divides nothing by zero.
LEAST_VARIANCE = 1e-3
REJECT_BELOW = 0.3

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        np.isin(_BYTES, [32, 9, 10, 11, 12, 13]),
        np.array([chr(b).isalpha() if b < 128 else True for b in range(256)]),
        np.isin(_BYTES, list(range(65, 91))),
        np.isin(_BYTES, list(range(48, 58))),
        np.isin(_BYTES, list(b".,;:?!'\"-()")),
        np.isin(_BYTES, [10]),
    ],
    axis=1,
).astype(np.int64)

STATISTICS = (
    "word_length",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "lines",
    "distinct_words",
    "commonest_word",
    "repeated_pairs",
)


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    space, letters, capitals, digits, marks, lines = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES).tolist()
    words = text.split()
    count = len(words) + 1
    solid = len(text) - space + 1
    often = Counter(words)
    pairs = len(set(zip(words, words[1:])))

    def odds(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)))

    return [
        float(np.log(solid / count)),
        odds(letters, solid),
        odds(capitals, letters + 1),
        odds(digits, solid),
        odds(marks, solid),
        odds(max(solid - 1 - letters - digits - marks, 0), solid),
        odds(min(lines, count), count),
        float(np.log(len(often) + 1) / np.log(count + 1)),
        odds(max(often.values(), default=0), count),
        odds(max(len(words) - 1 - pairs, 0), count),
    ]


@dataclass(frozen=True)
class Gaussian:
    """A class's log prior, mean and inverse Cholesky factor of the covariance."""

    log_weight: float
    mean: np.ndarray
    whiten: np.ndarray

    @staticmethod
    def fitted(rows: float, all_rows: float, sums: np.ndarray, products: np.ndarray) -> Gaussian:
        mean = sums / rows
        covariance = products / rows - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + LEAST_VARIANCE)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * (covariance + LEAST_VARIANCE * np.eye(len(mean))) + SHRINKAGE * spread)
        return Gaussian(np.log(rows / all_rows) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * (((points - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics; without labelled rows of both classes every score is the share of good rows."""

    good: Gaussian | None
    bad: Gaussian | None
    share: float

    def score(self, statistics: Column) -> Column:
        model = self

        @F.arrow_udf("double")
        def scored(batch: pa.Array) -> pa.Array:
            if model.good is None or model.bad is None:
                return pa.array(np.full(len(batch), model.share))
            points = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            gap = np.clip(model.bad.log_density(points) - model.good.log_density(points), -500, 500)
            return pa.array(1 / (1 + np.exp(gap)))

        return scored(statistics)


def fit(described: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from rows with ``statistics`` and a label of 1 (good) or 0 (bad); others are ignored.

    Spark sums up the moments of all labelled rows; two rows of sums come back.
    """
    size = len(STATISTICS)
    value = [F.element_at("statistics", i + 1) for i in range(size)]
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(v) for v in value] + [F.sum(value[i] * value[j]) for i, j in upper]
    moments = {
        int(r[0]): (r[1], np.array(r[2 : 2 + size]), np.array(r[2 + size :]))
        for r in described.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *sums).collect()
    }
    rows = sum(m[0] for m in moments.values())
    classes: dict[int, Gaussian] = {}
    for key, (count, first, second) in moments.items():
        products = np.zeros((size, size))
        for (i, j), total in zip(upper, second):
            products[i, j] = products[j, i] = total
        classes[key] = Gaussian.fitted(count, rows, first, products)
    share = moments[1][0] / rows if 1 in moments else (0.0 if rows else 1.0)
    return QualityModel(classes.get(1), classes.get(0), share)


def described(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics``; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t or b"") for t in texts.to_pylist()], pa.list_(pa.float64()))

    return without(docs, "statistics").withColumn("statistics", text_statistics(F.col(text).cast("binary")))


def good_documents(docs: DataFrame, model: QualityModel, least: float = REJECT_BELOW, text: str = "text") -> DataFrame:
    """``docs`` without those that score below ``least``, columns unchanged."""
    scored = described(docs.select(whole_row(docs).alias("row"), F.col(text).alias("text")))
    return scored.where(model.score(F.col("statistics")) >= least).select("row.*")
