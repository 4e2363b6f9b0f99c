"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled texts is a Gaussian over transformed document statistics,
its covariance shrunk towards its diagonal.  The score is the difference of the
two log densities, from Mahalanobis distances by Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.training_sample import id_remainder, labelled_sample

TRAINING_ROWS_PER_CLASS = 4000
SHRINKAGE = 0.1
THRESHOLD = 0.3


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


#: Groups of bytes whose share of a text is a statistic; letters beyond ASCII take several bytes.
BYTE_GROUPS = np.stack(
    [
        _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _bytes_in("0123456789"),
        _bytes_in(".,;:?'\"-()"),
        _bytes_in("!"),
        _bytes_in("|<>{}[]=_/\\~^`"),
        _bytes_in("#*$%&@+"),
        _bytes_in("\n"),
    ]
).astype(float)


def statistics(text: str | None) -> list[float]:
    """Length, byte shares and repetition of a text, transformed to be closer to normal.

    Shares enter as logarithms over a small floor; a null or empty text has the
    values of a single blank.
    """
    text = text or " "
    words, lines = text.split(), text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    shares = BYTE_GROUPS @ counts / counts.sum()
    repeated = 1 - len(set(words)) / max(1, len(words))
    return [
        np.log1p(len(words)),
        np.log(len(text) / (len(words) + 1)),
        *np.log(shares + 0.003),
        np.log(repeated + 0.05) - 0.3 * np.log1p(len(words)),  # long texts repeat common words anyway
        np.log((len(lines) - len(set(lines))) / (len(lines) + 5) + 0.03),  # one line twice says little in a short text
    ]


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log density at the mean with the prior."""

    means: np.ndarray
    whiteners: np.ndarray
    heights: np.ndarray

    def score_array(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [
            height - 0.5 * (((x - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, height in zip(self.means, self.whiteners, self.heights)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    def score(self, text: Column) -> Column:
        """Quality of each whole text from 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.score_array(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

        return scores(text)


def fit_discriminant(x: np.ndarray, label: np.ndarray, share: float, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Gaussians of both classes; ``share`` is the prior of class 1.

    A class without rows takes the other's mean and spread, so the prior decides.
    """
    pooled = np.var(x, axis=0) + 1e-3 if len(x) else np.ones(x.shape[1])
    means, whiteners, heights = [], [], []
    for c, prior in ((0, 1 - share), (1, share)):
        rows = x[label == c] if (label == c).any() else x
        covariance = np.cov(rows, rowvar=False) if len(rows) > 1 else np.diag(pooled)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(0.5 * np.diag(covariance) + 0.5 * pooled)
        factor = np.linalg.cholesky(covariance)
        means.append(rows.mean(axis=0) if len(rows) else np.zeros(x.shape[1]))
        whiteners.append(np.linalg.inv(factor))
        heights.append(np.log(max(prior, 1e-6)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(heights))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> Discriminant:
    """Learn from at most ``rows_per_class`` labelled texts of either kind (labels has doc_id and quality)."""
    sample, share = labelled_sample(docs, labels, "quality", rows_per_class, usable)
    x = np.array([statistics(t) for t in sample["text"]]).reshape(len(sample), len(statistics("")))
    return fit_discriminant(x, sample["label"].to_numpy(), share if len(sample) else 0.5)


def without_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    model = fit_quality(docs, labels, id_remainder(F.col("doc_id"), 5) != 0)
    return docs.filter(model.score(F.col("text")) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document's text?

    Returns doc_id, held_out (not learned from), score and predicted (1 from
    a score of 0.3).  Only the text enters the score; null and empty texts are
    scored as a blank, repeated rows each.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
