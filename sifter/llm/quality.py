"""Text quality: regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of a text.  Its
covariance is shrunk towards its diagonal, so that few or alike examples still
give one that can be factored.  A text's score is the posterior of the better
class: the difference of the two log densities, each a Mahalanobis distance
computed with the class's Cholesky factor, which is formed once at fitting.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables
from sifter.llm.text_statistics import DIGIT, LINE, LOWER, SHOUT, SPACE, STOP, SYMBOL, UPPER, byte_kinds

#: Labelled documents that a fit uses at most: the first in a random order.
TRAINING_DOCUMENTS = 20_000
SHRINKAGE = 0.05
#: Spread that every statistic has at least, in units of its spread over all examples.
LEAST_SPREAD = 0.05


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text, each roughly symmetric around its usual value."""
    kinds = byte_kinds(text)
    words = text.split()
    n_bytes, n_words = max(int(kinds.sum()), 1), max(len(words), 1)
    letters = kinds[LOWER] + kinds[UPPER]
    lines = Counter(text.split("\n"))
    repeated = sum(len(line) * (n - 1) for line, n in lines.items() if n > 1)

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 1.0)))

    return [
        float(np.log1p(len(words))),
        float(np.log(letters / n_words + 1.0)),
        share(kinds[UPPER], max(letters, 1)),
        share(kinds[DIGIT], n_bytes),
        share(kinds[STOP], n_bytes),
        share(kinds[SHOUT], n_bytes),
        share(kinds[SYMBOL], n_bytes),
        share(kinds[SPACE] + kinds[LINE], n_bytes),
        share(len(set(words)), n_words),
        share(min(repeated, n_bytes), n_bytes),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors by class, and the log odds that remain constant."""

    means: tuple[np.ndarray, ...]
    whiteners: tuple[np.ndarray, ...]
    offset: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for each row of statistics."""
        if not self.means:
            return np.full(len(rows), 1 / (1 + np.exp(-self.offset)))
        far = [(((rows - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiteners, strict=True)]
        return 1 / (1 + np.exp(-np.clip(0.5 * (far[0] - far[1]) + self.offset, -500, 500)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Discriminant:
    """Fit both classes.  With fewer than two examples of one, the score is the smoothed share of class 1."""
    counts = np.bincount(labels, minlength=2)
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if counts.min() < 2:
        return Discriminant((), (), prior)
    floor = np.diag((LEAST_SPREAD * (rows.std(axis=0) + 1e-3)) ** 2)
    means, whiteners, log_sizes = [], [], []
    for label in (0, 1):
        own = rows[labels == label]
        spread = np.cov(own, rowvar=False)
        # The fewer the examples for each statistic, the more the diagonal counts.
        weight = min(1.0, SHRINKAGE + rows.shape[1] / len(own))
        factor = np.linalg.cholesky((1 - weight) * spread + weight * np.diag(np.diag(spread)) + floor)
        means.append(own.mean(axis=0))
        whiteners.append(np.linalg.inv(factor))
        log_sizes.append(float(np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(whiteners), prior + log_sizes[0] - log_sizes[1])


def training_documents(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts (``text``, ``label``) of at most ``most`` labelled documents outside the held-out third."""
    chosen = (
        labels.where(~tables.held_out() & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    # At most ``most`` ids and labels, so every task can hold them.
    return documents.select("doc_id", tables.whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Discriminant:
    """Learn quality from labelled documents (``labels``: doc_id, quality)."""
    describe = F.pandas_udf(lambda texts: texts.map(statistics), "array<double>")
    rows = training_documents(documents, labels, "quality", most).select(
        describe("text").alias("statistics"), "label"
    ).toPandas()
    if rows.empty:
        return Discriminant((), (), 0.0)
    return fit(np.stack(rows["statistics"].to_list()), rows["label"].to_numpy())


def quality_score(model: Discriminant, text: Column) -> Column:
    """Probability that a text, not null, is of good quality, from its statistics alone."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return F.pandas_udf(score, "double")(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, empty ones included; 0.5 and above counts as good."""
    documents = tables.read(spark, sf_dir, "documents")
    model = fit_quality(documents, tables.read(spark, sf_dir, "labels"))
    return documents.select(
        "doc_id", tables.held_out().alias("held_out"), quality_score(model, tables.whole_text()).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
