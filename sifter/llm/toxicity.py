"""Toxicity: boosted trees over lexicon and style densities, with isotonic calibration.

The lexicon starts from common English insults.  It grows by word beginnings
that labelled toxic documents use far more often than others, which covers
inflected words and further languages.  A text is described by how densely it
uses the lexicon, how near those words stand to the second person, and by its
capitals, punctuation and disguised words.  Gradient-boosted trees rank the
texts; an isotonic fit on examples that the trees have not seen turns their
margin into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables
from sifter.llm.quality import training_documents
from sifter.llm.text_statistics import DIGIT, SHOUT, STOP, SYMBOL, UPPER, WordCodes, byte_kinds

#: Labelled documents that a fit uses at most: the first in a random order.
TRAINING_DOCUMENTS = 20_000

#: Common English insults.
INSULTS = (
    "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile",
    "jerk", "liar", "loser", "lunatic", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly",
    "vermin", "worthless",
)
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "te", "ton",
     "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros")
)
#: Letters that digits and signs stand for in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})

BEGINNINGS = range(4, 9)
MOST_LEARNED = 400
#: Least likelihood-ratio statistic of a learned beginning; chance alone rarely gives it.
LEAST_EVIDENCE = 20.0

#: Bits of a word's code.
INSULT, LEARNED, PERSON, DISGUISED, CAPITALS = 1, 2, 4, 8, 16
NEAR = 4
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Lexicon:
    """Insults, and learned word beginnings."""

    insults: frozenset[str]
    beginnings: frozenset[str]

    def code(self, token: str) -> int:
        """What a token between white space tells, as bits."""
        word = token.strip(".,;:!?'\"()[]{}*_-").lower()
        code = CAPITALS if len(token) > 2 and token.isupper() else 0
        code |= PERSON * (word in SECOND_PERSON)
        code |= INSULT * (word in self.insults)
        code |= LEARNED * any(word[:n] in self.beginnings for n in BEGINNINGS)
        if not word.isalpha():
            plain = "".join(filter(str.isalpha, word.translate(DISGUISES)))
            parts = WORDS.findall(word)
            code |= INSULT * any(part in self.insults for part in parts)
            code |= DISGUISED * (plain in self.insults and plain not in parts)
        return code


def describe(text: str, codes: WordCodes) -> list[float]:
    """Dense features of a whole text."""
    kinds, found = byte_kinds(text), codes.of(text.split())
    n_bytes, n_words = max(int(kinds.sum()), 1), max(len(found), 1)
    hits = np.flatnonzero(found & (INSULT | LEARNED | DISGUISED))
    people = np.flatnonzero(found & PERSON)
    near = 0
    if hits.size and people.size:
        after = np.searchsorted(people, hits)
        gap = np.minimum(
            np.abs(people[np.minimum(after, people.size - 1)] - hits), np.abs(people[np.maximum(after - 1, 0)] - hits)
        )
        near = int((gap <= NEAR).sum())
    insults, learned, disguised, capitals = (
        int(np.count_nonzero(found & bit)) for bit in (INSULT, LEARNED, DISGUISED, CAPITALS)
    )
    return [
        float(np.log1p(len(found))),
        insults / n_words, float(insults),
        learned / n_words, float(learned),
        disguised / n_words,
        near / n_words,
        capitals / n_words,
        kinds[UPPER] / n_bytes, kinds[DIGIT] / n_bytes,
        kinds[STOP] / n_bytes, kinds[SHOUT] / n_bytes, kinds[SYMBOL] / n_bytes,
    ]


def with_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the feature vector of ``text``, as ``features``."""

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = WordCodes(lexicon.code)
        for texts in batches:
            # One text at a time becomes a Python string.
            yield pa.array([describe(text.as_py(), codes) for text in texts], pa.list_(pa.float64()))

    features.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return rows.withColumn("features", array_to_vector(F.arrow_udf(features, "array<double>")("text")))


def learn_beginnings(examples: DataFrame, most: int = MOST_LEARNED) -> frozenset[str]:
    """Word beginnings that tell toxic from other examples (``text``, ``label``), best first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"], strict=True):
                words = {word for word in WORDS.findall(text.lower()) if len(word) >= BEGINNINGS[0]}
                held[label].update({word[:n] for word in words for n in BEGINNINGS if n <= len(word)})
        # Rare ones too: other tasks may have more of them.
        used = list(held[0] | held[1])
        yield pd.DataFrame(
            {"beginning": used, "toxic": [held[1][b] for b in used], "other": [held[0][b] for b in used]}
        ).astype({"beginning": str, "toxic": "int64", "other": "int64"})

    sizes = examples.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    if not 0 < sizes["toxic"] < sizes["all"]:
        return frozenset()
    share = sizes["toxic"] / sizes["all"]
    used = F.col("toxic") + F.col("other")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / used / share)
        + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / used / (1 - share))).otherwise(0)
    )
    best = (
        examples.select("text", "label")
        .mapInPandas(count, "beginning string, toxic long, other long")
        .groupBy("beginning")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") > 3) & (F.col("toxic") / used > F.lit(0.5 + share / 2)))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "beginning")
        .limit(most)
    )
    return frozenset(row["beginning"] for row in best.collect())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without trees the score is ``share``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text``, which has no nulls, is toxic.

        Other columns pass through; an old ``score`` is replaced.
        """
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.share))
        kept = [F.col("row")[name].alias(name) for name in rows.columns if name != "score"]
        ranked = margin(self.trees, with_features(rows.select(F.struct("*").alias("row"), "text"), self.lexicon))
        # A small part of the trees' own probability keeps the order of texts that calibration ties.
        own = F.lit(1.0) / (1 + F.exp(-2 * F.col("margin")))
        return (
            self.calibration.transform(ranked)
            .select(*kept, (0.99 * F.col("calibrated") + 0.01 * own).alias("score"))
        )


def margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add the trees' margin in favour of toxicity."""
    return (
        trees.transform(rows)
        .withColumn("margin", vector_to_array("votes")[1])
        .drop("votes", "likelihood", "voted")
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn toxicity from labelled documents (``labels``: doc_id, toxic).

    A quarter of the examples is kept for calibration.  If the examples lack
    one of the labels, every text scores their share of toxic ones.
    """
    examples = tables.stored(
        training_documents(documents, labels, "toxic", most).withColumn(
            "calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
        ),
        "toxicity",
    )
    fitting = examples.where("not calibrates")
    lexicon = Lexicon(frozenset(INSULTS), learn_beginnings(fitting))
    described = tables.stored(with_features(examples, lexicon).drop("text"), "toxicity")
    sizes = {(r["calibrates"], r["label"]): r["count"] for r in described.groupBy("calibrates", "label").count().collect()}
    toxic = sum(n for (_, label), n in sizes.items() if label)
    share = toxic / max(sum(sizes.values()), 1)
    if len(sizes) < 4:
        return ToxicityModel(lexicon, None, None, share)
    learner = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1, predictionCol="voted")
    learner.setRawPredictionCol("votes").setProbabilityCol("likelihood")
    trees = learner.fit(described.where("not calibrates").coalesce(4))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(
        margin(trees, described.where("calibrates"))
    )
    return ToxicityModel(lexicon, trees, calibration, share)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, empty ones included; 0.7 and above counts as toxic."""
    documents = tables.read(spark, sf_dir, "documents")
    model = fit_toxicity(documents, tables.read(spark, sf_dir, "labels"))
    return model.score(documents.select("doc_id", tables.whole_text().alias("text"))).select(
        "doc_id",
        tables.held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


TOXIC_FROM = 0.7


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the limit, with the columns of ``documents``."""
    model = fit_toxicity(documents, labels)
    rows = documents.select(F.struct("*").alias("document"), tables.whole_text().alias("text"))
    return model.score(rows).where(F.col("score") < TOXIC_FROM).select("document.*")
