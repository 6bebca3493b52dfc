"""Model fitting and scoring with MLlib.

Fits return standard MLlib models; scoring returns DataFrames.  Iterative fits
read a persisted training table (callers persist it once), and only model
parameters travel to and from the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.operators.metrics import accuracy_expr

# Solver settings tight enough that unpenalised and L2 optima are reproduced
# to well below reporting precision.
MAX_ITER = 300
TOL = 1e-9
#: Entries of sparse vectors that outweigh one number of a gradient in a solver's pass.
ENTRIES_PER_WEIGHT = 8
#: Fits that run together at most; the solver of each keeps some thirty vectors of weights on the driver.
MOST_AT_ONCE = 4


def logistic(
    label: str,
    features: str = "features",
    reg: float = 0.0,
    threshold: float = 0.5,
    prefix: str = "",
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> LogisticRegression:
    """Logistic regression minimising mean log-loss + (reg / 2) * sum((sd_j * w_j)^2).

    The intercept is free.  ``prefix`` names the output columns so several
    models can score one table in a single pass.
    """
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg,
        elasticNetParam=0.0,
        threshold=threshold,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        rawPredictionCol=f"{prefix}rawPrediction",
        probabilityCol=f"{prefix}probability",
        predictionCol=f"{prefix}prediction",
    )


def fitted(estimator, train: DataFrame):
    """The estimator's model of a persisted table.

    Solvers of linear models pass over the rows hundreds of times, and each task
    of a pass costs time, so they read one partition per core.  Trees draw random
    numbers per partition and read the table as it was dealt.
    """
    if isinstance(estimator, LogisticRegression | GeneralizedLinearRegression):
        train = train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    return estimator.fit(train)


def worthwhile_partitions(entries: int, width: int, per_weight: int = ENTRIES_PER_WEIGHT) -> int:
    """Into how many partitions it pays to split sparse vectors of length ``width`` for a fit.

    In every pass of a solver each partition makes, sends and adds up a gradient
    of that length.  With few ``entries`` in all vectors this costs more than
    reading the rows.  A single partition shuffles no gradients; the more entries
    ``per_weight`` a partition has, the less the others shuffle.
    """
    return max(1, -(-entries // (per_weight * width)))


def fits_at_once(partitions: int, cores: int) -> int:
    """How many fits of so many partitions keep the cores busy; two for a large table, as each keeps a copy of it."""
    return max(2, min(MOST_AT_ONCE, cores // partitions))


def fit_all(estimators: list, train: DataFrame, at_once: int = 2, partitions: int | None = None) -> list:
    """Fit independent estimators on one persisted table, ``at_once`` at a time.

    Each fit runs its own Spark jobs, so a second one fills the gaps between the
    small jobs of the first.  Every fit keeps a copy of the training rows while
    it runs, which is why there are not more on a large table.

    In every pass of a solver each partition shuffles a gradient as wide as the
    features.  So the fits that run together share the cores, one partition for
    each, and what they shuffle doesn't grow with the partitions of ``train``.
    With ``partitions``, each fit reads no more than that many.
    """
    if not estimators:
        return []
    cores = train.sparkSession.sparkContext.defaultParallelism
    share = max(1, cores // min(at_once, len(estimators)))
    shared = train.coalesce(min(share, partitions or share))
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(lambda e: e.fit(shared), estimators))


def positive_probability(probability: str | Column, dtype: str = "float") -> Column:
    """Element 1 of a probability vector, read inside the JVM."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(probability)[1].cast(dtype)


def decision_tree(label: str, features: str = "features", max_depth: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    """Binary-split Gini tree; codes split as ordered numbers."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, impurity="gini", maxDepth=max_depth, maxBins=32, seed=seed
    )


def random_forest(
    label: str, features: str = "features", num_trees: int = 10, max_depth: int = 5, seed: int = 42
) -> RandomForestClassifier:
    """Bagged Gini trees with square-root feature sampling per node; averages class probabilities."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol=features,
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
    )


def split_accuracy(model, train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """(split, rows, accuracy) of ``model`` on both tables, in one aggregation."""
    tagged = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return (
        model.transform(tagged)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), accuracy_expr(label, "prediction").alias("accuracy"))
    )


def compare_classifiers(train: DataFrame, test: DataFrame, label: str, estimators: dict[str, object]) -> DataFrame:
    """(model, split, rows, accuracy) for each named estimator, fitted on ``train``.

    Both tables are read once for each model; callers keep them persisted.
    """
    parts = [
        split_accuracy(fitted(estimator, train), train, test, label).withColumn("model", F.lit(name))
        for name, estimator in estimators.items()
    ]
    return reduce(DataFrame.unionByName, parts).select("model", "split", "rows", "accuracy")
