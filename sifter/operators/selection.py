"""Logit GLM summaries and backward feature elimination.

Each GLM fit is distributed IRLS over a persisted table; only coefficients,
standard errors and p-values (one per term) return to the driver.  Backward
elimination is sequential by nature: each round needs the previous round's
p-values, so the driver loops over distributed fits, never over rows.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import PySparkException
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.operators.features import assemble_features
from sifter.operators.models import fitted

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def glm_fit(df: DataFrame, features: list[str], label: str = "label") -> GeneralizedLinearRegressionModel:
    """Unpenalised binomial regression with logit link and intercept."""
    if not features:
        raise ValueError("a GLM needs at least one feature")
    data = assemble_features(df.select(*features, label), features, "features")
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", labelCol=label, featuresCol="features", maxIter=50, tol=1e-10
    )
    model = fitted(glm, data)
    try:
        model.summary.coefficientStandardErrors
    except (PySparkException, Py4JError) as error:
        # Standard errors need a design matrix of full rank.
        raise ValueError(f"feature {dependent_feature(df, features)} is constant or follows from the others") from error
    return model


def dependent_feature(df: DataFrame, features: list[str]) -> str:
    """The first feature that is constant or a linear combination of those before it."""
    pairs = list(itertools.combinations_with_replacement(range(len(features)), 2))
    found = df.agg(*[F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    spread = np.zeros((len(features), len(features)))
    for i, j in pairs:
        spread[i, j] = spread[j, i] = found[f"c{i}_{j}"] or 0.0
    scale = np.sqrt(np.diag(spread))
    spread /= np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    ranks = [np.linalg.matrix_rank(spread[: n + 1, : n + 1], tol=1e-9) for n in range(len(features))]
    return next((f for n, f in enumerate(features) if ranks[n] <= n), features[-1])


def coefficient_rows(model: GeneralizedLinearRegressionModel, features: list[str]) -> list[tuple]:
    """(term, position, estimate, std_error, z_value, p_value); the intercept comes last.

    The two-sided normal p-value is erfc(|z| / sqrt(2)), which stays accurate
    where 2 * (1 - cdf(|z|)) underflows to zero.
    """
    s = model.summary
    estimates = list(model.coefficients) + [model.intercept]
    terms = list(features) + ["intercept"]
    ses, zs = s.coefficientStandardErrors, s.tValues
    return [
        (terms[i], i, float(estimates[i]), float(ses[i]), float(zs[i]), two_sided_p(float(zs[i])))
        for i in range(len(terms))
    ]


def two_sided_p(z: float) -> float:
    if math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def glm_coefficients(spark: SparkSession, model: GeneralizedLinearRegressionModel, features: list[str]) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, features), COEFFICIENT_SCHEMA)


def glm_fit_statistics(spark: SparkSession, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """rows, dispersion, null and residual deviance, their degrees of freedom, AIC."""
    s = model.summary
    schema = (
        "rows bigint, dispersion double, null_deviance double, residual_deviance double, "
        "df_null bigint, df_residual bigint, aic double"
    )
    row = (
        int(s.numInstances),
        float(s.dispersion),
        float(s.nullDeviance),
        float(s.deviance),
        int(s.residualDegreeOfFreedomNull),
        int(s.residualDegreeOfFreedom),
        float(s.aic),
    )
    return spark.createDataFrame([row], schema)


def least_significant_feature(rows: list[tuple]) -> tuple[str, float] | None:
    """Feature with the largest p-value (the intercept never competes; earliest wins ties)."""
    best = None
    for term, position, _, _, _, p in rows:
        if term == "intercept":
            continue
        if best is None or p > best[1] or math.isnan(best[1]):
            best = (term, p)
    return best


@dataclass
class Elimination:
    rounds: list[list[tuple]] = field(default_factory=list)
    dropped: list[tuple[str, int, float]] = field(default_factory=list)
    survivors: list[str] = field(default_factory=list)
    final_p: dict[str, float] = field(default_factory=dict)


def backward_elimination(df: DataFrame, features: list[str], label: str = "label", alpha: float = 0.05) -> Elimination:
    """Refit and drop the least significant feature while its p-value exceeds ``alpha``.

    ``df`` is read by every fit, so callers keep it persisted.
    """
    result = Elimination()
    remaining = list(features)
    while remaining:
        rows = coefficient_rows(glm_fit(df, remaining, label), remaining)
        result.rounds.append(rows)
        feature, p_value = least_significant_feature(rows)
        if not p_value > alpha:
            result.final_p = {r[0]: r[5] for r in rows if r[0] != "intercept"}
            break
        result.dropped.append((feature, len(result.rounds), p_value))
        remaining.remove(feature)
    result.survivors = remaining
    return result


def elimination_summary(spark: SparkSession, result: Elimination, features: list[str]) -> DataFrame:
    """(feature, dropped_round, p_value): the dropping round's p-value, or the final one."""
    by_feature = {f: (r, p) for f, r, p in result.dropped}
    rows = []
    for f in features:
        if f in by_feature:
            rows.append((f, by_feature[f][0], float(by_feature[f][1])))
        else:
            rows.append((f, None, float(result.final_p[f])))
    return spark.createDataFrame(rows, "feature string, dropped_round int, p_value double")


def elimination_rounds(spark: SparkSession, result: Elimination) -> DataFrame:
    """(round, term, estimate, std_error, p_value) for every fit of the elimination."""
    rows = [
        (i + 1, term, est, se, p)
        for i, fit in enumerate(result.rounds)
        for term, _, est, se, _, p in fit
    ]
    return spark.createDataFrame(rows, "round int, term string, estimate double, std_error double, p_value double")
