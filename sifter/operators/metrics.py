"""Classification metrics as DataFrame aggregations.

Accuracy and per-class recall are conditional counts, so one aggregation pass
computes them for every threshold at once (partial aggregation, no shuffle of
rows).  ROC AUC uses MLlib's ``BinaryClassificationEvaluator`` without
binning: exact, ties counting half, computed from a distributed sort
of the distinct scores.  ``binned_roc_auc`` counts scores in equal bins instead,
which bounds what is sorted.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLDS = (0.5, 0.4, 0.3, 0.2, 0.1)


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def accuracy_expr(label: str | Column, prediction: str | Column) -> Column:
    """Share of rows where prediction equals label (a null on either side counts wrong)."""
    hit = F.coalesce(_c(label) == _c(prediction), F.lit(False))
    return F.avg(F.when(hit, 1.0).otherwise(0.0))


def recall_expr(label: str | Column, prediction: str | Column, cls: float) -> Column:
    """Recall of class ``cls``: right predictions of it over its rows; null when it has none."""
    label, prediction = _c(label), _c(prediction)
    hits = F.count_if((label == F.lit(cls)) & (prediction == F.lit(cls)))
    total = F.count_if(label == F.lit(cls))
    return F.try_divide(hits.cast("double"), total.cast("double"))


def specificity_expr(label: str | Column, prediction: str | Column) -> Column:
    return recall_expr(label, prediction, 0.0)


def sensitivity_expr(label: str | Column, prediction: str | Column) -> Column:
    return recall_expr(label, prediction, 1.0)


def accuracy(df: DataFrame, label: str, prediction: str) -> float | None:
    return df.agg(accuracy_expr(label, prediction)).first()[0]


def specificity(df: DataFrame, label: str, prediction: str) -> float | None:
    return df.agg(specificity_expr(label, prediction)).first()[0]


def sensitivity(df: DataFrame, label: str, prediction: str) -> float | None:
    return df.agg(sensitivity_expr(label, prediction)).first()[0]


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve of ``score`` for 0/1 ``label``; null without both classes."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    data = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data))


def binned_roc_auc(df: DataFrame, label: str, probability: str, num_bins: int = 1000) -> float | None:
    """ROC AUC with probabilities rounded down to ``num_bins`` equal bins; null without both classes."""
    place = F.least(F.floor(F.col(probability) * num_bins), F.lit(num_bins - 1)).alias("bin")
    bins = (
        df.groupBy(place)
        .agg(F.count_if(F.col(label) == 1).alias("positive"), F.count_if(F.col(label) == 0).alias("negative"))
        .collect()  # at most num_bins rows
    )
    below, won = 0, 0.0
    for row in sorted(bins, key=lambda r: r["bin"]):
        won += row["positive"] * (below + row["negative"] / 2)
        below += row["negative"]
    pairs = below * sum(row["positive"] for row in bins)
    return won / pairs if pairs else None


def threshold_metrics(
    scored: DataFrame,
    label: str,
    probability: str,
    thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """(threshold, accuracy, auc, specificity, sensitivity) per threshold, computed at once.

    A row is predicted 1 when its probability exceeds the threshold.  All
    thresholds share one aggregation pass; AUC does not depend on the threshold.
    """
    measures = []
    for i, threshold in enumerate(thresholds):
        predicted = F.when(F.col(probability) > F.lit(threshold), 1.0).otherwise(0.0)
        measures += [
            accuracy_expr(label, predicted).alias(f"accuracy_{i}"),
            specificity_expr(label, predicted).alias(f"specificity_{i}"),
            sensitivity_expr(label, predicted).alias(f"sensitivity_{i}"),
        ]
    found = scored.agg(*measures).first()
    auc = roc_auc(scored, label, probability)
    rows = [
        (float(t), found[f"accuracy_{i}"], auc, found[f"specificity_{i}"], found[f"sensitivity_{i}"])
        for i, t in enumerate(thresholds)
    ]
    return scored.sparkSession.createDataFrame(
        rows, "threshold double, accuracy double, auc double, specificity double, sensitivity double"
    )
