"""Heart-disease risk jobs.

Cleaning follows the study file's conventions: the exact string 'NA' is
missing; the unused ``education`` column is dropped before incomplete rows
are (so its gaps cost no rows); the other 15 columns must parse as 32-bit
floats and not be NaN; ``TenYearCHD`` becomes ``label``.  Rows train when a
hash of their 16 raw values falls below 0.8, so repeats share a side.

Models: a binomial logit GLM (IRLS) for Wald p-values and backward
elimination, and an unpenalised logistic regression for holdout metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.draws import joined_key
from sifter.functions.parsing import NUMBER_PATTERN, trim_space
from sifter.operators.cleaning import parse_complete_rows, require_columns, sentinel_to_null
from sifter.operators.features import assemble_features
from sifter.operators.metrics import accuracy_expr, binned_roc_auc, roc_auc, threshold_metrics
from sifter.operators.models import decision_tree, fitted, logistic, positive_probability, random_forest
from sifter.operators.partitioning import dealt, persisted
from sifter.operators.sampling import fold_of, in_training, train_test_split
from sifter.operators.selection import (
    backward_elimination,
    elimination_rounds,
    elimination_summary,
    glm_coefficients,
    glm_fit,
    glm_fit_statistics,
)
from sifter.session import run_folder
from sifter.sources.tables import HEART_COLUMNS, HEART_FEATURES, read_table, table_path

log = logging.getLogger(__name__)

FEATURES = HEART_FEATURES
OUTCOME = "TenYearCHD"
UNUSED = ("education",)
MEASURES = ["age", "cigsPerDay", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose"]
SENTINEL = "NA"
TRAIN_FRACTION = 0.8


def read_heart(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read the study table (a file or every file of a folder) as strings."""
    return read_table(spark, path, HEART_COLUMNS, file_format)


def clean_study(
    raw: DataFrame,
    features: Sequence[str] = FEATURES,
    outcome: str = OUTCOME,
    unused: Sequence[str] = UNUSED,
    with_split: bool = False,
    folds: int = 0,
) -> DataFrame:
    """The features and ``label`` as floats; with ``with_split`` also ``is_train``, with ``folds`` also ``fold``.

    Columns other than ``unused`` must be complete.  Splits and folds draw from
    the row's raw values, all columns joined by '|' with null as empty.
    """
    require_columns(raw, [*features, outcome])
    kept = [c for c in raw.columns if c not in unused]
    split: dict[str, Column] = {}
    if with_split:
        split["is_train"] = in_training(joined_key(raw.columns), TRAIN_FRACTION)
    if folds:
        split["fold"] = fold_of(joined_key(raw.columns), folds)
    numeric = [*features, outcome]
    rows = sentinel_to_null(raw.withColumns(split), SENTINEL, kept)
    return parse_complete_rows(rows, numeric, kept).select(*features, F.col(outcome).alias("label"), *split)


def ingest(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean the study table and write it."""
    clean_study(read_heart(spark, input_path)).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _table(folder: str) -> str:
    return table_path(folder, "heart_cohort")


def cohort_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest(spark, _table(tables), f"{run_folder(spark, 'heart_ingest')}/clean")


# --- profiles -----------------------------------------------------------------

def missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """(column_name, rows, nulls, sentinels, unparsable) for all 16 columns, one pass."""
    raw = read_heart(spark, _table(tables))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(HEART_COLUMNS):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(col == SENTINEL).alias(f"s{i}"),
            F.count_if((col != SENTINEL) & ~trim_space(col).rlike(NUMBER_PATTERN)).alias(f"u{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"s{i}").alias("sentinels"),
                F.col(f"u{i}").alias("unparsable"),
            )
            for i, c in enumerate(HEART_COLUMNS)
        ]
    )
    return raw.agg(*aggs).select("rows", F.inline(rows)).select(
        "column_name", "rows", "nulls", "sentinels", "unparsable"
    )


def completeness_by_order(spark: SparkSession, tables: str) -> DataFrame:
    """Rows kept when ``education`` is dropped before versus after incomplete rows are."""
    raw = read_heart(spark, _table(tables))

    def present(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != SENTINEL)

    others = [c for c in HEART_COLUMNS if c not in UNUSED]
    all_others = F.lit(True)
    for c in others:
        all_others = all_others & present(c)
    wide = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(all_others).alias("column_first"),
        F.count_if(all_others & present(UNUSED[0])).alias("rows_first"),
    )
    rows = F.array(
        F.struct(F.lit("drop_column_first").alias("order_name"), F.col("column_first").alias("rows")),
        F.struct(F.lit("drop_rows_first").alias("order_name"), F.col("rows_first").alias("rows")),
    )
    return wide.select("total", F.inline(rows)).select(
        "order_name", "rows", (F.col("total") - F.col("rows")).alias("lost")
    )


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_study(read_heart(spark, _table(tables)), with_split=True)
    side = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    return clean.groupBy(side.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )


def measure_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each measurement, all columns in one aggregation."""
    clean = clean_study(read_heart(spark, _table(tables)))
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    wide = clean.agg(*[F.percentile_approx(m, probs, accuracy).alias(m) for m in MEASURES])
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(p).alias("p"), F.col(m)[i].alias("value"))
            for m in MEASURES
            for i, p in enumerate(probs)
        ]
    )
    return wide.select(F.inline(rows)).select("measure", "p", F.col("value").cast("float"))


# --- GLM and elimination -------------------------------------------------------

def clean_rows(
    spark: SparkSession, tables: str, with_split: bool = False, folds: int = 0, partitions: int | None = None
) -> DataFrame:
    """Clean rows, dealt out for the fits that read them again and again."""
    return dealt(clean_study(read_heart(spark, _table(tables)), with_split=with_split, folds=folds), partitions)


def glm_coefficient_table(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(clean_rows(spark, tables)) as clean:
        return glm_coefficients(spark, glm_fit(clean, FEATURES), FEATURES)


def glm_statistics_table(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(clean_rows(spark, tables)) as clean:
        return glm_fit_statistics(spark, glm_fit(clean, FEATURES))


def backward_elimination_table(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(clean_rows(spark, tables)) as clean:
        return elimination_summary(spark, backward_elimination(clean, FEATURES), FEATURES)


def elimination_rounds_table(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(clean_rows(spark, tables)) as clean:
        return elimination_rounds(spark, backward_elimination(clean, FEATURES))


# --- models on the split ---------------------------------------------------------

def score_holdout(clean: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit an unpenalised logistic model on the training side and score the other.

    Adds ``probability`` and ``prediction`` to the held-out rows of ``clean``.
    """
    return score_rows(*train_test_split(clean, "is_train"), features)


def score_rows(train: DataFrame, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit an unpenalised logistic model on ``train`` and score ``test``.

    Without features everybody gets the share of positive rows in ``train``.
    """
    if not features:
        share = F.lit(train.agg(F.avg("label")).first()[0]).cast("double")
        return test.withColumns({"probability": share, "prediction": (share > 0.5).cast("double")})
    with persisted(assemble_features(train, features).select("features", "label")) as rows:
        model = fitted(logistic("label", reg=0.0), rows)
    scored = model.transform(assemble_features(test, features))
    return scored.withColumn("probability", positive_probability("probability", "double"))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    with persisted(clean_rows(spark, tables, with_split=True)) as clean:
        return threshold_metrics(score_holdout(clean, FEATURES), "label", "probability")


def roc_auc_binned(spark: SparkSession, tables: str, num_bins: int = 1000) -> DataFrame:
    with persisted(clean_rows(spark, tables, with_split=True)) as clean:
        scored = score_holdout(clean, FEATURES)
        auc = binned_roc_auc(scored, "label", "probability", num_bins)
        return spark.createDataFrame([(scored.count(), auc)], "rows bigint, auc double")


def surviving_features(clean: DataFrame, features: Sequence[str]) -> list[str]:
    """Features left by backward elimination over all rows; an error if there are none."""
    result = backward_elimination(clean, list(features))
    log.info("elimination order: %s", [d[0] for d in result.dropped])
    log.info("surviving features: %s", result.survivors)
    if not result.survivors:
        raise ValueError("backward elimination removed every feature; no model can be fitted")
    return result.survivors


def varying(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that are not constant; none if the label is."""
    found = rows.agg(*[(F.min(c) < F.max(c)).alias(c) for c in [*features, "label"]]).first()
    return [c for c in features if found[c]] if found["label"] else []


def select_and_sweep(
    spark: SparkSession,
    input_path: str,
    features: Sequence[str] = FEATURES,
    outcome: str = OUTCOME,
    unused: Sequence[str] = UNUSED,
    columns: Sequence[str] = HEART_COLUMNS,
    file_format: str = "parquet",
    select_on: str = "all",
    partitions: int | None = None,
) -> DataFrame:
    """Eliminate features, then report held-out metrics at five thresholds.

    Features are selected on ``all`` clean rows or on those that ``train`` the
    model; only the latter leaves the held-out rows unseen.  ``columns`` are those
    of the input, a file or a folder of files.  For ``partitions`` see
    ``fit_partitions``.
    """
    if select_on not in ("all", "train"):
        raise ValueError(f"select_on is 'all' or 'train', not {select_on!r}")
    raw = read_table(spark, input_path, list(columns), file_format)
    with persisted(dealt(clean_study(raw, features, outcome, unused, with_split=True), partitions)) as clean:
        rows = clean if select_on == "all" else clean.where("is_train")
        return threshold_metrics(score_holdout(clean, surviving_features(rows, features)), "label", "probability")


METRICS = "threshold double, accuracy double, auc double, specificity double, sensitivity double"


def compare_selections(clean: DataFrame, features: Sequence[str]) -> DataFrame:
    """Held-out metrics with features selected on all rows and on training rows only.

    ``clean`` is kept in memory by the caller.  Features that are constant among
    training rows take no part.
    """
    train, test = train_test_split(clean, "is_train")
    usable = varying(train, features)
    found = []
    for name, rows in (("all", clean), ("train", train)):
        chosen = backward_elimination(rows, usable).survivors
        metrics = threshold_metrics(score_rows(train, test, chosen), "label", "probability")
        found += [(name, chosen, *row) for row in metrics.collect()]  # one row per threshold
    return clean.sparkSession.createDataFrame(found, f"selection string, features array<string>, {METRICS}").select(
        "selection", "threshold", "features", "accuracy", "auc", "specificity", "sensitivity"
    )


def train_only_selection(spark: SparkSession, tables: str) -> DataFrame:
    """How much it flatters the held-out metrics that features are selected on held-out rows as well."""
    with persisted(clean_rows(spark, tables, with_split=True)) as clean:
        return compare_selections(clean, FEATURES)


def cross_validate(clean: DataFrame, features: Sequence[str], folds: int, at_once: int = 2) -> DataFrame:
    """Held-out metrics of each fold, with features selected and the model fitted on the other folds.

    ``clean`` has ``fold`` and is kept in memory by the caller; ``at_once`` folds
    are worked on at a time.  Features that are constant in the other folds take
    no part in theirs.
    """

    def measure(fold: int) -> list[tuple]:
        train, test = clean.where(F.col("fold") != fold), clean.where(F.col("fold") == fold)
        chosen = backward_elimination(train, varying(train, features)).survivors
        metrics = threshold_metrics(score_rows(train, test, chosen), "label", "probability")
        return [(fold, test.count(), chosen, *row) for row in metrics.collect()]  # one row per threshold

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        found = [row for rows in pool.map(measure, range(1, folds + 1)) for row in rows]
    return clean.sparkSession.createDataFrame(found, f"fold int, rows bigint, features array<string>, {METRICS}").select(
        "fold", "threshold", "rows", "features", "accuracy", "auc", "specificity", "sensitivity"
    )


def risk_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """How far the held-out metrics of the whole procedure, selection included, can be trusted."""
    with persisted(clean_rows(spark, tables, folds=5)) as clean:
        return cross_validate(clean, FEATURES, folds=5)


def risk_selection_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return select_and_sweep(spark, _table(tables))


def risk_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out rows scored by a logistic model on the surviving features; written as a table."""
    out = f"{run_folder(spark, 'heart_risk_scores')}/scores"
    with persisted(clean_rows(spark, tables, with_split=True)) as clean:
        scored = score_holdout(clean, surviving_features(clean, FEATURES))
        scored.select(*FEATURES, "label", "probability", "prediction").write.parquet(out)
    return spark.read.parquet(out)


def compare_on_split(
    raw: DataFrame, numeric: Sequence[str], label: str, unused: Sequence[str] = UNUSED, seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """(model, split, rows, accuracy, auc) of a logistic model, a tree and a forest on the same rows."""
    estimators = {
        "logistic": logistic("label", reg=0.0),
        "decision_tree": decision_tree("label", seed=seed),
        "random_forest": random_forest("label", seed=seed),
    }
    clean = assemble_features(clean_study(raw, numeric, label, unused, with_split=True), list(numeric))
    found = []
    with persisted(dealt(clean.select("features", "label", "is_train"), partitions)) as rows:
        for name, estimator in estimators.items():
            model = fitted(estimator, rows.where("is_train"))
            scored = model.transform(rows).withColumn("p", positive_probability("probability", "double"))
            for split, own in (("train", scored.where("is_train")), ("test", scored.where("not is_train"))):
                predicted = F.when(F.col("p") > 0.5, 1.0).otherwise(0.0)
                measured = own.agg(F.count(F.lit(1)), accuracy_expr("label", predicted)).first()
                found.append((name, split, *measured, roc_auc(own, "label", "p")))
    return raw.sparkSession.createDataFrame(
        found, "model string, split string, rows bigint, accuracy double, auc double"
    )


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Whether trees predict heart disease better than the logistic model."""
    return compare_on_split(read_heart(spark, _table(tables)), FEATURES, OUTCOME)
