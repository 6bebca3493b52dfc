"""Comment toxicity jobs.

Training comments are valid when each of the six labels is exactly '0' or '1'
and id and text are present; repeats count each time.  Comments to score are
complete when id and text are present.  Text becomes lower-cased tokens split
at each ASCII white-space character, hashed term counts, and TF-IDF with
training document frequencies.  One L2 logistic model per label (penalty 0.1,
standardised features, free intercept) gives each label's probability.

Every job takes table paths and writes any output under the session's
checkpoint folder; the ``(spark, tables)`` functions bind the jobs to a folder
holding ``comment_train.parquet`` and ``comment_test.parquet``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.text import NUM_FEATURES, tokenize
from sifter.operators.cleaning import filter_valid_labels, label_rejects, require_columns
from sifter.operators.features import (
    document_frequency,
    hashing_tf,
    idf_estimator,
    idf_table,
    term_count_rows,
    tfidf_rows,
)
from sifter.operators.joins import join_scores
from sifter.operators.metrics import roc_auc
from sifter.operators.models import fit_all, fits_at_once, logistic, positive_probability, worthwhile_partitions
from sifter.operators.partitioning import fit_partitions, persisted
from sifter.operators.sampling import in_training, limit_rows, train_test_split
from sifter.operators.upsert import current_rows, load_folder, read_current, write_load
from sifter.session import run_folder
from sifter.sources.csv import write_csv
from sifter.sources.tables import (
    COMMENT_LABELS,
    COMMENT_TEST_COLUMNS,
    COMMENT_TRAIN_COLUMNS,
    is_file,
    read_table,
    table_path,
)

LABELS = COMMENT_LABELS
REG = 0.1
# The wide text models converge to about six significant digits at MLlib's
# default tolerance; tighter settings cost a quarter more passes for nothing
# visible in the probabilities.
TEXT_MAX_ITER = 100
TEXT_TOL = 1e-6
# Six models make up to 600 passes.  A partition with so many entries for each
# weight, of 12 bytes each, is as large as all gradients that it shuffles.
TEXT_ENTRIES_PER_WEIGHT = 400
COMPACT_FEATURES = 4096
TRIAL_ROWS = 5000
PENALTIES = (0.01, 0.1, 1.0)


# --- reading and validation -------------------------------------------------

def read_train(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COMMENT_TRAIN_COLUMNS)


def read_test(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COMMENT_TEST_COLUMNS)


def valid_rows(raw: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Valid training rows, labels still strings."""
    return filter_valid_labels(raw, labels, required=("id", "comment_text"))


def float_labels(df: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("float") for c in labels})


def clean_train(raw: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Valid training rows with 32-bit float labels."""
    return float_labels(valid_rows(raw, labels), labels).select("id", "comment_text", *labels)


def train_rejects(raw: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Training rows that fail validation, unchanged, with ``reason``."""
    return label_rejects(raw, labels, required=("id", "comment_text"))


def complete_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("id").isNotNull() & F.col("comment_text").isNotNull())


def test_rejects(raw: DataFrame) -> DataFrame:
    """Comments to score without id or text, with ``reason``."""
    reason = F.when(F.col("id").isNull(), F.lit("missing_id")).otherwise(F.lit("missing_text"))
    return raw.where(F.col("id").isNull() | F.col("comment_text").isNull()).withColumn("reason", reason)


def distinct_pairs(raw: DataFrame) -> DataFrame:
    """Distinct complete (id, comment_text) pairs."""
    return complete_rows(raw).select("id", "comment_text").distinct()


def with_tokens(df: DataFrame, text: str = "comment_text") -> DataFrame:
    return df.withColumn("tokens", tokenize(text))


# --- text models ---------------------------------------------------------------

@dataclass
class TextModels:
    """Hashed TF-IDF features and one logistic model per label, as one pipeline."""

    pipeline: PipelineModel
    labels: list[str]

    def transform(self, df: DataFrame, text: str = "comment_text") -> DataFrame:
        return self.pipeline.transform(with_tokens(df, text))

    def score(self, df: DataFrame, keep: list[str], dtype: str = "float") -> DataFrame:
        """``keep`` plus one probability per label, in one pass over ``df``."""
        probabilities = [positive_probability(f"{lab}_probability", dtype).alias(lab) for lab in self.labels]
        return self.transform(df).select(*keep, *probabilities)

    def model(self, label: str):
        return self.pipeline.stages[2 + self.labels.index(label)]


def fit_text_models(
    train: DataFrame,
    labels: list[str] = LABELS,
    num_features: int = NUM_FEATURES,
    reg: float = REG,
    fit_rows: DataFrame | None = None,
    partitions: int | None = None,
    at_once: int | None = None,
) -> TextModels:
    """Fit features on ``train`` (valid rows, float labels) and one model per label.

    ``fit_rows`` optionally restricts the rows the logistic models see; the IDF
    always comes from all of ``train``.  The text is counted in ``partitions``
    partitions (see ``fit_partitions``).  ``at_once`` models are fitted at a time;
    by default as many as the size of the table suggests (see ``fits_at_once``).
    """
    estimators = [logistic(lab, reg=reg, prefix=f"{lab}_", max_iter=TEXT_MAX_ITER, tol=TEXT_TOL) for lab in labels]
    return TextModels(fit_on_text(train, labels, estimators, num_features, fit_rows, partitions, at_once), list(labels))


def fit_on_text(
    train: DataFrame,
    labels: Sequence[str],
    estimators: list,
    num_features: int = NUM_FEATURES,
    fit_rows: DataFrame | None = None,
    partitions: int | None = None,
    at_once: int | None = None,
) -> PipelineModel:
    """Hashing, IDF and every estimator's model, as one pipeline over tokens; see ``fit_text_models``."""
    hashing = hashing_tf("tokens", "tf", num_features)

    def counted(rows: DataFrame) -> DataFrame:
        rows = rows.select("comment_text", *labels).repartition(fit_partitions(rows, partitions))
        return hashing.transform(with_tokens(rows)).select("tf", *labels)

    with persisted(counted(train)) as counts:
        idf = idf_estimator("tf", "features").fit(counts)
        rows = counts if fit_rows is None else counted(fit_rows)
        # Document frequencies add up to the entries of all vectors.
        needed = worthwhile_partitions(int(np.sum(idf.docFreq)), num_features, TEXT_ENTRIES_PER_WEIGHT)
        at_once = at_once or fits_at_once(needed, train.sparkSession.sparkContext.defaultParallelism)
        # Dealt again, or the tasks of every solver pass would carry the document frequencies with them.
        weighted = idf.transform(rows).select("features", *labels).repartition(fit_partitions(rows, partitions))
        with persisted(weighted):
            weighted.count()  # All cores fill the memory; the fits read few partitions.
            models = fit_all(estimators, weighted, at_once, needed)
    return PipelineModel(stages=[hashing, idf, *models])


def saved_or_fitted(path: str, train: DataFrame, labels: list[str] = LABELS) -> TextModels:
    """Models saved at ``path``, or else fitted on ``train`` and saved there."""
    place = f"{path}/pipeline"
    if not is_file(train.sparkSession, f"{place}/metadata/_SUCCESS"):
        fit_text_models(train, labels).pipeline.save(place)
    return TextModels(PipelineModel.load(place), list(labels))


# --- workflows ---------------------------------------------------------------

def one_score_per_id(models: TextModels, complete: DataFrame) -> DataFrame:
    """One row of probabilities per id; of an id's texts, the one with the greatest scores in label order.

    Scoring comes first, so only ids and probabilities are shuffled.
    """
    best = F.max(F.struct(*models.labels)).alias("best")
    return models.score(complete, ["id"]).groupBy("id").agg(best).select("id", "best.*")


def as_comments(raw: DataFrame, id: str, text: str, labels: Sequence[str] = ()) -> DataFrame:
    """The named columns of a table under the names that the comment jobs use."""
    require_columns(raw, [id, text, *labels])
    return raw.select(F.col(id).alias("id"), F.col(text).alias("comment_text"), *labels)


def score_comments(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    labels: Sequence[str] = LABELS,
    id: str = "id",
    text: str = "comment_text",
    file_format: str = "parquet",
    quarantine_path: str | None = None,
    partitions: int | None = None,
    at_once: int | None = None,
) -> DataFrame:
    """Score every complete test comment per label and write one row per id.

    The output is a keyed table (see ``sifter.operators.upsert``): a later run to
    the same path replaces the scores of its ids and keeps those of others, also
    after a run that was stopped.  Returns the current scores.

    Both inputs hold the ``id`` and ``text`` columns, the training one also the
    labels, all as text.  Rejected training rows go to a new folder under
    ``quarantine_path`` (default: beside the output).  ``file_format`` is that of
    the inputs (see ``read_table``) and of the output.  For ``partitions`` and
    ``at_once`` see ``fit_text_models``.
    """
    labels = list(labels)
    raw_train = as_comments(read_table(spark, train_path, [id, text, *labels], file_format), id, text, labels)
    raw_test = as_comments(read_table(spark, test_path, [id, text], file_format), id, text)
    quarantine_path = quarantine_path or output_path.rstrip("/") + "_quarantine"
    train_rejects(raw_train, labels).write.parquet(f"{quarantine_path}/run={uuid.uuid4().hex}")
    models = fit_text_models(clean_train(raw_train, labels), labels, partitions=partitions, at_once=at_once)
    scores = one_score_per_id(models, complete_rows(raw_test))
    load = time.time_ns()
    if file_format == "parquet":
        write_load(scores, output_path, load)
        return read_current(spark, output_path, ["id"])
    write_csv(scores, load_folder(output_path, load))
    return float_labels(current_rows(read_table(spark, output_path, ["id", *labels], file_format), ["id"]), labels)


def score_unlabelled(
    documents: DataFrame, id: str, text: str, labels: Sequence[str], partitions: int | None = None, at_once: int | None = None
) -> DataFrame:
    """Learn labels from the rows that have them all and score the other rows.

    Labels are 0 or 1; rows without text take no part.
    """
    require_columns(documents, [id, text, *labels])
    rows = documents.select(id, F.col(text).alias("comment_text"), *labels).where(F.col(text).isNotNull())
    labelled = reduce(Column.__and__, [F.coalesce(F.col(lab).isin(0, 1), F.lit(False)) for lab in labels])
    train = float_labels(rows.where(labelled), list(labels))
    models = fit_text_models(train, list(labels), partitions=partitions, at_once=at_once)
    return models.score(rows.where(~labelled).drop(*labels), [id])


def document_label_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity of every document that lacks one of the two labels."""
    documents, labels = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels"))
    joined = documents.select("doc_id", "text").join(labels, "doc_id", "left")
    return score_unlabelled(joined, "doc_id", "text", ["quality", "toxic"])


def _tables(folder: str) -> tuple[str, str]:
    return table_path(folder, "comment_train"), table_path(folder, "comment_test")


def toxic_comment_scoring(spark: SparkSession, tables: str) -> DataFrame:
    train_path, test_path = _tables(tables)
    out = run_folder(spark, "comment_scores")
    return score_comments(spark, train_path, test_path, f"{out}/scores", quarantine_path=f"{out}/quarantine")


def multilabel_scores_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Six probabilities for every complete test row (repeats included), 4,096 buckets."""
    train_path, test_path = _tables(tables)
    models = fit_text_models(clean_train(read_train(spark, train_path)), LABELS, COMPACT_FEATURES, REG)
    return models.score(complete_rows(read_test(spark, test_path)), ["id"])


def score_widen(spark: SparkSession, tables: str) -> DataFrame:
    """Per-label score tables joined to the test ids one label at a time; written."""
    train_path, test_path = _tables(tables)
    models = fit_text_models(clean_train(read_train(spark, train_path)))
    complete = complete_rows(read_test(spark, test_path))
    out = f"{run_folder(spark, 'comment_scores_wide')}/scores"
    # Dealt by id once: all six joins find their rows in place.
    with persisted(models.score(complete, ["id"]).repartition("id")) as scored:
        wide = scored.select("id")
        for lab in LABELS:
            wide = join_scores(wide, scored.select("id", lab), "id")
        wide.write.parquet(out)
    return spark.read.parquet(out)


# --- ingest and quarantine ------------------------------------------------------

def ingest_train(spark: SparkSession, train_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    raw = read_train(spark, train_path)
    clean_train(raw).write.parquet(clean_path)
    train_rejects(raw).write.parquet(quarantine_path)
    return spark.read.parquet(clean_path)


def ingest_test(spark: SparkSession, test_path: str, clean_path: str, quarantine_path: str | None = None) -> DataFrame:
    raw = read_test(spark, test_path)
    complete_rows(raw).write.parquet(clean_path)
    if quarantine_path:
        test_rejects(raw).write.parquet(quarantine_path)
    return spark.read.parquet(clean_path)


def label_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_label_ingest")
    return ingest_train(spark, _tables(tables)[0], f"{out}/clean", f"{out}/quarantine")


def label_rejects_table(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_label_rejects")
    train_rejects(read_train(spark, _tables(tables)[0])).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def test_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_test_ingest")
    return ingest_test(spark, _tables(tables)[1], f"{out}/clean", f"{out}/quarantine")


def test_rejects_table(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_test_rejects")
    test_rejects(read_test(spark, _tables(tables)[1])).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- profiles -----------------------------------------------------------------

def label_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """(label, rows, positives, share) over valid training rows, one pass."""
    valid = valid_rows(read_train(spark, _tables(tables)[0]))
    wide = valid.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(lab) == "1").alias(lab) for lab in LABELS],
    )
    rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("positives")) for lab in LABELS])
    return wide.select("rows", F.inline(rows)).select(
        "label",
        "rows",
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("share"),
    )


def train_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` valid training rows ordered by id, text and labels."""
    valid = valid_rows(read_train(spark, _tables(tables)[0]))
    first = limit_rows(valid, n, ["id", "comment_text", *LABELS])
    return float_labels(first).select("id", "comment_text", *LABELS)


def id_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Ids on two or more valid rows, with how many distinct versions they carry."""
    valid = valid_rows(read_train(spark, _tables(tables)[0]))
    # A digest stands for the text, which then needn't be shuffled.
    version = F.sha2(F.to_json(F.struct("comment_text", *LABELS)), 256)
    per_id = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct(version).alias("versions")
    )
    return per_id.where(F.col("occurrences") > 1).withColumn("conflicting", F.col("versions") > 1)


def tokenize_test(spark: SparkSession, tables: str) -> DataFrame:
    """(id, position, token) for each distinct complete test pair."""
    pairs = with_tokens(distinct_pairs(read_test(spark, _tables(tables)[1])))
    return pairs.select("id", F.posexplode("tokens").alias("position", "token")).select(
        "id", F.col("position").cast("int"), "token"
    )


def hashed_term_counts_test(spark: SparkSession, tables: str, num_features: int = NUM_FEATURES) -> DataFrame:
    pairs = with_tokens(distinct_pairs(read_test(spark, _tables(tables)[1])))
    return term_count_rows(pairs, ["id"], "tokens", num_features)


def training_idf(spark: SparkSession, train_path: str, num_features: int = NUM_FEATURES) -> tuple[DataFrame, int]:
    """(bucket, df, idf) over valid training rows, and their number."""
    valid = valid_rows(read_train(spark, train_path))
    n_docs = valid.count()
    return idf_table(document_frequency(with_tokens(valid), "tokens", num_features), n_docs), n_docs


def idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    idf, _ = training_idf(spark, _tables(tables)[0])
    return idf.select("bucket", "df", "idf")


def tfidf_test(spark: SparkSession, tables: str) -> DataFrame:
    train_path, test_path = _tables(tables)
    idf, n_docs = training_idf(spark, train_path)
    counts = hashed_term_counts_test(spark, tables)
    return tfidf_rows(counts, idf, n_docs).select("id", "bucket", "weight")


def token_doc_freq(spark: SparkSession, tables: str) -> DataFrame:
    """(token, df, positives): valid rows holding each token, and how many are toxic."""
    valid = with_tokens(valid_rows(read_train(spark, _tables(tables)[0])))
    per_doc = valid.select(F.explode(F.array_distinct("tokens")).alias("token"), (F.col("toxic") == "1").alias("hit"))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.count_if("hit").alias("positives"))


def vocabulary_size_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tokens over all non-null texts of both tables."""
    train_path, test_path = _tables(tables)
    texts = read_train(spark, train_path).select("comment_text").unionByName(
        read_test(spark, test_path).select("comment_text")
    )
    tokens = with_tokens(texts.where(F.col("comment_text").isNotNull())).select(F.explode("tokens").alias("token"))
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"))


# --- model reports -------------------------------------------------------------

def margin(raw_prediction: str) -> Column:
    return vector_to_array(raw_prediction)[1]


def softplus(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def log_loss_expr(label: str, m: Column) -> Column:
    """Mean natural-log loss from the margin ``m``, exact for saturated models."""
    return F.avg(F.when(F.col(label) == 1, softplus(-m)).otherwise(softplus(m)))


def label_models(spark: SparkSession, tables: str) -> DataFrame:
    """(label, rows, intercept, log_loss) of each label's model over all valid rows."""
    train = clean_train(read_train(spark, _tables(tables)[0]))
    models = fit_text_models(train)
    scored = models.transform(train)
    wide = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        *[log_loss_expr(lab, margin(f"{lab}_rawPrediction")).alias(lab) for lab in LABELS],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(lab).alias("label"),
                F.lit(float(models.model(lab).intercept)).alias("intercept"),
                F.col(lab).alias("log_loss"),
            )
            for lab in LABELS
        ]
    )
    return wide.select("rows", F.inline(rows)).select("label", "rows", "intercept", "log_loss")


def token_weights(spark: SparkSession, tables: str) -> DataFrame:
    """What one more occurrence of each training token adds to each label's log-odds; written."""
    train = clean_train(read_train(spark, _tables(tables)[0]))
    models = fit_text_models(train)
    tokens = token_doc_freq(spark, tables).select("token", "df")
    buckets = term_count_rows(tokens.withColumn("tokens", F.array("token")), ["token", "df"], "tokens").drop("count")
    idf = models.pipeline.stages[1].idf.toArray()
    weights = np.stack([idf * models.model(lab).coefficients.toArray() for lab in LABELS], axis=1)
    # One row per bucket of the hashed space, whose width is fixed.
    by_bucket = spark.createDataFrame(pd.DataFrame(weights, columns=LABELS).reset_index(names="bucket"))
    out = f"{run_folder(spark, 'comment_token_weights')}/weights"
    by_bucket = by_bucket.withColumn("bucket", F.col("bucket").cast("int"))
    buckets.join(by_bucket, "bucket").select("token", "df", "bucket", *LABELS).write.parquet(out)
    return spark.read.parquet(out)


def toxic_trial_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit ``toxic`` on the first 5,000 valid rows (total order) and score every valid row."""
    train = clean_train(read_train(spark, _tables(tables)[0]))
    first = limit_rows(train, TRIAL_ROWS, ["id", "comment_text", *LABELS])
    models = fit_text_models(train, ["toxic"], fit_rows=first)
    scored = models.transform(train)
    return scored.select(
        "id",
        "toxic",
        positive_probability("toxic_probability", "double").alias("probability"),
        F.col("toxic_prediction").alias("prediction"),
    )


def holdout_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Per label: train and held-out sizes, held-out positives and exact ROC AUC."""
    train = clean_train(read_train(spark, _tables(tables)[0])).withColumn("is_train", in_training(F.col("id")))
    fit_part, held = train_test_split(train, "is_train")
    models = fit_text_models(fit_part)
    train_rows = fit_part.count()
    held = held.select("comment_text", *[F.col(lab).alias(f"y_{lab}") for lab in LABELS])
    rows = []
    with persisted(models.score(held, [f"y_{lab}" for lab in LABELS], "double")) as scored:
        counts = scored.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"y_{lab}") == 1).alias(lab) for lab in LABELS]
        ).first()
        for lab in LABELS:
            rows.append((lab, train_rows, counts["rows"], counts[lab], roc_auc(scored, f"y_{lab}", lab)))
    return spark.createDataFrame(
        rows, "label string, train_rows bigint, holdout_rows bigint, holdout_positives bigint, auc double"
    )


def compare_penalties(
    train: DataFrame,
    held_out: DataFrame,
    labels: Sequence[str] = LABELS,
    penalties: Sequence[float] = PENALTIES,
    partitions: int | None = None,
    at_once: int | None = None,
) -> DataFrame:
    """(label, penalty, log_loss, auc, chosen): each label's model under each L2 penalty, on held-out rows.

    ``chosen`` marks a label's lowest log-loss; of equals, the larger penalty.
    A label with one class in ``train`` has no model to choose.
    """
    positives = train.agg(F.count("*").alias("rows"), *[F.sum(lab).alias(lab) for lab in labels]).first()
    usable = [lab for lab in labels if 0 < (positives[lab] or 0) < positives["rows"]]
    trials = [(lab, penalty, f"{lab}_{i}_") for lab in usable for i, penalty in enumerate(penalties)]
    estimators = [
        logistic(lab, reg=penalty, prefix=prefix, max_iter=TEXT_MAX_ITER, tol=TEXT_TOL) for lab, penalty, prefix in trials
    ]
    found = {}
    if trials:
        pipeline = fit_on_text(train, usable, estimators, partitions=partitions, at_once=at_once)
        margins = [margin(f"{prefix}rawPrediction").alias(f"{prefix}margin") for *_, prefix in trials]
        with persisted(pipeline.transform(with_tokens(held_out)).select(*usable, *margins)) as scored:
            losses = scored.agg(*[log_loss_expr(lab, F.col(f"{p}margin")).alias(p) for lab, _, p in trials]).first()
            found = {(lab, penalty): (losses[p], roc_auc(scored, lab, f"{p}margin")) for lab, penalty, p in trials}
    rows = []
    for lab in labels:
        measured = [(found[lab, p][0], -p) for p in penalties if found.get((lab, p), (None,))[0] is not None]
        best = -min(measured)[1] if measured else None
        rows += [(lab, float(p), *found.get((lab, p), (None, None)), p == best) for p in penalties]
    return train.sparkSession.createDataFrame(
        rows, "label string, penalty double, log_loss double, auc double, chosen boolean"
    )


def penalty_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Which L2 penalty serves each toxicity model best on comments that it has not seen."""
    rows = clean_train(read_train(spark, _tables(tables)[0])).withColumn("is_train", in_training(F.col("id")))
    return compare_penalties(*train_test_split(rows, "is_train"))


# --- SQL over named tables ---------------------------------------------------------

VALID_LABELS_QUERY = "SELECT * FROM train WHERE " + " AND ".join(f"{lab} IN ('0', '1')" for lab in LABELS)


def sql_over_tables(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query over tables given by name, which become temporary views of the session."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)


def label_filter_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled comments whose six labels are all exactly '0' or '1', by SQL."""
    return sql_over_tables(spark, VALID_LABELS_QUERY, train=read_train(spark, _tables(tables)[0]))
