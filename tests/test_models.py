"""Model jobs: a NumPy Newton fit as the brute-force check of the GLM, plan checks, properties."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from sifter.operators.models import fit_all, fits_at_once, fitted, random_forest, worthwhile_partitions
from sifter.operators.partitioning import dealt, persisted
from sifter.operators.selection import backward_elimination, coefficient_rows, glm_fit
from sifter.plans import census, comments, heart
from sifter.sources.csv import write_csv
from sifter.sources.tables import HEART_COLUMNS, read_table


def newton_logit(x: np.ndarray, y: np.ndarray, iters: int = 50):
    """Unpenalised logistic regression with intercept (last), by Newton's method."""
    xi = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xi.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xi @ w))
        hess = xi.T @ (xi * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, xi.T @ (y - p))
    p = 1 / (1 + np.exp(-xi @ w))
    cov = np.linalg.inv(xi.T @ (xi * (p * (1 - p))[:, None]))
    return w, np.sqrt(np.diag(cov))


def test_glm_matches_newton(spark, sf001):
    clean = heart.clean_study(heart.read_heart(spark, f"{sf001}/heart_cohort.parquet"))
    features = ["male", "age", "sysBP", "glucose"]
    pdf = clean.select(*features, "label").toPandas().astype("float64")
    w, se = newton_logit(pdf[features].to_numpy(), pdf["label"].to_numpy())
    rows = coefficient_rows(glm_fit(clean, features), features)
    for i, r in enumerate(rows):
        assert r[2] == pytest.approx(w[i], rel=1e-6, abs=1e-9)
        assert r[3] == pytest.approx(se[i], rel=1e-5)
        assert r[5] == pytest.approx(math.erfc(abs(w[i] / se[i]) / math.sqrt(2)), rel=1e-4, abs=1e-12)


def test_elimination_keeps_planted_signal(spark, sf001):
    with persisted(heart.clean_rows(spark, sf001)) as clean:
        result = backward_elimination(clean, heart.FEATURES)
    assert {"age", "male", "sysBP"} <= set(result.survivors)
    for feature, _, p in result.dropped:
        assert p > 0.05
    assert all(p <= 0.05 for p in result.final_p.values())
    assert [d[1] for d in result.dropped] == list(range(1, len(result.dropped) + 1))


def test_multilabel_scoring_is_one_pass_without_python(spark, sf0001):
    train = comments.clean_train(comments.read_train(spark, f"{sf0001}/comment_train.parquet"))
    models = comments.fit_text_models(train, num_features=4096)
    test = comments.complete_rows(comments.read_test(spark, f"{sf0001}/comment_test.parquet"))
    scored = models.score(test, ["id"])
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan
    rows = scored.collect()
    assert len(rows) == test.count()
    assert all(0.0 <= r[lab] <= 1.0 for r in rows for lab in comments.LABELS)


class PartitionCount:
    """An estimator whose model is the number of partitions that it reads."""

    def fit(self, train) -> int:
        return train.rdd.getNumPartitions()


def test_fits_that_run_together_share_the_cores(spark):
    train = spark.range(400).repartition(40)
    cores = spark.sparkContext.defaultParallelism
    assert fit_all([PartitionCount()] * 3, train, at_once=2) == [cores // 2] * 3
    assert fit_all([PartitionCount()], train, at_once=2) == [cores]
    assert fit_all([PartitionCount()] * 2, spark.range(0, 400, 1, 1), at_once=2) == [1, 1]
    assert fit_all([], train) == []


class PartitionsOfLogistic(PartitionCount, LogisticRegression):
    """The same for an estimator with a linear solver."""


def test_linear_solvers_read_one_partition_per_core_and_others_all(spark):
    train = spark.range(400).repartition(40)
    assert fitted(PartitionsOfLogistic(), train) == spark.sparkContext.defaultParallelism
    assert fitted(PartitionCount(), train) == 40


def test_small_tables_get_few_partitions_and_more_fits_together(spark):
    assert [worthwhile_partitions(n, width=1000) for n in (0, 8000, 8001, 80_000)] == [1, 1, 2, 10]
    assert [fits_at_once(n, cores=12) for n in (1, 4, 6, 500)] == [4, 3, 2, 2]
    assert fit_all([PartitionCount()] * 3, spark.range(400).repartition(40), at_once=2, partitions=1) == [1] * 3


def test_text_models_of_a_small_table_read_one_partition_each(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(comments, "fit_all", lambda estimators, train, *how: asked.append(how) or [])
    train = spark.createDataFrame([("a b", 1.0), ("b c", 0.0)], "comment_text string, toxic double")
    comments.fit_on_text(train, ["toxic"], [])
    comments.fit_on_text(train, ["toxic"], [], at_once=3)
    assert asked == [(fits_at_once(1, spark.sparkContext.defaultParallelism), 1), (3, 1)]


def test_gradients_of_text_models_are_shuffled_only_where_the_rows_outweigh_them(spark, monkeypatch):
    assert [worthwhile_partitions(n, width=1000, per_weight=400) for n in (400_000, 400_001, 4_000_000)] == [1, 2, 10]
    asked = []
    monkeypatch.setattr(comments, "fit_all", lambda estimators, train, at_once, partitions: asked.append(partitions) or [])
    train = spark.createDataFrame([("a b c d e f g h", 1.0)] * 100, "comment_text string, toxic double")
    comments.fit_on_text(train, ["toxic"], [], num_features=16)
    assert asked == [1]


def test_scoring_job_keeps_one_row_per_id(spark, sf0001):
    out = comments.toxic_comment_scoring(spark, sf0001)
    assert out.count() == out.select("id").distinct().count()
    assert out.columns == ["id", *comments.LABELS]


def test_trees_beat_majority_and_linear_is_consistent(spark, sf001):
    compared = {(r.model, r.split): r for r in census.compare_models(spark, sf001).collect()}
    majority = {r.split: r.accuracy for r in census.majority_baseline(spark, sf001).collect()}
    linear = {r.split: r.accuracy for r in census.income_linear(spark, sf001).collect()}
    assert compared[("decision_tree", "test")].accuracy > majority["test"]
    assert compared[("random_forest", "test")].accuracy > majority["test"]
    assert compared[("logistic", "test")].accuracy == pytest.approx(linear["test"], abs=0.003)


def test_test_predictions_follow_probability(spark, sf001):
    rows = census.test_predictions(spark, sf001).collect()
    labels = sorted({r.predicted_band for r in rows})
    assert set(labels) <= {"<=60K", ">60K"}
    for r in rows:
        assert (r.predicted_band == ">60K") == (r.probability > 0.5)


def test_a_constant_feature_is_named(spark):
    rows = [(float(i % 7), 3.0, float(i % 2)) for i in range(60)]
    table = spark.createDataFrame(rows, "a double, b double, label double")
    with pytest.raises(ValueError, match="feature b"):
        glm_fit(table, ["a", "b"])


def test_holdout_metrics_equal_a_newton_fit(spark, sf001):
    clean = heart.clean_study(heart.read_heart(spark, f"{sf001}/heart_cohort.parquet"), with_split=True).toPandas()
    train, test = clean[clean["is_train"]].astype(float), clean[~clean["is_train"]].astype(float)
    weights, _ = newton_logit(train[heart.FEATURES].to_numpy(), train["label"].to_numpy())
    p = 1 / (1 + np.exp(-test[heart.FEATURES].to_numpy() @ weights[:-1] - weights[-1]))
    y = test["label"].to_numpy()
    wins = (p[y == 1][:, None] > p[y == 0]).mean()
    for row in heart.threshold_sweep(spark, sf001).collect():
        assert row["accuracy"] == pytest.approx(((p > row["threshold"]) == y).mean(), abs=0.006)
        assert row["auc"] == pytest.approx(wins, abs=0.002)
    assert heart.roc_auc_binned(spark, sf001).first()["auc"] == pytest.approx(wins, abs=0.001)


def test_a_forest_does_not_depend_on_how_rows_arrive(spark, sf001):
    train, test = census.clean_pair(spark, sf001)
    votes = []
    for partitions in (1, 7):
        with census.prepared(train.repartition(partitions), test) as (_, coded, _):
            votes.append(random_forest("label").fit(coded).toDebugString.split("\n", 1)[1])
    assert votes[0] == votes[1]
    assert dealt(train, 5).rdd.getNumPartitions() == 5


def test_importances_sum_to_one_and_follow_splits(spark, sf001):
    rows = census.tree_feature_importance(spark, sf001).collect()
    assert len(rows) == 24
    for model in ("decision_tree", "random_forest"):
        own = [r for r in rows if r["model"] == model]
        assert sum(r["importance"] for r in own) == pytest.approx(1)
        assert all((r["splits"] > 0) == (r["importance"] > 0) for r in own)
    assert sum(r["splits"] for r in rows if r["model"] == "decision_tree") <= 31


def test_group_rates_agree_with_predictions(spark, sf001):
    predicted = census.test_predictions(spark, sf001).toPandas()
    for column in ("sex", "race"):
        own = census.group_error_rates(spark, sf001).where(f"column_name = '{column}'").toPandas()
        assert own["rows"].sum() == len(predicted)
        right = (predicted["band"] == predicted["predicted_band"]).mean()
        assert (own["accuracy"] * own["rows"]).sum() / len(predicted) == pytest.approx(right, abs=1e-3)


def test_csv_and_parquet_give_the_same_metrics(spark, sf001):
    folder = f"{tempfile.mkdtemp(prefix='sifter-test-')}/heart"
    write_csv(read_table(spark, f"{sf001}/heart_cohort.parquet", HEART_COLUMNS).repartition(3), folder)
    from_csv = heart.select_and_sweep(spark, folder, file_format="csv").collect()
    for a, b in zip(from_csv, heart.risk_selection_sweep(spark, sf001).collect(), strict=True):
        assert tuple(a) == pytest.approx(tuple(b), abs=1e-6)


def test_token_weights_add_up_to_the_log_odds(spark, sf0001):
    weights = {r["token"]: r["toxic"] for r in comments.token_weights(spark, sf0001).collect()}
    train = comments.clean_train(comments.read_train(spark, f"{sf0001}/comment_train.parquet"))
    models = comments.fit_text_models(train, ["toxic"])
    for row in models.transform(train).select("tokens", "toxic_rawPrediction").limit(20).collect():
        total = models.model("toxic").intercept + sum(weights[t] for t in row["tokens"])
        assert total == pytest.approx(row["toxic_rawPrediction"][1], abs=1e-3)


def test_jobs_release_what_they_keep_in_memory(spark, sf001, sf0001):
    spark.catalog.clearCache()
    comments.holdout_auc(spark, sf0001)
    heart.risk_selection_sweep(spark, sf001)
    census.income_linear(spark, sf001)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_reports_agree_with_plain_counts(spark, sf001, sf0001):
    train = comments.clean_train(comments.read_train(spark, f"{sf0001}/comment_train.parquet"))
    ordered = sorted(map(tuple, train.collect()), key=lambda r: [str(v).encode() for v in r])
    assert [r["id"] for r in comments.train_preview(spark, sf0001).collect()] == [r[0] for r in ordered[:20]]
    texts = comments.read_train(spark, f"{sf001}/comment_train.parquet").select("comment_text").union(
        comments.read_test(spark, f"{sf001}/comment_test.parquet").select("comment_text")
    )
    tokens = {t for r in comments.with_tokens(texts.where("comment_text IS NOT NULL")).select("tokens").collect() for t in r[0]}
    assert comments.vocabulary_size_approx(spark, sf001).first()[0] == pytest.approx(len(tokens), rel=0.03)
