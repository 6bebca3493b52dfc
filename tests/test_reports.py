"""What the model reports say, against plain NumPy and pandas on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sifter.operators.joins import join_scores
from sifter.operators.models import logistic
from sifter.operators.features import assemble_features
from sifter.operators.partitioning import persisted
from sifter.plans import census, comments, heart
from sifter.session import run_folder


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def softmax_fit(x: np.ndarray, y: np.ndarray, classes: int, penalty: float = 0.0, steps: int = 60) -> np.ndarray:
    """Weights (feature, class) of a multinomial model by Newton's method; the intercept comes last.

    ``penalty`` weighs half the sum of squared weights of standardised features.
    """
    xi = np.hstack([x, np.ones((len(x), 1))])
    free = xi.shape[1] * (classes - 1)  # class 0 has no weights of its own
    spread = np.tile(np.append(x.std(axis=0, ddof=1) ** 2, 0.0), classes - 1) * penalty + 1e-9
    w, target = np.zeros(free), np.eye(classes)[y]
    for _ in range(steps):
        scores = np.hstack([np.zeros((len(x), 1)), xi @ w.reshape(classes - 1, -1).T])
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        slope = ((p - target)[:, 1:].T @ xi).reshape(-1) / len(x) + spread * w
        curve = np.zeros((free, free))
        for a in range(1, classes):
            for b in range(1, classes):
                own = p[:, a] * ((a == b) - p[:, b])
                n = xi.shape[1]
                curve[(a - 1) * n : a * n, (b - 1) * n : b * n] = xi.T @ (xi * own[:, None]) / len(x)
        w -= np.linalg.solve(curve + np.diag(spread), slope)
    return np.vstack([np.zeros(xi.shape[1]), w.reshape(classes - 1, -1)]).T


def auc(y: np.ndarray, score: np.ndarray) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    ones = int((y == 1).sum())
    return (ranks[y == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(y) - ones))


@pytest.fixture(scope="module")
def study(spark, sf001) -> pd.DataFrame:
    raw = heart.read_heart(spark, f"{sf001}/heart_cohort.parquet")
    return heart.clean_study(raw, with_split=True, folds=5).toPandas()


def test_penalised_optimum(spark, study):
    rows = study[["age", "sysBP", "label"]].astype(float)
    table = assemble_features(spark.createDataFrame(rows), ["age", "sysBP"])
    model = logistic("label", reg=0.1).fit(table)
    want = softmax_fit(rows[["age", "sysBP"]].to_numpy(), rows["label"].to_numpy(int), 2, penalty=0.1)[:, 1]
    assert [*model.coefficients, model.intercept] == pytest.approx(want.tolist(), rel=1e-4)


def test_glm_fit_statistics(spark, sf001, study):
    found = heart.glm_statistics_table(spark, sf001).first()
    x, y = study[heart.FEATURES].to_numpy(float), study["label"].to_numpy(int)
    p = sigmoid(np.hstack([x, np.ones((len(x), 1))]) @ softmax_fit(x, y, 2)[:, 1])
    deviance = -2 * np.log(np.where(y == 1, p, 1 - p)).sum()
    share = y.mean()
    null = -2 * len(y) * (share * math.log(share) + (1 - share) * math.log(1 - share))
    assert (found["rows"], found["df_null"], found["df_residual"]) == (len(y), len(y) - 1, len(y) - 15)
    assert found["residual_deviance"] == pytest.approx(deviance, rel=1e-6)
    assert found["null_deviance"] == pytest.approx(null, rel=1e-6)
    assert found["aic"] == pytest.approx(deviance + 30, rel=1e-6)


def held_out_metrics(train: pd.DataFrame, test: pd.DataFrame, features: list[str], threshold: float) -> tuple:
    w = softmax_fit(train[features].to_numpy(float), train["label"].to_numpy(int), 2)[:, 1]
    p, y = sigmoid(test[features].to_numpy(float) @ w[:-1] + w[-1]), test["label"].to_numpy()
    predicted = (p > threshold).astype(float)
    return (predicted == y).mean(), auc(y, p), (predicted[y == 0] == 0).mean(), (predicted[y == 1] == 1).mean()


def test_cross_validation_tests_each_row_once_on_a_model_that_never_saw_it(spark, sf001, study):
    rows = heart.risk_cross_validation(spark, sf001).collect()
    assert len(rows) == 25
    assert sum(r["rows"] for r in rows if r["threshold"] == 0.5) == len(study)
    for row in rows:
        own = study["fold"] == row["fold"]
        assert row["rows"] == own.sum()
        want = held_out_metrics(study[~own], study[own], row["features"], row["threshold"])
        assert (row["accuracy"], row["auc"], row["specificity"], row["sensitivity"]) == pytest.approx(want, abs=1e-3)


def test_held_out_rows_do_not_choose_the_features(spark, study):
    # Made-up labels: among held-out rows the outcome follows the heart rate alone.
    changed = study.copy()
    out = ~changed["is_train"]
    changed.loc[out, "label"] = (changed.loc[out, "heartRate"] > changed["heartRate"].median()).astype("float32")
    found = [
        heart.compare_selections(spark.createDataFrame(rows.drop(columns="fold")).persist(), heart.FEATURES).where("threshold = 0.5").collect()
        for rows in (study, changed)
    ]
    features = [{r["selection"]: r["features"] for r in rows} for rows in found]
    assert features[0]["train"] == features[1]["train"]
    assert features[0]["all"] != features[1]["all"]


def test_without_usable_features_the_share_of_positives_predicts(spark):
    rows = [(1.0, float(i % 4 == 0), i % 5 + 1) for i in range(40)]
    found = heart.cross_validate(spark.createDataFrame(rows, "x double, label double, fold int"), ["x"], 5).collect()
    assert {tuple(r["features"]) for r in found} == {()}
    assert {r["auc"] for r in found} == {0.5}


def test_select_and_sweep_refuses_unknown_rows(spark, sf0001):
    with pytest.raises(ValueError, match="select_on"):
        heart.select_and_sweep(spark, f"{sf0001}/heart_cohort.parquet", select_on="test")


def test_census_classes_of_each_table_are_classes_of_the_model(spark, sf0001):
    found = {r["split"]: r for r in census.income_linear_per_table(spark, sf0001).collect()}
    tables = []
    for name in ("census_train", "census_test"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas().dropna()
        numbers = rows[census.NUMERIC].apply(pd.to_numeric, errors="coerce").astype("float32")
        rows, numbers = rows[numbers.notna().all(axis=1)], numbers.dropna()
        codes = {}
        for column in [*census.CATEGORICAL, "class"]:
            order = sorted(rows[column].value_counts().items(), key=lambda item: (-item[1], item[0]))
            codes[column] = rows[column].map({value: i for i, (value, _) in enumerate(order)})
        y = codes.pop("class").to_numpy(int)
        tables.append((np.hstack([numbers.to_numpy(float), pd.DataFrame(codes).to_numpy(float)]), y))
    (x, y), (x_test, y_test) = tables
    middle, scale = x.mean(axis=0), x.std(axis=0)
    assert y.max() > 1
    w = softmax_fit((x - middle) / scale, y, y.max() + 1, steps=40)
    for name, own, labels in (("train", x, y), ("test", x_test, y_test)):
        predicted = np.argmax(np.hstack([(own - middle) / scale, np.ones((len(own), 1))]) @ w, axis=1)
        assert found[name]["rows"] == len(labels)
        assert found[name]["accuracy"] == pytest.approx((predicted == labels).mean(), abs=2.5 / len(labels))


def test_the_per_table_model_keeps_no_text_in_its_training_rows(spark, sf0001, monkeypatch):
    kept = []

    def noted(df):
        kept.append(df.columns)
        return persisted(df)

    monkeypatch.setattr(census, "persisted", noted)
    assert census.income_linear_per_table(spark, sf0001).count() == 2
    assert kept[-1] == ["features", "label"]


def test_the_label_query_keeps_what_the_checks_keep(spark, sf0001):
    found = comments.label_filter_sql(spark, sf0001).toPandas()
    raw = spark.read.parquet(f"{sf0001}/comment_train.parquet").toPandas()
    want = raw[raw[comments.LABELS].isin(["0", "1"]).all(axis=1)]
    assert sorted(found.fillna("-").itertuples(index=False)) == sorted(want.fillna("-").itertuples(index=False))


def test_joined_scores_repeat_with_their_rows(spark):
    base = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, n int")
    scores = spark.createDataFrame([("a", 0.5), ("a", 0.6), (None, 0.7), ("c", 0.8)], "id string, p double")
    assert sorted(tuple(r) for r in join_scores(base, scores).collect()) == [("a", 1, 0.5), ("a", 1, 0.6), ("a", 2, 0.5), ("a", 2, 0.6)]


# Made-up comments: one word tells the label.
REMARKS = [(f"c{i}", f"word{i % 7} {'awful' if i % 3 == 0 else 'fine'}", str(int(i % 3 == 0))) for i in range(60)]


def test_a_second_run_replaces_the_scores_of_its_ids(spark):
    base = run_folder(spark, "test")
    train, first, second = (f"{base}/{name}" for name in ("train", "first", "second"))
    spark.createDataFrame(REMARKS, "id string, comment_text string, toxic string").write.parquet(train)
    spark.createDataFrame([("a", "awful"), ("b", "fine")], "id string, comment_text string").write.parquet(first)
    spark.createDataFrame([("b", "awful"), ("c", "fine")], "id string, comment_text string").write.parquet(second)
    for file_format in ("parquet", "csv"):
        if file_format == "csv":
            for path in (train, first, second):
                comments.write_csv(spark.read.parquet(path), f"{path}.csv")
            train, first, second = f"{train}.csv", f"{first}.csv", f"{second}.csv"
        out = f"{base}/scores-{file_format}"

        def run(test: str) -> dict[str, bool]:
            found = comments.score_comments(
                spark, train, test, out, ["toxic"], file_format=file_format, partitions=2, at_once=1
            ).collect()
            assert len({r["id"] for r in found}) == len(found)
            return {r["id"]: r["toxic"] > 0.4 for r in found}

        assert run(first) == {"a": True, "b": False}
        assert run(second) == {"a": True, "b": True, "c": False}
        # A run that was stopped leaves a part of its rows behind.
        half = comments.load_folder(out, 10**18)
        stopped = spark.createDataFrame([("a", 0.0)], "id string, toxic float")
        stopped.write.parquet(half) if file_format == "parquet" else comments.write_csv(stopped, half)
        assert run(first) == {"a": True, "b": False, "c": False}


def test_penalties_are_judged_on_comments_not_learned_from(spark):
    rows = spark.createDataFrame([(t, float(y), 0.0) for _, t, y in REMARKS], "comment_text string, toxic float, threat float")
    train, held = rows.where("comment_text NOT LIKE 'word3%'"), rows.where("comment_text LIKE 'word3%'")
    found = {(r["label"], r["penalty"]): r for r in comments.compare_penalties(train, held, ["toxic", "threat"], partitions=2).collect()}
    for penalty in comments.PENALTIES:
        scored = comments.fit_text_models(train, ["toxic"], reg=penalty).score(
            held.withColumnRenamed("toxic", "y"), ["y"], "double"
        ).toPandas()
        loss = -np.log(np.where(scored["y"] == 1, scored["toxic"], 1 - scored["toxic"])).mean()
        assert found["toxic", penalty]["log_loss"] == pytest.approx(loss, rel=1e-3)
        assert tuple(found["threat", penalty])[2:] == (None, None, False)
    chosen = [p for p in comments.PENALTIES if found["toxic", p]["chosen"]]
    assert chosen == [min(comments.PENALTIES, key=lambda p: found["toxic", p]["log_loss"])]
    nothing = comments.compare_penalties(train, held.limit(0), ["toxic"], partitions=2).collect()
    assert {tuple(r)[2:] for r in nothing} == {(None, None, False)}


def test_wide_scores_have_the_probabilities_of_the_models(spark, sf0001):
    wide = comments.score_widen(spark, sf0001).toPandas()
    models = comments.fit_text_models(comments.clean_train(comments.read_train(spark, f"{sf0001}/comment_train.parquet")))
    complete = comments.complete_rows(comments.read_test(spark, f"{sf0001}/comment_test.parquet"))
    scored = models.score(complete, ["id"]).toPandas()
    once = scored[~scored["id"].duplicated(keep=False)].set_index("id").sort_index()
    found = wide[wide["id"].isin(once.index)].set_index("id").sort_index()
    assert list(found.index) == list(once.index)
    assert np.allclose(found[comments.LABELS], once[comments.LABELS], atol=1e-4)
    repeats = scored.groupby("id").size()
    assert (wide.groupby("id").size() == repeats.pow(len(comments.LABELS) + 1)).all()


def test_population_counts_people_not_rows(spark, sf0001):
    found = census.population_profile(spark, sf0001).where("column_name = 'sex'").toPandas()
    clean = pd.concat(
        census.clean_records(census.read_census(spark, f"{sf0001}/{n}.parquet"), [*census.NUMERIC, "fnlwgt"], census.PROFILED).toPandas()
        for n in ("census_train", "census_test")
    )
    clean["value"] = clean["sex"].str.strip().str.lower()
    want = clean.groupby(["value", "band"])["fnlwgt"].agg(["size", lambda w: w.astype(float).sum()])
    got = found.set_index(["value", "band"]).loc[want.index]
    assert (got["rows"].to_numpy() == want["size"].to_numpy()).all()
    assert np.allclose(got["population"], want.iloc[:, 1])
    assert np.allclose(got.groupby("value")["share"].sum(), 1.0)
