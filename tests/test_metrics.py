"""Metrics against brute-force computations on built rows."""

from __future__ import annotations

import random

import pytest

from sifter.operators.metrics import accuracy, binned_roc_auc, roc_auc, sensitivity, specificity, threshold_metrics


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.3), round(rng.random(), 2)) for _ in range(400)]
    rows += [(1.0, 0.5), (0.0, 0.5), (0.0, 0.5)]  # tied scores across classes
    return rows, spark.createDataFrame(rows, "label double, score double")


def test_exact_auc_counts_ties_half(scored):
    rows, df = scored
    assert roc_auc(df, "label", "score") == pytest.approx(brute_auc(rows), abs=1e-12)


def test_binned_auc_close_to_exact(scored):
    rows, df = scored
    assert binned_roc_auc(df, "label", "score", num_bins=50) == pytest.approx(brute_auc(rows), abs=0.02)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 0.2), (1.0, 0.9)], "label double, score double")
    assert roc_auc(df, "label", "score") is None


def test_threshold_metrics_match_brute_force(scored):
    rows, df = scored
    out = {r.threshold: r for r in threshold_metrics(df, "label", "score").collect()}
    auc = brute_auc(rows)
    for t in (0.5, 0.4, 0.3, 0.2, 0.1):
        pred = [(y, 1.0 if s > t else 0.0) for y, s in rows]
        acc = sum(1 for y, p in pred if y == p) / len(pred)
        spec = sum(1 for y, p in pred if y == 0 and p == 0) / sum(1 for y, _ in pred if y == 0)
        sens = sum(1 for y, p in pred if y == 1 and p == 1) / sum(1 for y, _ in pred if y == 1)
        assert out[t].accuracy == pytest.approx(acc)
        assert out[t].specificity == pytest.approx(spec)
        assert out[t].sensitivity == pytest.approx(sens)
        assert out[t].auc == pytest.approx(auc)


def test_sensitivity_never_falls_as_threshold_drops(scored):
    _, df = scored
    out = sorted(threshold_metrics(df, "label", "score").collect(), key=lambda r: -r.threshold)
    sens = [r.sensitivity for r in out]
    assert sens == sorted(sens)


def test_recalls_null_when_class_absent(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert specificity(df, "label", "prediction") is None
    assert sensitivity(df, "label", "prediction") == pytest.approx(0.5)
    assert accuracy(df, "label", "prediction") == pytest.approx(0.5)
