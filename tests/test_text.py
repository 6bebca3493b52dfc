"""Tokens, bucket hashes and TF-IDF tables against MLlib, on built rows and real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF, IDF, Tokenizer

from sifter.functions.text import tokenize
from sifter.operators.features import document_frequency, idf_table, term_count_rows
from sifter.plans import comments


def test_tokenize_edge_cases(spark):
    rows = [("A  b,\tC! ",), (" x",), ("",), ("   ",), (None,), ("a\u000bb\fc\rd\ne",), ("İ Σ straße",)]
    df = spark.createDataFrame(rows, "t string").select(tokenize("t").alias("tokens"))
    got = [r.tokens for r in df.collect()]
    assert got == [
        ["a", "", "b,", "c!"],
        ["", "x"],
        [""],
        [],
        None,
        ["a", "b", "c", "d", "e"],
        ["i̇", "σ", "straße"],
    ]


def test_tokenize_equals_mllib_tokenizer(spark, sf001):
    df = spark.read.parquet(f"{sf001}/comment_train.parquet").where("comment_text is not null")
    df = Tokenizer(inputCol="comment_text", outputCol="ref").transform(df.withColumn("mine", tokenize("comment_text")))
    assert df.where("mine <> ref").count() == 0


def test_bucket_values(spark):
    words = ["", "a", "abc", "abcd", "hello", "é"]
    df = spark.createDataFrame([(w, [w]) for w in words], "t string, tokens array<string>")
    assert {r.t: r.bucket for r in term_count_rows(df, ["t"], "tokens").collect()} == {
        "": 249180, "a": 107107, "abc": 204392, "abcd": 58828, "hello": 250593, "é": 33439,
    }


@pytest.mark.parametrize("width", [1000, 262144])
def test_bucket_rows_equal_hashing_tf(spark, sf001, width):
    df = spark.read.parquet(f"{sf001}/comment_test.parquet").where("comment_text is not null").dropDuplicates(["id"])
    df = df.withColumn("tokens", tokenize("comment_text"))
    found = term_count_rows(df, ["id"], "tokens", width)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    vectors = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width).transform(df).select("id", "tf").collect()
    want = {(r.id, int(i), float(v)) for r in vectors for i, v in zip(r.tf.indices, r.tf.values, strict=True)}
    assert {tuple(r) for r in found.collect()} == want


def test_tfidf_rows_equal_mllib(spark, sf001):
    train = comments.with_tokens(comments.valid_rows(comments.read_train(spark, f"{sf001}/comment_train.parquet")))
    test = comments.with_tokens(comments.distinct_pairs(comments.read_test(spark, f"{sf001}/comment_test.parquet")))
    tf = HashingTF(inputCol="tokens", outputCol="tf")
    vectors = IDF(inputCol="tf", outputCol="w").fit(tf.transform(train)).transform(tf.transform(test)).collect()
    want = sorted((r.id, int(i), round(float(v), 9)) for r in vectors for i, v in zip(r.w.indices, r.w.values, strict=True) if v)
    assert sorted((r.id, r.bucket, round(r.weight, 9)) for r in comments.tfidf_test(spark, sf001).collect()) == want


def test_idf_table_equals_mllib_idf(spark, sf001):
    raw = comments.read_train(spark, f"{sf001}/comment_train.parquet")
    docs = comments.with_tokens(comments.valid_rows(raw)).select("tokens")
    n = docs.count()
    table = {r.bucket: (r.df, r.idf) for r in idf_table(document_frequency(docs, "tokens", 4096), n).collect()}
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=4096).transform(docs)
    model = IDF(inputCol="tf", outputCol="w").fit(tf)
    doc_freq, weights = list(model.docFreq), model.idf.toArray()
    for bucket, df in enumerate(doc_freq):
        if df:
            assert table[bucket][0] == df
            assert math.isclose(table[bucket][1], weights[bucket], rel_tol=1e-12)
        else:
            assert bucket not in table
            assert math.isclose(weights[bucket], math.log(n + 1.0))


def test_term_count_rows_multiset(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([("a", "x x y"), ("b", "")], "id string, comment_text string")
    rows = term_count_rows(comments.with_tokens(df), ["id"], "tokens", 262144).collect()
    got = sorted((r["id"], r["count"]) for r in rows)
    assert got == [("a", 1.0), ("a", 2.0), ("b", 1.0)]
