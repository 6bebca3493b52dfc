"""Text and vector features.

``HashingTF`` counts tokens into sparse vectors and ``IDF`` weighs them by
ln((N + 1) / (df + 1)) over training documents.  The table forms have one row
per document and bucket, for inspection and reporting: the same vectors taken
apart inside the JVM.  Document frequencies shuffle one number per document and
bucket, with partial counts on the map side.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import NUM_FEATURES

#: How a vector looks as JSON; dense ones have no indices.
VECTOR_JSON = "vector struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def hashing_tf(tokens: str, output: str = "tf", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=num_features)


def idf_estimator(tf: str = "tf", output: str = "features", min_doc_freq: int = 0) -> IDF:
    return IDF(inputCol=tf, outputCol=output, minDocFreq=min_doc_freq)


def assemble_features(df: DataFrame, cols: list[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector in order; a null or NaN raises."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="error").transform(df)


def sparse_entries(vector: str) -> Column:
    """The entries of a sparse vector as an array of (index, value)."""
    parts = F.from_json(F.to_json(F.struct(F.col(vector).alias("vector"))), VECTOR_JSON)["vector"]
    return F.arrays_zip(parts["indices"].alias("bucket"), parts["values"].alias("count"))


def term_count_rows(df: DataFrame, keep: list[str], tokens: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """(keep..., bucket, count): one row per document and bucket with a positive count."""
    counted = hashing_tf(tokens, "term_counts", num_features).transform(df)
    return counted.select(*keep, F.inline(sparse_entries("term_counts")))


def document_frequency(df: DataFrame, tokens: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, df): documents holding at least one token in the bucket."""
    rows = term_count_rows(df, [], tokens, num_features)
    return rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))


def idf_table(doc_freq: DataFrame, n_docs: int) -> DataFrame:
    """(bucket, df, idf) for every bucket some document holds."""
    return doc_freq.withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))


def tfidf_rows(counts: DataFrame, idf: DataFrame, n_docs: int) -> DataFrame:
    """counts (…, bucket, count) times the training IDF, as ``weight``; zero weights dropped.

    A bucket that no training document holds weighs ln(N + 1).
    """
    joined = counts.join(idf.select("bucket", "idf"), "bucket", "left")
    weight = F.col("count") * F.coalesce(F.col("idf"), F.lit(math.log(n_docs + 1.0)))
    return joined.withColumn("weight", weight).where(F.col("weight") != 0).drop("idf")
